"""Load a SentencePiece model's vocabulary and word boundaries for lattice-based encoding."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from cohortloom.llm.arrays import from_list_array, lengths_to_offsets, concat_ranges
from cohortloom.llm.texts import TextBatch, WordBatch

MAX_WORD_CHARS = 1024

_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
_CODE_POINTS = 0x110000
_PAIR_CELLS = 1 << 22
_PAIR_FACTOR = 2053

# Protobuf field numbers and enum values used in the model file.
_TRAINER, _MODEL_TYPE, _UNIGRAM, _BPE = 2, 3, 1, 2
_NORMALIZER, _ADDS_DUMMY_PREFIX = 3, 3
_PIECE = 1
_PIECE_TYPE = 3
_NORMAL = 1
_USER_DEFINED = 4
# Appending this to a model file clears its character map and disables its whitespace rules.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class Piece(NamedTuple):
    """A row of the piece table; ``piece`` uses plain spaces instead of U+2581.

    Unigram pieces have a ``cost``; BPE pieces have a merge ``rank`` instead. For BPE, ``seams``
    holds the rank at which each internal character boundary is merged, and ``joint`` is the
    boundary that is merged last.
    """

    piece: str
    id: int
    cost: float = 0.0
    rank: int | None = None
    seams: list[int] | None = None
    joint: int | None = None


class PieceModel:
    """A unigram or BPE model without user-defined symbols."""

    def __init__(self, content: bytes) -> None:
        self._content = content
        self._processor = SentencePieceProcessor(model_proto=content)
        fields = list(_iter_proto_fields(content))
        types = [
            _get_proto_field(piece, _PIECE_TYPE, _NORMAL)
            for n, piece in fields
            if n == _PIECE
        ]
        self._type = _get_proto_field(
            dict(fields).get(_TRAINER, b""), _MODEL_TYPE, _UNIGRAM
        )
        if self._type not in (_UNIGRAM, _BPE) or _USER_DEFINED in types:
            raise ValueError(
                "only unigram and BPE models without user-defined symbols are read"
            )
        self.prefix = " " * _get_proto_field(
            dict(fields).get(_NORMALIZER, b""), _ADDS_DUMMY_PREFIX, True
        )
        self._ids = {
            self._processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id, piece_type in enumerate(types)
            if piece_type == _NORMAL
        }
        self._unknown_id = self._processor.unk_id()
        first_byte_id = self._processor.piece_to_id("<0x00>")
        self._first_byte_id = (
            first_byte_id if self._processor.is_byte(first_byte_id) else None
        )

    @classmethod
    def read(cls, path: str | Path) -> PieceModel:
        return _parse_model(Path(path).read_bytes())

    def __reduce__(self) -> tuple:
        """Pickle only the model file's bytes, which each worker process parses once."""
        return _parse_model, (self._content,)

    @cached_property
    def pieces(self) -> list[Piece]:
        """The normal pieces that can appear in an encoding."""
        scores = {
            piece: self._processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        usable = [piece for piece in scores if all(char in scores for char in piece)]
        if self._type == _UNIGRAM:
            return [Piece(piece, self._ids[piece], -scores[piece]) for piece in usable]
        order = {
            score: i
            for i, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        ranks = {piece: order[score] for piece, score in scores.items()}
        return [
            Piece(piece, self._ids[piece], 0.0, ranks[piece], *merges)
            for piece in usable
            if (merges := _merges(piece, ranks))
        ]

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's character and whitespace normalisation rules."""
        normalize = self._processor.normalize
        normalized = [
            normalize(text or "").replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    def words(self, normalized: pa.Array) -> WordBatch:
        """Pre-tokenise texts by splitting between characters that are not adjacent in any piece.

        Every path through a text's lattice passes through these points, so the words can be encoded
        independently. A run of unknown characters is one word, regardless of length. Any other run
        longer than ``MAX_WORD_CHARS`` characters is split further, at points on its best path.
        """
        texts = TextBatch.of(normalized)
        is_known, is_pair = self._alphabet
        chars = _code_points(texts.data.tobytes().decode())
        known = is_known[chars]
        is_word_start = np.ones(len(chars), bool)
        is_word_start[1:] = (known[1:] != known[:-1]) | (
            known[1:] > is_pair[_pair_cells(chars)]
        )
        split_mask = np.zeros(len(texts.data), bool)
        split_mask[(texts.data & 0xC0) != 0x80] = is_word_start
        words = texts.cut(split_mask)
        lengths = np.diff(words.spellings.offsets)
        for word_idx in np.flatnonzero(lengths > MAX_WORD_CHARS):
            byte_idx = concat_ranges(
                words.spellings.offsets[word_idx], lengths[[word_idx]]
            )
            run = texts.data[byte_idx].tobytes().decode()
            if len(run) > MAX_WORD_CHARS and is_known[ord(run[0])]:
                split_mask[
                    byte_idx[(texts.data[byte_idx] & 0xC0) != 0x80][self._cuts(run)]
                ] = True
        return (
            texts.cut(split_mask) if lengths.max(initial=0) > MAX_WORD_CHARS else words
        )

    def _cuts(self, run: str) -> np.ndarray:
        """Return piece boundaries at which to split a long run, at most ``MAX_WORD_CHARS`` apart.

        The boundaries can depend on the entire run, as with a repeated letter, so a bounded lattice
        cannot find them. The SentencePiece processor is used instead.
        """
        lengths = np.fromiter(
            map(len, self._verbatim.encode(run, out_type=str)), np.int64
        )
        return lengths_to_offsets(lengths)[: -1 : MAX_WORD_CHARS // lengths.max()]

    def fallback(self, unknown_text: str) -> list[int]:
        """Return byte-fallback ids for out-of-vocabulary text, or the unknown id if unsupported."""
        if self._first_byte_id is None:
            return [self._unknown_id]
        return [self._first_byte_id + byte for byte in unknown_text.encode()]

    def spell(self, id_lists: pa.ListArray) -> TextBatch:
        """Concatenate the bytes of the pieces in each list of ids."""
        ids, offsets = from_list_array(id_lists)
        in_vocab = (ids >= 0) & (ids < len(self._surfaces))
        surfaces = self._surfaces.take(
            np.where(in_vocab, ids, self._unknown_id).astype(np.int32)
        )
        surfaces = TextBatch.of(surfaces)
        return TextBatch(surfaces.data, surfaces.offsets[offsets])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, replacing invalid UTF-8 sequences with U+FFFD."""
        joined = self.spell(id_lists).to_arrow(pa.binary())
        texts = [
            t.decode(errors="replace").removeprefix(self.prefix)
            for t in joined.to_pylist()
        ]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    @cached_property
    def _verbatim(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content + _NO_NORMALIZATION)

    @cached_property
    def _alphabet(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables of known characters and bigrams; a hash collision only skips a split."""
        is_known = np.zeros(_CODE_POINTS, bool)
        is_pair = np.zeros(_PAIR_CELLS, bool)
        is_known[[ord(piece) for piece in self._ids if len(piece) == 1]] = True
        pairs = {left + right for piece in self._ids for left, right in pairwise(piece)}
        is_pair[_pair_cells(_code_points("".join(pairs)))[::2]] = True
        return is_known, is_pair

    @cached_property
    def _surfaces(self) -> pa.Array:
        surfaces = [b""] * self._processor.get_piece_size()
        for piece, piece_id in self._ids.items():
            surfaces[piece_id] = piece.encode()
        if self._first_byte_id is not None:
            for byte in range(256):
                surfaces[self._first_byte_id + byte] = bytes([byte])
        surfaces[self._unknown_id] = _UNKNOWN_TEXT.encode()
        return pa.array(surfaces, pa.binary())


@lru_cache(maxsize=1)
def _parse_model(content: bytes) -> PieceModel:
    return PieceModel(content)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _pair_cells(chars: np.ndarray) -> np.ndarray:
    return (chars[:-1] * _PAIR_FACTOR + chars[1:]) & (_PAIR_CELLS - 1)


def _merges(
    piece: str, ranks: dict[str, int]
) -> tuple[list[int] | None, int | None] | None:
    """Replay a piece's BPE merges to get ``seams`` and ``joint``, or ``None`` if unreachable."""
    bounds, boundary_ranks, max_rank, boundary = (
        list(range(len(piece) + 1)),
        {},
        0,
        None,
    )
    while len(bounds) > 2:
        rank, boundary = min(
            (ranks.get(piece[start:end], math.inf), boundary)
            for start, boundary, end in zip(bounds, bounds[1:], bounds[2:])
        )
        if rank == math.inf:
            return None
        boundary_ranks[boundary] = max_rank = max(max_rank, rank)
        bounds.remove(boundary)
    return [boundary_ranks[pos] for pos in sorted(boundary_ranks)] or None, boundary


def _get_proto_field(message: bytes, field_number: int, default: int) -> int:
    return dict(_iter_proto_fields(message)).get(field_number, default)


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
