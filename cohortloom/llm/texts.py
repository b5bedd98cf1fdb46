"""Vectorized text batches backed by one UTF-8 byte buffer, with word tokenization."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cohortloom.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)


def byte_set(byte_values: Iterable[int]) -> bytes:
    """Build a membership lookup table of the given byte values for ``TextBatch.among``."""
    byte_values = set(byte_values)
    return bytes(value in byte_values for value in range(256))


# The two word definitions: a run of anything except ASCII whitespace, and a run of ASCII letters,
# digits and non-ASCII characters.
NOT_SPACE = byte_set(value for value in range(256) if not bytes([value]).isspace())
ALPHANUMERIC = byte_set(
    value for value in range(256) if value > 127 or bytes([value]).isalnum()
)

_LOWER_CASE = bytes(range(256)).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBatch:
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Create a batch from an Arrow string or binary column, treating nulls as empty texts."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def to_arrow(self, data_type: pa.DataType | None = None) -> pa.Array:
        """Convert to an Arrow array of strings, or of another type with the same memory layout."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(
            data_type or pa.string(), len(self.offsets) - 1, buffers
        )

    def translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def among(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_set`` table."""
        return self.translated(table).view(bool)

    def lowered(self) -> TextBatch:
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return TextBatch(self.translated(_LOWER_CASE), self.offsets)

    def words(self, word_bytes: bytes = NOT_SPACE) -> WordBatch:
        """Tokenize each text into maximal runs of ``word_bytes``."""
        in_word = self.among(word_bytes)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        tokens = TextBatch(self.data[in_word], lengths_to_offsets(ends - starts))
        return WordBatch(tokens, np.searchsorted(starts, self.offsets))

    def cut(self, is_word_start: np.ndarray) -> WordBatch:
        """Split each text before every byte flagged in ``is_word_start``, keeping all bytes."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return WordBatch(
            TextBatch(self.data, boundaries), np.searchsorted(boundaries, self.offsets)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each text from its 8-byte chunks."""
        chunk_counts = (np.diff(self.offsets) + 7) // 8
        chunk_starts = np.repeat(self.offsets[:-1], chunk_counts) + 8 * concat_ranges(
            0, chunk_counts
        )
        remaining = np.repeat(self.offsets[1:], chunk_counts) - chunk_starts
        padded = np.append(self.data, np.zeros(8, np.uint8))
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))[chunk_starts]
        chunks &= _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(
            segment_sums(
                mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO_64),
                lengths_to_offsets(chunk_counts),
            )
        )


@dataclass(frozen=True)
class WordBatch:
    """The words of a text batch, flattened in order, with ``offsets`` to each text's first word."""

    spellings: TextBatch
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spaced(self) -> TextBatch:
        """Join each text's words with single spaces."""
        starts = self.spellings.offsets
        needs_space = np.ones(len(starts), bool)
        needs_space[self.offsets] = False
        data = np.insert(self.spellings.data, starts[needs_space], ord(" "))
        return TextBatch(
            data,
            starts[self.offsets] + lengths_to_offsets(np.maximum(self.counts - 1, 0)),
        )

    def ngrams(
        self, values: np.ndarray, n: int, base: np.uint64 | int = GOLDEN_RATIO_64
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute a polynomial hash of the per-word ``values`` for each window of ``n`` words.

        A text with 1 to ``n - 1`` words yields a single n-gram. Returns the hashes and their
        per-text offsets.
        """
        counts = self.counts
        starts = lengths_to_offsets(counts + n - 1)
        padded = np.zeros(starts[-1] + n, values.dtype)
        padded[concat_ranges(starts[:-1], counts)] = values
        hashes = padded[: starts[-1]]
        for shift in range(1, n):
            hashes = hashes * base + padded[shift : starts[-1] + shift]
        ngram_counts = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
        return hashes[concat_ranges(starts[:-1], ngram_counts)], lengths_to_offsets(
            ngram_counts
        )
