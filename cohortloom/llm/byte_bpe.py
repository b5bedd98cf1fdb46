"""Tokenization with a ``tokenizers`` file, caching token IDs to avoid re-encoding words."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cohortloom.llm.arrays import (
    from_list_array,
    concat_lists,
    find_positions,
    to_list_array,
)
from cohortloom.llm.texts import TextBatch, WordBatch, byte_set

_MEMO_BYTES = 32 << 20
_WORDS_PER_CALL = 2000

_LETTERS = byte_set(value for value in range(128) if bytes([value]).isalpha())
_NOT_LETTERS = byte_set(value for value in range(128) if not bytes([value]).isalpha())
_VISIBLE = byte_set(range(0x21, 0x7F))
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}


@dataclass(frozen=True)
class TextTokenizer:
    """Encodes a text column as lists of token IDs, appending ``end_id`` to each list if set.

    The tokenizer file's contents are embedded, so executors do not need the file. Special token
    strings in the input are encoded as special tokens unless ``specials_as_text`` is set.
    """

    definition: str
    end_id: int | None = None
    specials_as_text: bool = False

    @classmethod
    def read(cls, path: str | Path, **options: int | bool | None) -> TextTokenizer:
        return cls(Path(path).read_text(encoding="utf-8"), **options)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        id_lists = _get_encoder(self.definition, self.specials_as_text).encode(
            TextBatch.of(texts)
        )
        if self.end_id is None:
            return id_lists
        ids, offsets = from_list_array(id_lists)
        return to_list_array(
            np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(len(offsets))
        )


class _CachingEncoder:
    """A tokenizer with a per-word cache that is cleared when it exceeds ``_MEMO_BYTES``."""

    def __init__(self, definition: str, specials_as_text: bool) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._splits_words = _is_plain_byte_level(config)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: TextBatch) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        words = self._cut(texts)
        dict_encoded = words.spellings.to_arrow().dictionary_encode()
        distinct_words = dict_encoded.dictionary
        cache_positions = find_positions(self._words, distinct_words)
        cache_misses = np.flatnonzero(cache_positions < 0)
        cache_positions[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._remember(distinct_words.take(cache_misses))
        return concat_lists(
            self._ids.take(cache_positions).take(dict_encoded.indices), words.offsets
        )

    def _remember(self, words: pa.Array) -> None:
        ids = [self._ids]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays(ids)

    def _cut(self, texts: TextBatch) -> WordBatch:
        """Split only where the byte-level pre-tokenizer would, regardless of wider context."""
        is_word_start = np.zeros(len(texts.data), bool)
        if self._splits_words:
            is_space = texts.data == ord(" ")
            is_newline = texts.data == ord("\n")
            is_visible = texts.among(_VISIBLE)
            is_non_whitespace = is_visible | texts.among(
                byte_set(set(range(0xC2, 0xF5)) - _SPACE_LEAD_BYTES)
            )
            is_word_start[1:] = (
                texts.among(_LETTERS)[:-1] & texts.among(_NOT_LETTERS)[1:]
            )
            is_word_start[1:] |= is_visible[:-1] & (is_space | is_newline)[1:]
            is_word_start[:-1] |= is_space[:-1] & is_non_whitespace[1:]
            is_word_start[2:] |= (
                is_visible[:-2] & is_newline[1:-1] & is_non_whitespace[2:]
            )
            for token in self._added:
                has_token = pc.match_substring(texts.to_arrow(), token)
                for i in pc.indices_nonzero(has_token).to_pylist():
                    is_word_start[texts.offsets[i] : texts.offsets[i + 1]] = False
        return texts.cut(is_word_start)


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether the tokenizer splits text using only the standard byte-level pattern.

    With any other configuration, each text is encoded whole.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
