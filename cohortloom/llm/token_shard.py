"""Shard file format for Simple-8b encoded token ids, with random access to any token range.

All integers are 64-bit little-endian. The file layout is:

- the Simple-8b words;
- the word offset of each block, followed by the token offset of each block;
- the escaped values;
- the non-null document ids, followed by the token offset of each document;
- the counts of words, blocks, escapes, document ids, documents and token ids;
- the 8-byte magic number ``SIMPLE8B``.

Documents with a null id come first.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from cohortloom.llm import simple8b
from cohortloom.llm.arrays import from_list_array, lengths_to_offsets

_MAGIC = b"SIMPLE8B"
_INDEX_DTYPE = np.dtype("<i8")
_TRAILER_BYTES = 6 * _INDEX_DTYPE.itemsize + len(_MAGIC)


def write_shard(
    file: pa.NativeFile, batches: Iterable[tuple[pa.Array, pa.ListArray]]
) -> None:
    """Stream batches of document ids and token ids to a file, keeping only the index in memory."""
    index = [[np.zeros(0, _INDEX_DTYPE)] for _ in range(5)]
    n_words = n_tokens = n_escapes = 0
    for doc_ids, token_lists in batches:
        token_ids, offsets = from_list_array(token_lists)
        if token_ids.dtype.kind not in "iu":
            raise ValueError("token ids must be integers, and none may be null")
        encoded = simple8b.encode(token_ids, n_escapes)
        file.write(encoded.words.astype("<u8").tobytes())
        entries = (
            n_words + encoded.block_words,
            n_tokens + np.arange(0, len(token_ids), simple8b.BLOCK_VALUES),
            encoded.escapes,
            doc_ids.drop_null().to_numpy(),
            n_tokens + offsets[:-1],
        )
        for column, entry in zip(index, entries):
            column.append(entry)
        n_words = n_words + len(encoded.words)
        n_tokens = n_tokens + len(token_ids)
        n_escapes += len(encoded.escapes)
    columns = [np.concatenate(column) for column in index]
    counts = [n_words, *map(len, columns[1:]), n_tokens]
    file.write(
        np.concatenate([*columns, counts]).astype(_INDEX_DTYPE).tobytes() + _MAGIC
    )


class ShardReader:
    """Random-access reader for an open shard, exposing its ``doc_ids`` and token ``offsets``."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer = file.read_at(_TRAILER_BYTES, max(file.size() - _TRAILER_BYTES, 0))
        if len(trailer) < _TRAILER_BYTES or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete file of token ids")
        n_words, n_blocks, n_escapes, n_doc_ids, n_docs, n_tokens = np.frombuffer(
            trailer, _INDEX_DTYPE, 6
        ).tolist()
        section_offsets = lengths_to_offsets(
            np.array([n_blocks, n_blocks, n_escapes, n_doc_ids, n_docs])
        )
        block_word_offsets, block_token_offsets, self._escapes, doc_ids, doc_offsets = (
            np.split(
                self._numbers(n_words, n_words + section_offsets[-1]),
                section_offsets[1:-1],
            )
        )
        self._block_words = np.append(block_word_offsets, n_words)
        self._block_ids = np.append(block_token_offsets, n_tokens)
        self.doc_ids = pa.concat_arrays(
            [pa.nulls(n_docs - n_doc_ids, "int64"), pa.array(doc_ids)]
        )
        self.offsets = np.append(doc_offsets, n_tokens)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the blocks needed."""
        start_block = np.searchsorted(self._block_ids, start, "right") - 1
        end_block = np.searchsorted(self._block_ids, end)
        words = self._numbers(
            self._block_words[start_block], self._block_words[end_block]
        )
        base_offset = self._block_ids[start_block]
        return simple8b.decode(words.view("<u8"), self._escapes)[
            start - base_offset : end - base_offset
        ]

    def _numbers(self, start: int, end: int) -> np.ndarray:
        buffer = self._file.read_at(
            _INDEX_DTYPE.itemsize * (end - start), _INDEX_DTYPE.itemsize * start
        )
        return np.frombuffer(buffer, _INDEX_DTYPE)
