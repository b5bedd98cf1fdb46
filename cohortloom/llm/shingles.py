"""Word shingling and blocking keys. Any two similar shingle sets share at least one key."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_unique,
)
from cohortloom.llm.counters import count_cells
from cohortloom.llm.texts import TextBatch

_CELL_BITS = 20
# Key layout, high bits first: 4 bits of frequency level, 4 of inverted partition size, then a hash.
# Sorting keys in ascending order therefore puts the most selective first.
_LEVEL_SHIFT, _SIZE_SHIFT, _FOUR_BITS = 60, 56, 15


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``n``-word shingles as sorted 64-bit hashes, with offsets.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``n``
    words yields one shingle, and a text with no words yields none.
    """
    words = TextBatch.of(texts).lowered().words()
    hashes, offsets = words.ngrams(words.spellings.hashes(), n)
    return segment_unique(mix64(hashes), offsets)


def compute_frequency_levels(docs: DataFrame, n: int) -> np.ndarray:
    """Count all shingles in a fixed number of hash buckets and assign each a frequency level.

    Level 0 is within hashing noise of the median count; each further level doubles the excess.
    """
    counts = count_cells(
        docs.select("text"),
        lambda batch: _cell_indices(shingle_sets(batch["text"], n)[0]),
        1 << _CELL_BITS,
    )
    median = np.median(counts)
    excess = np.maximum(counts - median, 0) / (4 * np.sqrt(median) + 4)
    return np.minimum(np.log2(1 + excess), _FOUR_BITS).astype(np.uint8)


def blocking_keys(
    shingles: np.ndarray, offsets: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's blocking keys, with offsets. Sets that meet the threshold share a key.

    Each set is hash-partitioned, and each non-empty partition yields a key. A shingle found in
    only one of two sets changes one key on each side. If they differ in at most ``d`` shingles,
    their first common key in any fixed order is therefore among the first ``d + 1`` of both
    (prefix filtering). Unrelated sets rarely match on a whole partition, and partitions made of
    boilerplate sort last.

    The partition count is a power of two determined by the smaller set of a pair, so each set is
    partitioned at every count that a match could require. If neither set has more than ``d``
    non-empty partitions, a common key is not guaranteed; such sets also treat each shingle as
    its own partition.
    """
    sizes = np.diff(offsets)
    shingle_levels = levels[_cell_indices(shingles)]

    def max_differences(size: np.ndarray) -> np.ndarray:
        return size * threshold.denominator // threshold.numerator - size

    def get_partition_count(size: np.ndarray) -> np.ndarray:
        return 1 << np.frexp(2 * max_differences(size))[1].astype(np.int64)

    def add_prefix_keys(
        set_mask: np.ndarray,
        n_parts: np.ndarray,
        part_ids: np.ndarray,
        hashes: np.ndarray,
    ) -> np.ndarray:
        shingle_mask = np.repeat(set_mask, sizes)
        part_offsets = lengths_to_offsets(n_parts * set_mask)
        part_ids = (part_ids + np.repeat(part_offsets[:-1], sizes))[shingle_mask]
        keys, starts = _part_keys(
            hashes[shingle_mask], shingle_levels[shingle_mask], part_ids, part_offsets
        )
        n_keys = np.minimum(np.diff(starts), prefix_lengths)
        key_batches.append(
            (parent_indices(n_keys), keys[concat_ranges(starts[:-1], n_keys)])
        )
        return n_keys

    prefix_lengths = max_differences(sizes) + 1
    key_batches = []
    needs_fallback = np.zeros(len(sizes), bool)
    n_parts = get_partition_count(
        -(-sizes * threshold.numerator // threshold.denominator)
    )
    while (set_mask := n_parts <= get_partition_count(sizes)).any():
        bitmasks = np.repeat(n_parts - 1, sizes).view(np.uint64)
        n_keys = add_prefix_keys(
            set_mask, n_parts, (shingles & bitmasks).view(np.int64), shingles + bitmasks
        )
        needs_fallback |= set_mask & (n_keys < prefix_lengths)
        n_parts *= 2
    add_prefix_keys(needs_fallback, sizes, concat_ranges(0, sizes), shingles)
    set_ids, keys = map(np.concatenate, zip(*key_batches))
    counts = np.bincount(set_ids, minlength=len(sizes))
    return keys[np.argsort(set_ids, kind="stable")], lengths_to_offsets(counts)


def _part_keys(
    shingles: np.ndarray,
    levels: np.ndarray,
    part_ids: np.ndarray,
    part_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys of each set's non-empty partitions, with offsets.

    A partition takes the frequency level of its rarest shingle.
    """
    sizes = np.bincount(part_ids, minlength=part_offsets[-1])
    hashes = np.zeros(len(sizes), np.uint64)
    min_levels = np.full(len(sizes), _FOUR_BITS, np.uint8)
    np.add.at(hashes, part_ids, shingles)
    np.minimum.at(min_levels, part_ids, levels)
    non_empty = np.flatnonzero(sizes)
    keys = mix64(hashes[non_empty]) >> (64 - _SIZE_SHIFT)
    keys |= np.maximum(_FOUR_BITS - sizes[non_empty], 0).view(np.uint64) << _SIZE_SHIFT
    keys |= min_levels[non_empty].astype(np.uint64) << _LEVEL_SHIFT
    return segment_unique(keys, np.searchsorted(non_empty, part_offsets))


def _cell_indices(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _CELL_BITS)).view(np.int64)
