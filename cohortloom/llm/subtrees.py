"""Vectorised computation of the deep levels of context trees.

Nearly all nodes are below the trunk (the first few bytes of context), and as table rows they would
be many times larger than the corpus. N-grams with the same trunk bytes share their subtrees with no
other n-grams, so they are shuffled to one task in compressed blocks, and only the subtree roots are
materialised as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortloom.llm.arrays import changes

TRUNK_DEPTH = 3

_MAX_PENDING_NGRAMS = 1 << 20

NgramCounts = tuple[np.ndarray, np.ndarray]


class BitDecision(NamedTuple):
    """One bit of each n-gram: its value, its index into ``roots`` and its subtree probability."""

    roots: dict[str, np.ndarray]
    is_one: np.ndarray
    root_at: np.ndarray
    chance: np.ndarray


def low_bytes_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit values, byte-shuffling first since bytes at the same position are similar."""
    return pa.compress(
        values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def unpack(
    blocks: pa.Table, column: str, dtype: type = np.int64
) -> Iterator[np.ndarray]:
    """Decompress a packed column, yielding one array of ``size`` values per row."""
    for size, packed in zip(blocks["size"].to_pylist(), blocks[column]):
        byte_planes = np.frombuffer(
            pa.decompress(packed.as_py(), 8 * size, "zstd"), np.uint8
        )
        yield byte_planes.reshape(8, -1).T.copy().view(dtype).ravel()


def sum_ngram_counts(partial_counts: Iterable[NgramCounts]) -> NgramCounts:
    """Merge one or more partial counts into sorted distinct n-grams and their total counts."""
    buffer, n_pending = [], 0
    for partial in partial_counts:
        buffer.append(partial)
        n_pending += len(partial[0])
        if n_pending >= _MAX_PENDING_NGRAMS:
            buffer, n_pending = [_merge_counts(buffer)], 0
    return _merge_counts(buffer)


def _merge_counts(partial_counts: list[NgramCounts]) -> NgramCounts:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    starts = np.flatnonzero(changes(ngrams))
    return ngrams[starts], np.add.reduceat(counts[order], starts)


def compute_bit_decisions(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> Iterator[BitDecision]:
    """Apply context-tree weighting from the leaves up to the trunk, for each bit of a byte."""
    for bit in range(8):
        is_one = (ngrams >> bit & 1) == 1
        leaves = (ngrams & -256) | ((ngrams & 255 | 256) >> (bit + 1))
        # Sorting by byte-swapped value keeps siblings adjacent at every level.
        paths, node_idx = np.unique(leaves.byteswap(), return_inverse=True)
        nodes = paths.byteswap()
        zeros, ones = np.bincount(node_idx, counts * ~is_one), np.bincount(
            node_idx, counts * is_one
        )
        log_evidence, prob = _log_kt_estimate(zeros, ones), _kt_estimate(
            is_one, zeros[node_idx], ones[node_idx]
        )
        for context_len in reversed(range(TRUNK_DEPTH, depth)):
            parents = nodes & low_bytes_mask(context_len + 1)
            is_first = changes(parents)
            parent_idx = np.cumsum(is_first) - 1
            nodes = parents[is_first]
            node_idx = parent_idx[node_idx]
            zeros, ones, log_children = (
                np.bincount(parent_idx, values)
                for values in (zeros, ones, log_evidence)
            )
            log_kt = _log_kt_estimate(zeros, ones)
            log_total = np.logaddexp(log_kt, log_children)
            prob *= np.exp(log_children - log_total)[node_idx]
            prob += np.exp(log_kt - log_total)[node_idx] * _kt_estimate(
                is_one, zeros[node_idx], ones[node_idx]
            )
            log_evidence = log_total - math.log(2)
        roots = {"node": nodes, "zeros": zeros, "ones": ones, "evidence": log_evidence}
        yield BitDecision(roots, is_one, node_idx, prob)


def _kt_estimate(is_one: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (np.where(is_one, ones, zeros) + 0.5) / (zeros + ones + 1)


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    encoded = pa.array(values).dictionary_encode()
    lookup = np.fromiter(map(math.lgamma, encoded.dictionary.to_numpy()), float)
    return lookup[encoded.indices.to_numpy()]
