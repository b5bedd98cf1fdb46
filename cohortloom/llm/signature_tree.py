"""Signature tree for a similarity self-join over the sets within one task.

Each set is a leaf with a bitmap of its hashed elements. An inner node stores the bitwise OR of its
children's bitmaps and the range of their set sizes. These give an upper bound on the overlap of any
two sets under two nodes, so node pairs that cannot meet the threshold are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from cohortloom.llm.arrays import parent_indices

_FANOUT = 4
_BITS_PER_ELEMENT = 16
_WORDS_PER_STEP = 1 << 18


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one level of the tree.

    ``hidden`` is the maximum collision count (set size minus bits set) of any set under a node.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> TreeLevel:
        starts = np.arange(0, len(self), _FANOUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
            np.maximum.reduceat(self.hidden, starts),
        )

    def promising(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node pairs that could contain a pair of sets meeting the threshold."""
        required = min_overlap(self.smallest[left], self.smallest[right], threshold)
        is_candidate = np.minimum(self.largest[left], self.largest[right]) >= required
        left = left[is_candidate]
        right = right[is_candidate]
        required = required[is_candidate]
        shared_bits = np.bitwise_count(self.bitmaps[left] & self.bitmaps[right]).sum(
            1, dtype=np.int64
        )
        is_candidate = (
            shared_bits + np.minimum(self.hidden[left], self.hidden[right]) >= required
        )
        return left[is_candidate], right[is_candidate]


def min_overlap(
    left_size: np.ndarray | int, right_size: np.ndarray | int, threshold: Fraction
):
    """Return the minimum overlap that sets of these sizes need to meet a Jaccard threshold."""
    return -(
        -threshold.numerator
        * (left_size + right_size)
        // (threshold.numerator + threshold.denominator)
    )


class SignatureTree:
    """A tree index over one or more sorted sets of hashes, with leaves ordered by set size."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray) -> None:
        self._sets = np.split(elements, offsets[1:-1])
        sizes = np.diff(offsets)
        self._order = np.argsort(sizes, kind="stable")
        width = 64 << (int(_BITS_PER_ELEMENT * sizes.mean()) // 64).bit_length()
        bits = elements & (width - 1)
        bitmaps = np.zeros((len(sizes), width // 64), np.uint64)
        np.bitwise_or.at(bitmaps, (parent_indices(sizes), bits >> 6), 1 << (bits & 63))
        bitmaps = bitmaps[self._order]
        sizes = sizes[self._order]
        collisions = sizes - np.bitwise_count(bitmaps).sum(1, dtype=np.int64)
        self.levels = [TreeLevel(bitmaps, sizes, sizes, collisions)]
        while len(self.levels[-1]) > 1:
            self.levels.append(self.levels[-1].parents())

    def candidates(
        self, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse the tree depth first and yield batches of the set pairs that are not pruned."""
        batch_size = max(
            1, _WORDS_PER_STEP // self.levels[0].bitmaps.shape[1] // _FANOUT**2
        )
        left_child, right_child = np.divmod(np.arange(_FANOUT**2), _FANOUT)
        virtual_root = np.zeros(1, np.int64)
        stack = [(len(self.levels) - 1, virtual_root, virtual_root)]
        while stack:
            height, left, right = stack.pop()
            level = self.levels[height]
            left = (left[:, None] * _FANOUT + left_child).ravel()
            right = (right[:, None] * _FANOUT + right_child).ravel()
            is_valid = (left <= right if height else left < right) & (
                right < len(level)
            )
            left, right = level.promising(left[is_valid], right[is_valid], threshold)
            if height == 0:
                yield self._order[left], self._order[right]
                continue
            for i in range(0, len(left), batch_size):
                stack.append(
                    (height - 1, left[i : i + batch_size], right[i : i + batch_size])
                )

    def similarity(self, left: int, right: int) -> Fraction:
        """Return the exact Jaccard similarity of the sets at two indices."""
        left_set = self._sets[left]
        right_set = self._sets[right]
        overlap = len(np.intersect1d(left_set, right_set, assume_unique=True))
        return Fraction(overlap, max(len(left_set) + len(right_set) - overlap, 1))

    def links(self, threshold: Fraction) -> Iterator[tuple[int, int, Fraction]]:
        """Yield each pair of sets that meets the threshold once, with its similarity."""
        for left_ids, right_ids in self.candidates(threshold):
            for left, right in zip(left_ids.tolist(), right_ids.tolist()):
                if (similarity := self.similarity(left, right)) >= threshold:
                    yield left, right, similarity

    def merged(self, labels: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the minimum label in each set's connected component.

        Sets that already share a label are not compared.
        """
        labels = labels.copy()
        for left_ids, right_ids in self.candidates(threshold):
            labels_differ = labels[left_ids] != labels[right_ids]
            for left, right in zip(
                left_ids[labels_differ].tolist(), right_ids[labels_differ].tolist()
            ):
                left_label = labels[left]
                right_label = labels[right]
                if (
                    left_label != right_label
                    and self.similarity(left, right) >= threshold
                ):
                    labels[labels == max(left_label, right_label)] = min(
                        left_label, right_label
                    )
        return labels
