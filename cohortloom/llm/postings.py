"""Phrase matching over the positional posting lists of one index segment."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cohortloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slices_by_weight,
)
from cohortloom.llm.texts import TextBatch

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_CANDIDATES_PER_STEP = 1 << 19


def build_posting_lists(term_ids: np.ndarray, n_terms: int) -> pa.Array:
    """Invert a sequence of term ids into each term's sorted positions, packed as uint32."""
    keys = term_ids.astype(np.int64) << _POSITION_BITS
    keys |= np.arange(len(term_ids))
    keys.sort()
    offsets = 4 * lengths_to_offsets(np.bincount(term_ids, minlength=n_terms))
    return TextBatch(keys.astype("<u4").view(np.uint8), offsets).to_arrow(pa.binary())


@dataclass(frozen=True)
class Postings:
    """Posting lists as one sorted array of packed (term, position) keys, plus the list lengths."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, term_ids: np.ndarray, posting_lists: pa.ChunkedArray, n_terms: int
    ) -> Postings:
        """Load lists from ``build_posting_lists``, given a term id below ``n_terms`` for each."""
        order = np.argsort(term_ids)
        packed = TextBatch.of(posting_lists.take(order))
        counts = np.zeros(n_terms, np.int64)
        counts[term_ids[order]] = np.diff(packed.offsets) // 4
        keys = (parent_indices(counts) << _POSITION_BITS) | packed.data.view("<u4")
        return cls(np.append(keys, (n_terms + 1) << _POSITION_BITS), counts)

    def find(self, phrases: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (phrase index, first position, last position) for equal-length phrases.

        A match contains the phrase's terms in order, with at most ``slop`` intervening words.
        Candidates come from the rarest term's posting list and are filtered against the remaining
        lists, rarest first, each shifted by its term's offset in the phrase.
        """
        by_rarity = np.argsort(self.counts[phrases], axis=1, kind="stable")
        rarest = phrases[np.arange(len(phrases)), by_rarity[:, 0]]
        list_starts = lengths_to_offsets(self.counts)[rarest]
        list_lengths = self.counts[rarest]
        for batch in slices_by_weight(list_lengths, _CANDIDATES_PER_STEP // (slop + 1)):
            phrase_idx = batch.start + parent_indices(list_lengths[batch])
            anchors = (
                self.keys[concat_ranges(list_starts[batch], list_lengths[batch])]
                & _POSITION_MASK
            )
            first = anchors - by_rarity[phrase_idx, 0]
            for term_offsets in by_rarity.T[1:]:
                offset = term_offsets[phrase_idx]
                next_positions = self._next(
                    phrases[phrase_idx, offset], first + offset - slop
                )
                within_slop = next_positions <= first + offset + slop
                phrase_idx = phrase_idx[within_slop]
                first = first[within_slop]
            if slop:
                yield self._in_order(phrases, phrase_idx, first, slop)
            else:
                yield phrase_idx, first, first + phrases.shape[1] - 1

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or an out-of-range value."""
        base_keys = term_ids.astype(np.int64) << _POSITION_BITS
        return (
            self.keys[np.searchsorted(self.keys, base_keys + np.maximum(positions, 0))]
            - base_keys
        )

    def _in_order(
        self,
        phrases: np.ndarray,
        phrase_idx: np.ndarray,
        max_starts: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, ...]:
        """Greedily match terms in order from each start up to ``slop`` before ``max_starts``."""
        starts = np.maximum(max_starts[:, None] - np.arange(slop + 1), 0)
        candidates = np.unique((phrase_idx[:, None] << _POSITION_BITS) | starts)
        phrase_idx = candidates >> _POSITION_BITS
        first = candidates & _POSITION_MASK
        last = first - 1
        for offset in range(phrases.shape[1]):
            last = self._next(phrases[phrase_idx, offset], last + 1)
            within_slop = last <= first + offset + (slop if offset else 0)
            phrase_idx = phrase_idx[within_slop]
            first = first[within_slop]
            last = last[within_slop]
        return phrase_idx, first, last
