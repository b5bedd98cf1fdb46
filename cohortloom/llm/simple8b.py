"""Simple-8b encoding (Anh and Moffat, 2010): pack as many values as fit into each 64-bit word.

A word's top four bits are a selector that defines the layout of its 60-bit payload. Values that are
negative or need more than 60 bits are stored unpacked in a separate array, and an escape word holds
their index. Values are encoded in word-aligned blocks, so each block can be decoded independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cohortloom.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 1024

# Values per word and bits per value for each selector. Selector 0 marks an escape word.
_SELECTOR_COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 120])
_SELECTOR_WIDTHS = np.array(
    [60, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0], np.uint64
)
_ESCAPE = 0
_PAYLOAD_BITS = 60


class EncodedBlocks(NamedTuple):
    """Encoder output. ``block_words`` indexes the first word of each ``BLOCK_VALUES``-value block."""

    words: np.ndarray
    escapes: np.ndarray
    block_words: np.ndarray


def encode(values: np.ndarray, escape_offset: int = 0) -> EncodedBlocks:
    """Greedily encode signed integers. Escape indices start at ``escape_offset``."""
    values = values.astype(np.int64).view(np.uint64)
    best_selectors = _densest_selectors(values)
    starts = _word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        if selector == _ESCAPE:
            words[word_idx] |= np.arange(len(word_idx), dtype=np.uint64) + escape_offset
            continue
        value_offsets = starts[word_idx]
        packed = words[word_idx]
        for slot in range(_SELECTOR_COUNTS[selector]):
            packed |= values[value_offsets + slot] << slot * _SELECTOR_WIDTHS[selector]
        words[word_idx] = packed
    escapes = values[starts[selectors == _ESCAPE]].view(np.int64)
    return EncodedBlocks(
        words, escapes, np.searchsorted(starts, np.arange(0, len(values), BLOCK_VALUES))
    )


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode any sequence of words, unpacking all words with the same selector together."""
    selectors = (words >> _PAYLOAD_BITS).view(np.int64)
    starts = lengths_to_offsets(_SELECTOR_COUNTS[selectors])
    values = np.empty(starts[-1], np.int64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        width = _SELECTOR_WIDTHS[selector]
        value_offsets = starts[word_idx]
        packed = words[word_idx]
        for slot in range(_SELECTOR_COUNTS[selector]):
            field = ((packed >> slot * width) & ((1 << width) - 1)).view(np.int64)
            values[value_offsets + slot] = (
                escapes[field] if selector == _ESCAPE else field
            )
    return values


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position, within its block."""
    limits = 1 << _SELECTOR_WIDTHS[:0:-1]
    max_selectors = np.zeros((-(-len(values) // BLOCK_VALUES), BLOCK_VALUES), np.uint8)
    max_selectors.reshape(-1)[: len(values)] = len(limits) - np.searchsorted(
        limits, values, "right"
    )
    # ``max_selectors`` holds the densest selector wide enough for each window of values. The window
    # grows with each selector, and if a selector fits, so do all lower ones.
    best_selectors = (max_selectors > 0).astype(np.uint8)
    for selector, shift in enumerate(np.diff(_SELECTOR_COUNTS[1:]), 2):
        max_selectors = np.minimum(max_selectors[:, :-shift], max_selectors[:, shift:])
        best_selectors[:, : max_selectors.shape[1]] += max_selectors >= selector
    return best_selectors.reshape(-1)[: len(values)]


def _word_starts(best_selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, scanning all blocks at once."""
    is_start = np.zeros(len(best_selectors), bool)
    positions = np.arange(0, len(best_selectors), BLOCK_VALUES)
    while len(positions):
        is_start[positions] = True
        positions = positions + _SELECTOR_COUNTS[best_selectors[positions]]
        positions = positions[
            (positions % BLOCK_VALUES > 0) & (positions < len(best_selectors))
        ]
    return np.flatnonzero(is_start)
