"""Find long substrings shared by multiple pages using a suffix array over all their tokens."""

from __future__ import annotations

import numpy as np

from chainloom.llm.batches import changes

# Polynomial hash base. Any large odd number works; its powers distinguish positions in a substring.
_POSITION_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix start offsets sorted by their first `depth` tokens, using prefix doubling.

    The second array holds an interval id per sorted suffix. Suffixes in the same interval share a
    prefix of at least `depth` tokens. A suffix sorts before any longer suffix that starts with it.
    """
    keys, prefix_length = tokens, 1
    while True:
        starts = np.argsort(keys)
        intervals = np.cumsum(changes(keys[starts]))
        if prefix_length >= depth:
            return starts, intervals
        step = min(prefix_length, depth - prefix_length)
        ranks = np.zeros(len(tokens) + step, np.int64)
        ranks[starts] = intervals
        keys = ranks[:-step] * (len(tokens) + 1) + ranks[step:]
        prefix_length = prefix_length + step


class Substrings:
    """Index of the distinct substrings of `length` tokens in a set of pages, sorted by `keys`.

    `tokens` holds the concatenated pages as non-negative integers. Substrings never cross a page
    boundary. Each key is a hash of the substring's tokens only, so keys are comparable across
    indexes. `pages` holds the number of distinct pages that contain each substring.
    """

    def __init__(self, tokens: np.ndarray, page_sizes: np.ndarray, length: int):
        num_pages = len(page_sizes)
        page_ends = np.cumsum(page_sizes)
        delimited_tokens = np.insert(tokens, page_ends, -1 - np.arange(num_pages))
        page_ids = np.repeat(np.arange(num_pages), page_sizes + 1)
        starts, intervals = build_suffix_array(delimited_tokens, length)
        page_ids = page_ids[starts]
        starts = starts - page_ids
        within_page = starts + length <= page_ends[page_ids]
        starts = starts[within_page]
        page_ids = page_ids[within_page]
        is_new = changes(intervals[within_page])
        intervals = np.cumsum(is_new) - 1
        distinct_starts = starts[is_new]

        keys = np.zeros(len(distinct_starts), np.uint64)
        for offset in range(length):
            keys = (
                keys + tokens[distinct_starts + offset].astype(np.uint64)
            ) * _POSITION_HASH_MULTIPLIER
        self._order = np.argsort(keys)
        self._starts, self._intervals = starts, intervals
        self._tokens, self._length = len(tokens), length
        occurrences = np.sort(intervals * num_pages + page_ids)
        self.keys = keys[self._order]
        self.pages = np.bincount(occurrences[changes(occurrences)] // num_pages)[
            self._order
        ]

    def sharing(self) -> np.ndarray:
        """Return, per token, the maximum `pages` count of any substring covering it (at least 1)."""
        counts_by_interval = np.empty_like(self.pages)
        counts_by_start = np.ones(self._tokens, np.int64)
        counts_by_interval[self._order] = self.pages
        counts_by_start[self._starts] = counts_by_interval[self._intervals]
        max_counts = counts_by_start.copy()
        for offset in range(1, self._length):
            np.maximum(
                max_counts[offset:], counts_by_start[:-offset], out=max_counts[offset:]
            )
        return max_counts
