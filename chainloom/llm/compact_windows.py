"""Compact windows, which encode the min-hashes of all long subsequences without enumerating them.

For a given hash function, the Cartesian tree of a token sequence has the minimum-hash token at
its root, and the trees of the tokens before and after it as children. A compact window is a node
together with the span of its subtree: every subsequence within the span that contains the node
has that token as its min-hash. A text of n tokens has about 2n/w windows of at least w tokens.

See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from xxhash import xxh64_intdigest

from chainloom.llm.batches import changes

_POSITION_MASK = (1 << 32) - 1


class CompactWindows(NamedTuple):
    """Per-window arrays: text index, offsets of the first, node and last tokens, and min-hash."""

    text: np.ndarray
    left: np.ndarray
    node: np.ndarray
    right: np.ndarray
    min_hash: np.ndarray


def rehash_tokens(tokens: np.ndarray, num_hashes: int) -> np.ndarray:
    """Return one row of hashes per hash function. Tokens must be well-mixed 64-bit integers."""
    odd_multipliers = [xxh64_intdigest(b"", seed) | 1 for seed in range(num_hashes)]
    return np.outer(np.array(odd_multipliers, np.uint64), tokens)


def build_compact_windows(
    hashes: np.ndarray, text_sizes: np.ndarray, min_width: int
) -> CompactWindows:
    """Return the windows of at least `min_width` tokens, in order, for concatenated texts.

    Tokens are ranked by the upper 32 bits of their hash, with ties broken by position. Only the top
    of each tree is built: the tokens that are the minimum of some `min_width` consecutive tokens.
    """
    minima = hashes & ~np.uint64(_POSITION_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while width < min_width:
        step = min(width, min_width - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    ends = np.cumsum(text_sizes)
    minima = minima[
        np.repeat(ends, text_sizes)[: len(minima)]
        >= np.arange(min_width, min_width + len(minima))
    ]
    ranks = minima[changes(minima)]
    nodes = (ranks & _POSITION_MASK).astype(np.int64)

    text_ids = np.searchsorted(ends, nodes, "right")
    starts = (ends - text_sizes)[text_ids]
    positions = np.concatenate([nodes, [len(hashes), -1]])
    left_bounds, right_bounds = (
        positions[ancestors] for ancestors in _find_bounding_ancestors(ranks.tolist())
    )
    left = np.maximum(left_bounds + 1, starts)
    right = np.minimum(right_bounds, ends[text_ids]) - 1
    return CompactWindows(
        text_ids, left - starts, nodes - starts, right - starts, hashes[nodes]
    )


def _find_bounding_ancestors(ranks: list[int]) -> tuple[list[int], list[int]]:
    """Return each Cartesian tree node's nearest ancestors to the left and right of its subtree.

    Nodes are inserted from left to right, with a monotonic stack holding the tree's rightmost path.
    """
    left_ancestors = [-1] * len(ranks)
    right_ancestors = [len(ranks)] * len(ranks)
    stack = []
    for node, rank in enumerate(ranks):
        while stack and ranks[stack[-1]] > rank:
            right_ancestors[stack.pop()] = node
        if stack:
            left_ancestors[node] = stack[-1]
        stack.append(node)
    return left_ancestors, right_ancestors
