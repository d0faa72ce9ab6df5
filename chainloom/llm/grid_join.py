"""A Hamming distance self-join of 64-bit fingerprints, using a grid over their segment popcounts.

Each fingerprint is embedded as a point with one axis per bit segment, whose coordinate is the
popcount of that segment. Flipping a bit moves the point by one step, so the Manhattan distance
between two points is a lower bound on the Hamming distance between their fingerprints.

The axes are assigned round-robin to groups. Points within distance d differ in at most d groups,
so they share a unit cell in the grid over the remaining axes. Building one grid for every choice
of d omitted groups turns the range join into an equi-join on cells, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.llm.batches import iter_complete_groups
from chainloom.operators.joins import lookup_join
from chainloom.workspace import StagedFrame, stage

_FINGERPRINT_BITS = 64
_CELL_KEY = ("grid", "cell")
_TILE_KEY = (*_CELL_KEY, "tile")
# Approximate cost of shuffling one point, measured in pairwise comparisons.
_SHUFFLE_COST = 200


def find_hamming_edges(
    fingerprints: StagedFrame,
    distance: int,
    segment_bits: int = 2,
    block_rows: int = 512,
) -> DataFrame:
    """Return (`source`, `target`) edges connecting all fingerprints at most `distance` bits apart.

    The input must be deduplicated on `fingerprint`. Only a spanning forest of each cell's verified
    pairs is returned: it has the same connected components and stays linear in size for large
    clusters of near-duplicates. To handle skew, a cell with more than `block_rows` points is split
    into blocks, and each pair of blocks is compared as a separate tile.
    """
    if (
        _FINGERPRINT_BITS % segment_bits
        or not 0 <= distance < _FINGERPRINT_BITS // segment_bits
    ):
        raise ValueError("The segments must divide 64 bits and outnumber the distance.")
    masks = F.lit(choose_grid_masks(fingerprints.count, distance, segment_bits))
    cells = (
        fingerprints.rows.select(
            "fingerprint", embed_fingerprint("fingerprint", segment_bits)
        )
        .withColumn("grid", F.explode(masks))
        .withColumn("cell", F.col("point").bitwiseAND(F.col("grid")))
    )
    return (
        _replicate_to_tiles(cells, block_rows)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(partial(_find_tile_edges, distance), "source long, target long")
    )


def embed_fingerprint(fingerprint_col: str, segment_bits: int) -> Column:
    """Embed a fingerprint as a `point` by replacing each segment with its unary-encoded popcount.

    In this encoding, the Manhattan distance between two points equals their Hamming distance.
    """
    segment_mask = (1 << segment_bits) - 1
    popcounts = {
        offset: f"bit_count(shiftright({fingerprint_col}, {offset}) & {segment_mask})"
        for offset in range(0, _FINGERPRINT_BITS, segment_bits)
    }
    unary_exprs = (
        f"shiftleft(shiftleft(1L, {popcount}) - 1, {offset})"
        for offset, popcount in popcounts.items()
    )
    return F.expr(" | ".join(unary_exprs)).alias("point")


def choose_grid_masks(num_points: int, distance: int, segment_bits: int) -> np.ndarray:
    """Return one bitmask per grid, selecting that grid's axes.

    More groups mean more grids but sparser cells, so the group count is chosen from the number of
    points. Every choice finds the same matches. Each grid retains at least two groups, to split up
    dense clusters.
    """
    num_axes = _FINGERPRINT_BITS // segment_bits
    collision_prob = comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(num_groups: int) -> float:
        points_per_cell = num_points * collision_prob ** (
            num_axes * (num_groups - distance) / num_groups
        )
        return comb(num_groups, distance) * (_SHUFFLE_COST + points_per_cell)

    num_groups = min(
        range(min(distance + 2, num_axes), num_axes + 1), key=estimate_cost
    )
    segment_masks = [
        ((1 << segment_bits) - 1) << offset
        for offset in range(0, _FINGERPRINT_BITS, segment_bits)
    ]
    group_masks = [sum(segment_masks[group::num_groups]) for group in range(num_groups)]
    mask_combinations = combinations(group_masks, num_groups - distance)
    return np.fromiter(map(sum, mask_combinations), np.uint64).view(np.int64)


def _replicate_to_tiles(cells: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each point to every tile that pairs its block with another block of its cell."""
    block_counts = cells.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    skewed_cells = stage(block_counts.filter(F.col("blocks") > 1))
    num_blocks = F.coalesce("blocks", F.lit(1))
    block_id = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    other_blocks = F.filter(
        F.sequence(F.lit(0), num_blocks - 1),
        lambda i: (i != block_id) | (num_blocks == 1),
    )
    replicated = lookup_join(cells, skewed_cells, _CELL_KEY).withColumn(
        "other", F.explode(other_blocks)
    )
    tile_id = F.least(block_id, "other") * num_blocks + F.greatest(block_id, "other")
    return replicated.select(*_CELL_KEY, tile_id.alias("tile"), "point", "fingerprint")


def _find_tile_edges(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, tile_ids in iter_complete_groups(batches, _TILE_KEY):
        vertices = rows["fingerprint"]
        points = rows["point"].to_numpy().view(np.uint64)
        fingerprints = vertices.to_numpy().view(np.uint64)
        roots = np.arange(len(tile_ids))
        left = np.arange(len(tile_ids))
        padded_tile_ids = np.append(tile_ids, -1)
        for offset in count(1):
            left = left[padded_tile_ids[left + offset] == tile_ids[left]]
            if not left.size:
                break
            candidates = left[
                np.bitwise_count(points[left] ^ points[left + offset]) <= distance
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                )
                <= distance
            ]
            roots = _union_sets(roots, matches, matches + offset)
        non_roots = np.flatnonzero(roots != np.arange(len(tile_ids)))
        yield pa.record_batch(
            {
                "source": vertices.take(non_roots),
                "target": vertices.take(roots[non_roots]),
            }
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given pairs with union-find and return each element's root, its set's minimum."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
