"""PageRank without a global synchronization step between iterations.

Each iteration propagates scores along the edges, then adds a constant to every node to account
for teleportation and dangling nodes. Both steps are linear, so the scores after k iterations are
a weighted sum of k + 1 walks: the mass reaching each node in 0, 1, ..., k hops when every node
starts with 1. Each walk costs one join and one aggregation, and the weights are derived from the
total mass of each walk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.network.edges import ENDPOINT_COLUMNS, laid_out_by, join_endpoints
from chainloom.operators.filters import all_not_null
from chainloom.operators.projections import explode_structs, build_struct
from chainloom.workspace import StagedFrame, keeps_only_its_result, stage

# When the edges are small enough to broadcast, computing a hop is cheaper than staging its result.
_SMALL_HOPS_PER_STAGE = 4


@keeps_only_its_result
def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank `score` per `address`. Edges are deduplicated and scores sum to 1."""
    nodes, weighted_edges = _build_indexed_graph(edges, damping)
    walks = [nodes.rows.select("id", F.lit(1.0).alias("mass"), F.lit(0).alias("hops"))]
    mass_totals = [float(nodes.count)]
    hops_per_stage = _SMALL_HOPS_PER_STAGE if weighted_edges.is_small else 1
    with _prepare_source_join(weighted_edges) as join_edges:
        for completed_hops in range(0, iterations, hops_per_stage):
            hops = range(
                completed_hops + 1, min(completed_hops + hops_per_stage, iterations) + 1
            )
            staged = _extend_walks(
                walks[-1].filter(F.col("hops") == completed_hops), join_edges, hops
            )
            walks.append(staged.rows)
            mass_totals += [staged.measures[str(hop)] or 0.0 for hop in hops]

    score = F.sum(
        F.col("mass") * F.lit(_compute_walk_weights(mass_totals))[F.col("hops")]
    )
    scores = (
        reduce(DataFrame.unionByName, walks).groupBy("id").agg(score.alias("score"))
    )
    return scores.join(nodes.for_join(), "id").select("address", "score")


def _build_indexed_graph(
    edges: DataFrame, damping: float
) -> tuple[StagedFrame, StagedFrame]:
    """Return nodes with a numeric `id` for faster joins, and edges weighted by damped `share`."""
    distinct_edges = stage(edges.select(*ENDPOINT_COLUMNS).distinct()).rows
    endpoints = explode_structs(
        build_struct(address="source", out=F.lit(1)),
        build_struct(address="target", out=F.lit(0)),
    )
    out_degrees = (
        distinct_edges.select(endpoints)
        .groupBy("address")
        .agg(F.sum("out").alias("out"))
    )
    nodes = stage(out_degrees.withColumn("id", F.monotonically_increasing_id()))
    weighted_edges = join_endpoints(distinct_edges, nodes).select(
        "source_id", "target_id", damping / F.col("source_out")
    )
    return nodes, stage(weighted_edges.toDF(*ENDPOINT_COLUMNS, "share"))


@contextmanager
def _prepare_source_join(
    edges: StagedFrame,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a join on `source` that avoids shuffling the edges per hop. Hub nodes are sharded."""
    if edges.is_small:
        # Filtering nulls up front keeps a walk's plan identical at every use, so it only runs once.
        broadcast_edges = edges.for_join().filter(all_not_null(*ENDPOINT_COLUMNS))
        yield lambda nodes: nodes.join(broadcast_edges, "source")
        return
    with laid_out_by(edges, "source") as join_edges:
        yield join_edges


def _extend_walks(
    walk: DataFrame, join_edges: Callable[[DataFrame], DataFrame], hops: range
) -> StagedFrame:
    """Stage the walks for `hops` together, recording the total mass of each."""
    incoming_mass = F.sum(F.col("mass") * F.col("share")).alias("mass")
    extended_walks = []
    for hop in hops:
        contributions = join_edges(walk.select(F.col("id").alias("source"), "mass"))
        walk = contributions.groupBy(F.col("target").alias("id")).agg(
            incoming_mass, F.lit(hop).alias("hops")
        )
        extended_walks.append(walk)
    mass_totals = {
        str(hop): F.sum(F.when(F.col("hops") == hop, F.col("mass"))) for hop in hops
    }
    return stage(reduce(DataFrame.unionByName, extended_walks), **mass_totals)


def _compute_walk_weights(mass_totals: Sequence[float]) -> list[float]:
    """Compute walk weights. Each iteration adds a hop and restarts the lost mass as a new walk."""
    node_count, weights = max(mass_totals[0], 1.0), []
    for _ in mass_totals:
        retained_mass = sum(
            weight * total
            for weight, total in zip(weights, mass_totals[1:], strict=False)
        )
        weights = [(1 - retained_mass) / node_count, *weights]
    return weights
