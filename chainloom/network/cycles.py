"""Count directed payment cycles of length two and three."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.network.edges import (
    ENDPOINT_COLUMNS,
    prefix_for_endpoint,
    join_endpoints,
)
from chainloom.operators.joins import lookup_join
from chainloom.operators.ordered import with_row_number
from chainloom.operators.projections import explode_structs, build_struct
from chainloom.workspace import StagedFrame, stage


def count_short_cycles(edges: DataFrame) -> DataFrame:
    """Return `two_cycles` and `three_cycles` counts for each `address` in at least one such cycle."""
    distinct_edges = stage(edges.distinct())
    ranks = distinct_edges.narrowed(_rank_cycle_candidates(distinct_edges.rows))
    adjacency = _build_oriented_adjacency(join_endpoints(distinct_edges.rows, ranks))
    two_cycles = adjacency.rows.select(
        "address", F.explode(F.array_intersect("pays", "paid_by")).alias("partner")
    ).select(F.array("address", "partner").alias("members"))
    length = F.col("length")
    return (
        two_cycles.unionByName(_find_triangles(adjacency))
        .select(F.explode("members").alias("rank"), F.size("members").alias("length"))
        .groupBy("rank")
        .agg(
            F.count_if(length == 2).alias("two_cycles"),
            F.count_if(length == 3).alias("three_cycles"),
        )
        .join(ranks.for_join(), "rank")
        .select("address", "two_cycles", "three_cycles")
    )


def _rank_cycle_candidates(edges: DataFrame) -> DataFrame:
    """Rank addresses by ascending degree, keeping those with the in- and out-edges a cycle needs."""
    endpoints = explode_structs(
        build_struct(address="source", pays=F.lit(True)),
        build_struct(address="target", pays=F.lit(False)),
    )
    candidates = (
        edges.select(endpoints)
        .groupBy("address")
        .agg(F.count("*").alias("edges"), F.count_if("pays").alias("payees"))
        .filter(F.col("payees").between(1, F.col("edges") - 1))
    )
    return with_row_number(candidates, ["edges", "address"], "rank").select(
        "address", "rank"
    )


def _build_oriented_adjacency(edges: DataFrame) -> StagedFrame:
    """List the higher-ranked neighbours each `address` `pays` and is `paid_by`, using ranks as IDs.

    With m edges, each list has at most sqrt(2m) entries, and hubs have the shortest lists.
    """
    source_rank, target_rank = (F.col(f"{end}_rank") for end in ENDPOINT_COLUMNS)
    return stage(
        edges.groupBy(F.least(source_rank, target_rank).alias("address")).agg(
            F.collect_list(F.when(source_rank < target_rank, target_rank)).alias(
                "pays"
            ),
            F.collect_list(F.when(source_rank > target_rank, source_rank)).alias(
                "paid_by"
            ),
        )
    )


def _find_triangles(adjacency: StagedFrame) -> DataFrame:
    """Return the `members` of each directed triangle, found once from its lowest-ranked node.

    The top node comes from intersecting the other two nodes' adjacency lists, so open wedges are
    never materialized. Before the join, each edge's candidates are pruned to those ranked above
    its middle node, and edges with no such candidates are dropped.
    """
    directions = explode_structs(
        build_struct(onward=F.lit(True), middles="pays", closers="paid_by"),
        build_struct(onward=F.lit(False), middles="paid_by", closers="pays"),
    )
    first_edges = (
        adjacency.rows.select("address", directions)
        .select("address", "onward", "closers", F.explode("middles").alias("middle"))
        .filter(F.array_max("closers") > F.col("middle"))
        .withColumn("closers", F.filter("closers", lambda rank: rank > F.col("middle")))
    )
    middle_neighbours = F.when(F.col("onward"), F.col("middle_pays")).otherwise(
        F.col("middle_paid_by")
    )
    return (
        lookup_join(
            first_edges, prefix_for_endpoint(adjacency, "middle"), ["middle"], "inner"
        )
        .withColumn("top", F.explode(F.array_intersect("closers", middle_neighbours)))
        .select(F.array("address", "middle", "top").alias("members"))
    )
