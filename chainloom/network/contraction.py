"""Multilevel graph contraction by merging addresses into groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.network.edges import ENDPOINT_COLUMNS, join_endpoints
from chainloom.operators.joins import lookup_join
from chainloom.workspace import StagedFrame, stage


def contract_edges(edges: DataFrame, level: StagedFrame) -> DataFrame:
    """Replace each edge endpoint with its `group`, looked up by `address` in `level`."""
    contracted = join_endpoints(edges, level).withColumns(
        {end: F.col(f"{end}_group") for end in ENDPOINT_COLUMNS}
    )
    return contracted.select(*edges.columns)


def resolve_final_groups(levels: Sequence[StagedFrame]) -> DataFrame:
    """Return each address with its final `group`, identified by its lowest member, and its `size`.

    The levels are joined top-down so that the largest is read only once.
    """
    resolved = levels[-1]
    for level in reversed(levels[:-1]):
        final_groups = resolved.narrowed(resolved.rows.toDF("group", "final"))
        joined = lookup_join(level.rows, final_groups, ["group"])
        resolved = level.narrowed(
            joined.select("address", F.coalesce("final", "group").alias("group"))
        )
    membership = stage(resolved.rows)
    group_stats = membership.rows.groupBy("group").agg(
        F.min("address").alias("lowest"), F.count("*").alias("size")
    )
    return lookup_join(
        membership.rows, membership.narrowed(group_stats), ["group"]
    ).select("address", F.col("lowest").alias("group"), "size")
