"""Graph reachability by propagating minimum labels along edges until convergence."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.functions.hexadecimal import address_literal
from chainloom.functions.utc import start_of_day
from chainloom.network.edges import (
    ENDPOINT_COLUMNS,
    prefix_for_endpoint,
    both_ways,
    to_undirected,
)
from chainloom.operators.filters import all_not_null
from chainloom.operators.joins import lookup_join
from chainloom.operators.projections import explode_structs, build_struct
from chainloom.workspace import StagedFrame, keeps_only_its_result, stage

# Once the active edges are small enough to broadcast, a hop is cheaper than staging its result.
_SMALL_HOPS_PER_STAGE = 8

# Builds an expression from an edge's columns and the label of one of its endpoints.
EdgeRule = Callable[[Column], Column]


def find_nearest_owners(edges: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the nearest `account_owner` and its distance in `hops` for each connected `address`.

    Edges are treated as undirected, and ties are broken by the lowest owner. Both columns are null
    if no owner is reachable.
    """
    bidirectional_edges = both_ways(stage(to_undirected(edges)).rows)
    seeds = owners.select(
        "address",
        build_struct(hops=F.lit(0), account_owner="account_owner").alias("label"),
    )
    labels = spread(
        bidirectional_edges,
        seeds,
        offer=lambda label: label.withField("hops", label.hops + 1),
        # Labels arrive in order of distance, so the first one is final.
        improves=lambda label: F.lit(False),
    )
    nodes = bidirectional_edges.select(F.col("source").alias("address")).distinct()
    return nodes.join(labels, "address", "left").select("address", "label.*")


def find_earliest_arrivals(transfers: DataFrame, source: str, since: date) -> DataFrame:
    """Return each `address` reachable from `source` with its earliest arrival position.

    Paths respect chain order: each transfer must come after the previous one.
    """
    source_address = address_literal(source)
    position = F.col("position")
    edges = (
        transfers.filter(
            (F.col("amount_raw") > 0) & (F.col("block_time") >= start_of_day(since))
        )
        .select("from_address", "to_address", F.struct("block_number", "log_index"))
        .toDF(*ENDPOINT_COLUMNS, "position")
        .filter(F.col("target") != source_address)
    )
    payees = edges.filter(F.col("source") == source_address).groupBy(
        F.col("target").alias("address")
    )
    labels = spread(
        edges,
        payees.agg(F.min(position).alias("label")),
        offer=lambda label: F.when(position > label, position),
        improves=lambda label: position < label,
    )
    return labels.select("address", "label.*")


@keeps_only_its_result
def spread(
    edges: DataFrame, seeds: DataFrame, offer: EdgeRule, improves: EdgeRule
) -> DataFrame:
    """Propagate labels from the seeds to convergence and return the minimum `label` per `address`.

    `offer` maps the source's label to the label an edge propagates, or null. `improves` checks
    whether an edge could still lower its target's label. Edges that cannot are pruned on every
    iteration, so long paths at the end of a search do not rescan the whole graph.
    """
    updates = _stage_labels(seeds.withColumn("fresh", F.lit(True)))
    target_label = F.col("target_label")
    all_updates = [updates.rows]
    is_active = target_label.isNull() | improves(target_label)
    while updates.measures["fresh"]:
        with_target_labels = lookup_join(
            edges, prefix_for_endpoint(updates, "target"), ["target"]
        )
        active_edges = stage(
            with_target_labels.filter(is_active).select(*edges.columns)
        )
        updates = _stage_labels(
            _expand_frontier(
                active_edges, updates.narrowed(updates.rows.filter("fresh")), offer
            )
        )
        all_updates.append(updates.rows)
        edges = active_edges.rows
    candidate_labels = reduce(DataFrame.unionByName, all_updates)
    return candidate_labels.groupBy("address").agg(F.min("label").alias("label"))


def _stage_labels(labels: DataFrame) -> StagedFrame:
    return stage(labels, fresh=F.count_if("fresh"))


def _expand_frontier(
    edges: StagedFrame, frontier: StagedFrame, offer: EdgeRule
) -> DataFrame:
    """Propagate the frontier's labels, marking those that still need propagating as `fresh`."""
    if not edges.is_small:
        out_edges = lookup_join(
            edges.rows, prefix_for_endpoint(frontier, "source"), ["source"], "inner"
        )
        return _min_label_per_address(
            out_edges.select("target", offer(F.col("source_label")), F.lit(True))
        )
    current_label = build_struct(address="source", label="label", fresh=F.lit(False))
    propagated_label = build_struct(
        address="target", label=offer(F.col("label")), fresh=F.lit(True)
    )
    broadcast_edges = edges.for_join().withColumn("fresh", F.lit(True))
    labels = frontier.rows
    for _ in range(_SMALL_HOPS_PER_STAGE):
        sources = labels.withColumnRenamed("address", "source")
        out_edges = sources.join(broadcast_edges, ["source", "fresh"], "left")
        labels = _min_label_per_address(
            out_edges.select(explode_structs(current_label, propagated_label))
        )
    return labels


def _min_label_per_address(candidate_labels: DataFrame) -> DataFrame:
    """Return the minimum label per address. A tie with the current label is not `fresh`."""
    return (
        candidate_labels.toDF("address", "label", "fresh")
        .filter(all_not_null("address", "label"))
        .groupBy("address")
        .agg(F.min(F.struct("label", "fresh")).alias("best"))
        .select("address", "best.*")
    )
