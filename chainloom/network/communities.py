"""Louvain community detection (Blondel et al., 2008) with synchronous node moves.

Each address moves to the neighbouring community with the highest modularity gain. Communities are
then contracted into single nodes, and the process repeats on the smaller graph. Unlike plain label
propagation, this keeps exchanges and pools from collapsing the graph into a single community.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.network.contraction import contract_edges, resolve_final_groups
from chainloom.network.edges import (
    ENDPOINT_COLUMNS,
    prefix_for_endpoint,
    both_ways,
    laid_out_by,
    join_endpoints,
)
from chainloom.operators.joins import HotKeys, lookup_join
from chainloom.operators.ordered import with_row_number
from chainloom.operators.projections import explode_structs, build_struct
from chainloom.workspace import (
    StagedFrame,
    check_bounded_size,
    keeps_only_its_result,
    stage,
)

logger = logging.getLogger(__name__)

MIN_MODULARITY_GAIN = 1e-4


@keeps_only_its_result
def communities(edges: DataFrame, min_gain: float = MIN_MODULARITY_GAIN) -> DataFrame:
    """Return each `address` in `edges` with its community (`group`) and the community's `size`.

    Parallel edges add weight, so frequent counterparties are more strongly connected. Node moves
    and contraction repeat while they increase modularity by more than `min_gain`.
    """
    # Add a zero-weight self-loop to each node so that its current community is always a candidate.
    with_self_loops = explode_structs(
        build_struct(target="target", weight="weight"),
        build_struct(target="source", weight=F.lit(0)),
    )
    weighted_edges = _sum_edge_weights(
        edges.select(*ENDPOINT_COLUMNS, F.lit(1).alias("weight"))
    ).rows
    node_ids = _assign_node_ids(weighted_edges)
    network = _sum_edge_weights(
        both_ways(contract_edges(weighted_edges, node_ids)).select(
            "source", with_self_loops
        )
    )
    nodes = _init_singleton_communities(network)
    levels = [node_ids]
    modularity = _compute_modularity(nodes)
    while True:
        levels.append(_find_communities(network, nodes, min_gain))
        network = _sum_edge_weights(contract_edges(network.rows, levels[-1]))
        nodes = _init_singleton_communities(network)
        gain = _compute_modularity(nodes) - modularity
        modularity += gain
        if gain <= min_gain:
            logger.info("The communities have a modularity of %.3f.", modularity)
            return resolve_final_groups(levels)


def _sum_edge_weights(edges: DataFrame) -> StagedFrame:
    return stage(edges.groupBy(*ENDPOINT_COLUMNS).agg(F.sum("weight").alias("weight")))


def _assign_node_ids(edges: DataFrame) -> StagedFrame:
    """Build the base level, mapping each `address` to an integer `group` that is cheaper to shuffle.

    The IDs preserve address order, which is used to break ties between communities.
    """
    addresses = stage(
        edges.select(F.explode(F.array(*ENDPOINT_COLUMNS)).alias("address")).distinct()
    ).rows
    return stage(with_row_number(addresses, ["address"], "group"))


def _init_singleton_communities(network: StagedFrame) -> StagedFrame:
    """Put each node in its own community and collect the sums needed to compute modularity."""
    internal_weight = F.when(F.col("source") == F.col("target"), F.col("weight"))
    singleton_cols = F.col("source").alias("address"), F.col("source").alias("group")
    nodes = network.rows.groupBy(*singleton_cols).agg(
        F.sum("weight").cast("double").alias("degree"),
        F.sum(internal_weight).alias("inside"),
    )
    squared_degree_sum = F.sum(F.pow("degree", 2))
    return stage(
        nodes, total=F.sum("degree"), inside=F.sum("inside"), squares=squared_degree_sum
    )


def _compute_modularity(nodes: StagedFrame) -> float:
    total, internal_weight, squared_degree_sum = (
        nodes.measures[name] for name in ("total", "inside", "squares")
    )
    return internal_weight / total - squared_degree_sum / total**2 if total else 0.0


def _find_communities(
    network: StagedFrame, nodes: StagedFrame, min_gain: float
) -> StagedFrame:
    """Run one level's local moving phase to convergence and return each node's best `group`.

    Sweeps alternate between allowing only moves to larger and only moves to smaller communities,
    which prevents two nodes from swapping indefinitely. Each sweep also scores the assignment it
    starts from. Iteration stops when neither direction improves by more than `min_gain`.
    """
    total, membership, best_membership, gains = (
        nodes.measures["total"],
        nodes,
        nodes,
        [],
    )
    with _prepare_endpoint_join(network) as join_membership:
        for to_larger in cycle((True, False)):
            moves = [
                _move_nodes(edge_subset, total, to_larger)
                for edge_subset in join_membership(membership)
            ]
            next_membership = stage(
                reduce(DataFrame.unionByName, moves), gain=F.sum("held") / total
            )
            gains.append(next_membership.measures["gain"] or 0.0)
            if gains[-1] == max(gains):
                best_membership = membership
            if len(gains) > 2 and max(gains[-2:]) <= max(gains[:-2]) + min_gain:
                return best_membership.narrowed(
                    best_membership.rows.select("address", "group")
                )
            membership = next_membership


@contextmanager
def _prepare_endpoint_join(
    network: StagedFrame,
) -> Iterator[Callable[[StagedFrame], list[DataFrame]]]:
    """Yield a function that joins membership onto the edges, in subsets with disjoint sources.

    A large graph is partitioned by target, so a sweep shuffles each edge only once, by source.
    To avoid skew, edges from the few hubs skip that shuffle and are pre-aggregated in place.
    """
    if network.is_small:
        yield lambda membership: [
            join_endpoints(network.rows, _with_community_volumes(membership))
        ]
        return
    hub_hashes = HotKeys(network.rows, ["source"]).hashes
    is_hub = F.xxhash64("source").isin(hub_hashes)

    def join_membership(membership: StagedFrame) -> list[DataFrame]:
        nodes = _with_community_volumes(membership.never_broadcast())
        edges = join_targets(prefix_for_endpoint(nodes, "target").rows)
        sources = prefix_for_endpoint(nodes, "source")
        hub_sources = check_bounded_size(sources.rows.filter(is_hub), len(hub_hashes))
        return [
            edges.filter(~is_hub).join(sources.never_broadcast().rows, "source"),
            edges.filter(is_hub).join(hub_sources.for_join(), "source"),
        ]

    with laid_out_by(network, "target") as join_targets:
        yield join_membership


def _with_community_volumes(membership: StagedFrame) -> StagedFrame:
    volumes = membership.rows.groupBy("group").agg(F.sum("degree").alias("volume"))
    return membership.refined(
        lookup_join(membership.rows, membership.narrowed(volumes), ["group"])
    )


def _move_nodes(edges: DataFrame, total: float | None, to_larger: bool) -> DataFrame:
    """Assign each node to the highest-gain community among its own and the eligible neighbours.

    `held` is the node's gain from the community it was in before the move.
    """
    current, candidate = (
        build_struct(volume=f"{end}_volume", group=f"{end}_group")
        for end in ENDPOINT_COLUMNS
    )
    degree = F.col("source_degree")
    is_same_community = current == candidate
    edge_weight = F.when(F.col("source") == F.col("target"), 0).otherwise(
        F.col("weight")
    )
    expected_weight = (
        (candidate.volume - F.when(is_same_community, degree).otherwise(0))
        * degree
        / total
    )
    return (
        edges.filter(is_same_community | ((candidate > current) == to_larger))
        .groupBy(
            F.col("source").alias("address"), degree.alias("degree"), "target_group"
        )
        .agg(
            (F.sum(edge_weight) - F.max(expected_weight)).alias("gain"),
            F.bool_or(is_same_community).alias("stays"),
        )
        .groupBy("address", "degree")
        .agg(
            F.max(F.struct("gain", "target_group")).target_group.alias("group"),
            F.sum(F.when(F.col("stays"), F.col("gain"))).alias("held"),
        )
    )
