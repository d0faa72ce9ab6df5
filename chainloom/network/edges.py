"""Build and join edge lists that represent transfers from a `source` to a `target`."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.defaults import ZERO_ADDRESS
from chainloom.functions.hexadecimal import address_literal
from chainloom.operators.joins import SHARD_COLUMN, HotKeys, lookup_join
from chainloom.operators.projections import explode_structs, build_struct
from chainloom.session import get_shuffle_partitions
from chainloom.workspace import StagedFrame

ENDPOINT_COLUMNS = ("source", "target")

# Once every core has a task, partitions with fewer edges than this are not worth the overhead.
_EDGES_PER_TASK = 250_000


def build_payment_edges(transfers: DataFrame) -> DataFrame:
    """Return one edge per transfer, excluding mints, burns and self-transfers."""
    source = F.col("source")
    target = F.col("target")
    zero_address = address_literal(ZERO_ADDRESS)
    edges = transfers.select("from_address", "to_address").toDF(*ENDPOINT_COLUMNS)
    return edges.filter(
        (source != target) & (source != zero_address) & (target != zero_address)
    )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction, with the lower address as the source."""
    return (
        edges.select(F.least(*ENDPOINT_COLUMNS), F.greatest(*ENDPOINT_COLUMNS))
        .toDF(*ENDPOINT_COLUMNS)
        .distinct()
    )


def both_ways(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse."""
    directions = explode_structs(
        build_struct(source="source", target="target"),
        build_struct(source="target", target="source"),
    )
    return edges.select(directions, *edges.drop(*ENDPOINT_COLUMNS).columns)


def prefix_for_endpoint(nodes: StagedFrame, end: str) -> StagedFrame:
    """Rename node columns for an endpoint join: `address` to `<end>`, any other `x` to `<end>_x`."""
    column_names = [
        end if name == "address" else f"{end}_{name}" for name in nodes.rows.columns
    ]
    return nodes.narrowed(nodes.rows.toDF(*column_names))


def join_endpoints(
    edges: DataFrame, nodes: StagedFrame, how: str = "inner"
) -> DataFrame:
    """Join both edge endpoints to a node table with one row per `address`."""
    with_sources = lookup_join(
        edges, prefix_for_endpoint(nodes, "source"), ["source"], how
    )
    return lookup_join(
        with_sources,
        prefix_for_endpoint(nodes, "target"),
        ["target"],
        how,
        keys_in=edges,
    )


@contextmanager
def laid_out_by(
    edges: StagedFrame, end: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Partition and cache the edges by `end`, and yield a function that joins them to a node table.

    The node table must have one row per `end`. Each join shuffles only that table and sends no
    rows through the driver. Hot keys are salted to avoid skew.
    """
    spark = edges.rows.sparkSession
    hot_keys = HotKeys(edges.rows, [end])
    join_keys = [end, SHARD_COLUMN]
    target_partitions = max(
        spark.sparkContext.defaultParallelism, edges.count // _EDGES_PER_TASK
    )
    partitioned = hot_keys.scatter(edges.rows).repartition(
        min(target_partitions, get_shuffle_partitions(spark)), *join_keys
    )
    cached_edges = partitioned.sortWithinPartitions(*join_keys).persist()
    try:
        yield lambda nodes: cached_edges.join(
            hot_keys.replicate(nodes).hint("merge"), join_keys
        )
    finally:
        cached_edges.unpersist()
