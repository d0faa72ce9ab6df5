"""Connected components by Boruvka-style contraction along randomly weighted edges.

Each iteration shrinks the graph by a constant factor, even along paths and around hubs, so the
iteration count is logarithmic and the total cost is a small multiple of the first iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.network.contraction import contract_edges, resolve_final_groups
from chainloom.network.edges import ENDPOINT_COLUMNS, both_ways, to_undirected
from chainloom.operators.joins import lookup_join
from chainloom.workspace import StagedFrame, keeps_only_its_result, stage


@keeps_only_its_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `address` in `edges` with its component's lowest address (`group`) and `size`."""
    remaining_edges = stage(to_undirected(edges))
    levels = []
    while remaining_edges.count or not levels:
        levels.append(_merge_adjacent_nodes(remaining_edges.rows, seed=len(levels)))
        contracted = contract_edges(remaining_edges.rows, levels[-1]).filter(
            F.col("source") != F.col("target")
        )
        remaining_edges = stage(to_undirected(contracted))
    return resolve_final_groups(levels)


def _merge_adjacent_nodes(edges: DataFrame, seed: int) -> StagedFrame:
    """Assign each address to a group identified by a nearby address in the same component.

    An address's parent is the neighbour on its minimum-weight edge. Parent pointers end in a
    two-node cycle, so the lower of the parent and grandparent is used as the group ID.
    """
    weight = F.xxhash64(
        F.least(*ENDPOINT_COLUMNS), F.greatest(*ENDPOINT_COLUMNS), F.lit(seed)
    )
    parents = stage(
        both_ways(edges)
        .groupBy(F.col("source").alias("address"))
        .agg(F.min_by("target", weight).alias("parent"))
    )
    grandparents = parents.narrowed(parents.rows.toDF("parent", "grandparent"))
    group = F.least("parent", "grandparent").alias("group")
    return parents.refined(
        lookup_join(parents.rows, grandparents, ["parent"]).select("address", group)
    )
