"""Tests for per-iteration shuffles in community detection on a graph too large to broadcast."""

from itertools import combinations

from chainloom.network import communities
from tests.support.exchanges import record_staged_exchanges
from tests.support.results import NO_BROADCAST_CONF, settings, values
from tests.support.rows import address


def test_iteration_shuffles_each_edge_once_and_no_address_columns(spark, monkeypatch):
    cliques = [range(start, start + 5) for start in range(100, 1000, 100)]
    clique_edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    hub_edges = [(1, member) for clique in cliques for member in clique]
    edges_df = spark.createDataFrame(
        [tuple(map(address, pair)) for pair in 2 * clique_edges + hub_edges],
        "source binary, target binary",
    )
    exchanges_per_iteration = record_staged_exchanges(monkeypatch, communities, "gain")
    with settings(spark, NO_BROADCAST_CONF):
        result_df = communities.communities(edges_df)

    # The hub is equally connected to all cliques; the tie goes to the one with the highest addresses.
    expected_groups = [*cliques[:-1], [1, *cliques[-1]]]
    assert values(result_df) == sorted(
        (address(member), address(group[0]), len(group))
        for group in expected_groups
        for member in group
    )
    assert len(exchanges_per_iteration) > 2
    for exchanges in exchanges_per_iteration:
        assert not any("binary" in exchange.columns for exchange in exchanges)
        shuffled_edge_count = sum(
            exchange.rows for exchange in exchanges if "weight" in exchange.columns
        )
        assert (
            shuffled_edge_count
            <= 2 * len(clique_edges + hub_edges) + len(hub_edges) + 1
        )
