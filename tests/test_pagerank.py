"""Test the exchanges in each PageRank iteration on a graph that is too large to broadcast."""

import pytest

from chainloom.network import pagerank
from tests.support.exchanges import record_staged_exchanges
from tests.support.results import settings, values


def test_iteration_does_not_broadcast_scores(spark, monkeypatch):
    edges_df = spark.range(3600).selectExpr("id div 60 AS source", "id % 60 AS target")
    second_iteration_exchanges = record_staged_exchanges(monkeypatch, pagerank, "2")
    # The edges exceed this broadcast threshold, while the staged score files stay below it.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        scores_df = pagerank.pagerank(edges_df, iterations=2)
    assert values(scores_df, "score") == pytest.approx([1 / 60] * 60)
    (exchanges,) = second_iteration_exchanges
    assert [exchange.is_broadcast for exchange in exchanges] == [False, False]
    assert not any("share" in exchange.columns for exchange in exchanges)
