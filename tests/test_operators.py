"""Test skew-resistant operators against plain Python and check partition balance with hot keys."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from chainloom.operators.aggregates import fill_missing_days, top_k, top_k_per_group
from chainloom.operators.changes import to_weighted_deltas, get_changed_values
from chainloom.operators.dedup import max_row_per_key, min_row_per_key
from chainloom.operators.joins import (
    prefilter_by_keys,
    lookup_join,
    matching,
    exclude_existing_keys,
    sparse_lookup_join,
)
from chainloom.operators.ordered import OrderedRows, with_row_number
from chainloom.workspace import stage
from tests.support.results import get_final_plan, settings, values


@pytest.fixture
def crowded(spark):
    """Return 9,000 skewed rows: one third have key 0 and one third have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id)
    return spark.range(9000, numPartitions=4).withColumn("key", key)


def largest_partition_share(df):
    sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("piece_bits", [0, 3, 16])
def test_ordered_rows_compute_window_values_across_chunks(spark, piece_bits):
    rng = random.Random(piece_bits)
    rows = [
        (
            rng.choice("aaaabc"),
            position,
            rng.choice([None, None, rng.randrange(-50, 50)]),
        )
        for position in range(300)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "name string, place int, x int"
    )
    result = (
        OrderedRows.of(df, ["name"], ["place"], piece_bits)
        .sum_before("total", "x")
        .min_before("lowest", "x")
        .last_before("last", "x")
        .following("next", "place")
    )
    expected = []
    for name, position, _ in rows:
        group = [
            (other_position, x)
            for other_name, other_position, x in rows
            if other_name == name
        ]
        preceding = [
            x
            for other_position, x in group
            if other_position < position and x is not None
        ]
        following = [
            other_position for other_position, _ in group if other_position > position
        ]
        window_values = (
            sum(preceding),
            min(preceding, default=None),
            [None, *preceding][-1],
            [*following, None][0],
        )
        expected.append((position, *window_values))
    assert values(result.rows, "place", "total", "lowest", "last", "next") == expected


def test_ordered_rows_distribute_single_group_across_partitions(spark, no_broadcasts):
    df = spark.range(20_000).withColumn("name", F.lit("only"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked = OrderedRows.of(df, ["name"], ["id"], piece_bits=8).sum_before(
            "rank", F.lit(1)
        )
        assert ranked.rows.filter("rank != id").isEmpty()
        assert largest_partition_share(ranked.rows.filter("rank >= 0")) < 0.25


def test_row_numbers_are_consecutive_across_partitions(spark):
    squares_df = spark.range(1000).select((F.col("id") * F.col("id")).alias("x"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = values(with_row_number(squares_df, ["x"], "place"))
    assert actual == [(i**2, i) for i in range(1000)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, crowded, no_broadcasts, how):
    dimension_df = (
        spark.range(0, 9000, 2).toDF("key").withColumn("label", F.col("key") + 1)
    )
    assert values(lookup_join(crowded, dimension_df, ["key"], how)) == values(
        crowded.join(dimension_df, "key", how)
    )


def test_large_lookup_join_distributes_hot_and_null_keys(spark, crowded, no_broadcasts):
    dimension_df = spark.range(9000).toDF("key").withColumn("label", F.col("key") + 1)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(crowded, dimension_df, ["key"])
        assert "Broadcast" not in get_final_plan(joined_df)
        assert (
            largest_partition_share(joined_df)
            < 0.25
            < largest_partition_share(crowded.join(dimension_df, "key", "left"))
        )


def test_small_lookup_join_broadcasts_without_shuffle(spark, crowded):
    plan = get_final_plan(lookup_join(crowded, spark.range(10).toDF("key"), ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("nulls_match, expected", [(False, [None, 2]), (True, [2])])
def test_exclude_existing_keys_returns_only_new_rows(spark, nulls_match, expected):
    batch = stage(spark.createDataFrame([(1,), (2,), (None,)], "key int"))
    stored_df = spark.createDataFrame([(1,), (3,), (None,)], "key long")
    candidates_df = prefilter_by_keys(stored_df, batch, ["key"])
    assert 3 not in values(candidates_df)
    assert (
        values(exclude_existing_keys(batch.rows, candidates_df, ["key"], nulls_match))
        == expected
    )


def test_prefilter_avoids_shuffle_when_batch_is_too_wide_to_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        batch = stage(spark.range(-5, 5).selectExpr("id", "space(1000) AS wide"))
        stored_df = spark.range(100_000)
        candidates_df = prefilter_by_keys(stored_df, batch, ["id"])
        assert not batch.is_small and "hashpartitioning" not in get_final_plan(
            candidates_df
        )
        assert (
            values(candidates_df)
            == values(matching(stored_df, batch, ["id"]))
            == list(range(5))
        )


def test_prefilter_falls_back_to_bloom_filter_or_no_filter_above_broadcast_threshold(
    spark,
):
    stored_df = spark.range(20_000)
    keys = range(0, 20_000, 100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        batch = stage(spark.range(0, 20_000, 100).selectExpr("id", "-id AS value"))
        candidate_keys = values(prefilter_by_keys(stored_df, batch, ["id"]))
        assert set(keys) <= set(candidate_keys) and len(candidate_keys) < 1000
        actual = values(sparse_lookup_join(stored_df, batch, ["id"]))
        assert actual == [(key, -key if key in keys else None) for key in range(20_000)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in get_final_plan(
            prefilter_by_keys(stored_df, batch, ["id"])
        )


def test_deduplication_breaks_ties_on_remaining_columns(spark):
    versions = [
        (1, 5, "b"),
        (1, 5, "a"),
        (1, 7, None),
        (1, 7, "c"),
        (2, None, "x"),
        (2, 0, "y"),
    ]
    df = spark.createDataFrame(versions, "key int, block int, text string")
    assert values(min_row_per_key(df, ["key"], ["block"]), "text") == ["a", "x"]
    assert values(max_row_per_key(df, ["key"], ["block"]), "text") == ["c", "y"]


def test_changed_values_convert_to_weighted_deltas(spark):
    history_df = spark.createDataFrame(
        [(1, 9), (1, 5), (2, 5), (3, 5)], "key int, x int"
    )
    batch_df = spark.createDataFrame(
        [(1, 4), (1, 3), (2, 5), (3, 6), (4, 8)], "key int, x int"
    )
    changes_df = get_changed_values(
        history_df, batch_df, ["key"], "x", lowest_wins=True
    )
    assert values(to_weighted_deltas(changes_df, "x")) == [
        (1, 3, 1),
        (1, 5, -1),
        (4, 8, 1),
    ]


def test_top_k_sorts_nulls_last_and_breaks_ties_by_key(spark):
    df = spark.createDataFrame(
        [("a", None), (None, 5), ("c", 5), ("b", 5)], "key string, x int"
    )
    assert [row.key for row in top_k(df, "x", ["key"], 3).collect()] == ["b", "c", None]


def test_top_k_per_group_applies_limit_before_shuffle(crowded):
    plan = get_final_plan(top_k_per_group(crowded, "key", "id", [], 2))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_fill_missing_days_fills_only_within_each_series_date_range(spark):
    rows = [
        ("a", date(2025, 1, 31), 4),
        ("a", date(2025, 2, 2), None),
        ("b", date(2025, 3, 1), 1),
    ]
    filled_df = fill_missing_days(
        spark.createDataFrame(rows, "name string, day date, x int"), ["name"]
    )
    actual = [(name, day.day, x) for name, day, x in values(filled_df)]
    assert actual == [("a", 31, 4), ("a", 1, 0), ("a", 2, 0), ("b", 1, 1)]
