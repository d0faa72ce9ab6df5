"""Test that shards are balanced and contain every row once, in a uniform, reproducible order."""

from collections import Counter

import pyarrow.parquet as pq

from chainloom.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support.results import settings, values

ROWS = make_edge_case_documents() + [
    (100 + number, generate_text(number % 3, 20)) for number in range(190)
]


def test_shard_files_contain_every_row_once_in_slot_order(spark, tmp_path):
    docs = documents(spark, ROWS)
    conflicting_columns_df = docs.selectExpr("*", "'old' AS shard", "'old' AS Slot")
    written_df = write_shards(
        conflicting_columns_df, str(tmp_path / "out"), 7, bucket_bytes=10_000
    )
    assert values(written_df, "doc_id", "text") == sort_rows(ROWS)
    assert_columns_preserved(written_df.drop("shard", "slot"), docs)
    for shard in range(7):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(ROWS) // 7))


def test_order_depends_on_seed_but_not_partitioning(spark):
    def collect_order(docs, seed):
        return values(shuffle_into_shards(docs, 5, seed), "shard", "slot", "doc_id")

    docs = documents(spark, ROWS)
    baseline = collect_order(docs, seed=1)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_order(docs.repartition(5), seed=1) == baseline
    assert collect_order(docs, seed=2) != baseline
    assert set(Counter(shard for shard, _, _ in baseline).values()) == {40, 41}
    shards_with_duplicates = {
        shard for shard, _, doc_id in baseline if doc_id in range(100, 290, 3)
    }
    assert len(shards_with_duplicates) == 5


def test_heavily_duplicated_row_is_spread_across_all_shards(spark, no_broadcasts):
    sharded_df = shuffle_into_shards(
        documents(spark, ROWS + [(None, "again")] * 100), 8
    )
    duplicates_per_shard = Counter(values(sharded_df.filter("text = 'again'"), "shard"))
    assert (
        len(duplicates_per_shard) == 8
        and max(duplicates_per_shard.values()) < 25
        and duplicates_per_shard.total() == 100
    )


def test_every_permutation_is_equally_likely():
    counts = Counter(tuple(fisher_yates(4, 7, bucket)) for bucket in range(12_000))
    assert len(counts) == 24
    assert all(420 < count < 580 for count in counts.values())


def test_fewer_rows_than_shards_leaves_empty_shards(spark, tmp_path):
    assert values(shuffle_into_shards(documents(spark, ROWS[:3]), 40), "slot") == [
        0,
        0,
        0,
    ]
    assert write_shards(documents(spark, []), str(tmp_path / "out"), 40).isEmpty()
