"""Tests for commit-log tables, DataFrame staging and the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from chainloom import workspace
from chainloom.session import get_broadcast_threshold
from chainloom.sources.schemas import DATE, LONG, schema
from chainloom.sources.table import MAX_FOLDERS, CommitLog, TableSpec
from chainloom.workspace import get_shared_root, stage, temporary_stages
from tests.support.results import settings, values

SPEC = TableSpec(
    "numbers", schema(id=LONG, month=DATE), key=("id",), partition_by="month"
)
MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


def numbers(spark, first_id, last_id, month):
    return spark.range(first_id, last_id + 1).withColumn("month", F.lit(month))


def get_first_file(staged):
    return Path(staged.rows.inputFiles()[0].removeprefix("file://"))


def make_session_without_shared_folder(master):
    session = Mock(conf={"spark.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_empty_append_to_new_table_is_noop(spark, store):
    table = store.table(SPEC)
    assert table.append(numbers(spark, 1, 0, MAY)) == 0
    assert (table.version, table.read().count(), table.unused_paths()) == (0, 0, [])


def test_insert_new_skips_existing_keys_in_any_partition(spark, store):
    store.table(SPEC).append(numbers(spark, 1, 2, MAY))
    assert store.table(SPEC).insert_new(numbers(spark, 2, 3, JUNE)) == 1
    assert values(store.read(SPEC)) == [(1, MAY), (2, MAY), (3, JUNE)]


def test_partition_overwrite_preserves_other_partitions_and_reader_snapshots(
    spark, store
):
    table = store.table(SPEC)
    table.append(numbers(spark, 1, 2, MAY).union(numbers(spark, 3, 4, JUNE)))
    snapshot_df = table.read()
    table.replace(numbers(spark, 9, 9, JUNE), [JUNE])
    assert values(store.read(SPEC), "id") == [1, 2, 9]
    assert values(snapshot_df, "id") == [1, 2, 3, 4]
    assert [Path(path).name for path in table.unused_paths()] == ["month=2025-06-01"]


def test_empty_overwrite_drops_partition(spark, store):
    store.table(SPEC).append(numbers(spark, 1, 2, MAY))
    store.table(SPEC).replace(numbers(spark, 1, 0, MAY), [MAY])
    assert store.table(SPEC).partitions() == []


def test_failed_write_leaves_table_unchanged(spark, store):
    store.table(SPEC).append(numbers(spark, 1, 2, MAY))
    failing_df = numbers(spark, 5, 9, MAY).filter(
        F.assert_true(F.col("id") < 9).isNull()
    )
    with pytest.raises(SparkRuntimeException):
        store.table(SPEC).replace(failing_df)
    assert values(store.read(SPEC), "id") == [1, 2]


def test_concurrent_writer_fails_instead_of_duplicating_rows(spark, store):
    first_writer = store.table(SPEC)
    second_writer = store.table(SPEC)
    first_writer.insert_new(numbers(spark, 1, 2, MAY))
    with pytest.raises(FileExistsError):
        second_writer.insert_new(numbers(spark, 1, 2, MAY))
    assert values(store.read(SPEC), "id") == [1, 2]
    assert len(store.table(SPEC).unused_paths()) == 1


def test_compaction_merges_small_folders_without_rewriting_large_one(spark, store):
    table = store.table(SPEC)
    table.append(
        numbers(spark, 100, 50_000, MAY).union(numbers(spark, -1, -1, JUNE)), batch_id=3
    )
    initial_files = set(table.read().inputFiles())
    for row_id in range(2 * MAX_FOLDERS):
        table.append(numbers(spark, row_id, row_id, MAY))
        table.merge_small_folders()
        assert (
            len({Path(file).parent for file in table.read([MAY]).inputFiles()})
            <= MAX_FOLDERS
        )
    assert initial_files < set(table.read().inputFiles()) and table.has_batch(3)
    assert values(store.read(SPEC), "id") == [
        *range(-1, 2 * MAX_FOLDERS),
        *range(100, 50_001),
    ]


def test_direct_parquet_read_fails_instead_of_returning_duplicates(spark, store):
    table = store.table(SPEC)
    for _ in range(2):
        table.replace(numbers(spark, 1, 3, MAY))
    direct_reads = [
        lambda: spark.read.parquet(table.root).count(),
        lambda: spark.read.schema(SPEC.schema).parquet(table.root).count(),
        lambda: pq.read_table(table.root),
        lambda: duckdb.read_parquet(f"{table.root}/**/*.parquet").fetchall(),
    ]
    for read in direct_reads:
        with pytest.raises(Exception, match="read-this-table-through-its-commits"):
            read()


def test_batch_id_persists_across_later_commits(spark, store):
    store.table(SPEC).append(numbers(spark, 1, 1, MAY), batch_id=4)
    store.table(SPEC).replace(numbers(spark, 2, 2, MAY))
    assert store.table(SPEC).has_batch(4) and not store.table(SPEC).has_batch(5)


def test_finds_latest_commit_for_any_log_length(spark, tmp_path):
    for version in range(1, 40):
        CommitLog(spark, str(tmp_path)).add({"number": version})
        assert CommitLog(spark, str(tmp_path)).current == {"number": version}


def test_stage_writes_to_shared_root_and_collects_metrics(spark):
    staged = stage(spark.range(5), highest=F.max("id"))
    assert get_first_file(staged).is_relative_to(
        get_shared_root(spark).removeprefix("file:")
    )
    assert (staged.count, staged.measures["highest"], staged.is_small) == (5, 4, True)


@pytest.mark.parametrize(
    ("rows", "value"),
    [
        (1_000_001, "0"),
        (200, "array_repeat(id, 10000)"),
        (200, "array_repeat(struct(repeat('ab', 500)), 100)"),
        (200, "map(1, repeat('a', 100000))"),
    ],
)
def test_is_small_is_false_for_large_highly_compressed_data(spark, rows, value):
    staged = stage(spark.range(rows).selectExpr(f"{value} AS wide"))
    assert get_first_file(staged).stat().st_size < 100_000
    assert not staged.is_small


def test_only_temporary_stages_are_removed(spark):
    persistent_stage = stage(spark.range(1))
    with temporary_stages():
        temporary_stage = stage(spark.range(1))
    assert (
        get_first_file(persistent_stage).exists()
        and not get_first_file(temporary_stage).exists()
    )


def test_intermediate_stages_are_removed_and_result_is_kept(spark):
    intermediate_stages = []

    @workspace.keeps_only_its_result
    def run_with_staging(df):
        intermediate_stages.append(stage(df))
        return intermediate_stages[0].rows

    assert values(run_with_staging(spark.range(2))) == [0, 1]
    assert not get_first_file(intermediate_stages[0]).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_session_without_shared_folder(master))


def test_local_session_sets_default_checkpoint_dir():
    session = make_session_without_shared_folder("local[2]")
    get_shared_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


@pytest.mark.parametrize(
    "text, size", [("-1", -1), ("512b", 512), ("3MB", 3 << 20), ("1g", 1 << 30)]
)
def test_broadcast_threshold_is_parsed_from_session_config(spark, text, size):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert get_broadcast_threshold(spark) == size
