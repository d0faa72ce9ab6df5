"""Test repairs, monthly publishing, compaction and summaries, including interrupted runs."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from chainloom.defaults import CHAIN, TOKEN
from chainloom.maintenance.compaction import (
    CompactionError,
    compact,
    summarize_transfer_files_by_month,
)
from chainloom.maintenance.monthly import MONTHLY_TABLES, publish_months
from chainloom.maintenance.repair import REPAIRS, repair_transfers
from chainloom.maintenance.summaries import (
    COUNTED_TRANSFERS,
    DAILY_TOKEN_STATS,
    FIRST_SEEN,
    upsert_first_seen,
    upsert_token_stats,
)
from chainloom.sources.store import TRANSFERS, to_stored_layout
from chainloom.sources.table import Table
from tests.support.results import values
from tests.support.rows import START_TIME, address, digest, frame, transfer
from tests.support.stops import stopped_before_commit

DECEMBER_BLOCK = 800
NEXT_DAY = START_TIME + timedelta(days=1)


def provided(spark, *rows):
    return frame(spark, "token_transfers", rows)


def append(store, *rows):
    transfers_df = frame(store.spark, "erc20_transfers", rows).coalesce(1)
    store.table(TRANSFERS).append(to_stored_layout(transfers_df, TRANSFERS))


@pytest.fixture
def fragmented(store):
    for batch_index in range(3):
        append(
            store,
            *[
                transfer(batch_index * 1000 + block, block)
                for block in (1, 2, 3, DECEMBER_BLOCK)
            ]
        )
    return store.table(TRANSFERS)


def count_files_per_month(store):
    summary_df = summarize_transfer_files_by_month(store.table(TRANSFERS))
    return [file_count for _, file_count in values(summary_df, "block_month", "files")]


def test_repair_applies_changes_atomically(spark, store):
    other_token_transfer = transfer(5, 5, token_address=address(9))
    append(
        store,
        transfer(1, 1),
        transfer(2, 2, amount_decimals=8),
        transfer(3, DECEMBER_BLOCK),
        transfer(4, 4),
        other_token_transfer,
    )
    original_rows = values(store.read(TRANSFERS))
    provider_df = provided(
        spark,
        transfer(1, 1),
        transfer(2, 2),
        transfer(2, DECEMBER_BLOCK, amount=7, loaded_at=NEXT_DAY),
        transfer(4, 4, amount_raw=None),
        transfer(5, 5),
        transfer(6, 6),
        transfer(7, DECEMBER_BLOCK + 1),
    )
    with stopped_before_commit(TRANSFERS):
        repair_transfers(store, provider_df, TOKEN, CHAIN, 6)
    assert values(store.read(TRANSFERS)) == original_rows

    changes = values(
        repair_transfers(store, provider_df, TOKEN, CHAIN, 6), "tx_hash", "action"
    )
    assert changes == [
        (digest(2), "update"),
        (digest(3), "delete"),
        (digest(6), "insert"),
    ]
    stored_rows = values(
        store.read(TRANSFERS), "block_number", "amount_raw", "amount_decimals"
    )
    assert stored_rows == [
        (1, 10, 6),
        (4, 10, 6),
        (5, 10, 6),
        (6, 10, 6),
        (DECEMBER_BLOCK, 7, 8),
    ]
    assert repair_transfers(store, provider_df, TOKEN, CHAIN, 6).isEmpty()
    assert store.read(REPAIRS).count() == 3


def test_republishing_month_does_not_rewrite_other_partitions(spark, store):
    table = store.table(MONTHLY_TABLES[0])
    november = [date(2025, 11, 1)]
    publish_months(table, provided(spark, transfer(1, 1), transfer(2, DECEMBER_BLOCK)))
    november_files = table.read(november).inputFiles()
    revised_df = provided(
        spark, transfer(1, 1, amount=1), transfer(2, DECEMBER_BLOCK, amount=2)
    )
    assert publish_months(table, revised_df, since=date(2025, 12, 5)) == 1
    assert values(table.read(), "amount_raw") == [2, 10]
    assert table.read(november).inputFiles() == november_files


def test_publish_rejects_schema_mismatch(spark, store):
    export_df = provided(spark, transfer()).withColumn("amount_raw", F.lit(1.5))
    with pytest.raises(ValueError, match="amount_raw"):
        publish_months(store.table(MONTHLY_TABLES[0]), export_df)


def test_interrupted_compaction_resumes_without_data_loss(store, fragmented):
    original_rows = values(fragmented.read())
    with stopped_before_commit(TRANSFERS, skip=1):
        compact(fragmented)
    assert (
        count_files_per_month(store) == [1, 3]
        and values(store.read(TRANSFERS)) == original_rows
    )
    assert [compact(store.table(TRANSFERS)) for _ in range(2)] == [1, 0]
    assert (
        count_files_per_month(store) == [1, 1]
        and values(store.read(TRANSFERS)) == original_rows
    )


def test_compaction_uses_target_size_without_increasing_file_count(store, fragmented):
    assert compact(fragmented, target_file_bytes=1) == 0
    compact(fragmented, target_file_bytes=fragmented.size() // 3)
    assert count_files_per_month(store) == [2, 2]


def test_compaction_does_not_commit_if_rewrite_changes_data(
    store, fragmented, monkeypatch
):
    original_write = Table._write
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, df: original_write(table, df.withColumn("log_index", F.lit(9))),
    )
    with pytest.raises(CompactionError):
        compact(fragmented)
    assert count_files_per_month(store) == [3, 3]


@pytest.mark.parametrize(
    "stop", [DAILY_TOKEN_STATS, COUNTED_TRANSFERS], ids=lambda spec: spec.name
)
def test_token_stats_upsert_moves_revised_event_between_days_exactly_once(
    spark, store, stop
):
    def read_stats():
        return values(
            store.read(DAILY_TOKEN_STATS),
            F.dayofyear("day") - 304,
            "transfers",
            "senders",
            "volume_raw",
        )

    initial_df = provided(
        spark,
        transfer(1, 1),
        transfer(2, 2, sender=5, amount_raw=None),
        transfer(3, 30),
    )
    revised_df = provided(
        spark,
        *[transfer(tx, DECEMBER_BLOCK, amount=4, loaded_at=NEXT_DAY) for tx in (1, 3)]
    )
    upsert_token_stats(store, initial_df)
    assert read_stats() == [(1, 2, 2, 10), (2, 1, 1, 10)]
    with stopped_before_commit(stop):
        upsert_token_stats(store, revised_df)
    for batch_df in (revised_df, revised_df, initial_df):
        upsert_token_stats(store, batch_df)
        assert read_stats() == [(1, 1, 1, None), (34, 2, 1, 8)]


def test_first_seen_upsert_applies_late_arriving_rows_idempotently(spark, store):
    late_df = provided(spark, transfer(3, 1), transfer(4, DECEMBER_BLOCK, sender=5))
    upsert_first_seen(
        store, provided(spark, transfer(1, DECEMBER_BLOCK), transfer(2, 30, sender=5))
    )
    for _ in range(2):
        upsert_first_seen(store, late_df)
        assert store.table(FIRST_SEEN).version == 2
    assert values(store.read(FIRST_SEEN), "first_day", "last_day") == [
        (date(2025, 11, 1), date(2025, 12, 4)),
        (date(2025, 11, 2), date(2025, 12, 4)),
    ]
