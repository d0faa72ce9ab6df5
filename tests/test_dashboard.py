"""Tests for dashboard panel edge cases, query plans and publishing."""

from datetime import date, timedelta

import pytest
from pyspark.errors import ArithmeticException, SparkRuntimeException
from pyspark.sql import functions as F

from chainloom.dashboard import jobs, panels
from chainloom.dashboard.publishing import publish_panels, read_panels
from chainloom.defaults import CHAIN, TOKEN
from chainloom.maintenance.jobs import publish_monthly_tables
from tests.support.results import get_final_plan, settings, values
from tests.support.rows import START_TIME, address, frame, transfer

FIRST_DAY = START_TIME.date()


def provided(spark, *rows):
    return frame(spark, "token_transfers", rows)


def test_top_senders_includes_start_date_and_counts_rows_not_transactions(spark):
    before_start = transfer(3, block_time=START_TIME - timedelta(seconds=1))
    transfers_df = provided(
        spark, transfer(1, 0), transfer(1, 0, log_index=1), before_start
    )
    assert values(panels.top_senders(transfers_df, TOKEN, CHAIN, FIRST_DAY)) == [
        (address(1), 2, 20)
    ]


def test_label_join_fans_out_on_duplicates_and_drops_unmatched_senders(spark):
    transfers_df = provided(spark, transfer(1, sender=1), transfer(2, sender=2))
    label = {"address": address(1), "blockchain": CHAIN, "account_owner": "Acme"}
    other_chain_label = {"address": address(2), "blockchain": "sidechain"}
    labels_df = frame(spark, "owner_labels", [label, label, other_chain_label])
    result_df = panels.top_labelled_senders(
        transfers_df, labels_df, TOKEN, CHAIN, FIRST_DAY
    )
    assert values(result_df) == [(address(1), CHAIN, "Acme", None, 2, 20)]


def test_only_daily_active_senders_includes_all_chains(spark):
    transfers_df = provided(
        spark, transfer(1), transfer(2, sender=5, blockchain="sidechain")
    )
    assert values(panels.daily_volume(transfers_df, TOKEN, CHAIN, FIRST_DAY)) == [
        (FIRST_DAY, 10)
    ]
    assert values(panels.daily_active_senders(transfers_df, TOKEN, FIRST_DAY)) == [
        (FIRST_DAY, 2)
    ]


def test_daily_new_senders_excludes_returning_senders(spark):
    transfers_df = provided(
        spark, transfer(1, -100), transfer(2, 1), transfer(3, 30, sender=5)
    )
    result_df = panels.daily_new_senders(transfers_df, TOKEN, CHAIN, FIRST_DAY)
    assert values(result_df) == [(date(2025, 11, 2), 1)]


def test_daily_volume_raises_on_decimal_overflow(spark):
    transfers_df = provided(spark, *[transfer(tx, amount=9 * 10**37) for tx in (1, 2)])
    with pytest.raises(ArithmeticException):
        panels.daily_volume(transfers_df, TOKEN, CHAIN, FIRST_DAY).collect()


def test_published_table_scan_pushes_down_filters_and_prunes_partitions_and_columns(
    spark, store, sample_tables
):
    data_dir = f"{sample_tables}/sf0.001"
    publish_monthly_tables(spark, data_dir, store.root)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        senders_df = jobs.top_senders(spark, store.root)
        scan = get_final_plan(senders_df).partition("PartitionFilters")[2]
    partition_filters, pushed_filters, read_schema = scan.replace(
        "ReadSchema", "PushedFilters"
    ).split("PushedFilters")
    assert (
        ">= 2025-11-01" in partition_filters
        and "EqualTo(token_address" in pushed_filters
    )
    assert "tx_hash" not in read_schema and "to_address" not in read_schema
    assert values(senders_df) == values(jobs.top_senders(spark, data_dir))


def test_publish_panels_is_atomic(spark, tmp_path):
    def get_row_counts():
        return {
            name: df.count() for name, df in read_panels(spark, str(tmp_path)).items()
        }

    assert get_row_counts() == {}
    publish_panels(spark, {"a": spark.range(1), "b": spark.range(2)}, str(tmp_path))
    failing_df = spark.range(3).filter(F.assert_true(F.col("id") < 2).isNull())
    with pytest.raises(SparkRuntimeException):
        publish_panels(spark, {"a": spark.range(5), "b": failing_df}, str(tmp_path))
    assert get_row_counts() == {"a": 1, "b": 2}
    publish_panels(spark, {"a": spark.range(5), "b": spark.range(0)}, str(tmp_path))
    assert get_row_counts() == {"a": 5, "b": 0}
