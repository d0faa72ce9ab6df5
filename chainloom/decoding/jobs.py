"""Jobs that validate and decode raw logs and header responses from a node."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.decoding import described, headers, repeats, totals
from chainloom.decoding.events import SWAP, TRANSFER
from chainloom.decoding.logs import (
    is_in_block_range,
    get_invalid_logs,
    is_event,
    get_valid_events,
    with_decimal_strings,
)
from chainloom.defaults import LAST_SCANNED_BLOCK, SPOT_CHECK_BLOCK, TOKEN
from chainloom.functions.hexadecimal import parse_quantity, with_binary_as_hex
from chainloom.sources import log_files
from chainloom.sources.answers import explode_header_items
from chainloom.sources.inputs import read_table
from chainloom.sources.store import QUARANTINE, Store
from chainloom.workspace import new_staging_path, stage, temporary_stages


def logs_to_daily_volume(
    spark: SparkSession,
    data_dir: str,
    token: str = TOKEN,
    since: date = date(2025, 10, 1),
    days: int = 30,
) -> DataFrame:
    """Compute a token's daily volume from raw logs and header responses without writing data."""
    times = headers.get_unstaged_block_times(
        read_table(spark, data_dir, "header_responses")
    )
    logs = read_table(spark, data_dir, "raw_logs")
    return totals.compute_daily_volume_from_logs(logs, times, token, since, days)


def scan_log_files(
    spark: SparkSession,
    data_dir: str,
    token: str = TOKEN,
    first_block: int = SPOT_CHECK_BLOCK,
    last_block: int = LAST_SCANNED_BLOCK,
    store_dir: str | None = None,
) -> DataFrame:
    """Write logs as JSON Lines files, then read one token's transfer logs in a block range."""
    landing_dir = new_staging_path(spark, "landing")
    log_files.write_log_files(read_table(spark, data_dir, "raw_logs"), landing_dir)
    predicate = is_event(TRANSFER, token) & is_in_block_range(first_block, last_block)
    logs = log_files.scan_log_files(
        spark, landing_dir, predicate, Store.at(spark, store_dir).root
    )
    block_number = parse_quantity("block_number").alias("block_number")
    return logs.select(block_number, "transaction_hash", "log_index", "topics", "data")


def validate_logs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid transfer and swap logs and return the first violation for each."""
    invalid_logs = stage(
        get_invalid_logs(read_table(spark, data_dir, "raw_logs"), [TRANSFER, SWAP])
    )
    quarantine_df = invalid_logs.rows.withColumnsRenamed(
        {"event": "source", "violation": "reason"}
    )
    Store.at(spark, store_dir).table(QUARANTINE).insert_new(quarantine_df)
    return invalid_logs.rows.select(
        "log.batch_id", "log.transaction_hash", "log.log_index", "event", "violation"
    )


@temporary_stages()
def block_times(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write one time per block from the header responses and record the invalid responses."""
    store = Store.at(spark, store_dir)
    header_items = stage(
        explode_header_items(read_table(spark, data_dir, "header_responses"))
    ).rows
    store.table(headers.INVALID_HEADER_RESPONSES).replace(
        headers.get_invalid_responses(header_items)
    )
    store.table(headers.BLOCK_TIMES).replace(
        headers.get_latest_block_times(header_items)
    )
    return store.read(headers.BLOCK_TIMES)


def decode_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all valid transfer logs, with amounts as exact decimal strings. Keeps duplicates."""
    transfers = get_valid_events(read_table(spark, data_dir, "raw_logs"), TRANSFER)
    return with_binary_as_hex(with_decimal_strings(transfers, TRANSFER))


def decode_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all valid swap logs, with amounts as exact signed decimal strings. Keeps duplicates."""
    swaps = get_valid_events(read_table(spark, data_dir, "raw_logs"), SWAP)
    return with_binary_as_hex(with_decimal_strings(swaps, SWAP))


def decode_events(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Decode the watched contracts' events into one row per field and quarantine invalid logs."""
    layouts = described.build_event_layouts(
        read_table(spark, data_dir, "watched_contracts")
    )
    matched_df = described.match_logs_to_layouts(
        read_table(spark, data_dir, "raw_logs"), layouts
    )
    quarantine_df = matched_df.filter(F.col("violation").isNotNull()).select(
        F.lit("watched_events").alias("source"),
        F.col("violation").alias("reason"),
        "log",
    )
    Store.at(spark, store_dir).table(QUARANTINE).insert_new(quarantine_df)
    return with_binary_as_hex(described.decode_field_values(matched_df))


def dedup_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate logs to one row per event, with an occurrence count and a conflict flag."""
    return with_binary_as_hex(
        repeats.deduplicate_logs(read_table(spark, data_dir, "raw_logs"))
    )


def exact_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's exact total and largest transfer, even beyond 38 digits of precision."""
    return with_binary_as_hex(
        totals.compute_token_totals(read_table(spark, data_dir, "raw_logs"))
    )


def canonical_transfers(
    spark: SparkSession, data_dir: str, token: str = TOKEN
) -> DataFrame:
    """Return a token's transfers, excluding those removed by a chain reorg."""
    transfers = repeats.get_canonical_transfers(
        read_table(spark, data_dir, "raw_logs"), token
    )
    return with_binary_as_hex(with_decimal_strings(transfers, TRANSFER))
