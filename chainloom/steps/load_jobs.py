"""Jobs that run individual load steps over all raw logs, listed in execution order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.decoding import headers, logs
from chainloom.decoding.events import TRANSFER
from chainloom.defaults import (
    LAST_SCANNED_BLOCK,
    POOL,
    SPOT_CHECK_BLOCK,
    TOKEN,
    TOKEN_DECIMALS,
)
from chainloom.functions import first_failed_check
from chainloom.functions.hexadecimal import with_binary_as_hex
from chainloom.ingest.batch import StagedBatch, to_fact_rows, with_rejection_reason
from chainloom.ingest.feeds import Feed, create_pool_feed, create_token_feed
from chainloom.ingest.fetch import fetch_block_times
from chainloom.ingest.node import REPLAY_REQUEST_POLICY, ReplayNode
from chainloom.operators import joins
from chainloom.plans import headers as header_plans
from chainloom.plans import resume
from chainloom.sources.answers import (
    extract_raw_logs,
    explode_header_items,
    parse_log_responses,
)
from chainloom.sources.database import Database
from chainloom.sources.inputs import read_table, create_seeded_store
from chainloom.sources.store import (
    BLOCK_CACHE,
    EVENT_KEY,
    FACT_TABLES,
    LOAD_LEDGER,
    SWAPS,
    TRANSFERS,
    row_checks,
    with_amount_strings,
)
from chainloom.sources.table import TableSpec
from chainloom.streaming.ingest import IngestStream
from chainloom.streaming.replay import replay
from chainloom.workspace import stage, temporary_stages


def max_loaded_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest block in the load ledger for each fact table."""
    ledger = read_table(spark, data_dir, "block_load")
    return resume.get_max_loaded_block(ledger, [table.name for table in FACT_TABLES])


def chain_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest block for which the node returned a header."""
    return resume.get_chain_head(
        headers.block_times(read_table(spark, data_dir, "header_responses"))
    )


def scan_logs(
    spark: SparkSession,
    data_dir: str,
    token: str = TOKEN,
    first_block: int = SPOT_CHECK_BLOCK,
    last_block: int = LAST_SCANNED_BLOCK,
) -> DataFrame:
    """Return a token's raw transfer logs within a block range."""
    predicate = logs.is_event(TRANSFER, token) & logs.is_in_block_range(
        first_block, last_block
    )
    return read_table(spark, data_dir, "raw_logs").filter(predicate)


def union_log_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw logs with the logs from valid RPC responses that have not landed yet."""
    response_logs = extract_raw_logs(
        parse_log_responses(read_table(spark, data_dir, "log_responses"))
    )
    return read_table(spark, data_dir, "raw_logs").unionByName(
        response_logs.drop("position")
    )


def distinct_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct blocks that have logs."""
    return header_plans.get_distinct_blocks(read_table(spark, data_dir, "raw_logs"))


def block_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group blocks that have logs but no cached timestamp into request batches."""
    block_cache = read_table(spark, data_dir, "block_cache")
    uncached_blocks = header_plans.get_uncached_blocks(
        read_table(spark, data_dir, "raw_logs"), block_cache
    )
    return header_plans.batch_blocks(uncached_blocks)


def header_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block number and timestamp of each valid header item, including duplicates."""
    items = explode_header_items(read_table(spark, data_dir, "header_responses"))
    return items.select("response_id", "block_number", "block_time").dropna()


def fetch_block_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch timestamps from the replay node for the blocks that have logs."""
    node = ReplayNode.of(spark, data_dir)
    return fetch_block_times(
        node, distinct_blocks(spark, data_dir), REPLAY_REQUEST_POLICY
    ).rows


def attach_block_time(
    spark: SparkSession, data_dir: str, token: str = TOKEN
) -> DataFrame:
    """Return a token's valid transfer logs with their block timestamps, or null if unknown."""
    raw_logs, block_times = headers.read_logs_and_block_times(spark, data_dir)
    timestamped = headers.attach_block_time(
        logs.get_valid_events(raw_logs, TRANSFER, token), block_times
    )
    return with_binary_as_hex(
        timestamped.select(*EVENT_KEY, "block_number", "block_time")
    )


def dedup_events(spark: SparkSession, data_dir: str, token: str = TOKEN) -> DataFrame:
    """Deduplicate a token's valid transfers, keeping the version that a load would select."""
    transfers = logs.get_valid_events(
        read_table(spark, data_dir, "raw_logs"), TRANSFER, token
    )
    return with_binary_as_hex(
        logs.with_decimal_strings(logs.dedup_events(transfers, TRANSFER), TRANSFER)
    )


def normalize_transfers(
    spark: SparkSession,
    data_dir: str,
    token: str = TOKEN,
    decimals: int = TOKEN_DECIMALS,
) -> DataFrame:
    """Convert a token's valid, timestamped transfer logs to the transfer table schema."""
    return _read_normalized_events(spark, data_dir, create_token_feed(token, decimals))


def normalize_swaps(spark: SparkSession, data_dir: str, pool: str = POOL) -> DataFrame:
    """Convert a pool's valid, timestamped swap logs to the swap table schema."""
    return _read_normalized_events(spark, data_dir, create_pool_feed(pool))


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider transfers that fail the transfer table's checks, with the failing column."""
    violation = first_failed_check(row_checks(TRANSFERS)).alias("violation")
    transfers = read_table(spark, data_dir, "token_transfers")
    checked = transfers.select("blockchain", *EVENT_KEY, violation)
    return with_binary_as_hex(checked.dropna(subset=["violation"]))


def new_rows_only(spark: SparkSession, data_dir: str, token: str = TOKEN) -> DataFrame:
    """Return the event key and block number of a token's valid transfer logs not yet stored."""
    transfers = logs.get_valid_events(
        read_table(spark, data_dir, "raw_logs"), TRANSFER, token
    )
    batch = stage(transfers.select(*EVENT_KEY, "block_number"))
    existing = joins.prefilter_by_keys(
        read_table(spark, data_dir, "erc20_transfers"), batch, EVENT_KEY
    )
    return with_binary_as_hex(
        joins.exclude_existing_keys(batch.rows, existing, EVENT_KEY)
    )


def sink_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw logs into a copy of the transfer table and return the inserted rows."""
    inserted = _write_and_read_new_rows(
        spark, data_dir, create_token_feed(), TRANSFERS, StagedBatch.write_facts
    )
    return with_binary_as_hex(with_amount_strings(inserted, TRANSFERS))


def sink_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw logs into a copy of the swap table and return the inserted rows."""
    inserted = _write_and_read_new_rows(
        spark, data_dir, create_pool_feed(), SWAPS, StagedBatch.write_facts
    )
    return with_binary_as_hex(with_amount_strings(inserted, SWAPS))


def sink_block_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a copy of the block cache from all raw transfer logs and return the inserted rows."""
    return _write_and_read_new_rows(
        spark, data_dir, create_token_feed(), BLOCK_CACHE, StagedBatch.write_block_cache
    )


def sink_block_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a copy of the load ledger from all raw transfer logs and return the inserted rows."""
    return _write_and_read_new_rows(
        spark, data_dir, create_token_feed(), LOAD_LEDGER, StagedBatch.write_ledger
    )


def sink_jdbc(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Write the stored swaps to a database (embedded by default) and read them back."""
    database = Database.at(spark, url)
    database.deliver(SWAPS, read_table(spark, data_dir, SWAPS.name))
    return with_binary_as_hex(database.read(SWAPS))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw transfer logs into a copy of the store and return its load ledger."""
    store = create_seeded_store(spark, data_dir, [TRANSFERS, BLOCK_CACHE, LOAD_LEDGER])
    block_times = headers.stage_block_times(
        read_table(spark, data_dir, "header_responses")
    )
    replay(
        IngestStream(
            store, create_token_feed(), headers.make_table_time_source(block_times)
        ),
        data_dir,
    )
    return store.read(LOAD_LEDGER)


def _read_logs_with_block_time(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    raw_logs, block_times = headers.read_logs_and_block_times(spark, data_dir)
    return headers.attach_block_time(feed.parse(raw_logs), block_times)


def _read_normalized_events(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    accepted = with_rejection_reason(
        _read_logs_with_block_time(spark, data_dir, feed), feed
    ).filter(F.isnull("reason"))
    return with_binary_as_hex(to_fact_rows(accepted, feed))


@temporary_stages()
def _write_and_read_new_rows(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    table: TableSpec,
    write: Callable[[StagedBatch], int],
) -> DataFrame:
    store = create_seeded_store(spark, data_dir, [table])
    initial_version = store.table(table).version
    write(StagedBatch(store, feed, _read_logs_with_block_time(spark, data_dir, feed)))
    return store.table(table).written_since(initial_version)
