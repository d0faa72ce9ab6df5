"""Jobs that replay the historical data in a directory through each stream into a new store.

To consume a live inbox instead, create the same stream on a persistent store and call `start`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainloom.decoding.headers import stage_block_times, make_table_time_source
from chainloom.defaults import CHAIN, EXCHANGE, TOKEN, TOKEN_DECIMALS
from chainloom.functions.hexadecimal import with_binary_as_hex
from chainloom.ingest.feeds import create_token_feed, create_watched_pools_feed
from chainloom.operators.labels import get_address_owners
from chainloom.sources.inputs import read_table, create_seeded_store
from chainloom.sources.store import BLOCK_CACHE, LOAD_LEDGER, SWAPS, Store
from chainloom.streaming.balances import BalanceStream
from chainloom.streaming.bursts import BurstStream
from chainloom.streaming.ingest import IngestStream, LogHeaderJoinStream
from chainloom.streaming.markets import PairVolumeStream, PoolStateStream
from chainloom.streaming.monitor import LandingMonitorStream
from chainloom.streaming.replay import replay
from chainloom.streaming.transfers import (
    AlertStream,
    DailyDashboardStream,
    NewSendersStream,
)


def stream_ingest_transfers(
    spark: SparkSession,
    data_dir: str,
    token: str = TOKEN,
    decimals: int = TOKEN_DECIMALS,
) -> DataFrame:
    """Ingest a token's transfers as their logs arrive, exactly once across restarts."""
    block_times = stage_block_times(read_table(spark, data_dir, "header_responses"))
    stream = IngestStream(
        Store.at(spark),
        create_token_feed(token, decimals),
        make_table_time_source(block_times),
    )
    return with_binary_as_hex(replay(stream, data_dir))


def stream_ingest_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the swaps of all watched pools into a copy of the existing swap table."""
    store = create_seeded_store(spark, data_dir, [SWAPS, BLOCK_CACHE, LOAD_LEDGER])
    feed = create_watched_pools_feed(
        read_table(spark, data_dir, "watched_contracts"), SWAPS.name
    )
    block_times = stage_block_times(read_table(spark, data_dir, "header_responses"))
    return with_binary_as_hex(
        replay(IngestStream(store, feed, make_table_time_source(block_times)), data_dir)
    )


def stream_logs_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the log and header streams to attach block timestamps, regardless of arrival order."""
    return with_binary_as_hex(replay(LogHeaderJoinStream(Store.at(spark)), data_dir))


def stream_balances_with_reorgs(
    spark: SparkSession, data_dir: str, token: str = TOKEN
) -> DataFrame:
    """Maintain a token's net balances from raw logs, retracting transfers removed by reorgs."""
    return with_binary_as_hex(replay(BalanceStream(Store.at(spark), token), data_dir))


def stream_daily_dashboard(
    spark: SparkSession, data_dir: str, token: str = TOKEN
) -> DataFrame:
    """Maintain a token's daily volume and exact active sender count as transfers arrive."""
    return replay(DailyDashboardStream(Store.at(spark), token), data_dir)


def stream_new_senders(
    spark: SparkSession, data_dir: str, token: str = TOKEN, chain: str = CHAIN
) -> DataFrame:
    """Maintain a token's daily new-sender counts, correcting for late-arriving transfers."""
    return replay(NewSendersStream(Store.at(spark), token, chain), data_dir)


def stream_pool_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current price, liquidity and tick of each pool as swaps arrive."""
    return with_binary_as_hex(replay(PoolStateStream(Store.at(spark)), data_dir))


def stream_pair_volume(
    spark: SparkSession, data_dir: str, chain: str = CHAIN, exchange: str = EXCHANGE
) -> DataFrame:
    """Maintain USD volume per pair over 24-hour sliding windows, deduplicating trades."""
    return replay(PairVolumeStream(Store.at(spark), chain, exchange), data_dir)


def stream_sender_bursts(
    spark: SparkSession, data_dir: str, token: str = TOKEN
) -> DataFrame:
    """Group each sender's transfers into bursts of activity as they arrive."""
    return with_binary_as_hex(replay(BurstStream(Store.at(spark), token), data_dir))


def stream_large_transfer_alerts(
    spark: SparkSession,
    data_dir: str,
    token: str = TOKEN,
    chain: str = CHAIN,
    threshold: int = 50_000_000_000,
) -> DataFrame:
    """Emit one alert per transfer of at least `threshold` raw units, with both parties' owners."""
    address_owners = get_address_owners(
        read_table(spark, data_dir, "owner_labels"), chain
    )
    return with_binary_as_hex(
        replay(
            AlertStream(Store.at(spark), token, chain, threshold, address_owners),
            data_dir,
        )
    )


def stream_landing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the log count, removed log count and highest block for each arrival hour."""
    return replay(LandingMonitorStream(Store.at(spark)), data_dir)
