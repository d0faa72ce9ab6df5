"""Commands for a persistent store: node and inbox ingestion, maintenance, and database export.

URLs often contain an API key or password, so they are read from environment variables.
"""

from __future__ import annotations

import os
from typing import Literal

from pyspark.sql import SparkSession

from chainloom.defaults import CHAIN, POOL, TOKEN, TOKEN_DECIMALS
from chainloom.ingest import catch_up as catching_up
from chainloom.ingest import fetch, loads
from chainloom.ingest.batch import LoadReport, run_store_maintenance
from chainloom.ingest.feeds import ContractFeed, create_pool_feed, create_token_feed
from chainloom.ingest.landing import PARSED_HEADERS
from chainloom.ingest.node import HttpTransport, LiveNode, RequestPolicy
from chainloom.maintenance import compaction
from chainloom.plans.ranges import BLOCKS_PER_REQUEST
from chainloom.sources.database import Database, DeliveryReport
from chainloom.sources.key_index import index_of, refresh_index
from chainloom.sources.store import (
    FACT_TABLES,
    FAILED_REQUESTS,
    LANDED_LOGS,
    LOADED_TABLES,
    QUARANTINE,
    Store,
    with_amount_strings,
)
from chainloom.streaming.ingest import IngestStream

NODE_URL_ENV_VAR = "CHAINLOOM_NODE_URL"
DATABASE_URL_ENV_VAR = "CHAINLOOM_DATABASE_URL"

EventType = Literal["transfers", "swaps"]

_STORE_TABLES = (
    *LOADED_TABLES,
    *map(index_of, FACT_TABLES),
    LANDED_LOGS,
    PARSED_HEADERS,
    QUARANTINE,
    FAILED_REQUESTS,
)


def catch_up(
    spark: SparkSession,
    store_dir: str,
    events: EventType = "transfers",
    contract: str | None = None,
    decimals: int = TOKEN_DECIMALS,
    chain: str = CHAIN,
    first_block: int | None = None,
    max_lookback: int | None = None,
    blocks_per_request: int = BLOCKS_PER_REQUEST,
    interval: float = RequestPolicy.interval,
    connections: int = LiveNode.connections,
) -> catching_up.CatchUpReport:
    """Load one contract's events from the node at CHAINLOOM_NODE_URL, up to the chain head.

    The first run requires `--first-block`. If the node does not return a block's logs or header,
    the command fails before the load ledger advances past that block, and the next run retries it.
    """
    node = _create_live_node(connections)
    policy = RequestPolicy(interval)
    store = Store(spark, store_dir)
    feed = _feed(events, contract, decimals, chain)
    report = catching_up.catch_up(
        store, feed, node, policy, first_block, max_lookback, blocks_per_request
    )
    run_store_maintenance(store, feed.table)
    return report


def release_untimed(
    spark: SparkSession,
    store_dir: str,
    events: EventType = "transfers",
    contract: str | None = None,
    decimals: int = TOKEN_DECIMALS,
    chain: str = CHAIN,
) -> LoadReport:
    """Refetch block headers for quarantined logs and load those whose block time is now known."""
    store = Store(spark, store_dir)
    feed = _feed(events, contract, decimals, chain)
    return loads.release_untimed(
        store,
        feed,
        fetch.make_node_time_source(store, _create_live_node(), RequestPolicy()),
    )


def follow_inbox(
    spark: SparkSession,
    store_dir: str,
    inbox: str,
    events: EventType = "transfers",
    contract: str | None = None,
    decimals: int = TOKEN_DECIMALS,
    chain: str = CHAIN,
    every: str | None = None,
) -> None:
    """Stream one contract's events from the inbox's `raw_logs`, with block times from the node."""
    store = Store(spark, store_dir)
    feed = _feed(events, contract, decimals, chain)
    time_source = fetch.make_node_time_source(
        store, _create_live_node(), RequestPolicy()
    )
    IngestStream(store, feed, time_source, feed.ledger_name).start(
        inbox, every
    ).awaitTermination()


def compact_store(
    spark: SparkSession,
    store_dir: str,
    target_file_bytes: int = compaction.TARGET_FILE_BYTES,
) -> dict[str, int]:
    """Compact small files and return the number of partitions rewritten per table."""
    store = Store(spark, store_dir)
    rewritten_counts = {
        spec.name: compaction.compact(store.table(spec), target_file_bytes)
        for spec in _STORE_TABLES
    }
    for spec in FACT_TABLES:
        refresh_index(store, spec)
    return rewritten_counts


def unused_folders(spark: SparkSession, store_dir: str) -> list[str]:
    """List unused directories that are safe to delete once no reader or writer is running."""
    store = Store(spark, store_dir)
    return [path for spec in _STORE_TABLES for path in store.table(spec).unused_paths()]


def deliver_store(
    spark: SparkSession,
    store_dir: str,
    schema: str | None = None,
    connections: int = Database.connections,
) -> dict[str, DeliveryReport]:
    """Export new facts, block times and ledger rows to the database at CHAINLOOM_DATABASE_URL."""
    store = Store(spark, store_dir)
    database = Database(
        spark, _get_required_env(DATABASE_URL_ENV_VAR), schema, connections=connections
    )
    # Snapshot the ledger first so that a concurrent load cannot put it ahead of the fact tables.
    snapshots = {spec.name: store.read(spec) for spec in reversed(LOADED_TABLES)}
    return {
        spec.name: database.deliver(
            spec, with_amount_strings(snapshots[spec.name], spec)
        )
        for spec in LOADED_TABLES
    }


def _feed(
    event_type: EventType, contract: str | None, decimals: int, chain: str
) -> ContractFeed:
    if event_type == "swaps":
        return create_pool_feed(contract or POOL, chain=chain)
    return create_token_feed(contract or TOKEN, decimals, chain)


def _create_live_node(connections: int = LiveNode.connections) -> LiveNode:
    return LiveNode(HttpTransport(_get_required_env(NODE_URL_ENV_VAR)), connections)


def _get_required_env(name: str) -> str:
    if not os.environ.get(name):
        raise ValueError(f"Set the environment variable {name}.")
    return os.environ[name]
