"""Jobs that repair, publish and summarize tables in `store_dir`, or in a new shared directory."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from chainloom.defaults import CHAIN, TOKEN, TOKEN_DECIMALS
from chainloom.functions.hexadecimal import with_binary_as_hex
from chainloom.ingest.feeds import Feed, create_pool_feed, create_token_feed
from chainloom.ingest.landing import landed
from chainloom.ingest.loads import load_new_logs
from chainloom.maintenance import monthly, reorgs, repair, summaries
from chainloom.operators.filters import of_token
from chainloom.operators.joins import matching
from chainloom.session import run_concurrently
from chainloom.sources.inputs import read_table, create_seeded_store, table_path
from chainloom.sources.store import (
    EVENT_KEY,
    LOADED_TABLES,
    TRANSFERS,
    Store,
    to_common_fact_schema,
)
from chainloom.sources.table import TableSpec
from chainloom.workspace import stage, temporary_stages


def repair_transfers(
    spark: SparkSession,
    data_dir: str,
    token: str = TOKEN,
    chain: str = CHAIN,
    decimals: int = TOKEN_DECIMALS,
    store_dir: str | None = None,
) -> DataFrame:
    """Merge the provider's transfers into the store, and return the applied changes."""
    store = create_seeded_store(spark, data_dir, [TRANSFERS], store_dir)
    provider_transfers = read_table(spark, data_dir, "token_transfers")
    return with_binary_as_hex(
        repair.repair_transfers(store, provider_transfers, token, chain, decimals)
    )


def roll_back_reorgs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load both feeds, delete or replace facts orphaned by reorgs, and return the changes."""
    store = create_seeded_store(spark, data_dir, LOADED_TABLES, store_dir)
    feeds, (logs, block_times) = (create_token_feed(), create_pool_feed()), landed(
        store, data_dir
    )
    for feed in feeds:
        load_new_logs(store, feed, logs, block_times)
    with temporary_stages():
        reorg_inputs = reorgs.stage_reorg_inputs(feeds, logs, block_times)
        rollbacks = [reorgs.roll_back(store, feed, *reorg_inputs) for feed in feeds]

    def join_current_facts(feed: Feed, rollback: DataFrame) -> DataFrame:
        changes = stage(rollback)
        current_facts = to_common_fact_schema(
            matching(store.read(feed.table), changes, EVENT_KEY), feed.table
        )
        return changes.rows.join(
            changes.narrowed(current_facts).for_join(), list(EVENT_KEY), "left"
        ).select(*rollback.columns, *current_facts.drop(*EVENT_KEY).columns)

    return with_binary_as_hex(
        reduce(DataFrame.unionByName, map(join_current_facts, feeds, rollbacks))
    )


def publish_monthly_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the provider's transfers and trades by month, and summarize the published tables.

    The first run backfills the full history. Every run then overwrites the latest published month,
    which may have been incomplete, and adds any later months.
    """
    store = Store.at(spark, store_dir)

    def publish_table(spec: TableSpec) -> DataFrame:
        table = store.table(spec)
        export = spark.read.parquet(table_path(data_dir, spec.name))
        if not table.partitions():
            monthly.publish_months(table, export)
        for latest_month in table.partitions()[-1:]:
            monthly.publish_months(
                table, export, since=date.fromisoformat(latest_month)
            )
        return monthly.summarize_by_month(table)

    table_summaries = run_concurrently(spark, publish_table, monthly.MONTHLY_TABLES)
    return reduce(DataFrame.unionByName, table_summaries)


def upsert_daily_token_stats(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert daily statistics for every token, processing transfers in monthly batches."""
    store = Store.at(spark, store_dir)
    for batch in summaries.iter_monthly_batches(
        read_table(spark, data_dir, "token_transfers")
    ):
        summaries.upsert_token_stats(store, batch)
    return with_binary_as_hex(store.read(summaries.DAILY_TOKEN_STATS).drop("month"))


def upsert_first_seen(
    spark: SparkSession,
    data_dir: str,
    token: str = TOKEN,
    chain: str = CHAIN,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert each sender's first and last active date, processing transfers in monthly batches."""
    store = Store.at(spark, store_dir)
    transfers = read_table(spark, data_dir, "token_transfers").filter(
        of_token(token, chain)
    )
    for batch in summaries.iter_monthly_batches(transfers):
        summaries.upsert_first_seen(store, batch)
    return with_binary_as_hex(store.read(summaries.FIRST_SEEN).drop("month"))
