"""Jobs that compute individual dashboard panels from a data directory or publish the full set."""

from __future__ import annotations

from datetime import date, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from chainloom.dashboard import panels
from chainloom.dashboard.publishing import (
    compute_control_totals,
    publish_panels,
    read_panels,
)
from chainloom.defaults import (
    CHAIN,
    EXCHANGE,
    PAIR,
    REPORT_DAY,
    SPOT_CHECK_BLOCK,
    TOKEN,
    TOKEN_DECIMALS,
)
from chainloom.functions.hexadecimal import with_binary_as_hex
from chainloom.ingest.feeds import create_token_feed
from chainloom.ingest.landing import landed
from chainloom.ingest.loads import load_new_logs
from chainloom.sources.inputs import read_table, create_seeded_store
from chainloom.sources.store import (
    BLOCK_CACHE,
    LOAD_LEDGER,
    TRANSFERS,
    Store,
    with_checked_amounts,
)
from chainloom.workspace import new_staging_path

# Where a panel reads transfers from: the provider's table, or the store in `data_dir`.
Source = Literal["provider", "store"]


def daily_volume(
    spark: SparkSession,
    data_dir: str,
    token: str = TOKEN,
    chain: str = CHAIN,
    first_month: date = date(2025, 10, 1),
    days: int = panels.DISPLAY_DAYS,
    source: Source = "provider",
) -> DataFrame:
    """Compute a token's daily transfer volume on one chain, in raw units."""
    transfers = _read_transfers(spark, data_dir, source)
    return panels.daily_volume(transfers, token, chain, first_month, days)


def top_senders(
    spark: SparkSession,
    data_dir: str,
    token: str = TOKEN,
    chain: str = CHAIN,
    since: date = date(2025, 11, 24),
    k: int = 20,
    source: Source = "provider",
) -> DataFrame:
    """Return a token's top senders by volume since a given date."""
    transfers = _read_transfers(spark, data_dir, source)
    return with_binary_as_hex(panels.top_senders(transfers, token, chain, since, k))


def top_labelled_senders(
    spark: SparkSession,
    data_dir: str,
    token: str = TOKEN,
    chain: str = CHAIN,
    since: date = date(2025, 11, 25),
    k: int = 30,
    source: Source = "provider",
) -> DataFrame:
    """Return a token's top labelled senders by volume since a given date, with their owners."""
    transfers = _read_transfers(spark, data_dir, source)
    labels = read_table(spark, data_dir, "owner_labels")
    return with_binary_as_hex(
        panels.top_labelled_senders(transfers, labels, token, chain, since, k)
    )


def daily_active_senders(
    spark: SparkSession,
    data_dir: str,
    token: str = TOKEN,
    first_month: date = date(2025, 10, 1),
    days: int = panels.DISPLAY_DAYS,
    source: Source = "provider",
) -> DataFrame:
    """Count a token's distinct senders per day across all chains."""
    transfers = _read_transfers(spark, data_dir, source)
    return panels.daily_active_senders(transfers, token, first_month, days)


def daily_new_senders(
    spark: SparkSession,
    data_dir: str,
    token: str = TOKEN,
    chain: str = CHAIN,
    since: date = date(2025, 11, 1),
    days: int = panels.DISPLAY_DAYS,
    source: Source = "provider",
) -> DataFrame:
    """Count a token's first-time senders per day."""
    transfers = _read_transfers(spark, data_dir, source)
    return panels.daily_new_senders(transfers, token, chain, since, days)


def daily_pair_volume(
    spark: SparkSession,
    data_dir: str,
    pair: tuple[str, str] = PAIR,
    chain: str = CHAIN,
    exchange: str = EXCHANGE,
    today: date = REPORT_DAY,
    trailing_days: int = panels.TRAILING_DAYS,
) -> DataFrame:
    """Compute a pair's daily USD volume on one exchange over the trailing window."""
    trades = read_table(spark, data_dir, "dex_trades")
    return panels.daily_pair_volume(trades, pair, chain, exchange, today, trailing_days)


def top_named_traders(
    spark: SparkSession,
    data_dir: str,
    pair: tuple[str, str] = PAIR,
    today: date = REPORT_DAY,
    trailing_days: int = panels.TRAILING_DAYS,
    k: int = 20,
) -> DataFrame:
    """Return a pair's top named traders by USD volume over the trailing window."""
    trades = read_table(spark, data_dir, "dex_trades")
    name_labels = read_table(spark, data_dir, "name_labels")
    return with_binary_as_hex(
        panels.top_named_traders(trades, name_labels, pair, today, trailing_days, k)
    )


def block_transfers(
    spark: SparkSession,
    data_dir: str,
    token: str = TOKEN,
    chain: str = CHAIN,
    block: int = SPOT_CHECK_BLOCK,
    source: Source = "provider",
) -> DataFrame:
    """Return all transfers of a token in one block, for spot-checking the source data."""
    transfers = _read_transfers(spark, data_dir, source)
    return with_binary_as_hex(
        panels.get_block_transfers(transfers, token, chain, block)
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    token: str = TOKEN,
    pair: tuple[str, str] = PAIR,
    today: date = REPORT_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all seven panels atomically and return each panel's row count and control total.

    Date ranges are relative to `today`: daily volume and active senders start from the previous
    month, new senders from the current month, and the other panels cover the last few days.
    """
    this_month = today.replace(day=1)
    last_month = (this_month - timedelta(days=1)).replace(day=1)
    six_days_ago = today - timedelta(days=6)
    five_days_ago = today - timedelta(days=5)
    panel_dfs = {
        "daily_volume": daily_volume(spark, data_dir, token, first_month=last_month),
        "top_senders": top_senders(spark, data_dir, token, since=six_days_ago),
        "top_labelled_senders": top_labelled_senders(
            spark, data_dir, token, since=five_days_ago
        ),
        "daily_active_senders": daily_active_senders(
            spark, data_dir, token, last_month
        ),
        "daily_new_senders": daily_new_senders(
            spark, data_dir, token, since=this_month
        ),
        "daily_pair_volume": daily_pair_volume(spark, data_dir, pair, today=today),
        "top_named_traders": top_named_traders(spark, data_dir, pair, today=today),
    }
    dashboard_dir = output_dir or new_staging_path(spark, "dashboard")
    publish_panels(spark, panel_dfs, dashboard_dir)
    return compute_control_totals(read_panels(spark, dashboard_dir))


def dashboard_from_store(
    spark: SparkSession,
    data_dir: str,
    token: str = TOKEN,
    decimals: int = TOKEN_DECIMALS,
    store_dir: str | None = None,
) -> DataFrame:
    """Load a token's new transfers, then compute its daily metrics from the store."""
    store = create_seeded_store(
        spark, data_dir, [TRANSFERS, BLOCK_CACHE, LOAD_LEDGER], store_dir
    )
    load_new_logs(store, create_token_feed(token, decimals), *landed(store, data_dir))
    return panels.compute_daily_metrics(
        _read_transfers(spark, store.root, "store"), token, CHAIN
    )


def _read_transfers(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    if source == "store":
        return with_checked_amounts(Store(spark, data_dir).read(TRANSFERS), TRANSFERS)
    return read_table(spark, data_dir, "token_transfers")
