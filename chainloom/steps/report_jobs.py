"""Jobs for individual dashboard panel steps: scans, filters, label joins, aggregates, rankings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chainloom.dashboard import panels
from chainloom.defaults import CHAIN, EXCHANGE, PAIR, REPORT_DAY, TOKEN
from chainloom.functions.hexadecimal import with_binary_as_hex
from chainloom.operators import aggregates, filters
from chainloom.sources.inputs import read_table


def scan_transfers(
    spark: SparkSession, data_dir: str, chain: str | None = CHAIN
) -> DataFrame:
    """Return the provider's transfers for one chain, or for all chains if `chain` is None."""
    transfers = read_table(spark, data_dir, "token_transfers")
    return with_binary_as_hex(
        transfers.filter(filters.on_chain(chain)) if chain else transfers
    )


def scan_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's trades."""
    return with_binary_as_hex(read_table(spark, data_dir, "dex_trades"))


def scan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all owner labels and registered names."""
    owners = read_table(spark, data_dir, "owner_labels")
    names = read_table(spark, data_dir, "name_labels")
    return with_binary_as_hex(owners.unionByName(names, allowMissingColumns=True))


def filter_contract(
    spark: SparkSession, data_dir: str, token: str = TOKEN
) -> DataFrame:
    """Return the provider's transfers of one token across all chains."""
    return with_binary_as_hex(_read_token_transfers(spark, data_dir, token))


def filter_since(
    spark: SparkSession, data_dir: str, since: date = date(2025, 11, 24)
) -> DataFrame:
    """Return the provider's transfers on or after `since`."""
    return with_binary_as_hex(
        read_table(spark, data_dir, "token_transfers").filter(filters.since_day(since))
    )


def filter_trailing(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DAY,
    days: int = panels.TRAILING_DAYS,
) -> DataFrame:
    """Return the trades from `today` and the trailing window before it."""
    return with_binary_as_hex(
        read_table(spark, data_dir, "dex_trades").filter(
            filters.in_trailing_window(today, days)
        )
    )


def filter_venue(
    spark: SparkSession, data_dir: str, chain: str = CHAIN, exchange: str = EXCHANGE
) -> DataFrame:
    """Return the trades for one exchange on one chain."""
    return with_binary_as_hex(
        read_table(spark, data_dir, "dex_trades").filter(
            filters.on_venue(chain, exchange)
        )
    )


def filter_pair(
    spark: SparkSession, data_dir: str, pair: tuple[str, str] = PAIR
) -> DataFrame:
    """Return the trades for one token pair, regardless of symbol order."""
    return with_binary_as_hex(
        read_table(spark, data_dir, "dex_trades").filter(filters.of_pair(pair))
    )


def sum_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total USD volume for each day that has trades."""
    return aggregates.sum_by_day(
        read_table(spark, data_dir, "dex_trades"), "amount_usd", "volume_usd"
    )


def latest_days(
    spark: SparkSession, data_dir: str, days: int = panels.DISPLAY_DAYS
) -> DataFrame:
    """Return the daily USD trade volume for the most recent days."""
    return aggregates.get_latest_days(sum_by_day(spark, data_dir), days)


def count_distinct_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct traders for each day that has trades."""
    return aggregates.count_distinct_by_day(
        read_table(spark, data_dir, "dex_trades"), "tx_from", "traders"
    )


def count_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trader's all-time trade count and USD volume."""
    return with_binary_as_hex(_compute_trader_totals(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top `k` traders by all-time USD volume."""
    return with_binary_as_hex(
        aggregates.top_k(
            _compute_trader_totals(spark, data_dir), "volume_usd", ["tx_from"], k
        )
    )


def join_name_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time totals for traders with a registered name, one row per name."""
    names = read_table(spark, data_dir, "name_labels")
    return with_binary_as_hex(
        panels.join_name_labels(_compute_trader_totals(spark, data_dir), names)
    )


def join_owner_labels(
    spark: SparkSession,
    data_dir: str,
    token: str = TOKEN,
    chain: str = CHAIN,
    since: date = date(2025, 11, 25),
) -> DataFrame:
    """Return totals for a token's labelled senders from `since` onward, one row per label."""
    sender_totals = panels.compute_sender_totals(
        read_table(spark, data_dir, "token_transfers"), token, chain, since
    )
    labels = read_table(spark, data_dir, "owner_labels")
    return with_binary_as_hex(panels.join_owner_labels(sender_totals, labels, chain))


def first_seen(
    spark: SparkSession, data_dir: str, token: str = TOKEN, chain: str = CHAIN
) -> DataFrame:
    """Return the first and last active day of each sender of a token."""
    return with_binary_as_hex(
        aggregates.first_seen(_read_token_transfers(spark, data_dir, token, chain))
    )


def cohort_sizes(
    spark: SparkSession, data_dir: str, token: str = TOKEN, chain: str = CHAIN
) -> DataFrame:
    """Count a token's first-time senders for each day of its history."""
    return aggregates.count_by_cohort(
        first_seen(spark, data_dir, token, chain), "senders"
    )


def _read_token_transfers(
    spark: SparkSession, data_dir: str, token: str, chain: str | None = None
) -> DataFrame:
    return read_table(spark, data_dir, "token_transfers").filter(
        filters.of_token(token, chain)
    )


def _compute_trader_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = read_table(spark, data_dir, "dex_trades")
    return aggregates.count_sum_by_key(trades, ["tx_from"], "amount_usd", "volume_usd")
