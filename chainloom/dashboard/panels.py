"""Dashboard panel queries, which accept transfers from either a provider or the store.

Amounts are in raw units. Duplicates, zero amounts and self-transfers are all included.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainloom.functions.amounts import USD_TOTAL
from chainloom.functions.utc import day_bucket
from chainloom.operators.aggregates import (
    count_by_cohort,
    count_distinct_by_day,
    count_sum_by_key,
    first_seen,
    get_latest_days,
    sum_by_day,
    top_k,
)
from chainloom.operators.filters import (
    of_pair,
    of_token,
    on_chain,
    on_venue,
    since_day,
    since_month,
    in_trailing_window,
)

DISPLAY_DAYS = 30
TRAILING_DAYS = 7


def daily_volume(
    transfers: DataFrame,
    token: str,
    chain: str,
    first_month: date,
    days: int = DISPLAY_DAYS,
) -> DataFrame:
    """Compute a token's daily volume for the most recent days."""
    filtered_df = transfers.filter(of_token(token, chain) & since_month(first_month))
    return get_latest_days(sum_by_day(filtered_df, "amount_raw", "volume_usdc"), days)


def compute_sender_totals(
    transfers: DataFrame, token: str, chain: str, since: date
) -> DataFrame:
    """Compute `total_sent` and `tx_count` (a count of transfers, not transactions) per sender."""
    filtered_df = transfers.filter(of_token(token, chain) & since_day(since))
    return count_sum_by_key(
        filtered_df, [F.col("from_address").alias("sender")], "amount_raw", "total_sent"
    )


def top_senders(
    transfers: DataFrame, token: str, chain: str, since: date, k: int = 20
) -> DataFrame:
    """Return a token's top `k` senders by volume."""
    return top_k(
        compute_sender_totals(transfers, token, chain, since),
        "total_sent",
        ["sender"],
        k,
    )


def top_labelled_senders(
    transfers: DataFrame,
    owner_labels: DataFrame,
    token: str,
    chain: str,
    since: date,
    k: int = 30,
) -> DataFrame:
    """Return a token's top labelled senders by volume, one row per sender and distinct label."""
    labelled_df = join_owner_labels(
        compute_sender_totals(transfers, token, chain, since), owner_labels, chain
    )
    return top_k(
        labelled_df, "total_sent", ["sender", "account_owner", "contract_name"], k
    )


def daily_active_senders(
    transfers: DataFrame, token: str, first_month: date, days: int = DISPLAY_DAYS
) -> DataFrame:
    """Count a token's distinct senders per day across all chains, for the most recent days."""
    filtered_df = transfers.filter(of_token(token) & since_month(first_month))
    return get_latest_days(
        count_distinct_by_day(filtered_df, "from_address", "daily_active_senders"), days
    )


def daily_new_senders(
    transfers: DataFrame, token: str, chain: str, since: date, days: int = DISPLAY_DAYS
) -> DataFrame:
    """Count a token's first-time senders per day.

    Scans the full history, since filtering transfers by date would count returning senders as new.
    """
    senders = first_seen(transfers.filter(of_token(token, chain))).filter(
        F.col("first_day") >= since
    )
    return get_latest_days(
        count_by_cohort(senders, "new_senders_that_day"), days, "first_day"
    )


def daily_pair_volume(
    trades: DataFrame,
    pair: tuple[str, str],
    chain: str,
    exchange: str,
    today: date,
    trailing_days: int = TRAILING_DAYS,
    days: int = DISPLAY_DAYS,
) -> DataFrame:
    """Compute a pair's daily USD volume on one exchange for `today` and the trailing days."""
    filtered_df = trades.filter(
        of_pair(pair)
        & on_venue(chain, exchange)
        & in_trailing_window(today, trailing_days)
    )
    return _widen_usd_precision(
        get_latest_days(sum_by_day(filtered_df, "amount_usd", "volume_usd"), days)
    )


def top_named_traders(
    trades: DataFrame,
    name_labels: DataFrame,
    pair: tuple[str, str],
    today: date,
    trailing_days: int = TRAILING_DAYS,
    k: int = 20,
) -> DataFrame:
    """Return a pair's top named traders across chains and exchanges, one row per trader name."""
    filtered_df = trades.filter(
        of_pair(pair) & in_trailing_window(today, trailing_days)
    )
    trader_totals = count_sum_by_key(
        filtered_df, ["tx_from"], "amount_usd", "volume_usd"
    )
    return _widen_usd_precision(
        top_k(
            join_name_labels(trader_totals, name_labels),
            "volume_usd",
            ["tx_from", "name"],
            k,
        )
    )


def get_block_transfers(
    transfers: DataFrame, token: str, chain: str, block: int
) -> DataFrame:
    """Return all transfers of a token in one block."""
    return transfers.filter(of_token(token, chain) & (F.col("block_number") == block))


def compute_daily_metrics(transfers: DataFrame, token: str, chain: str) -> DataFrame:
    """Compute a token's daily transfer count, volume, and active and new senders in one scan."""
    daily_sender_totals = (
        transfers.filter(of_token(token, chain))
        .groupBy("from_address", day_bucket().alias("day"))
        .agg(F.count("*").alias("transfers"), F.sum("amount_raw").alias("volume"))
        .withColumn("first_day", F.min("day").over(Window.partitionBy("from_address")))
    )
    return daily_sender_totals.groupBy("day").agg(
        F.sum("transfers").alias("transfers"),
        F.sum("volume").alias("volume_usdc"),
        F.count("*").alias("active_senders"),
        F.count_if(F.col("first_day") == F.col("day")).alias("new_senders"),
    )


def join_owner_labels(
    sender_totals: DataFrame, owner_labels: DataFrame, chain: str
) -> DataFrame:
    """Join sender totals to the chain's owner labels, dropping unlabelled senders."""
    labels = owner_labels.filter(on_chain(chain)).withColumnRenamed("address", "sender")
    return _aggregate_by_label(sender_totals, labels, "sender")


def join_name_labels(trader_totals: DataFrame, name_labels: DataFrame) -> DataFrame:
    """Join trader totals to registered names, dropping unnamed traders."""
    return _aggregate_by_label(
        trader_totals, name_labels.withColumnRenamed("address", "tx_from"), "tx_from"
    )


def _aggregate_by_label(
    totals: DataFrame, labels: DataFrame, join_key: str
) -> DataFrame:
    """Compute totals per label, equivalent to joining the raw rows to labels and then grouping.

    Both sides are pre-aggregated to avoid skew, so a hot address enters the join as a single row.
    A label that appears n times multiplies the totals by n.
    """
    measure_names = [name for name in totals.columns if name != join_key]
    label_counts = labels.groupBy(*labels.columns).agg(F.count("*").alias("listings"))
    scaled_measures = [
        (F.col(name) * F.col("listings")).alias(name) for name in measure_names
    ]
    return totals.join(label_counts, join_key).select(*labels.columns, *scaled_measures)


def _widen_usd_precision(df: DataFrame) -> DataFrame:
    return df.withColumn("volume_usd", F.col("volume_usd").cast(USD_TOTAL))
