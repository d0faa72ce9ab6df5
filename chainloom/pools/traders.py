"""Trader attribution, trader rankings and exchange market share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainloom.functions.amounts import USD_TOTAL, sum_or_zero
from chainloom.functions.utc import day_bucket, week_bucket
from chainloom.operators.aggregates import count_sum_by_key, top_k_per_group
from chainloom.operators.dedup import min_row_per_key
from chainloom.operators.filters import all_not_null
from chainloom.operators.joins import lookup_join
from chainloom.operators.labels import min_name_per_address
from chainloom.sources.store import EVENT_KEY


def attribute_swaps(
    swaps: DataFrame, trades: DataFrame, name_labels: DataFrame
) -> DataFrame:
    """Enrich each swap with the trader, name and USD value of its same-chain trade, if any.

    The swap's sender is usually a router, so it is never used as a fallback for the trader. Trades
    are deduplicated per event by highest USD amount, with ties broken by lowest trader address.
    """
    dedup_order = [
        F.isnull("amount_usd"),
        -F.col("amount_usd"),
        F.isnull("tx_from"),
        "tx_from",
    ]
    names = min_name_per_address(name_labels, "tx_from")
    named_trades = lookup_join(
        trades.select(*EVENT_KEY, "tx_from", "amount_usd"), names, ["tx_from"]
    )
    deduped_trades = min_row_per_key(named_trades, EVENT_KEY, dedup_order).withColumn(
        "matched", F.lit(True)
    )
    return swaps.join(deduped_trades, list(EVENT_KEY), "left").select(
        *EVENT_KEY,
        "pool_address",
        F.isnotnull("matched").alias("matched"),
        "tx_from",
        "name",
        "amount_usd",
    )


def rank_daily_top_traders(
    trades: DataFrame, name_labels: DataFrame, k: int
) -> DataFrame:
    """Return each day's top `k` traders by USD volume, with their names where available."""
    keys = [day_bucket().alias("day"), "tx_from"]
    totals = count_sum_by_key(
        trades.filter(all_not_null("tx_from")), keys, "amount_usd", "volume_usd"
    )
    top_traders = top_k_per_group(totals, "day", "volume_usd", ["tx_from"], k)
    volume = F.col("volume_usd").cast(USD_TOTAL)
    return top_traders.join(
        min_name_per_address(name_labels, "tx_from"), "tx_from", "left"
    ).select("day", "place", "tx_from", "name", "tx_count", volume)


def compute_market_share(trades: DataFrame) -> DataFrame:
    """Compute weekly trades, traders, USD volume and volume share per exchange on each chain."""
    weekly = trades.groupBy(
        week_bucket().alias("week_start"), "blockchain", "project"
    ).agg(
        F.count("*").alias("trades"),
        F.count_distinct("tx_from").alias("traders"),
        sum_or_zero("amount_usd").cast(USD_TOTAL).alias("volume_usd"),
    )
    chain_volume = F.sum("volume_usd").over(
        Window.partitionBy("week_start", "blockchain")
    )
    share = F.try_divide(
        F.col("volume_usd").cast("double"), chain_volume.cast("double")
    )
    return weekly.withColumn("volume_share", share)
