"""Jobs that run approximate aggregations over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions.hexadecimal import with_binary_as_hex
from chainloom.operators.joins import lookup_join
from chainloom.sketches import estimates
from chainloom.sources.daily import with_month
from chainloom.sources.inputs import read_table
from chainloom.sources.store import Store


def approx_active_senders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store daily sender sketches per token and estimate daily, weekly and monthly senders."""
    table = Store.at(spark, store_dir).table(estimates.SENDER_SKETCHES)
    transfers_df = read_table(spark, data_dir, "token_transfers")
    table.replace(with_month(estimates.daily_sender_sketches(transfers_df)))
    return with_binary_as_hex(estimates.active_senders(table.read()))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of transfer amounts per token and month."""
    return with_binary_as_hex(
        estimates.estimate_amount_quantiles(
            read_table(spark, data_dir, "token_transfers")
        )
    )


def approx_heavy_senders(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find each chain's most frequent senders without computing a count for every address."""
    transfers_df = read_table(spark, data_dir, "token_transfers")
    return with_binary_as_hex(estimates.find_heavy_senders(transfers_df, share))


def approx_token_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many senders each pair of watched tokens has in common."""
    contracts_df = read_table(spark, data_dir, "watched_contracts")
    tokens_df = contracts_df.filter(F.col("kind") == "token").select(
        F.col("address").alias("token_address")
    )
    senders_df = read_table(spark, data_dir, "token_transfers").select(
        "token_address", "from_address"
    )
    return with_binary_as_hex(
        estimates.estimate_sender_overlap(
            lookup_join(senders_df, tokens_df, ["token_address"], "left_semi")
        )
    )
