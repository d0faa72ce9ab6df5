"""Token flows aggregated by address, day, owner and transaction.

Window functions run on data pre-aggregated to one row per address and day. This limits skew:
even the busiest address contributes at most one row per day to a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainloom.defaults import ZERO_ADDRESS
from chainloom.functions.amounts import AMOUNT, sum_or_zero
from chainloom.functions.hexadecimal import address_literal
from chainloom.functions.utc import day_bucket
from chainloom.operators.aggregates import fill_missing_days
from chainloom.operators.filters import all_not_null
from chainloom.operators.labels import with_owners
from chainloom.operators.projections import explode_structs, build_struct
from chainloom.workspace import stage

UNLABELLED = "(unlabelled)"


def explode_transfer_sides() -> Column:
    """Explode each transfer into a `sent` row and a `received` row, each with its `address`.

    Use the returned expression in a `select`.
    """
    null_amount = F.lit(None).cast(AMOUNT)
    return explode_structs(
        build_struct(address="from_address", sent="amount_raw", received=null_amount),
        build_struct(address="to_address", sent=null_amount, received="amount_raw"),
    )


def _sum_net_flow() -> Column:
    return sum_or_zero("received") - sum_or_zero("sent")


def net_flows(transfers: DataFrame) -> DataFrame:
    """Compute received, sent and net amounts per chain, token and address."""
    valid_transfers = transfers.filter(
        all_not_null("token_address", "from_address", "to_address", "amount_raw")
    )
    return (
        valid_transfers.select("blockchain", "token_address", explode_transfer_sides())
        .groupBy("blockchain", "token_address", "address")
        .agg(
            sum_or_zero("received").alias("received_raw"),
            sum_or_zero("sent").alias("sent_raw"),
            _sum_net_flow().alias("net_raw"),
        )
    )


def daily_balances(transfers: DataFrame) -> DataFrame:
    """Compute flows and the closing `balance` per token, address and day with a transfer.

    Balances start at 0, so they can be negative when the history lacks an opening balance.
    """
    address_window = Window.partitionBy("token_address", "address").orderBy("day")
    return (
        transfers.select(
            "token_address", day_bucket().alias("day"), explode_transfer_sides()
        )
        .groupBy("token_address", "address", "day")
        .agg(
            F.sum("received").alias("received"),
            F.sum("sent").alias("sent"),
            _sum_net_flow().alias("net_change"),
        )
        .withColumn("balance", F.sum("net_change").over(address_window))
    )


def daily_supply_and_holders(transfers: DataFrame) -> DataFrame:
    """Compute minted and burned amounts, net supply and holder count per token and calendar day.

    The holder count is a running sum of balances crossing zero, so inactive holders add no rows.
    """
    is_zero_address = F.col("address") == address_literal(ZERO_ADDRESS)
    is_holder = F.col("balance") > 0
    was_holder = F.col("balance") > F.col("net_change")
    daily_deltas = (
        daily_balances(transfers)
        .groupBy("token_address", "day")
        .agg(
            F.sum(F.when(is_zero_address, F.col("sent"))).alias("minted"),
            F.sum(F.when(is_zero_address, F.col("received"))).alias("burned"),
            F.sum(
                F.when(~is_zero_address, is_holder.cast("int") - was_holder.cast("int"))
            ).alias("joined"),
        )
    )
    cumulative_window = Window.partitionBy("token_address").orderBy("day")
    return fill_missing_days(daily_deltas, ["token_address"]).select(
        "token_address",
        "day",
        "minted",
        "burned",
        F.sum(F.col("minted") - F.col("burned"))
        .over(cumulative_window)
        .alias("net_supply"),
        F.sum("joined").over(cumulative_window).alias("holders"),
    )


def owner_flows(transfers: DataFrame, owners: DataFrame) -> DataFrame:
    """Compute monthly transfer count and volume between owners, assuming one owner per address."""
    owner_cols = [
        F.coalesce(name, F.lit(UNLABELLED)).alias(name)
        for name in ("from_owner", "to_owner")
    ]
    projected = transfers.select(
        "block_month", "from_address", "to_address", "amount_raw"
    )
    return (
        with_owners(projected, stage(owners))
        .groupBy("block_month", *owner_cols)
        .agg(F.count("*").alias("transfers"), F.sum("amount_raw").alias("volume_raw"))
    )


def netted_daily_volume(transfers: DataFrame) -> DataFrame:
    """Compute one token's daily volume, both gross and net of hops within each transaction."""
    per_address = (
        transfers.select(day_bucket().alias("day"), "tx_hash", explode_transfer_sides())
        .groupBy("day", "tx_hash", "address")
        .agg(
            F.count("sent").alias("transfers"),
            F.sum("sent").alias("gross"),
            _sum_net_flow().alias("net"),
        )
    )
    return per_address.groupBy("day").agg(
        F.count_distinct("tx_hash").alias("transactions"),
        F.sum("transfers").alias("transfers"),
        F.sum("gross").alias("gross_raw"),
        F.sum(F.greatest("net", F.lit(0))).alias("net_raw"),
    )
