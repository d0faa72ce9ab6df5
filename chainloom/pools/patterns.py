"""Detect MEV trading patterns: sandwich attacks and cyclic arbitrage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainloom.functions.amounts import exact_negate
from chainloom.operators.filters import all_not_null
from chainloom.operators.joins import lookup_join
from chainloom.operators.ordered import OrderedRows
from chainloom.operators.projections import explode_structs, build_struct
from chainloom.pools.prices import SWAP_ORDER


def find_sandwich_swaps(swaps: DataFrame) -> DataFrame:
    """Find swaps directly between an attacker's front-run and back-run in one pool and block."""
    swap_cols = ["block_number", "tx_hash", "recipient", "amount0_raw", "amount1_raw"]
    victim = F.struct(*swap_cols)
    front = F.col("front")
    back = F.col("back")
    candidates = (
        OrderedRows.of(
            swaps.select("pool_address", "log_index", *swap_cols),
            ["pool_address"],
            SWAP_ORDER,
        )
        .last_before("front", victim)
        .following("back", victim)
        .rows
    )
    direction = F.sign(victim.amount0_raw)
    is_sandwiched = (
        (front.block_number == back.block_number)
        & (
            F.size(
                F.array_distinct(F.array(front.tx_hash, victim.tx_hash, back.tx_hash))
            )
            == 3
        )
        & (front.recipient == back.recipient)
        & (front.recipient != victim.recipient)
        & (F.sign(front.amount0_raw) * direction > 0)
        & (F.sign(back.amount0_raw) * direction < 0)
    )
    return candidates.filter(is_sandwiched).select(
        "tx_hash",
        "log_index",
        "pool_address",
        front.recipient.alias("attacker"),
        front.tx_hash.alias("front_tx"),
        back.tx_hash.alias("back_tx"),
        exact_negate(front.amount0_raw + back.amount0_raw).alias("gain0_raw"),
        exact_negate(front.amount1_raw + back.amount1_raw).alias("gain1_raw"),
    )


def find_cyclic_arbitrage(swaps: DataFrame, watched_contracts: DataFrame) -> DataFrame:
    """Find cyclic arbitrage transactions across watched pools, with their profit per token.

    Each transaction is first aggregated to one row per pool, so window partitions are bounded by
    the size of the watch list regardless of the number of swaps.
    """
    pools = watched_contracts.filter(all_not_null("token0", "token1")).select(
        F.col("address").alias("pool_address"), "token0", "token1"
    )

    def aggregate_leg(side: int) -> Column:
        amount = F.col(f"amount{side}_raw")
        return build_struct(
            token_address=f"token{side}",
            paid=F.sum(amount),
            goes_in=F.bool_or(amount > 0),
            comes_out=F.bool_or(amount < 0),
        ).alias(f"leg{side}")

    tx_window = Window.partitionBy("tx_hash")
    return (
        lookup_join(swaps, pools, ["pool_address"], "inner")
        .groupBy("tx_hash", *pools.columns)
        .agg(aggregate_leg(0), aggregate_leg(1))
        .withColumn("pools", F.count("*").over(tx_window))
        .filter(F.col("pools") >= 2)
        .select("tx_hash", "pools", explode_structs(F.col("leg0"), F.col("leg1")))
        .groupBy("tx_hash", "token_address", "pools")
        .agg(
            exact_negate(F.sum("paid")).alias("gain_raw"),
            (F.bool_or("goes_in") & F.bool_or("comes_out")).alias("both_ways"),
        )
        .withColumn("is_cycle", F.bool_and("both_ways").over(tx_window))
        .filter("is_cycle")
        .drop("both_ways", "is_cycle")
    )
