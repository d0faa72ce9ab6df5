"""Price metrics derived from swap events, each of which records the post-swap pool state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.functions import ColumnOrName, as_column
from chainloom.functions.amounts import exact_abs
from chainloom.functions.hexadecimal import address_literal
from chainloom.functions.utc import DAY_MICROS, DAY_SECONDS, hour_bucket, period_index
from chainloom.operators.filters import all_not_null, of_pool
from chainloom.operators.joins import lookup_join
from chainloom.operators.ordered import OrderedRows

SWAP_ORDER = ("block_number", "log_index", "tx_hash")


def raw_price(sqrt_price_x96: ColumnOrName) -> Column:
    """Convert `sqrt_price_x96` to a price in raw token1 units per raw token0 unit."""
    return F.pow(as_column(sqrt_price_x96).cast("double") / 2.0**96, 2)


def compute_price_scales(watched_contracts: DataFrame) -> DataFrame:
    """Compute the `scale` from raw to decimal-adjusted prices for pools with known decimals."""
    tokens = watched_contracts.filter(all_not_null("decimals")).select(
        "address", "decimals"
    )
    return (
        watched_contracts.select(
            F.col("address").alias("pool_address"), "token0", "token1"
        )
        .join(tokens.toDF("token0", "decimals0"), "token0")
        .join(tokens.toDF("token1", "decimals1"), "token1")
        .select(
            "pool_address",
            F.pow(10.0, F.col("decimals0") - F.col("decimals1")).alias("scale"),
        )
    )


def compute_hourly_candles(swaps: DataFrame, watched_contracts: DataFrame) -> DataFrame:
    """Compute decimal-adjusted OHLC prices and raw volume per watched pool and hour."""
    price = raw_price("sqrt_price_x96")
    sort_key = F.struct(*SWAP_ORDER)
    ohlc_aggs = {
        "open_price": F.min_by(price, sort_key),
        "high_price": F.max(price),
        "low_price": F.min(price),
        "close_price": F.max_by(price, sort_key),
    }
    candles = swaps.groupBy("pool_address", hour_bucket().alias("hour_start")).agg(
        *[value.alias(name) for name, value in ohlc_aggs.items()],
        F.count("*").alias("swaps"),
        F.sum(exact_abs("amount0_raw")).alias("volume0_raw"),
    )
    scaled = {name: F.col(name) * F.col("scale") for name in ohlc_aggs}
    return (
        candles.join(compute_price_scales(watched_contracts), "pool_address")
        .withColumns(scaled)
        .drop("scale")
    )


def compute_time_weighted_ticks(swaps: DataFrame) -> DataFrame:
    """Compute the time-weighted mean tick per pool and calendar day.

    A tick applies until the pool's next swap, even across day boundaries. The final tick applies
    until the end of its day.
    """
    order_by = ["block_time", *SWAP_ORDER]
    ordered_swaps = OrderedRows.of(
        swaps.select("pool_address", *order_by, "tick"), ["pool_address"], order_by
    )
    first_day = period_index("block_time", DAY_SECONDS)
    last_day = period_index(F.coalesce("next_time", "block_time"), DAY_SECONDS)
    daily_intervals = ordered_swaps.following(
        "next_time", "block_time"
    ).rows.withColumn("day", F.explode(F.sequence(first_day, last_day)))
    day_start = F.col("day") * DAY_MICROS
    interval_start = F.greatest(F.unix_micros("block_time"), day_start)
    duration = (
        F.least(F.unix_micros("next_time"), day_start + DAY_MICROS) - interval_start
    )
    return (
        daily_intervals.groupBy("pool_address", "day")
        .agg(
            (F.sum(F.col("tick").cast("double") * duration) / F.sum(duration)).alias(
                "mean_tick"
            ),
            F.count_if(F.col("day") == first_day).alias("swaps"),
        )
        .withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))
    )


def compute_price_impact(swaps: DataFrame) -> DataFrame:
    """Compute each swap's tick change and price ratio relative to the pool's previous swap."""
    state = F.struct(
        "tick", F.col("sqrt_price_x96").cast("double").alias("root")
    ).alias("state")
    ordered_swaps = OrderedRows.of(
        swaps.select("pool_address", *SWAP_ORDER, state), ["pool_address"], SWAP_ORDER
    )
    return ordered_swaps.last_before("before", "state").rows.select(
        "tx_hash",
        "log_index",
        "pool_address",
        (F.col("state.tick").cast("long") - F.col("before.tick")).alias("tick_change"),
        F.pow(F.try_divide("state.root", "before.root"), 2).alias("price_ratio"),
    )


def with_asof_price(events: DataFrame, swaps: DataFrame, pool: str) -> DataFrame:
    """Add a pool's latest `price_block` and raw `price` at each event's block via an as-of join.

    Both sides are reduced to one row per block before sorting. The forward-filled prices are then
    joined back to the events on block number.
    """
    quotes = swaps.filter(of_pool(pool) & (F.col("sqrt_price_x96") > 0)).select(
        "pool_address",
        "block_number",
        F.struct(*SWAP_ORDER, "sqrt_price_x96").alias("quote"),
    )
    event_blocks = events.select(
        address_literal(pool).alias("pool_address"), "block_number"
    ).distinct()
    blocks = (
        quotes.unionByName(event_blocks, allowMissingColumns=True)
        .groupBy("pool_address", "block_number")
        .agg(F.max("quote").alias("quote"))
    )
    ordered_blocks = OrderedRows.of(blocks, ["pool_address"], ["block_number"])
    latest_quote = F.coalesce("quote", "earlier")
    block_prices = ordered_blocks.last_before("earlier", "quote").rows.select(
        "block_number",
        latest_quote.block_number.alias("price_block"),
        raw_price(latest_quote.sqrt_price_x96).alias("price"),
    )
    return lookup_join(events, block_prices, ["block_number"])
