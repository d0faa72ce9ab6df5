"""Jobs that build pool and exchange reports from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.defaults import CHAIN, EXCHANGE, PAIR, POOL, TOKEN_DECIMALS
from chainloom.functions.hexadecimal import address_literal, with_binary_as_hex
from chainloom.operators.filters import of_pair, on_chain, on_venue
from chainloom.pools import fees, patterns, prices, traders
from chainloom.sources.inputs import read_table


def pool_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly OHLCV candles for every watched pool."""
    swaps = read_table(spark, data_dir, "uniswap_v3_swaps")
    return with_binary_as_hex(
        prices.compute_hourly_candles(
            swaps, read_table(spark, data_dir, "watched_contracts")
        )
    )


def pool_time_weighted_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's daily time-weighted mean tick, a price robust to short-lived spikes."""
    swaps = read_table(spark, data_dir, "uniswap_v3_swaps")
    return with_binary_as_hex(prices.compute_time_weighted_ticks(swaps))


def pool_daily_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's daily inflow and fee revenue in both of its tokens."""
    swaps = read_table(spark, data_dir, "uniswap_v3_swaps")
    return with_binary_as_hex(
        fees.compute_daily_fees(swaps, read_table(spark, data_dir, "watched_contracts"))
    )


def swap_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price impact of each swap on its pool."""
    return with_binary_as_hex(
        prices.compute_price_impact(read_table(spark, data_dir, "uniswap_v3_swaps"))
    )


def sandwich_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find swaps sandwiched between another party's front-run and back-run trades."""
    return with_binary_as_hex(
        patterns.find_sandwich_swaps(read_table(spark, data_dir, "uniswap_v3_swaps"))
    )


def cyclic_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cyclic arbitrage transactions across multiple pools, with their profit per token."""
    swaps = read_table(spark, data_dir, "uniswap_v3_swaps")
    watched_contracts = read_table(spark, data_dir, "watched_contracts")
    return with_binary_as_hex(patterns.find_cyclic_arbitrage(swaps, watched_contracts))


def attribute_swaps(
    spark: SparkSession, data_dir: str, chain: str = CHAIN
) -> DataFrame:
    """Enrich each stored swap with the originating trader, name and USD value from the provider."""
    swaps = read_table(spark, data_dir, "uniswap_v3_swaps")
    trades = read_table(spark, data_dir, "dex_trades").filter(on_chain(chain))
    name_labels = read_table(spark, data_dir, "name_labels")
    return with_binary_as_hex(traders.attribute_swaps(swaps, trades, name_labels))


def transfers_in_usd(
    spark: SparkSession,
    data_dir: str,
    pool: str = POOL,
    chain: str = CHAIN,
    usd_decimals: int = TOKEN_DECIMALS,
) -> DataFrame:
    """Value transfers of a pool's token1 in USD, using the pool price as of each transfer's block.

    Assumes that the pool's token0 is worth one USD.
    """
    watched_contracts = read_table(spark, data_dir, "watched_contracts")
    token1 = (
        watched_contracts.filter(F.col("address") == address_literal(pool))
        .select("token1")
        .scalar()
    )
    columns = ["tx_hash", "log_index", "block_number", "amount_raw"]
    transfers = read_table(spark, data_dir, "token_transfers")
    token1_transfers = transfers.filter(
        on_chain(chain) & (F.col("token_address") == token1)
    ).select(*columns)
    swaps = read_table(spark, data_dir, "uniswap_v3_swaps")
    amount_usd = (
        F.col("amount_raw").cast("double") / F.col("price") / 10.0**usd_decimals
    )
    priced = prices.with_asof_price(token1_transfers, swaps, pool)
    return with_binary_as_hex(
        priced.select(*columns, "price_block", amount_usd.alias("amount_usd"))
    )


def daily_top_traders(
    spark: SparkSession,
    data_dir: str,
    pair: tuple[str, str] = PAIR,
    chain: str = CHAIN,
    exchange: str = EXCHANGE,
    k: int = 20,
) -> DataFrame:
    """Rank the daily top traders of a pair on one exchange, including unlabelled addresses."""
    market_filter = of_pair(pair) & on_venue(chain, exchange)
    trades = read_table(spark, data_dir, "dex_trades").filter(market_filter)
    name_labels = read_table(spark, data_dir, "name_labels")
    return with_binary_as_hex(traders.rank_daily_top_traders(trades, name_labels, k))


def exchange_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exchange's weekly trade count, trader count and USD volume share per chain."""
    return traders.compute_market_share(read_table(spark, data_dir, "dex_trades"))
