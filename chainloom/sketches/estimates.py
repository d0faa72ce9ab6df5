"""Approximate distinct counts, quantiles, heavy hitters and overlaps using mergeable sketches.

Each task aggregates its own rows first, so only the sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.utc import day_bucket
from chainloom.operators.filters import all_not_null
from chainloom.operators.ordered import with_row_number
from chainloom.operators.projections import explode_structs, build_struct
from chainloom.sources.schemas import BYTES, DATE, schema
from chainloom.sources.table import TableSpec

# 2^14 registers or samples give a standard error of about 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / 10,000.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A frequent-items sketch has a maximum error of 3.5 / counters of the row count: here share / 16.
_COUNTERS_PER_SHARE = 56

SENDER_SKETCHES = TableSpec(
    "daily_sender_sketches",
    schema(token_address=BYTES, day=DATE, sketch=BYTES, month=DATE),
    key=("token_address", "day"),
    partition_by="month",
)


def daily_sender_sketches(transfers_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of senders per token and day, each up to about 16 kB."""
    return (
        transfers_df.filter(all_not_null("token_address", "from_address"))
        .groupBy("token_address", day_bucket().alias("day"))
        .agg(F.hll_sketch_agg("from_address", _SKETCH_BITS).alias("sketch"))
    )


def active_senders(sketches_df: DataFrame) -> DataFrame:
    """Estimate each token's daily, weekly and monthly distinct senders from daily sketches."""
    periods = explode_structs(
        build_struct(grain=F.lit("day"), period_start="day"),
        *[
            build_struct(grain=F.lit(grain), period_start=F.trunc("day", grain))
            for grain in ("week", "month")
        ],
    )
    return (
        sketches_df.select("token_address", "sketch", periods)
        .groupBy("token_address", "grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("senders"))
    )


def estimate_amount_quantiles(transfers_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of raw amounts per chain, token and month."""
    amount = F.col("amount_raw").cast("double")
    quantiles = F.percentile_approx(
        amount, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        transfers_df.filter(all_not_null("token_address", "amount_raw"))
        .groupBy("blockchain", "token_address", "block_month")
        .agg(
            F.count("*").alias("transfers"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def find_heavy_senders(transfers_df: DataFrame, share: float) -> DataFrame:
    """Return all senders with at least `share` of a chain's transfers, and none below share / 2."""
    num_candidates = int(2 / share)
    num_counters = int(_COUNTERS_PER_SHARE / share)
    top_senders = F.call_function(
        "approx_top_k",
        F.hex("from_address"),
        F.lit(num_candidates),
        F.lit(num_counters),
    )
    return (
        transfers_df.filter(all_not_null("from_address"))
        .groupBy("blockchain")
        .agg(F.count("*").alias("chain_rows"), top_senders.alias("frequent"))
        .select(
            "blockchain",
            "chain_rows",
            F.inline("frequent").alias("sender", "transfers"),
        )
        .filter(F.col("transfers") >= 0.75 * share * F.col("chain_rows"))
        .select(
            "blockchain", F.unhex("sender").alias("sender"), "transfers", "chain_rows"
        )
    )


def estimate_sender_overlap(transfers_df: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the sender sets for each pair of tokens.

    The result has one row per pair, so filter the input to the tokens of interest. The self-join
    runs on one theta sketch per token, never on individual transfers or senders.
    """
    sketches_df = (
        transfers_df.filter(all_not_null("token_address", "from_address"))
        .groupBy("token_address")
        .agg(F.theta_sketch_agg("from_address", _SKETCH_BITS).alias("sketch"))
    )
    numbered_df = with_row_number(sketches_df, ["token_address"], "place")
    left_df = numbered_df.toDF("token_a", "sketch_a", "place")
    right_df = numbered_df.filter(F.col("place") > 0).select(
        F.col("token_address").alias("token_b"),
        F.col("sketch").alias("sketch_b"),
        F.explode(F.sequence(F.lit(0), F.col("place") - 1)).alias("place"),
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", _SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return left_df.join(right_df, "place").select(
        "token_a",
        "token_b",
        union_size.alias("either_senders"),
        F.least(intersection_size, union_size).alias("shared_senders"),
    )
