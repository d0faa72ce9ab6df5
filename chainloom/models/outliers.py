"""Score how far each transfer deviates from its sender's profile for that token.

Profiles are additive, so they can be pre-aggregated and a transfer subtracted before it is scored
(leave-one-out). Each score component is a surprisal in nats, where values near 0 are typical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.functions.amounts import sum_or_zero
from chainloom.functions.utc import DAY_SECONDS, period_index
from chainloom.operators.joins import lookup_join
from chainloom.workspace import StagedFrame, stage

# Smoothing prior: each profile starts with this many pseudo-transfers typical of the token.
_PRIOR_WEIGHT = 3.0
_BUCKETS_PER_DAY = 6
# Variance floor, so a small deviation is not extreme for a sender whose amounts are constant.
_MIN_VARIANCE = 0.01

# Join keys are wrapped in structs so that null tokens and addresses still match.
_KEY_COLUMNS = {
    "market": ("blockchain", "token_address"),
    "payer": ("from_address",),
    "payee": ("to_address",),
}
_SENDER = ("market", "payer")
_PAIR = ("market", "payer", "payee")
_OUTPUT_COLUMNS = (
    "blockchain",
    "token_address",
    "tx_hash",
    "log_index",
    "block_time",
    "from_address",
    "to_address",
    "amount_raw",
)


def score_unusual_transfers(transfers: DataFrame) -> DataFrame:
    """Return each transfer with its amount, hour and counterparty scores and their sum, `score`."""
    time_bucket = F.pmod(
        period_index("block_time", DAY_SECONDS // _BUCKETS_PER_DAY), _BUCKETS_PER_DAY
    )
    features = transfers.select(
        *_OUTPUT_COLUMNS,
        *[F.struct(*columns).alias(name) for name, columns in _KEY_COLUMNS.items()],
        F.log1p("amount_raw").alias("size"),
        time_bucket.cast("int").alias("part"),
    )
    pair_stats = stage(features.groupBy(*_PAIR).agg(*_summary_aggregates()))
    one_off_pairs = pair_stats.rows.filter(F.col("rows") == 1).select(
        *_PAIR, F.lit(True).alias("is_one_off")
    )
    flagged = lookup_join(features, pair_stats.narrowed(one_off_pairs), _PAIR)
    scores = {
        "amount_score": _amount_anomaly_score(),
        "hour_score": _hour_anomaly_score(),
        "counterparty_score": _counterparty_anomaly_score(),
    }
    scored = lookup_join(
        flagged, _build_sender_profiles(pair_stats), _SENDER, keys_in=features
    ).withColumns(scores)
    return scored.select(
        *_OUTPUT_COLUMNS, *scores, sum(map(F.col, scores)).alias("score")
    )


def _summary_aggregates() -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.count("size").alias("sizes"),
        sum_or_zero("size").alias("size_sum"),
        sum_or_zero(F.pow("size", 2)).alias("square_sum"),
        *[
            F.count_if(F.col("part") == bucket).alias(f"part{bucket}")
            for bucket in range(_BUCKETS_PER_DAY)
        ],
    ]


def _build_sender_profiles(pair_stats: StagedFrame) -> DataFrame:
    """Roll up pair stats per sender and join the log-amount moments of each chain and token."""
    sums = [F.sum(name).alias(name) for name in pair_stats.rows.drop(*_PAIR).columns]
    one_off_payees = F.count_if(F.col("rows") == 1).alias("one_off_payees")
    sender_stats = pair_stats.rows.groupBy(*_SENDER).agg(one_off_payees, *sums)
    market_stats = pair_stats.rows.groupBy("market").agg(
        F.try_divide(F.sum("size_sum"), F.sum("sizes")).alias("market_size"),
        F.try_divide(F.sum("square_sum"), F.sum("sizes")).alias("market_square"),
    )
    return lookup_join(sender_stats, pair_stats.refined(market_stats), ["market"])


def _amount_anomaly_score() -> Column:
    """Return half the squared z-score of the log amount against the sender's other transfers."""
    log_amount = F.col("size")
    weight = F.col("sizes") - 1 + _PRIOR_WEIGHT
    mean = (
        F.col("size_sum") - log_amount + _PRIOR_WEIGHT * F.col("market_size")
    ) / weight
    mean_square = (
        F.col("square_sum") - log_amount**2 + _PRIOR_WEIGHT * F.col("market_square")
    ) / weight
    variance = F.greatest(mean_square - mean**2, F.lit(_MIN_VARIANCE))
    return F.zeroifnull((log_amount - mean) ** 2 / (2 * variance))


def _hour_anomaly_score() -> Column:
    """Return the smoothed log count ratio of the sender's busiest time-of-day bucket to this one."""
    counts = F.array(*[f"part{bucket}" for bucket in range(_BUCKETS_PER_DAY)])
    return F.log(
        (F.array_max(counts) + _PRIOR_WEIGHT) / (counts[F.col("part")] + _PRIOR_WEIGHT)
    )


def _counterparty_anomaly_score() -> Column:
    """Return the Good-Turing surprisal of a payee the sender paid only once, or 0 for others."""
    inverse_probability = F.col("rows") / F.col("one_off_payees")
    return F.when(F.col("is_one_off"), F.log(inverse_probability)).otherwise(0.0)
