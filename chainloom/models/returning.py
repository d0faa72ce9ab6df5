"""Predict which senders will send again soon, using recency and frequency features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.utc import DAY_SECONDS, day_bucket
from chainloom.models.scoring import compute_roc_auc, train, with_score, write_report
from chainloom.operators.filters import all_not_null
from chainloom.workspace import stage

_RECENT_DAYS = (7, 28)
_FEATURES = (
    "idle",
    "age",
    "transfers",
    "active_days",
    *[f"active_in_{days}" for days in _RECENT_DAYS],
)


def score_returning_senders(
    transfers: DataFrame,
    cutoff: date,
    model_dir: str,
    horizon_days: int = 14,
    num_train_cutoffs: int = 3,
) -> DataFrame:
    """Return each `sender` seen before the cutoff with its `score` and actual `returned` label.

    The model is trained on `num_train_cutoffs` weekly cutoffs whose horizons all end by `cutoff`,
    so no data from the cutoff onward leaks into the scores. It is saved in `model_dir` with a
    report that compares it to a baseline ranking senders by recency.
    """
    train_cutoffs = [
        cutoff - timedelta(days=horizon_days, weeks=week)
        for week in range(num_train_cutoffs)
    ]
    examples = stage(
        _build_examples(transfers, [cutoff, *train_cutoffs], horizon_days)
    ).rows
    train(examples.filter(F.col("cutoff") < cutoff), _FEATURES, "returned", model_dir)
    test_df = examples.filter(F.col("cutoff") == cutoff).withColumn(
        "recency", -F.col("idle")
    )
    scored = with_score(test_df, model_dir)
    metrics = {
        "auc": compute_roc_auc(scored, "score", "returned"),
        "baseline_auc": compute_roc_auc(test_df, "recency", "returned"),
    }
    write_report(transfers.sparkSession, model_dir, metrics)
    return scored.select("sender", "returned", "score")


def _build_examples(
    transfers: DataFrame, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Build one example per sender and cutoff, with pre-cutoff features and a post-cutoff label."""
    sender_days = (
        transfers.filter(all_not_null("from_address"))
        .groupBy(F.col("from_address").alias("sender"), day_bucket().alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.unix_seconds(F.max("block_time")).alias("latest"),
        )
    )
    days_before = F.datediff("cutoff", "day")
    is_before_cutoff = days_before > 0
    idle_days = F.unix_date("cutoff") - F.col("latest") / DAY_SECONDS
    feature_exprs = [
        F.min(F.when(is_before_cutoff, idle_days)),
        F.max(F.when(is_before_cutoff, days_before)),
        F.sum(F.when(is_before_cutoff, F.col("rows"))),
        F.count_if(is_before_cutoff),
        *[F.count_if(days_before.between(1, days)) for days in _RECENT_DAYS],
    ]
    return (
        sender_days.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy("sender", "cutoff")
        .agg(
            F.bool_or(days_before.between(1 - horizon_days, 0)).alias("returned"),
            *[
                F.log1p(expr).alias(name)
                for name, expr in zip(_FEATURES, feature_exprs, strict=True)
            ],
        )
        .filter(all_not_null("idle"))
    )
