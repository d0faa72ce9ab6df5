"""Forecast daily transfer counts per token.

Most series are too sparse to estimate their own trend or weekly seasonality, so both are fitted
on the total of all series. That total is then allocated top-down by each series' recent share.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.functions.amounts import sum_or_zero
from chainloom.models.scoring import write_report
from chainloom.operators.projections import build_struct
from chainloom.tokens.activity import SERIES_KEY, daily_transfer_counts
from chainloom.workspace import stage

_DAYS_PER_WEEK = 7
# Training uses the full history, with exponential decay. Half-lives for the shares and the trend:
_HALF_LIFE_DAYS = 21
_TREND_HALF_LIFE_DAYS = 12 * _DAYS_PER_WEEK
_BASELINE_WEEKS = 4
_FIT_ITERATIONS = 20
# The median minimizes absolute error, and for count data it lies about this far below the mean.
_MEDIAN_OFFSET = 1 / 6


def forecast_week(transfers: DataFrame, start: date, model_dir: str) -> DataFrame:
    """Return `forecast` and `actual` counts per chain, token and `day` for the week from `start`.

    Only days before `start` are used for training. A report in `model_dir` compares the total
    absolute error to a baseline that averages the same weekday over the previous four weeks.
    """
    offset = F.col("offset")
    count = F.col("transfers")
    counts = daily_transfer_counts(transfers)
    daily = stage(counts.withColumn("offset", F.datediff("day", F.lit(start)))).rows
    history = daily.filter(offset < 0)
    weights, forecast_totals = _fit_weights_and_totals(
        dict(history.groupBy(offset).agg(F.sum(count)).collect())
    )
    share = sum_or_zero(count * F.get(F.lit(weights), offset + len(weights)))

    def forecast_day(days_ahead: int) -> Column:
        baseline_offsets = [
            days_ahead - _DAYS_PER_WEEK * weeks
            for weeks in range(1, _BASELINE_WEEKS + 1)
        ]
        return build_struct(
            day=F.date_add(F.lit(start), days_ahead),
            actual=sum_or_zero(F.when(offset == days_ahead, count)),
            forecast=F.greatest(
                share * forecast_totals[days_ahead] - _MEDIAN_OFFSET, F.lit(0.0)
            ),
            baseline=sum_or_zero(F.when(offset.isin(baseline_offsets), count))
            / _BASELINE_WEEKS,
        )

    forecasts = (
        daily.groupBy(*SERIES_KEY)
        .agg(
            F.min(offset).alias("first"),
            F.array(*map(forecast_day, range(_DAYS_PER_WEEK))).alias("week"),
        )
        .filter(F.col("first") < 0)
        .select(*SERIES_KEY, F.inline("week"))
    )
    errors = [
        F.sum(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    ]
    write_report(
        transfers.sparkSession, model_dir, forecasts.agg(*errors).first().asDict()
    )
    return forecasts.drop("baseline")


def _fit_weights_and_totals(totals: dict[int, int]) -> tuple[list[float], list[float]]:
    """Return a weight per past day and next week's totals, given totals by negative day offset.

    The weighted sum of a series' counts is its share of the total. Recent days get more weight,
    and spikes are downweighted so that they contribute no more than a typical day.
    """
    past_offsets = np.arange(min(totals, default=-1), 0)
    observed = np.array(
        [totals.get(day, 0) for day in past_offsets.tolist()], dtype=float
    )
    expected = _fit_totals(past_offsets, observed)
    weights = 0.5 ** (-past_offsets / _HALF_LIFE_DAYS) * np.minimum(
        (expected[:-_DAYS_PER_WEEK] + 1) / (observed + 1), 1
    )
    return (weights / (weights @ observed or 1.0)).tolist(), expected[
        -_DAYS_PER_WEEK:
    ].tolist()


def _fit_totals(past_offsets: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Return fitted totals for the past days, followed by the forecast for the next week.

    Fits a trend and day-of-week effects to the square roots by least absolute deviations, which
    is robust to spikes. Falls back to the mean with less than two weeks of history.
    """
    offsets = np.arange(past_offsets[0], _DAYS_PER_WEEK)
    if len(past_offsets) < 2 * _DAYS_PER_WEEK:
        return np.full(len(offsets), observed.mean())
    design = np.column_stack(
        [offsets, np.eye(_DAYS_PER_WEEK)[offsets % _DAYS_PER_WEEK]]
    )
    x_train = design[:-_DAYS_PER_WEEK]
    y_train = np.sqrt(observed)
    weights = recency_weights = np.sqrt(0.5 ** (-past_offsets / _TREND_HALF_LIFE_DAYS))
    for _ in range(_FIT_ITERATIONS):
        coefficients = np.linalg.lstsq(
            x_train * weights[:, None], y_train * weights, rcond=None
        )[0]
        # Floor residuals at 0.5, roughly the standard deviation of a Poisson count's square root.
        weights = (
            recency_weights
            * np.maximum(np.abs(y_train - x_train @ coefficients), 0.5) ** -0.5
        )
    return np.maximum(design @ coefficients, 0) ** 2
