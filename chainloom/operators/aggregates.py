"""Aggregations and rankings shared across reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainloom.functions import ColumnOrName
from chainloom.functions.utc import day_bucket


def sum_by_day(df: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Sum a measure per UTC `day`. Days without rows are omitted."""
    return df.groupBy(day_bucket().alias("day")).agg(F.sum(measure).alias(output_col))


def count_distinct_by_day(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Return the exact count of distinct non-null values per UTC `day`."""
    return df.groupBy(day_bucket().alias("day")).agg(
        F.count_distinct(column).alias(output_col)
    )


def count_sum_by_key(
    df: DataFrame, keys: Sequence[ColumnOrName], measure: str, output_col: str
) -> DataFrame:
    """Count rows as `tx_count` and sum a measure per key. Null keys form their own group."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("tx_count"), F.sum(measure).alias(output_col)
    )


def first_seen(transfers: DataFrame) -> DataFrame:
    """Return the `first_day` and `last_day` of activity for each `sender`."""
    return transfers.groupBy(F.col("from_address").alias("sender")).agg(
        day_bucket(F.min("block_time")).alias("first_day"),
        day_bucket(F.max("block_time")).alias("last_day"),
    )


def count_by_cohort(senders: DataFrame, output_col: str) -> DataFrame:
    """Count senders per `first_day`."""
    return senders.groupBy("first_day").agg(F.count("*").alias(output_col))


def fill_missing_days(daily_df: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Fill date gaps within each daily series, using 0 for all other columns."""
    next_day = F.lead("day").over(Window.partitionBy(*series_key).orderBy("day"))
    with_gaps = daily_df.withColumn(
        "_idle", F.coalesce(F.datediff(next_day, "day") - 1, F.lit(0))
    )
    measures = [
        F.zeroifnull(F.when(F.col("_offset") == 0, F.col(name))).alias(name)
        for name in daily_df.drop(*series_key, "day").columns
    ]
    return with_gaps.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), "_idle"))
    ).select(*series_key, F.date_add("day", F.col("_offset")).alias("day"), *measures)


def get_latest_days(daily_df: DataFrame, days: int, day_col: str = "day") -> DataFrame:
    """Return the latest `days` rows of a table that has one row per day."""
    return daily_df.orderBy(F.desc(day_col)).limit(days)


def top_k(df: DataFrame, measure: str, tiebreakers: Sequence[str], k: int) -> DataFrame:
    """Return the top `k` rows by descending measure, then ascending `tiebreakers`, nulls last."""
    return df.orderBy(
        F.desc_nulls_last(measure), *map(F.asc_nulls_last, tiebreakers)
    ).limit(k)


def top_k_per_group(
    df: DataFrame, group_col: str, measure: str, tiebreakers: Sequence[str], k: int
) -> DataFrame:
    """Apply `top_k` within each group, adding each row's 1-based rank as `place`.

    Spark applies the limit in each task before the shuffle, so no group is shuffled in full.
    """
    order_cols = [F.desc_nulls_last(measure), *map(F.asc_nulls_last, tiebreakers)]
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return df.withColumn("place", rank).filter(F.col("place") <= k)
