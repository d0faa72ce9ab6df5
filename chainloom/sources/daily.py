"""Read and overwrite individual days in tables with a `day` column, partitioned by `month`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.functions import ColumnOrName
from chainloom.sources.table import Table


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Return the sorted distinct days. Safe to collect, since there is only one value per date."""
    return sorted(day for (day,) in df.select("day").distinct().collect())


def distinct_months(*columns: ColumnOrName) -> Column:
    """Aggregate the distinct months in the given columns into an array of partition values."""
    months = F.concat(*[F.collect_set(column) for column in columns])
    return F.array_distinct(months).cast("array<string>")


def on_days(days: Sequence[date]) -> Column:
    """Return a predicate that matches rows on the given days."""
    return F.col("day").isin(list(days))


def read_days(table: Table, days: Sequence[date]) -> DataFrame:
    """Read the rows for the given days, scanning only their month partitions."""
    return table.read(months_for_days(days)).filter(on_days(days))


def replace_days(table: Table, df: DataFrame, days: Sequence[date]) -> None:
    """Overwrite the given days with `df`, rewriting only their month partitions."""
    unchanged_df = table.read(months_for_days(days)).filter(~on_days(days))
    table.replace(unchanged_df.unionByName(with_month(df)), months_for_days(days))


def with_month(df: DataFrame) -> DataFrame:
    """Add the `month` partition column, derived from `day`."""
    return df.withColumn("month", F.trunc("day", "month"))


def months_for_days(days: Sequence[date]) -> set[date]:
    """Return the month partitions that contain the given days."""
    return {day.replace(day=1) for day in days}
