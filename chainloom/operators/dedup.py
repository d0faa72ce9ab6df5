"""Deterministic deduplication to one row per key.

Rows are selected with an aggregate, so each task deduplicates its own rows before the shuffle and
heavily duplicated keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.functions import ColumnOrName


def min_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the minimum row per key by `order_by`, then the other columns. Nulls sort lowest."""
    return _select_row_per_key(df, key, order_by, F.min)


def max_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the maximum row per key by `order_by`, then the other columns. Nulls sort lowest."""
    return _select_row_per_key(df, key, order_by, F.max)


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    key_and_order_cols = {*key, *(expr for expr in order_by if isinstance(expr, str))}
    sort_fields = [
        expr if isinstance(expr, str) else expr.alias(f"_rank{index}")
        for index, expr in enumerate(order_by)
    ]
    row_struct = F.struct(
        *sort_fields, *[name for name in df.columns if name not in key_and_order_cols]
    )
    deduplicated = df.groupBy(*key).agg(agg_func(row_struct).alias("_row"))
    return deduplicated.select(
        *[name if name in key else f"_row.{name}" for name in df.columns]
    )
