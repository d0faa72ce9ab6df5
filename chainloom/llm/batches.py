"""Utilities for running Python functions in Spark tasks over Arrow record batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Convert Arrow values to Python objects in chunks to avoid holding a batch in memory twice.
_CONVERSION_BATCH_SIZE = 256


def make_batch_udf(
    func: Callable[..., Iterable], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF. `func` takes one iterator per column and returns one result per row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(*columns: pa.Array) -> pa.Array:
        return pa.array(func(*map(_iter_values, columns)), arrow_type)

    return F.arrow_udf(evaluate, spark_type)


def make_row_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` once per row with that row's values."""
    return make_batch_udf(lambda *columns: map(func, *columns), return_type)


def map_partition_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema_ddl: str,
    batch_rows: int = 4096,
) -> DataFrame:
    """Apply `func` to each partition's row tuples and return the rows it yields."""
    schema = DataType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = chain.from_iterable(
            zip(*map(_iter_values, batch.columns)) for batch in batches
        )
        output_rows = iter(func(input_rows))
        while chunk := list(islice(output_rows, batch_rows)):
            yield pa.record_batch(list(map(list, zip(*chunk))), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def iter_complete_groups(
    batches: Iterator[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows on key boundaries, yielding each batch with its zero-based group ids."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        group_ids = (
            np.cumsum(
                np.any([changes(rows[name].to_numpy()) for name in key_columns], axis=0)
            )
            - 1
        )
        if last_group_start := int(np.searchsorted(group_ids, group_ids[-1])):
            yield rows.slice(0, last_group_start), group_ids[:last_group_start]
        carryover = [rows.slice(last_group_start)]
    yield from ((rows, np.zeros(len(rows), int)) for rows in carryover)


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)` into one array."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def find_true_runs(mask: np.ndarray) -> list[list[int]]:
    """Return the start and exclusive end index of each run of true values."""
    padded = np.concatenate(([False], mask, [False]))
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).tolist()


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    is_changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_changed[1:])
    return is_changed


def _iter_values(column: pa.Array) -> Iterator:
    offsets = range(0, len(column), _CONVERSION_BATCH_SIZE)
    return chain.from_iterable(
        column.slice(offset, _CONVERSION_BATCH_SIZE).to_pylist() for offset in offsets
    )
