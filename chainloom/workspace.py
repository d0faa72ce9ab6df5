"""Stage intermediate DataFrames in the cluster's shared storage.

DataFrames that are reused, or that feed the next iteration of a loop, are materialized as Parquet
under `spark.checkpoint.dir`. This truncates their lineage, tolerates executor loss, and gives
downstream joins exact size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, replace
from functools import wraps
from typing import Any, ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from chainloom.files import UniqueDirectory
from chainloom.session import get_broadcast_threshold, is_local

Arguments = ParamSpec("Arguments")

_SLOT_BYTES = 8
_FIXED_VALUE_BYTES = 16

_temporary_folders: ContextVar[list[UniqueDirectory] | None] = ContextVar(
    "folders", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chainloom-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the shared root."""
    return UniqueDirectory(
        spark, f"{get_shared_root(spark)}/chainloom", f"{prefix}-"
    ).path


@dataclass(frozen=True)
class StagedFrame:
    """A DataFrame with its row count, broadcast eligibility and observed metrics."""

    rows: DataFrame
    count: int
    is_small: bool
    measures: Mapping[str, Any]

    def narrowed(self, rows: DataFrame) -> StagedFrame:
        """Reuse the size statistics for a filter, projection or aggregate of this DataFrame.

        In the result, `count` is an upper bound.
        """
        return replace(self, rows=rows)

    def refined(self, rows: DataFrame) -> StagedFrame:
        """Like `narrowed`, but restage `rows` if this frame is large. Use for reused results."""
        return self.narrowed(rows) if self.is_small else stage(rows)

    def never_broadcast(self) -> StagedFrame:
        """Hint a sort-merge join so loops don't broadcast through the driver on every iteration.

        Spark could otherwise choose a broadcast join based on the compressed file size.
        """
        return replace(self, rows=self.rows.hint("merge"), is_small=False)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return F.broadcast(self.rows) if self.is_small else self.rows


def stage(rows: DataFrame, **measures: Column) -> StagedFrame:
    """Materialize `rows` under the shared root, computing `measures` in the same pass."""
    spark = rows.sparkSession
    staging_dir = UniqueDirectory(
        spark, f"{get_shared_root(spark)}/chainloom", "stage-"
    )
    if (temp_dirs := _temporary_folders.get()) is not None:
        temp_dirs.append(staging_dir)
    observed, observation = observe(
        rows, bytes=F.sum(_estimate_row_bytes(rows.schema)), **measures
    )
    observed.write.parquet(staging_dir.path)
    metrics = observation.get
    return StagedFrame(
        rows=spark.read.schema(rows.schema).parquet(staging_dir.path),
        count=metrics["rows"],
        is_small=(metrics["bytes"] or 0) <= get_broadcast_threshold(spark),
        measures=metrics,
    )


def check_bounded_size(rows: DataFrame, count: int) -> StagedFrame:
    """Check whether at most `count` rows of numeric and temporal columns can be broadcast.

    Unlike `stage`, this writes nothing, so the DataFrame is still evaluated lazily.
    """
    size = count * _FIXED_VALUE_BYTES * len(rows.columns)
    return StagedFrame(
        rows, count, size <= get_broadcast_threshold(rows.sparkSession), measures={}
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size, which can far exceed its compressed size on disk."""

    def struct_size_sql(prefix: str, struct_type: StructType) -> str:
        names = (f"{prefix}`{name.replace('`', '``')}`" for name in struct_type.names)
        sizes = map(value_size_sql, names, (field.dataType for field in struct_type))
        return " + ".join([f"{_SLOT_BYTES}L", *sizes])

    def value_size_sql(value: str, data_type: DataType) -> str:
        if isinstance(data_type, StringType | BinaryType):
            return f"{_SLOT_BYTES} + zeroifnull(octet_length({value}))"
        if isinstance(data_type, StructType):
            return struct_size_sql(f"{value}.", data_type)
        if isinstance(data_type, MapType):
            return value_size_sql(f"cast({value} AS string)", StringType())
        if isinstance(data_type, ArrayType):
            merge_sql = f"(total, item) -> total + {value_size_sql('item', data_type.elementType)}"
            return f"{_SLOT_BYTES} + zeroifnull(aggregate({value}, 0L, {merge_sql}))"
        return str(_SLOT_BYTES)

    return F.expr(struct_size_sql("", schema))


def observe(rows: DataFrame, **measures: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation of the row count (as `rows`) and `measures` to the next action."""
    observation = Observation()
    metric_cols = [measure.alias(name) for name, measure in measures.items()]
    return (
        rows.observe(observation, F.count("*").alias("rows"), *metric_cols),
        observation,
    )


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Clean up all data staged inside the block on exit.

    Use this for recurring work that writes its result to a table, such as a load or a
    micro-batch, and would otherwise fill up shared storage.
    """
    temp_dirs: list[UniqueDirectory] = []
    reset_token = _temporary_folders.set(temp_dirs)
    try:
        yield
    finally:
        _temporary_folders.reset(reset_token)
        for temp_dir in temp_dirs:
            temp_dir.discard()


def keeps_only_its_result(
    loop: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate an iterative function to stage its result and clean up its intermediate data."""

    @wraps(loop)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        outer_context = copy_context()
        with temporary_stages():
            return outer_context.run(stage, loop(*args, **kwargs)).rows

    return wrapper
