"""Replay historical data through a streaming job to backfill its tables or test it."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.sources.inputs import read_table
from chainloom.streaming.base import StreamJob
from chainloom.workspace import new_staging_path

DEFAULT_DELIVERIES = 3

# Per table, the column that records when each row became available.
ARRIVAL_TIME_COLUMNS = {
    "raw_logs": "landed_at",
    "header_responses": "received_at",
    "token_transfers": "loaded_at",
    "dex_trades": "block_time",
    "erc20_transfers": "block_time",
    "uniswap_v3_swaps": "block_time",
}


def replay(
    job: StreamJob, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay the job's full input as `deliveries` batches in arrival order and return its result.

    The stream stops after each batch and resumes from its checkpoint for the next. The job's
    store must not have been used with another landing directory.
    """
    spark = job.store.spark
    landing_dir = new_staging_path(spark, "inbox")
    tables = {name: read_table(spark, data_dir, name) for name in job.inputs}
    arrival_dfs = [
        df.select(F.col(ARRIVAL_TIME_COLUMNS[name]).alias("time"))
        for name, df in tables.items()
    ]
    for start, end in _split_time_range(
        reduce(DataFrame.unionByName, arrival_dfs), deliveries
    ):
        for name, df in tables.items():
            arrival_time = F.col(ARRIVAL_TIME_COLUMNS[name])
            batch_df = df.filter((arrival_time >= start) & (arrival_time < end))
            batch_df.write.parquet(f"{landing_dir}/{name}", mode="append")
        job.start(landing_dir).awaitTermination()
    return job.result()


def _split_time_range(
    arrivals: DataFrame, count: int
) -> Iterator[tuple[Column, Column]]:
    """Split the range of the `time` column into `count` half-open intervals of equal length."""
    start, end = arrivals.agg(
        F.unix_micros(F.min("time")), F.unix_micros(F.max("time"))
    ).first()
    start, duration = (0, 0) if start is None else (start, end - start + 1)
    return pairwise(
        F.timestamp_micros(F.lit(start + duration * i // count))
        for i in range(count + 1)
    )
