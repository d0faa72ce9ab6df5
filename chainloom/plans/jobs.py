"""Jobs that plan the next requests to a node."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.decoding.headers import block_times
from chainloom.plans import headers, ranges, resume
from chainloom.sources.inputs import read_table
from chainloom.sources.store import FACT_TABLES


def resume_range(
    spark: SparkSession, data_dir: str, lookback: int = resume.LOOKBACK_BLOCKS
) -> DataFrame:
    """Compute each load's resume point under a lookback limit, and the blocks it would skip."""
    ledger = read_table(spark, data_dir, "block_load")
    timestamps = block_times(read_table(spark, data_dir, "header_responses"))
    return resume.compute_resume_range(
        ledger, timestamps, [table.name for table in FACT_TABLES], lookback
    )


def block_ranges(
    spark: SparkSession,
    data_dir: str,
    size: int = ranges.BLOCKS_PER_REQUEST,
    overlap: int = 1,
) -> DataFrame:
    """Plan log request ranges from each load's resume point to the chain head, without gaps."""

    def plan_ranges(
        load_table: str, last_block: int | None, head: int | None
    ) -> DataFrame:
        head = -1 if head is None else head
        start = (
            max(head - resume.LOOKBACK_BLOCKS, 0) if last_block is None else last_block
        )
        ranges_df = ranges.build_block_ranges(spark, start, head, size, overlap)
        return ranges_df.select(F.lit(load_table).alias("load_table"), "*")

    resume_points = resume_range(spark, data_dir).select(
        "load_table", "last_block", "head_block"
    )
    return reduce(
        DataFrame.unionByName, [plan_ranges(*row) for row in resume_points.collect()]
    )


def header_requests(
    spark: SparkSession, data_dir: str, size: int = headers.HEADERS_PER_REQUEST
) -> DataFrame:
    """Build batched header requests for all blocks that have logs but no cached timestamp."""
    logs = read_table(spark, data_dir, "raw_logs")
    block_cache = read_table(spark, data_dir, "block_cache")
    return headers.build_header_requests(
        headers.get_uncached_blocks(logs, block_cache), size
    )


def unfetched_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find block ranges that were requested but never fetched successfully."""
    return ranges.find_unfetched_ranges(read_table(spark, data_dir, "log_responses"))
