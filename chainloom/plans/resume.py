"""Compute resume points for incremental loads from the load ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.operators.projections import explode_structs, build_struct

# Maximum number of blocks behind the chain head at which a load starts when not backfilling.
LOOKBACK_BLOCKS = 100


def get_max_loaded_block(ledger: DataFrame, load_tables: Sequence[str]) -> DataFrame:
    """Return one row per requested `load_table` with its `last_block`; null if never loaded."""

    def build_watermark(load_table: str) -> Column:
        loaded_block = F.when(F.col("load_table") == load_table, F.col("block_number"))
        return build_struct(
            load_table=F.lit(load_table), last_block=F.max(loaded_block)
        )

    entries = ledger.filter(F.col("load_table").isin(*load_tables))
    return entries.select(explode_structs(*map(build_watermark, load_tables)))


def get_chain_head(block_times: DataFrame) -> DataFrame:
    """Return a single row with `head_block`, the highest block with a known timestamp."""
    return block_times.agg(F.max("block_number").alias("head_block"))


def compute_resume_range(
    ledger: DataFrame,
    block_times: DataFrame,
    load_tables: Sequence[str],
    lookback: int = LOOKBACK_BLOCKS,
) -> DataFrame:
    """Compute each load's start block, at most `lookback` blocks behind the chain head.

    The last loaded block is re-read. `skipped_blocks` is the gap that the limit would leave.
    """
    last = F.col("last_block")
    head = F.col("head_block")
    start = F.col("start_block")
    return (
        get_max_loaded_block(ledger, load_tables)
        .withColumn("head_block", get_chain_head(block_times).scalar())
        .withColumn(
            "start_block",
            F.when(head.isNotNull(), F.greatest(last, head - lookback, F.lit(0))),
        )
        .withColumn(
            "skipped_blocks",
            F.when(head.isNotNull(), F.greatest(start - last - 1, F.lit(0))),
        )
    )


def compute_catch_up_start(
    last_block: int | None,
    first_block: int | None,
    head: int,
    max_lookback: int | None = None,
) -> tuple[int, int]:
    """Return the first block to fetch and the number of unloaded blocks skipped before it.

    Fetching starts at the last loaded block, or at `first_block` for an initial load, but never
    more than `max_lookback` blocks behind the chain head.
    """
    if last_block is None and first_block is None:
        raise ValueError("This load has no history yet, so it needs a first block.")
    resume_block, first_unloaded = (
        (first_block,) * 2 if last_block is None else (last_block, last_block + 1)
    )
    start = (
        resume_block if max_lookback is None else max(resume_block, head - max_lookback)
    )
    return start, max(start - first_unloaded, 0)
