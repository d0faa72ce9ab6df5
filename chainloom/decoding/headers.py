"""Extraction of block times from a node's block header responses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions.amounts import sum_or_zero
from chainloom.functions.hexadecimal import parse_quantity
from chainloom.operators.dedup import max_row_per_key
from chainloom.operators.filters import all_not_null
from chainloom.operators.joins import lookup_join, matching
from chainloom.operators.ordered import OrderedRows
from chainloom.plans.headers import get_distinct_blocks
from chainloom.sources.answers import explode_header_items
from chainloom.sources.inputs import read_table
from chainloom.sources.schemas import BLOCK_CACHE, LONG, TEXT, TIME, schema
from chainloom.sources.table import TableSpec
from chainloom.workspace import StagedFrame, check_bounded_size, stage

# Takes events and returns one time per block. The result covers every event block known to the
# source and may include other blocks.
BlockTimeSource = Callable[[DataFrame], DataFrame | StagedFrame]

BLOCK_TIMES = TableSpec("block_times", BLOCK_CACHE, sort_by=("block_number",))
INVALID_HEADER_RESPONSES = TableSpec(
    "unusable_header_answers", schema(response_id=LONG, received_at=TIME, reason=TEXT)
)


def block_times(header_responses: DataFrame) -> DataFrame:
    """Parse header responses into one `block_time` per `block_number`."""
    return get_latest_block_times(explode_header_items(header_responses))


def stage_block_times(header_responses: DataFrame) -> StagedFrame:
    """Stage block times for use by loads, recording the highest block as the `head` measure."""
    return stage(block_times(header_responses), head=F.max("block_number"))


def get_unstaged_block_times(header_responses: DataFrame) -> StagedFrame:
    """Return unstaged block times with a size check that avoids parsing the JSON.

    Each header takes at least two opening braces, so half the brace count bounds the row count.
    """
    brace_count = F.octet_length("body") - F.octet_length(F.replace("body", F.lit("{")))
    max_headers = header_responses.agg(sum_or_zero(brace_count)).first()[0] // 2
    return check_bounded_size(block_times(header_responses), max_headers)


def make_table_time_source(times: StagedFrame) -> BlockTimeSource:
    """Create a table-backed block time source. Large tables are filtered to the events' blocks."""

    def lookup_event_times(events: DataFrame) -> StagedFrame:
        blocks = stage_distinct_blocks(events)
        return blocks.narrowed(lookup_block_times(times.rows, blocks))

    return (lambda events: times) if times.is_small else lookup_event_times


def stage_distinct_blocks(events: DataFrame) -> StagedFrame:
    """Stage the events' distinct blocks, recording the `first` and `last` block as measures."""
    return stage(
        get_distinct_blocks(events),
        first=F.min("block_number"),
        last=F.max("block_number"),
    )


def lookup_block_times(times: DataFrame, blocks: StagedFrame) -> DataFrame:
    """Look up times for the output of `stage_distinct_blocks`, skipping files outside its range."""
    in_range = F.col("block_number").between(
        blocks.measures["first"], blocks.measures["last"]
    )
    return matching(times.filter(in_range), blocks, ["block_number"])


def read_logs_and_block_times(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, StagedFrame]:
    """Read a data directory's raw logs and stage the block times from its header responses."""
    times = stage_block_times(read_table(spark, data_dir, "header_responses"))
    return read_table(spark, data_dir, "raw_logs"), times


def get_latest_block_times(header_items: DataFrame) -> DataFrame:
    """Deduplicate header items to one time per block.

    A chain reorg produces a second header for the same block number, so keep the latest response.
    """
    valid_items = header_items.filter(all_not_null("block_number", "block_time"))
    time_versions = valid_items.select("block_number", "received_at", "block_time")
    return max_row_per_key(time_versions, ["block_number"], ["received_at"]).drop(
        "received_at"
    )


def get_block_times_as_of(
    landed_blocks: DataFrame, header_items: DataFrame
) -> DataFrame:
    """As-of join each `block_number` to the latest block time received by its `landed_at`."""
    time_versions = header_items.filter(
        all_not_null("block_number", "block_time")
    ).select("block_number", F.col("received_at").alias("landed_at"), "block_time")
    union_df = stage(
        landed_blocks.unionByName(time_versions, allowMissingColumns=True)
    ).rows
    sort_order = ["landed_at", F.asc_nulls_last("block_time")]
    filled_df = (
        OrderedRows.of(union_df, ["block_number"], sort_order)
        .last_before("known", "block_time")
        .rows
    )
    return filled_df.filter(F.isnull("block_time")).select(
        *landed_blocks.columns, F.col("known").alias("block_time")
    )


def get_invalid_responses(header_items: DataFrame) -> DataFrame:
    """Return responses that failed entirely or contain an invalid item, with the `reason`."""
    reason = F.coalesce("failure", F.lit("unusable_item")).alias("reason")
    invalid_items = header_items.filter(~all_not_null("block_number", "block_time"))
    return invalid_items.select("response_id", "received_at", reason).distinct()


def attach_block_time(
    events: DataFrame, times: DataFrame | StagedFrame, logs: DataFrame | None = None
) -> DataFrame:
    """Left-join `block_time` onto events. Events in unknown blocks are kept with a null time.

    If the events' raw `logs` are provided, skew detection only needs to read one column.
    """
    block_number = parse_quantity("block_number").alias("block_number")
    join_keys_df = None if logs is None else logs.select(block_number)
    return lookup_join(events, times, ["block_number"], keys_in=join_keys_df)
