"""Split block ranges into log requests and find gaps left by failed requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions.hexadecimal import address_literal, format_hex
from chainloom.operators.ordered import OrderedRows
from chainloom.operators.projections import explode_structs, build_struct
from chainloom.sources.answers import parse_log_responses
from chainloom.sources.schemas import LOG_REQUESTS

BLOCKS_PER_REQUEST = 10
REQUEST_KEY = LOG_REQUESTS.names
FILTER_KEY = ["address", "topic0"]


def build_block_ranges(
    spark: SparkSession,
    start: int,
    head: int,
    size: int = BLOCKS_PER_REQUEST,
    overlap: int = 0,
) -> DataFrame:
    """Build inclusive `size`-block ranges from `start` to `head`; they may extend past `head`."""
    if not 0 <= overlap < size:
        raise ValueError("Ranges must be longer than their overlap.")
    range_starts = spark.range(start, max(start, head + 1), size - overlap).toDF(
        "from_block"
    )
    return range_starts.withColumn("to_block", F.col("from_block") + (size - 1))


def build_log_requests(
    spark: SparkSession,
    contract: str,
    topic: str,
    start: int,
    head: int,
    size: int = BLOCKS_PER_REQUEST,
) -> DataFrame:
    """Build non-overlapping log requests for one contract event, ending exactly at `head`."""
    return build_block_ranges(spark, start, head, size).select(
        format_hex(address_literal(contract)).alias("address"),
        F.lit(topic).alias("topic0"),
        "from_block",
        F.least("to_block", F.lit(head)).alias("to_block"),
    )


def explode_block_range() -> Column:
    """Return a generator column that emits one row per block in a request's range."""
    from_block = F.col("from_block")
    to_block = F.col("to_block")
    return F.explode(F.when(from_block <= to_block, F.sequence(from_block, to_block)))


def split_into_single_blocks(requests: DataFrame) -> DataFrame:
    """Split each request into one single-block request per block in its range."""
    return requests.withColumn("to_block", explode_block_range()).withColumn(
        "from_block", F.col("to_block")
    )


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Lowercase the address and topic so that equivalent requests compare equal."""
    return requests.withColumns({name: F.lower(name) for name in FILTER_KEY})


def log_request_payload() -> Column:
    """Serialize a log request as a JSON-RPC `eth_getLogs` payload."""
    log_filter = build_struct(
        fromBlock=format_hex("from_block"),
        toBlock=format_hex("to_block"),
        address="address",
        topics=F.array("topic0"),
    )
    call = build_struct(
        jsonrpc=F.lit("2.0"),
        id="from_block",
        method=F.lit("eth_getLogs"),
        params=F.array(log_filter),
    )
    return F.to_json(call)


def find_unfetched_ranges(responses: DataFrame) -> DataFrame:
    """Find block ranges that were requested but never fetched successfully, per address and topic.

    A sweep line over the range endpoints counts the failed and successful responses covering each
    interval, so the cost does not depend on how many blocks a request spans.
    """
    has_blocks = F.col("from_block") <= F.col("to_block")
    parsed = parse_log_responses(normalize_requests(responses.filter(has_blocks)))
    success = F.col("failure").isNull().cast("int")
    endpoints = explode_structs(
        build_struct(block="from_block", failed=1 - success, good=success),
        build_struct(block=F.col("to_block") + 1, failed=success - 1, good=-success),
    )
    deltas = (
        parsed.select(*FILTER_KEY, endpoints)
        .groupBy(*FILTER_KEY, "block")
        .agg(F.sum("failed").alias("failed"), F.sum("good").alias("good"))
    )
    failed_before = F.col("failed_before")
    good_before = F.col("good_before")
    was_unfetched = (failed_before > 0) & (good_before == 0)
    is_unfetched = (failed_before + F.col("failed") > 0) & (
        good_before + F.col("good") == 0
    )
    coverage = (
        OrderedRows.of(deltas, FILTER_KEY, ["block"])
        .sum_before("failed_before", "failed")
        .sum_before("good_before", "good")
        .last_before(
            "first_block", F.when(is_unfetched & ~was_unfetched, F.col("block"))
        )
    )
    return coverage.rows.filter(was_unfetched & ~is_unfetched).select(
        *FILTER_KEY, "first_block", (F.col("block") - 1).alias("last_block")
    )
