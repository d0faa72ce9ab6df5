"""A simulated node that serves arbitrary requests from per-block data in recorded sessions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainloom.decoding.headers import block_times
from chainloom.functions.amounts import integer_divide
from chainloom.functions.hexadecimal import format_hex, parse_quantity
from chainloom.functions.utc import start_of_day
from chainloom.ingest.node import RequestPolicy
from chainloom.operators.joins import prefilter_by_keys
from chainloom.operators.projections import build_struct
from chainloom.plans.headers import HEADERS_PER_REQUEST
from chainloom.plans.ranges import (
    FILTER_KEY,
    REQUEST_KEY,
    explode_block_range,
    normalize_requests,
)
from chainloom.sources.answers import OK, TOO_MANY_REQUESTS, parse_log_responses
from chainloom.workspace import StagedFrame, stage

_BLOCK_KEY = [*FILTER_KEY, "block"]
# Join requests to the recording on 32-block buckets, so that empty blocks need no rows.
_BLOCK_BUCKET_BITS = 5
# Most requests share a contract, so sorting is faster with the block columns first.
_REQUEST_KEY = ["from_block", "to_block", *FILTER_KEY]
_EMPTY_LOGS_RESPONSE = '{"result":[]}'


@dataclass(frozen=True)
class SimulatedNode:
    """Simulates a node for requests that may differ from the recorded ones.

    A first attempt is rate-limited if any of its blocks was rate-limited in the recording. A log
    request always fails if any of its blocks was requested but never fetched successfully. Blocks
    that were never requested are treated as empty.
    """

    _logs: DataFrame
    _times: StagedFrame

    @classmethod
    def before(
        cls, day: date, log_responses: DataFrame, header_responses: DataFrame
    ) -> SimulatedNode:
        """Create a node as of the start of a UTC day. Header responses need `asked_blocks`."""
        return cls.before_each([day], log_responses, header_responses)[0]

    @classmethod
    def before_each(
        cls, days: Sequence[date], log_responses: DataFrame, header_responses: DataFrame
    ) -> list[SimulatedNode]:
        """Create a node as of the start of each day, parsing the logs only once."""
        daily_headers = [_filter_received_before(day, header_responses) for day in days]
        daily_times = [
            stage(_get_recorded_block_times(headers), head=F.max("block_number"))
            for headers in daily_headers
        ]
        heads = [times.measures["head"] or 0 for times in daily_times]
        history = stage(
            _build_request_history(
                _filter_received_before(max(days), log_responses), max(heads)
            )
        ).rows
        return [
            cls(_get_snapshot_as_of(day, history, head), times)
            for day, head, times in zip(days, heads, daily_times, strict=True)
        ]

    def head(self, policy: RequestPolicy) -> int | None:
        return self._times.measures["head"]

    def log_answers(
        self, requests: DataFrame, policy: RequestPolicy, retry: bool
    ) -> DataFrame:
        block_arrival = F.when(
            F.isnotnull("received_at"), F.struct("block", "received_at")
        )
        recorded = (
            self._recorded_for(requests, retry)
            .groupBy(*_REQUEST_KEY)
            .agg(
                F.sort_array(F.collect_set(block_arrival)).alias("sightings"),
                _rate_limit_failure(retry)
                .when(~F.bool_or("unanswered"), OK)
                .alias("http_status"),
                F.to_json(
                    build_struct(result=F.sort_array(F.collect_list("log")))
                ).alias("body"),
            )
        )
        return (
            requests.join(recorded.hint("merge"), _REQUEST_KEY, "left")
            .select(
                *REQUEST_KEY,
                _all_blocks_received_at(F.col("sightings")).alias("received_at"),
                F.when(F.isnull("body"), OK)
                .otherwise(F.col("http_status"))
                .alias("http_status"),
                F.coalesce("body", F.lit(_EMPTY_LOGS_RESPONSE)).alias("body"),
            )
            .withColumn("response_id", F.xxhash64(*REQUEST_KEY, "body"))
        )

    def header_answers(
        self, blocks: DataFrame, policy: RequestPolicy, retry: bool
    ) -> DataFrame:
        timestamp_hex = format_hex(F.unix_seconds("block_time"))
        header = build_struct(
            result=build_struct(
                number=format_hex("block_number"), timestamp=timestamp_hex
            )
        )
        return (
            blocks.join(self._times.for_join(), "block_number", "left")
            .groupBy(
                integer_divide(F.col("block_number"), HEADERS_PER_REQUEST).alias(
                    "response_id"
                )
            )
            .agg(
                _rate_limit_failure(retry).otherwise(OK).alias("http_status"),
                F.to_json(F.collect_list(header)).alias("body"),
            )
            .withColumn("received_at", F.current_timestamp())
        )

    def _recorded_for(self, requests: DataFrame, retry: bool) -> DataFrame:
        """Join each request to every recorded log and block in its block range.

        Only the requested address and block ranges are read. Before the shuffle, a retry prunes
        recorded buckets that it does not request, and a first attempt prunes requested buckets
        that were never recorded.
        """
        min_address, max_address, min_block, max_block = requests.agg(
            F.min("address"), F.max("address"), F.min("from_block"), F.max("to_block")
        ).first()
        block = F.col("block")
        buckets = F.sequence(_block_bucket("from_block"), _block_bucket("to_block"))
        bucketed_requests = requests.withColumn("stretch", F.explode(buckets))
        candidates = self._logs.filter(
            F.col("address").between(min_address, max_address)
            & block.between(min_block, max_block)
        )
        if retry:
            candidates = prefilter_by_keys(
                candidates,
                stage(bucketed_requests.select("stretch").distinct()),
                ["stretch"],
            )
        else:
            bucketed_requests = prefilter_by_keys(
                bucketed_requests,
                stage(candidates.select("stretch").distinct()),
                ["stretch"],
            )
        return bucketed_requests.join(
            candidates.hint("merge"), ["stretch", *FILTER_KEY]
        ).filter(block.between(F.col("from_block"), F.col("to_block")))


def _block_bucket(block_col: str) -> Column:
    return F.shiftright(block_col, _BLOCK_BUCKET_BITS)


def _all_blocks_received_at(arrivals: Column) -> Column:
    """Return when every `block` in the sorted `arrivals` had been received at least once."""
    first_arrivals = F.filter(
        arrivals,
        lambda arrival, index: ~arrival.block.eqNullSafe(
            F.get(arrivals, index - 1).block
        ),
    )
    return F.array_max(first_arrivals.received_at)


def _filter_received_before(day: date, responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("received_at") < start_of_day(day))


def _rate_limit_failure(retry: bool) -> Column:
    return F.when(F.bool_or("limited") & F.lit(not retry), TOO_MANY_REQUESTS)


def _get_recorded_block_times(responses: DataFrame) -> DataFrame:
    rate_limited = responses.filter(F.col("http_status") == TOO_MANY_REQUESTS).select(
        F.explode("asked_blocks").alias("block_number"), F.lit(True).alias("limited")
    )
    return block_times(responses).join(rate_limited.distinct(), "block_number", "left")


def _build_request_history(responses: DataFrame, head: int) -> DataFrame:
    """Return logs and each block's first request, success and rate-limit times, up to `head`.

    A request's logs come from its successful response with the lowest id, and `replaced_at` marks
    when a response with a lower id superseded them. `head` caps only the per-block rows. A log
    with an unparseable block number is assigned to the request's `from_block`.
    """
    parsed = stage(parse_log_responses(normalize_requests(responses)).drop("body")).rows
    is_success = F.isnull("failure")
    received_at = F.col("received_at")
    blocks = (
        parsed.withColumn("to_block", F.least("to_block", F.lit(head)))
        .withColumn("block", explode_block_range())
        .groupBy(*_BLOCK_KEY)
        .agg(
            F.min(received_at).alias("asked_at"),
            F.min(F.when(is_success, received_at)).alias("answered_at"),
            F.min(F.when(F.col("http_status") == TOO_MANY_REQUESTS, received_at)).alias(
                "limited_at"
            ),
        )
    )
    request_window = Window.partitionBy(*REQUEST_KEY).orderBy(
        "response_id", received_at, "items"
    )
    preceding_window = request_window.rowsBetween(Window.unboundedPreceding, -1)
    block = F.coalesce(parse_quantity("log.blockNumber"), "from_block").alias("block")
    logs = (
        parsed.filter(is_success)
        .withColumn("replaced_at", F.min(received_at).over(preceding_window))
        .filter(F.isnull("replaced_at") | (received_at < F.col("replaced_at")))
        .withColumn("log", F.explode("items"))
        .select(*FILTER_KEY, block, "log", received_at, "replaced_at")
    )
    return logs.unionByName(blocks, allowMissingColumns=True)


def _get_snapshot_as_of(day: date, history: DataFrame, head: int) -> DataFrame:
    """Return the current logs and each block's request status as of the start of `day`."""
    was_requested, was_answered, was_rate_limited, was_received, was_replaced = (
        F.coalesce(F.col(f"{event}_at") < start_of_day(day), F.lit(False))
        for event in ("asked", "answered", "limited", "received", "replaced")
    )
    return history.filter(
        (was_requested & (F.col("block") <= head)) | (was_received & ~was_replaced)
    ).select(
        *_BLOCK_KEY,
        _block_bucket("block").alias("stretch"),
        (was_requested & ~was_answered).alias("unanswered"),
        was_rate_limited.alias("limited"),
        "log",
        "received_at",
    )
