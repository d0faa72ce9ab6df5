"""Fetch logs and block times from a node and load them into the store.

Each request is a DataFrame row. Every attempt is staged, so downstream reads and executor loss
do not trigger repeat calls to the node. Only failed requests are retried.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.decoding.headers import (
    BlockTimeSource,
    attach_block_time,
    get_latest_block_times,
    stage_distinct_blocks,
    lookup_block_times,
)
from chainloom.functions.hexadecimal import (
    WORD_BYTES,
    parse_address,
    address_literal,
    parse_hash,
    hex_literal,
    parse_quantity,
)
from chainloom.ingest.batch import LoadReport, write_batch
from chainloom.ingest.feeds import ContractFeed
from chainloom.ingest.node import Node, RequestPolicy
from chainloom.operators.joins import exclude_existing_keys
from chainloom.plans.ranges import REQUEST_KEY, normalize_requests
from chainloom.sources.answers import (
    extract_raw_logs,
    explode_header_items,
    parse_log_responses,
)
from chainloom.sources.store import BLOCK_CACHE, FAILED_REQUESTS, LANDED_LOGS, Store
from chainloom.workspace import StagedFrame, stage, temporary_stages


@dataclass(frozen=True)
class FetchResult:
    """Fetched data, plus the requests that exhausted their retries and their `failure` reasons.

    `rows` is derived from the successful responses in `answers`, and `answered` is their count.
    """

    rows: DataFrame
    answers: DataFrame
    answered: int
    failed: DataFrame
    failures: int

    def followed_by(self, retry_result: FetchResult) -> FetchResult:
        """Merge in the result of retrying the failed requests, keeping only its failures."""
        return replace(
            retry_result,
            rows=self.rows.unionByName(retry_result.rows),
            answers=self.answers.unionByName(retry_result.answers),
            answered=self.answered + retry_result.answered,
        )


def fetch_logs(node: Node, requests: DataFrame, pace: RequestPolicy) -> FetchResult:
    """Fetch raw logs for the landing table. Overlapping requests produce duplicate logs."""

    def send_requests(pending: DataFrame, retry: bool) -> DataFrame:
        parsed = parse_log_responses(node.log_answers(pending, pace, retry)).drop(
            "body"
        )
        # Drop successful responses with no logs: there is nothing to write or retry.
        return parsed.filter(F.isnotnull("failure") | (F.size("items") > 0))

    result = _fetch_with_retries(
        send_requests, normalize_requests(requests).distinct(), pace
    )
    logs = extract_raw_logs(result.answers).withColumn(
        "block", parse_quantity("block_number")
    )
    return replace(result, rows=logs)


def fetch_block_times(
    node: Node, blocks: DataFrame, pace: RequestPolicy
) -> FetchResult:
    """Fetch timestamps for distinct `blocks`. Blocks with no header are reported as failures."""

    def send_requests(pending: DataFrame, retry: bool) -> DataFrame:
        block_times = get_latest_block_times(
            explode_header_items(node.header_answers(pending, pace, retry))
        )
        failure = F.when(F.col("block_time").isNull(), "no_header")
        return pending.join(block_times, "block_number", "left").withColumn(
            "failure", failure
        )

    return _fetch_with_retries(send_requests, blocks, pace)


def make_node_time_source(
    store: Store, node: Node, pace: RequestPolicy
) -> BlockTimeSource:
    """Return a block time source that reads the block cache and calls the node only on a miss."""

    def get_block_times(events: DataFrame) -> StagedFrame:
        blocks = stage_distinct_blocks(events)
        cached = lookup_block_times(store.read(BLOCK_CACHE), blocks)
        cache_misses = exclude_existing_keys(blocks.rows, cached, BLOCK_CACHE.key)
        return blocks.narrowed(
            cached.unionByName(fetch_block_times(node, cache_misses, pace).rows)
        )

    return get_block_times


@temporary_stages()
def land_logs(
    store: Store, node: Node, requests: DataFrame, pace: RequestPolicy
) -> int:
    """Write logs for new and previously failed requests to the landing table; return the count."""
    backlog = store.table(FAILED_REQUESTS)
    result = fetch_logs(
        node, requests.unionByName(backlog.read().drop("failure")), pace
    )
    inserted_count = store.table(LANDED_LOGS).insert_new(result.rows)
    backlog.replace(result.failed)
    return inserted_count


@temporary_stages()
def load_from_node(
    store: Store,
    feed: ContractFeed,
    node: Node,
    requests: DataFrame,
    pace: RequestPolicy,
) -> LoadReport:
    """Fetch `requests` and the feed's previously failed requests, and store the parsed events.

    Headers are fetched only for blocks that contain one of the feed's logs and are not cached.
    A failed request is added to the backlog before the ledger advances past it, and is removed
    only after its logs are stored.
    """
    backlog = store.table(FAILED_REQUESTS)
    had_failures = backlog.size() > 0
    retry_requests = (
        backlog.read().filter(is_request_for_feed(feed)).select(*REQUEST_KEY)
    )
    result = fetch_logs(node, requests.unionByName(retry_requests), pace)
    if result.failures:
        backlog.insert_new(result.failed)

    events = feed.parse(result.rows)
    block_times = make_node_time_source(store, node, pace)(events)
    report = write_batch(store, feed, attach_block_time(events, block_times))

    if had_failures:
        recovered = retry_requests.join(result.failed, REQUEST_KEY, "left_anti")
        backlog.replace(backlog.read().join(recovered, REQUEST_KEY, "left_anti"))
    return report


def is_request_for_feed(feed: ContractFeed) -> Column:
    """Return a predicate matching log requests for the feed's contract and event."""
    matches_topic = parse_hash("topic0") == hex_literal(feed.event.topic, WORD_BYTES)
    return (parse_address("address") == address_literal(feed.contract)) & matches_topic


def _fetch_with_retries(
    send_requests: Callable[[DataFrame, bool], DataFrame],
    requests: DataFrame,
    pace: RequestPolicy,
) -> FetchResult:
    """Send requests and retry those that fail.

    `send_requests` returns each request with its response or a `failure` reason.
    """
    success_dfs = []
    success_count = 0
    pending = requests
    for attempt in range(pace.attempts):
        if attempt:
            time.sleep(pace.backoff)
        staged = stage(send_requests(pending, attempt > 0), failures=F.count("failure"))
        failure_count = staged.measures["failures"]
        success_dfs.append(staged.rows.filter(F.isnull("failure")).drop("failure"))
        success_count += staged.count - failure_count
        failed = staged.rows.filter(F.isnotnull("failure")).select(
            *requests.columns, "failure"
        )
        pending = failed.drop("failure")
        if not failure_count:
            break
    responses = reduce(DataFrame.unionByName, success_dfs)
    return FetchResult(responses, responses, success_count, failed, failure_count)
