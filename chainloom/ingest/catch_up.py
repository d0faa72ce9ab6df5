"""Incrementally load a feed from its resume point to the node's head block, without gaps.

Blocks are fetched, landed and loaded in chunks. A chunk is loaded only if the node returned the
logs of all its blocks and a header for every block with valid logs. Otherwise the catch-up fails
without advancing the ledger, and the next run retries the same blocks.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.decoding.headers import attach_block_time
from chainloom.decoding.logs import filter_block_range
from chainloom.ingest.batch import LoadReport, write_batch
from chainloom.ingest.feeds import ContractFeed
from chainloom.ingest.fetch import (
    FetchResult,
    is_request_for_feed,
    fetch_block_times,
    fetch_logs,
)
from chainloom.ingest.node import Node, RequestPolicy
from chainloom.operators.joins import matching
from chainloom.plans.headers import get_distinct_blocks
from chainloom.plans.ranges import (
    BLOCKS_PER_REQUEST,
    build_log_requests,
    split_into_single_blocks,
)
from chainloom.plans.resume import compute_catch_up_start
from chainloom.sources.store import FAILED_REQUESTS, LANDED_LOGS, LOAD_LEDGER, Store
from chainloom.workspace import check_bounded_size, stage, temporary_stages

# Chunk size for long catch-ups, which limits how much is refetched after an interruption.
BLOCKS_PER_LOAD = 50_000


@dataclass(frozen=True)
class CatchUpReport:
    """Load metrics for a catch-up, with counts of skipped and failed blocks."""

    start_block: int
    head_block: int | None
    skipped_blocks: int
    unfetched_blocks: int = 0
    untimed_blocks: int = 0
    loaded: LoadReport = LoadReport()

    @property
    def failed(self) -> bool:
        """Whether the node failed to return its head block, or any block's logs or timestamp."""
        return (
            self.head_block is None or self.unfetched_blocks + self.untimed_blocks > 0
        )


class CatchUpFailed(Exception):
    """Raised when a load does not reach the head. See `failed_requests` for the failed blocks."""

    def __init__(self, report: CatchUpReport):
        super().__init__(f"The load did not reach the node's newest block: {report}")
        self.report = report


def catch_up(
    store: Store,
    feed: ContractFeed,
    node: Node,
    policy: RequestPolicy,
    first_block: int | None = None,
    max_lookback: int | None = None,
    blocks_per_request: int = BLOCKS_PER_REQUEST,
    blocks_per_load: int | None = BLOCKS_PER_LOAD,
) -> CatchUpReport:
    """Load a feed up to the head block, or raise CatchUpFailed. Completed chunks stay committed.

    `first_block` is required for a feed with no load history. Set `max_lookback` for nodes that
    serve only recent blocks; older blocks are reported as skipped. If `blocks_per_load` is None,
    all blocks are loaded as a single chunk.
    """
    store.require_chain(feed.chain)
    head = node.head(policy)
    last_block = feed.last_block(store.read(LOAD_LEDGER))
    start_block, skipped_blocks = compute_catch_up_start(
        last_block, first_block, head or 0, max_lookback
    )
    report = CatchUpReport(start_block, head, skipped_blocks)
    chunk_start = start_block
    while not report.failed and chunk_start <= head:
        chunk_end = (
            min(chunk_start + blocks_per_load - 1, head) if blocks_per_load else head
        )
        chunk = _CatchUpChunk(store, feed, node, policy, chunk_start, chunk_end)
        report = chunk.load(blocks_per_request, report)
        chunk_start = chunk_end + 1
    if report.failed:
        raise CatchUpFailed(report)
    return report


@dataclass(frozen=True)
class _CatchUpChunk:
    """One chunk of a catch-up, covering blocks `first` through `last` inclusive."""

    store: Store
    feed: ContractFeed
    node: Node
    pace: RequestPolicy
    first: int
    last: int

    @temporary_stages()
    def load(
        self, blocks_per_request: int, previous_report: CatchUpReport
    ) -> CatchUpReport:
        logs = self._fetch(blocks_per_request)
        events = stage(self.feed.parse(self._land(logs)))
        blocks = get_distinct_blocks(events.rows.filter(F.isnull("violation")))
        block_times = fetch_block_times(self.node, blocks, self.pace)
        self._record_failures(logs, block_times)
        report = replace(
            previous_report,
            unfetched_blocks=logs.failures,
            untimed_blocks=block_times.failures,
        )
        if report.failed:
            return report
        timestamped_events = attach_block_time(
            events.rows, check_bounded_size(block_times.rows, block_times.answered)
        )
        return replace(
            report,
            loaded=report.loaded
            + write_batch(self.store, self.feed, timestamped_events),
        )

    def _fetch(self, blocks_per_request: int) -> FetchResult:
        """Fetch logs by range, retrying failed ranges block by block in case they were too large."""
        feed, spark = self.feed, self.store.spark
        requests = build_log_requests(
            spark,
            feed.contract,
            feed.event.topic,
            self.first,
            self.last,
            blocks_per_request,
        )
        range_result = fetch_logs(self.node, requests, self.pace)
        if not range_result.failures:
            return range_result
        retry_result = fetch_logs(
            self.node,
            split_into_single_blocks(range_result.failed.drop("failure")),
            self.pace,
        )
        return range_result.followed_by(retry_result)

    def _land(self, logs: FetchResult) -> DataFrame:
        """Write the logs to the landing table and read them back."""
        table = self.store.table(LANDED_LOGS)
        batch_ids = stage(logs.answers.select(F.col("response_id").alias("batch_id")))
        table.insert_new(self._own(logs.rows), among=self._own(table.read()))
        return matching(self._own(table.read()), batch_ids, ["batch_id"])

    def _own(self, logs: DataFrame) -> DataFrame:
        return filter_block_range(logs, self.first, self.last)

    def _record_failures(self, logs: FetchResult, block_times: FetchResult) -> None:
        """Replace the failures recorded for this feed and chunk with this attempt's, if any."""
        table = self.store.table(FAILED_REQUESTS)
        block = F.col("block_number")
        if not (logs.failures or block_times.failures or table.size()):
            return
        request_columns = (
            F.lit(self.feed.contract),
            F.lit(self.feed.event.topic),
            block,
            block,
            "failure",
        )
        is_in_chunk = (F.col("from_block") >= self.first) & (
            F.col("to_block") <= self.last
        )
        other_failures = table.read().filter(
            ~(is_request_for_feed(self.feed) & is_in_chunk).eqNullSafe(True)
        )
        table.replace(
            other_failures.unionByName(logs.failed).union(
                block_times.failed.select(*request_columns)
            )
        )
