"""Streaming jobs that ingest raw logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from chainloom.decoding.headers import BlockTimeSource, attach_block_time
from chainloom.decoding.logs import is_event
from chainloom.functions.hexadecimal import parse_hash, parse_quantity
from chainloom.functions.utc import month_bucket
from chainloom.ingest.batch import run_store_maintenance, write_batch
from chainloom.ingest.feeds import Feed
from chainloom.operators.filters import all_not_null
from chainloom.operators.joins import lookup_join, matching, exclude_existing_keys
from chainloom.operators.projections import evaluate_once
from chainloom.sources.answers import explode_header_items
from chainloom.sources.daily import distinct_months
from chainloom.sources.schemas import BYTES, DATE, LONG, TIME, schema
from chainloom.sources.store import EVENT_KEY, Store, with_amount_strings
from chainloom.sources.table import TableSpec
from chainloom.streaming.base import StreamJob
from chainloom.workspace import stage

_LOG_KEY = (*EVENT_KEY, "block_hash")
_HEADER_KEY = ("block_hash", "block_time")

KNOWN_HEADERS = TableSpec(
    "known_headers", schema(block_hash=BYTES, block_time=TIME), key=_HEADER_KEY
)
PENDING_LOGS = TableSpec(
    "waiting_logs", schema(tx_hash=BYTES, log_index=LONG, block_hash=BYTES)
)
TIMESTAMPED_LOGS = TableSpec(
    "timed_logs",
    schema(PENDING_LOGS.schema, block_time=TIME, month=DATE),
    key=(*_LOG_KEY, "block_time"),
    partition_by="month",
)


class IngestStream(StreamJob):
    """Ingests a feed's events as their logs arrive, regardless of block age.

    The fact table is the only state: a retried micro-batch skips keys that are already stored.
    Deduplication keeps the first version of an event to arrive, so the result does not depend on
    batch boundaries.
    """

    inputs = ("raw_logs",)

    def __init__(
        self,
        store: Store,
        feed: Feed,
        time_source: BlockTimeSource,
        name: str | None = None,
    ):
        super().__init__(store, name or feed.table.name)
        self._feed, self._times = feed, time_source

    def prepare(self, logs: DataFrame) -> DataFrame:
        return logs.filter(is_event(self._feed.event))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        events = self._feed.parse(batch, ["landed_at"])
        timestamped = attach_block_time(events, self._times(events))
        write_batch(self.store, self._feed, timestamped, arrival="landed_at")
        run_store_maintenance(self.store, self._feed.table)

    def result(self) -> DataFrame:
        return with_amount_strings(self.store.read(self._feed.table), self._feed.table)


class LogHeaderJoinStream(StreamJob):
    """Joins logs to their headers on block hash, regardless of arrival order or delay.

    Only logs without a header are buffered. Timestamped logs are reprocessed only in the rare
    case that their block hash arrives again with a different timestamp.
    """

    inputs = ("raw_logs", "header_responses")
    appended = (KNOWN_HEADERS, TIMESTAMPED_LOGS)

    def __init__(self, store: Store):
        super().__init__(store, TIMESTAMPED_LOGS.name)

    def prepare(self, logs: DataFrame, responses: DataFrame) -> DataFrame:
        key_columns = evaluate_once(
            tx_hash=parse_hash("transaction_hash"),
            log_index=parse_quantity("log_index"),
            block_hash=parse_hash("block_hash"),
        )
        headers = explode_header_items(responses).select(*_HEADER_KEY).dropna()
        return (
            logs.select(key_columns)
            .dropna()
            .unionByName(headers, allowMissingColumns=True)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        header_table, pending_table, output_table = map(
            self.store.table, (KNOWN_HEADERS, PENDING_LOGS, TIMESTAMPED_LOGS)
        )
        incoming = stage(batch)
        has_block_time = all_not_null("block_time")
        # Pending logs have no stored header, so only this batch's block hashes need a lookup.
        existing_headers = stage(
            matching(header_table.read(), incoming, ["block_hash"])
        ).rows
        headers = incoming.rows.filter(has_block_time).select(*_HEADER_KEY).distinct()
        new_headers = incoming.refined(
            exclude_existing_keys(headers, existing_headers, _HEADER_KEY)
        )

        revised_headers = matching(existing_headers, new_headers, ["block_hash"])
        revised_months = revised_headers.agg(distinct_months(month_bucket())).first()[0]
        logs_to_reprocess = matching(
            output_table.read(revised_months), new_headers, ["block_hash"]
        )
        candidates = [
            incoming.rows.filter(~has_block_time),
            pending_table.read(),
            logs_to_reprocess,
        ]
        logs = reduce(DataFrame.union, [df.select(*_LOG_KEY) for df in candidates])

        block_times = existing_headers.unionByName(new_headers.rows)
        joined = (
            lookup_join(logs, block_times, ["block_hash"])
            .distinct()
            .withColumn("month", month_bucket())
        )
        staged = stage(joined, months=distinct_months("month"))

        # Write order matters: after a failure between writes, the retry just has less to insert.
        existing_logs = output_table.read(staged.measures["months"])
        output_table.insert_new(
            staged.rows.filter(has_block_time), staged, existing_logs
        )
        pending_table.replace(staged.rows.filter(~has_block_time))
        header_table.append(new_headers.rows)

    def result(self) -> DataFrame:
        return self.store.read(TIMESTAMPED_LOGS).drop("month")
