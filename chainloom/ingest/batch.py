"""Write a batch of parsed events to the store. This is the final step of every load.

Tables are written in a fixed order: quarantine, facts, block cache, ledger. Each write skips rows
that already exist. The ledger advances the resume point and is written last, so a load that is
interrupted at any point can be completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.decoding.logs import dedup_events, with_decimal_strings
from chainloom.functions import first_failed_check
from chainloom.functions.utc import instant
from chainloom.ingest.feeds import Feed
from chainloom.sources.database import Database
from chainloom.sources.key_index import read_candidate_rows, refresh_index
from chainloom.sources.store import (
    BLOCK_CACHE,
    LANDED_LOGS,
    LOAD_LEDGER,
    QUARANTINE,
    Store,
    row_checks,
    to_stored_layout,
    with_amount_strings,
)
from chainloom.sources.table import TableSpec
from chainloom.workspace import stage, temporary_stages

logger = logging.getLogger(__name__)

MISSING_BLOCK_TIME = "untimed"

# Called with the table name immediately after a load writes each table.
AfterWriteHook = Callable[[str], None]


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a load. `rows_offered` counts valid, timestamped logs, including duplicates."""

    rows_offered: int = 0
    rows_inserted: int = 0
    rows_rejected: int = 0
    blocks_cached: int = 0
    blocks_recorded: int = 0

    def __add__(self, other: LoadReport) -> LoadReport:
        return LoadReport(*map(add, astuple(self), astuple(other)))


def with_rejection_reason(events: DataFrame, feed: Feed) -> DataFrame:
    """Replace `violation` in timestamped events with a rejection `reason` (null if accepted)."""
    checks = {MISSING_BLOCK_TIME: F.isnotnull("block_time"), **row_checks(feed.table)}
    reason = F.coalesce("violation", first_failed_check(checks))
    return events.withColumn("reason", reason).drop("violation")


def to_fact_rows(events: DataFrame, feed: Feed) -> DataFrame:
    """Convert valid, timestamped events to the schema of the feed's fact table."""
    return to_stored_layout(with_decimal_strings(events, feed.event), feed.table)


class StagedBatch:
    """A batch of timestamped events, validated and staged once so all writes see the same rows.

    `arrival` names an ordering column for deduplication; the row with the lowest value is kept.
    Each write prunes its lookup of existing keys to the batch's block range, its `landed_at`
    range, or the months listed in the key index.
    """

    def __init__(
        self, store: Store, feed: Feed, events: DataFrame, arrival: str | None = None
    ):
        store.require_chain(feed.chain)
        self._store = store
        self._feed = feed
        self._arrival = arrival
        is_rejected = F.col("reason").isNotNull()
        validated = with_rejection_reason(events, feed).withColumn(
            "log", F.when(is_rejected, F.col("log"))
        )
        staged = stage(
            validated,
            rejected=F.count("reason"),
            blocks=_min_max(F.when(~is_rejected, F.col("block_number"))),
            landings=_min_max(F.unix_micros("log.landed_at")),
        )
        self._blocks = staged.measures["blocks"]
        self._landings = staged.measures["landings"]
        self.rows_rejected = staged.measures["rejected"]
        self.rows_offered = staged.count - self.rows_rejected
        self._rejected = staged.rows.filter(is_rejected).withColumnRenamed(
            "load_table", "source"
        )
        self._accepted = staged.narrowed(
            staged.rows.filter(~is_rejected).drop("log", "reason")
        )

    def write(self, after_write: AfterWriteHook | None = None) -> LoadReport:
        """Write the quarantine, fact, block cache and ledger tables, in that order."""
        fact_table_name = self._feed.table.name
        inserted_counts = {}
        writers = {
            QUARANTINE.name: self.write_quarantine,
            fact_table_name: self.write_facts,
            BLOCK_CACHE.name: self.write_block_cache,
            LOAD_LEDGER.name: self.write_ledger,
        }
        for table_name, write in writers.items():
            inserted_counts[table_name] = write()
            if after_write:
                after_write(table_name)
        report = LoadReport(
            rows_offered=self.rows_offered,
            rows_inserted=inserted_counts[fact_table_name],
            rows_rejected=self.rows_rejected,
            blocks_cached=inserted_counts[BLOCK_CACHE.name],
            blocks_recorded=inserted_counts[LOAD_LEDGER.name],
        )
        logger.info("Loaded %s: %s", fact_table_name, report)
        return report

    def write_quarantine(self) -> int:
        """Quarantine the rejected raw logs along with their rejection reasons."""
        if not self.rows_rejected:
            return 0
        table = self._store.table(QUARANTINE)
        landed_at = F.col("log.landed_at")
        in_time_range = (
            landed_at.between(*map(instant, self._landings)) | landed_at.isNull()
        )
        return table.insert_new(
            self._rejected, among=table.read().filter(in_time_range)
        )

    def write_facts(self) -> int:
        """Insert events with new keys. Existing rows are never overwritten."""
        if not self.rows_offered:
            return 0
        accepted_events = self._accepted.rows.drop("load_table")
        deduplicated = dedup_events(
            accepted_events, self._feed.event, arrival=self._arrival
        )
        return self._insert(self._feed.table, to_fact_rows(deduplicated, self._feed))

    def write_block_cache(self) -> int:
        """Insert the timestamps of blocks that are not yet cached."""
        return self._write_blocks(BLOCK_CACHE)

    def write_ledger(self) -> int:
        """Record all blocks in the batch, including those whose facts an earlier attempt wrote."""
        return self._write_blocks(LOAD_LEDGER)

    def _write_blocks(self, spec: TableSpec) -> int:
        blocks = self._accepted.rows.select(*spec.schema.names).distinct()
        return self._insert(spec, blocks) if self.rows_offered else 0

    def _insert(self, spec: TableSpec, df: DataFrame) -> int:
        table = self._store.table(spec)
        if "block_number" in spec.key:
            existing_rows = table.read().filter(
                F.col("block_number").between(*self._blocks)
            )
        else:
            existing_rows = read_candidate_rows(self._store, spec, self._accepted.rows)
        return table.insert_new(df, self._accepted, existing_rows)


class DatabaseBatch(StagedBatch):
    """A batch that writes facts, block cache and ledger to a database, and rejects to the store."""

    def __init__(self, database: Database, store: Store, feed: Feed, events: DataFrame):
        super().__init__(store, feed, events)
        self._database = database

    def _insert(self, spec: TableSpec, df: DataFrame) -> int:
        return self._database.deliver(spec, with_amount_strings(df, spec)).rows_inserted


@temporary_stages()
def write_batch(
    store: Store,
    feed: Feed,
    events: DataFrame,
    arrival: str | None = None,
    after_write: AfterWriteHook | None = None,
) -> LoadReport:
    """Validate a feed's parsed, timestamped events and write all tables in order."""
    return StagedBatch(store, feed, events, arrival).write(after_write)


def run_store_maintenance(store: Store, fact_spec: TableSpec) -> None:
    """Compact small directories and refresh the key index between batches of a long-running load."""
    for spec in (LANDED_LOGS, QUARANTINE, fact_spec, BLOCK_CACHE, LOAD_LEDGER):
        store.table(spec).merge_small_folders()
    refresh_index(store, fact_spec)


def _min_max(values: Column) -> Column:
    return F.array(F.min(values), F.max(values))
