"""Recovery drill: inject failures between a load's writes to show that a restart completes it."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame

from chainloom.ingest.batch import AfterWriteHook, LoadReport
from chainloom.ingest.feeds import Feed
from chainloom.ingest.loads import due_input, load_new_logs
from chainloom.sources.store import LOAD_LEDGER, Store
from chainloom.workspace import temporary_stages


class InjectedFailure(Exception):
    """Raised to interrupt a load deliberately."""


def make_failure_hook(table_name: str) -> AfterWriteHook:
    """Return a hook that raises InjectedFailure immediately after the given table is written."""

    def fail_after_write(written_table: str) -> None:
        if written_table == table_name:
            raise InjectedFailure(f"Stopped after writing {table_name}.")

    return fail_after_write


@temporary_stages()
def load_with_stops(
    store: Store, feed: Feed, logs: DataFrame, times: DataFrame, stops: Sequence[str]
) -> LoadReport:
    """Run and interrupt a load once per table in `stops`, then run it to completion.

    All attempts receive the same input, prefiltered for the feed. No in-memory state is passed
    between attempts; each one recovers its progress from the store alone.
    """
    pending_logs, block_times = due_input(feed, store.read(LOAD_LEDGER), logs, times)
    for table_name in stops:
        with suppress(InjectedFailure):
            load_new_logs(
                store, feed, pending_logs, block_times, make_failure_hook(table_name)
            )
    return load_new_logs(store, feed, pending_logs, block_times)
