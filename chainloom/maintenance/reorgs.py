"""Roll back facts from orphaned blocks after the node has withdrawn their logs in a chain reorg.

An observation is an event in a specific block, identified by the block hash. A fact is orphaned if
a withdrawn observation matches its contract, event key and block number. It is replaced by the
best-ranked remaining observation, or deleted if there is none.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.decoding.headers import (
    attach_block_time,
    stage_distinct_blocks,
    lookup_block_times,
)
from chainloom.decoding.logs import dedup_events
from chainloom.decoding.repeats import OBSERVATION_KEY, get_observation_columns
from chainloom.functions.hexadecimal import parse_hash, parse_quantity
from chainloom.functions.utc import month_bucket
from chainloom.ingest.batch import StagedBatch, to_fact_rows
from chainloom.ingest.feeds import Feed
from chainloom.operators.filters import all_of, all_not_null
from chainloom.operators.joins import lookup_join, matching
from chainloom.operators.projections import evaluate_once, build_struct
from chainloom.sources.daily import distinct_months
from chainloom.sources.key_index import read_candidate_rows
from chainloom.sources.schemas import BYTES, LONG, TEXT, schema
from chainloom.sources.store import EVENT_KEY, Store
from chainloom.sources.table import TableSpec
from chainloom.workspace import StagedFrame, stage, temporary_stages

# Audit table: one row per change, with the fact table version it was applied to.
ROLLBACKS = TableSpec(
    "rollbacks",
    schema(
        load_table=TEXT,
        table_version=LONG,
        tx_hash=BYTES,
        log_index=LONG,
        action=TEXT,
        old_block=LONG,
    ),
    key=("load_table", "table_version", *EVENT_KEY),
)


def stage_reorg_inputs(
    feeds: Sequence[Feed], logs: DataFrame, times: DataFrame
) -> tuple[StagedFrame, StagedFrame]:
    """Stage the feeds' raw logs for events that were ever withdrawn, along with their block times.

    These are the only inputs a rollback needs, and they are computed once for all feeds.
    """
    key_columns = {
        "key_hash": parse_hash("transaction_hash"),
        "key_index": parse_quantity("log_index"),
    }
    feed_logs = logs.filter(reduce(or_, [feed.may_own() for feed in feeds]))
    keyed_logs = feed_logs.select("*", evaluate_once(**key_columns))
    withdrawn_keys = stage(keyed_logs.filter("removed").select(*key_columns).distinct())
    reorg_logs = stage(
        matching(keyed_logs, withdrawn_keys, list(key_columns)).drop(*key_columns)
    )
    return reorg_logs, stage(
        lookup_block_times(times, stage_distinct_blocks(reorg_logs.rows))
    )


@temporary_stages()
def roll_back(
    store: Store,
    feed: Feed,
    logs: DataFrame | StagedFrame,
    times: DataFrame | StagedFrame,
) -> DataFrame:
    """Delete or replace a feed's orphaned facts, and return the changes from the audit table.

    Only affected months are rewritten, in a single commit. That commit follows the audit, block
    cache and ledger writes, because a retry finds its remaining work from the fact table.
    If `logs` and `times` are already staged, they must come from `stage_reorg_inputs`.
    """
    if isinstance(logs, DataFrame):
        logs, times = stage_reorg_inputs([feed], logs, times)
    table = store.table(feed.table)
    event_key = list(EVENT_KEY)
    audit_columns = {
        "load_table": F.lit(feed.table.name),
        "table_version": F.lit(table.version),
    }
    withdrawn_logs, remaining_logs = _split_withdrawn_logs(feed, logs.rows)
    join_keys = [feed.event.contract, *event_key, "block_number"]
    withdrawn_keys = stage(withdrawn_logs.select(*join_keys).distinct())
    matched_facts = matching(
        read_candidate_rows(store, feed.table, withdrawn_keys.rows),
        withdrawn_keys,
        join_keys,
    )
    orphaned_facts = stage(
        matched_facts.select(*event_key, "block_number", "block_month")
    )
    replacements = stage(
        _get_replacement_logs(
            feed, matching(remaining_logs, orphaned_facts, event_key), times
        )
    )
    action = F.nvl2("block_time", F.lit("replace"), F.lit("delete"))
    changes = stage(
        orphaned_facts.rows.withColumnRenamed("block_number", "old_block")
        .join(
            replacements.for_join().select(*event_key, "block_time"), event_key, "left"
        )
        .withColumns({**audit_columns, "action": action}),
        months=distinct_months("block_month", month_bucket()),
    )
    if changes.count:
        store.table(ROLLBACKS).insert_new(changes.rows)
        batch = StagedBatch(store, feed, replacements.rows)
        batch.write_block_cache()
        batch.write_ledger()
        months = changes.measures["months"]
        unchanged_rows = table.read(months).join(
            changes.for_join(), event_key, "left_anti"
        )
        table.replace(
            unchanged_rows.unionByName(to_fact_rows(replacements.rows, feed)), months
        )
    is_current_rollback = all_of(
        [F.col(name) == value for name, value in audit_columns.items()]
    )
    return store.read(ROLLBACKS).filter(is_current_rollback).drop("table_version")


def _split_withdrawn_logs(
    feed: Feed, reorg_logs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a feed's valid reorg logs into withdrawn and remaining observations."""
    events = feed.parse(reorg_logs, get_observation_columns())
    valid_events = stage(
        events.filter(F.isnull("violation") & all_not_null("block_hash"))
    ).rows
    withdrawn_keys = stage(
        valid_events.filter("withdrawn").select(*OBSERVATION_KEY).distinct()
    )
    return (
        lookup_join(valid_events, withdrawn_keys, OBSERVATION_KEY, "left_semi"),
        lookup_join(valid_events, withdrawn_keys, OBSERVATION_KEY, "left_anti"),
    )


def _get_replacement_logs(
    feed: Feed, remaining_logs: DataFrame, times: StagedFrame
) -> DataFrame:
    """Return one timestamped log per event, preferring the highest block, then latest `landed_at`."""
    rank = build_struct(depth=-F.col("block_number"), age=-F.unix_micros("landed_at"))
    timestamped_logs = attach_block_time(remaining_logs, times).filter(
        all_not_null("block_time")
    )
    return dedup_events(
        timestamped_logs.withColumn("rank", rank), feed.event, arrival="rank"
    )
