"""All-or-nothing loading: a single invalid log causes its entire batch to be rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from chainloom.decoding.headers import attach_block_time
from chainloom.ingest.batch import with_rejection_reason, write_batch
from chainloom.ingest.feeds import ContractFeed
from chainloom.operators.joins import (
    prefilter_by_keys,
    lookup_join,
    exclude_existing_keys,
)
from chainloom.sources.schemas import LONG, TEXT, schema
from chainloom.sources.store import EVENT_KEY, Store
from chainloom.sources.table import TableSpec
from chainloom.workspace import StagedFrame, stage

REJECTED_DELIVERIES = TableSpec(
    "refused_deliveries",
    schema(load_table=TEXT, batch_id=LONG, rows_rejected=LONG, reasons=ArrayType(TEXT)),
    key=("load_table", "batch_id"),
)


def load_deliveries_all_or_nothing(
    store: Store, feed: ContractFeed, logs: DataFrame, block_times: StagedFrame
) -> DataFrame:
    """Load each batch (`batch_id`) in full or not at all, and record any rejection reasons.

    All batches are validated and written together. Duplicate keys resolve to the lowest
    `batch_id`, so the result matches loading the batches sequentially in ascending order.
    Returns one row per batch with its `status`, `rows_offered` and `rows_inserted`.
    """
    events = attach_block_time(feed.parse(logs, ["batch_id"]), block_times, logs)
    validated = stage(
        with_rejection_reason(events, feed).select("batch_id", *EVENT_KEY, "reason")
    )
    batch_stats = stage(
        validated.rows.groupBy("batch_id").agg(
            F.count("*").alias("rows_offered"),
            F.count("reason").alias("rows_rejected"),
            F.sort_array(F.collect_set("reason")).alias("reasons"),
        )
    )
    is_rejected = F.col("rows_rejected") > 0
    rejected_batches = batch_stats.narrowed(batch_stats.rows.filter(is_rejected))
    rejection_records = rejected_batches.rows.withColumn(
        "load_table", F.lit(feed.ledger_name)
    )
    store.table(REJECTED_DELIVERIES).insert_new(rejection_records)

    accepted_keys = lookup_join(
        validated.rows, rejected_batches, ["batch_id"], "left_anti"
    )
    first_batch_per_key = accepted_keys.groupBy(*EVENT_KEY).agg(
        F.min("batch_id").alias("batch_id")
    )
    existing_rows = prefilter_by_keys(store.read(feed.table), validated, EVENT_KEY)
    insert_counts = (
        exclude_existing_keys(first_batch_per_key, existing_rows, EVENT_KEY)
        .groupBy("batch_id")
        .count()
    )
    write_batch(
        store,
        feed,
        lookup_join(events, rejected_batches, ["batch_id"], "left_anti"),
        arrival="batch_id",
    )

    return batch_stats.rows.join(insert_counts, "batch_id", "left").select(
        "batch_id",
        F.when(is_rejected, "refused").otherwise("loaded").alias("status"),
        "rows_offered",
        F.zeroifnull("count").alias("rows_inserted"),
    )
