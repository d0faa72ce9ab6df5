"""Streaming jobs over a provider's token transfers: daily metrics, new senders and alerts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.amounts import AMOUNT
from chainloom.functions.utc import day_bucket, month_bucket
from chainloom.operators.changes import to_weighted_deltas, get_changed_values
from chainloom.operators.filters import all_not_null, of_token
from chainloom.operators.labels import with_owners
from chainloom.operators.projections import build_struct
from chainloom.sources.daily import (
    distinct_months,
    read_days,
    replace_days,
    collect_distinct_days,
    with_month,
)
from chainloom.sources.schemas import BYTES, DATE, LONG, TEXT, TIME, schema
from chainloom.sources.store import Store
from chainloom.sources.table import TableSpec
from chainloom.streaming.base import StreamJob, stamped
from chainloom.workspace import stage

SENDER_DAYS = TableSpec(
    "sender_days",
    schema(
        blockchain=TEXT,
        day=DATE,
        from_address=BYTES,
        transfers=LONG,
        volume=AMOUNT,
        month=DATE,
    ),
    partition_by="month",
    sort_by=("day",),
)
DAILY_DASHBOARD = TableSpec(
    "daily_dashboard",
    schema(
        blockchain=TEXT,
        day=DATE,
        transfers=LONG,
        volume_usdc=AMOUNT,
        active_senders=LONG,
        month=DATE,
    ),
    partition_by="month",
)

# Append-only history of each sender's `first_day`; the earliest date is the current value.
SENDER_FIRST_DAYS = TableSpec(
    "sender_first_days",
    schema(from_address=BYTES, first_day=DATE, month=DATE),
    partition_by="month",
)
NEW_SENDERS = TableSpec("daily_new_senders", schema(first_day=DATE, new_senders=LONG))

_ALERT_TRANSFER_SCHEMA = schema(
    tx_hash=BYTES,
    log_index=LONG,
    block_time=TIME,
    from_address=BYTES,
    to_address=BYTES,
    amount_raw=AMOUNT,
)
ALERTS = TableSpec(
    "large_transfer_alerts",
    schema(_ALERT_TRANSFER_SCHEMA, from_owner=TEXT, to_owner=TEXT, month=DATE),
    key=tuple(_ALERT_TRANSFER_SCHEMA.names),
    nulls_match=True,
    partition_by="month",
)


class DailyDashboardStream(StreamJob):
    """Maintain a token's daily volume and exact distinct sender count per chain.

    Each micro-batch is aggregated to one row per sender and day and appended exactly once. The
    metrics for the affected days are then recomputed.
    """

    inputs = ("token_transfers",)
    appended = (SENDER_DAYS,)

    def __init__(self, store: Store, token: str):
        super().__init__(store, DAILY_DASHBOARD.name)
        self._token = token

    def prepare(self, transfers: DataFrame) -> DataFrame:
        filtered = transfers.filter(of_token(self._token))
        return filtered.select(
            "blockchain", day_bucket().alias("day"), "from_address", "amount_raw"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        grouped = batch.groupBy("blockchain", "day", "from_address")
        totals = grouped.agg(
            F.count("*").alias("transfers"), F.sum("amount_raw").alias("volume")
        )
        staged_totals = stage(totals).rows
        history_table = self.store.table(SENDER_DAYS)
        if not history_table.has_batch(batch_id):
            history_table.append(with_month(staged_totals), batch_id)
        affected_days = collect_distinct_days(staged_totals)
        daily_metrics = (
            read_days(history_table, affected_days)
            .groupBy("blockchain", "day")
            .agg(
                F.sum("transfers").alias("transfers"),
                F.sum("volume").alias("volume_usdc"),
                F.count_distinct("from_address").alias("active_senders"),
            )
        )
        replace_days(self.store.table(DAILY_DASHBOARD), daily_metrics, affected_days)

    def result(self) -> DataFrame:
        return self.store.read(DAILY_DASHBOARD).drop("month")


class NewSendersStream(StreamJob):
    """Maintain a token's daily count of first-time senders.

    Spark's state store tracks each sender's first day, so a micro-batch contains only new senders
    and those backdated by a late-arriving transfer. Only backdated senders need a lookup of their
    previous first day, which scans partitions from the month of the new first day onward. The
    counts are committed with the batch id before the senders, so a retried batch skips them.
    """

    inputs = ("token_transfers",)
    appended = (SENDER_FIRST_DAYS,)
    output_mode = "update"

    def __init__(self, store: Store, token: str, chain: str):
        super().__init__(store, NEW_SENDERS.name)
        self._token, self._chain = token, chain

    def prepare(self, transfers: DataFrame) -> DataFrame:
        filtered = transfers.filter(
            of_token(self._token, self._chain) & all_not_null("from_address")
        )
        return (
            stamped(filtered)
            .groupBy("from_address")
            .agg(
                F.min(build_struct(first_day=day_bucket(), batch="batch")).alias(
                    "earliest"
                ),
                (F.min("batch") != F.max("batch")).alias("was_known"),
            )
            .transform(stamped)
            .filter(F.col("earliest.batch") == F.col("batch"))
            .select("from_address", "earliest.first_day", "was_known")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        senders = self.store.table(SENDER_FIRST_DAYS)
        counts = self.store.table(NEW_SENDERS)
        month = F.trunc("first_day", "month")
        staged_batch = stage(
            batch, since=F.min(F.when(F.col("was_known"), month)).cast("string")
        )
        since = staged_batch.measures["since"]
        existing = senders.read(
            [name for name in senders.partitions() if since and name >= since]
        )
        changes = get_changed_values(
            existing, staged_batch.rows, ["from_address"], "first_day", lowest_wins=True
        )
        if not counts.has_batch(batch_id):
            count_delta = F.col("weight").alias("new_senders")
            deltas = to_weighted_deltas(changes, "first_day").select(
                "first_day", count_delta
            )
            by_day = counts.read().unionByName(deltas).groupBy("first_day")
            updated_counts = by_day.agg(F.sum("new_senders").alias("new_senders"))
            counts.replace(
                updated_counts.filter(F.col("new_senders") > 0), batch_id=batch_id
            )
        if not senders.has_batch(batch_id):
            senders.append(changes.withColumn("month", month), batch_id)

    def result(self) -> DataFrame:
        return self.store.read(NEW_SENDERS)


class AlertStream(StreamJob):
    """Append one alert per large transfer. Duplicate rows are ignored; revised rows alert again."""

    inputs = ("token_transfers",)
    appended = (ALERTS,)

    def __init__(
        self, store: Store, token: str, chain: str, threshold: int, owners: DataFrame
    ):
        super().__init__(store, ALERTS.name)
        self._token = token
        self._chain = chain
        self._threshold = Decimal(threshold)
        self._owners = stage(owners)

    def prepare(self, transfers: DataFrame) -> DataFrame:
        is_large = F.col("amount_raw") >= self._threshold
        filtered = transfers.filter(
            of_token(self._token, self._chain) & all_not_null("log_index") & is_large
        )
        return filtered.select(*ALERTS.key, month_bucket().alias("month"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        alerts = self.store.table(ALERTS)
        staged_batch = stage(batch.distinct(), months=distinct_months("month"))
        existing = alerts.read(staged_batch.measures["months"])
        alerts.insert_new(
            with_owners(staged_batch.rows, self._owners), staged_batch, existing
        )

    def result(self) -> DataFrame:
        return self.store.read(ALERTS).drop("month")
