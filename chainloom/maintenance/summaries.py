"""Summary tables maintained incrementally from provider deliveries, without a full recompute."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.amounts import AMOUNT
from chainloom.functions.utc import day_bucket, start_of_day, month_bucket
from chainloom.operators.aggregates import first_seen
from chainloom.operators.changes import to_weighted_deltas, get_changed_values
from chainloom.operators.filters import all_not_null
from chainloom.operators.joins import matching
from chainloom.operators.projections import build_struct
from chainloom.sources.daily import (
    distinct_months,
    read_days,
    replace_days,
    collect_distinct_days,
    with_month,
)
from chainloom.sources.schemas import BYTES, DATE, INT, LONG, TEXT, TIME, schema
from chainloom.sources.store import Store
from chainloom.sources.table import TableSpec
from chainloom.workspace import stage, temporary_stages

_EVENT_KEY = ("blockchain", "tx_hash", "log_index")
_GROUP_KEY = ("blockchain", "token_address", "day")

# Changelog of event versions: `weight` is 1 when a version is counted and -1 when it is retracted
# by a revision. The field order of `version` determines which version takes precedence.
COUNTED_TRANSFERS = TableSpec(
    "counted_transfers",
    schema(
        blockchain=TEXT,
        tx_hash=BYTES,
        log_index=LONG,
        version=schema(
            loaded_at=TIME,
            block_time=TIME,
            token_address=BYTES,
            from_address=BYTES,
            amount_raw=AMOUNT,
        ),
        weight=INT,
        day=DATE,
        month=DATE,
    ),
    partition_by="month",
    sort_by=("day",),
)
DAILY_TOKEN_STATS = TableSpec(
    "daily_token_stats",
    schema(
        blockchain=TEXT,
        token_address=BYTES,
        day=DATE,
        transfers=LONG,
        senders=LONG,
        volume_raw=AMOUNT,
        month=DATE,
    ),
    key=_GROUP_KEY,
    partition_by="month",
)
FIRST_SEEN = TableSpec(
    "first_seen",
    schema(sender=BYTES, first_day=DATE, last_day=DATE, month=DATE),
    key=("sender",),
    partition_by="month",
)


def iter_monthly_batches(transfers: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch per UTC month of `loaded_at`, oldest first."""
    months = transfers.select(month_bucket("loaded_at").alias("start")).distinct()
    for start, end in sorted(
        months.select("start", F.add_months("start", 1)).collect()
    ):
        yield transfers.filter(
            (F.col("loaded_at") >= start_of_day(start))
            & (F.col("loaded_at") < start_of_day(end))
        )


@temporary_stages()
def upsert_token_stats(store: Store, delivery: DataFrame) -> None:
    """Upsert a delivery into the daily stats per chain and token.

    Events are deduplicated to their latest version, and only days with an added or retracted
    version are recomputed. The stats are committed before the changelog, so if the job fails
    between the two writes, retrying the delivery produces the same changes.
    """
    changelog = store.table(COUNTED_TRANSFERS)
    version = F.struct(*COUNTED_TRANSFERS.schema["version"].dataType.names)
    incoming = delivery.filter(all_not_null("token_address", "log_index")).withColumn(
        "version", version
    )
    changes = get_changed_values(
        changelog.read(), incoming, _EVENT_KEY, "version", lowest_wins=False
    )
    day = day_bucket("version.block_time")
    deltas = with_month(to_weighted_deltas(changes, "version").withColumn("day", day))
    affected_days = collect_distinct_days(deltas)
    history = read_days(changelog, affected_days).unionByName(deltas)
    replace_days(
        store.table(DAILY_TOKEN_STATS), _aggregate_token_stats(history), affected_days
    )
    changelog.append(deltas)


@temporary_stages()
def upsert_first_seen(store: Store, delivery: DataFrame) -> None:
    """Upsert each sender's first and last active day, tolerating duplicate and late deliveries.

    The table is partitioned by the month of the last day, and only partitions that lose or gain
    a row are rewritten.
    """
    table = store.table(FIRST_SEEN)
    incoming = stage(first_seen(delivery.filter(all_not_null("from_address"))))
    existing = matching(table.read(), incoming, ["sender"]).select(
        "sender", F.struct("first_day", "last_day", "month").alias("old")
    )
    last_day = F.greatest("last_day", "old.last_day")
    new_values = build_struct(
        first_day=F.least("first_day", "old.first_day"),
        last_day=last_day,
        month=F.trunc(last_day, "month"),
    )
    merged = incoming.rows.join(existing, "sender", "left").select(
        "sender", "old", new_values.alias("new")
    )
    months = distinct_months("old.month", "new.month")
    changes = stage(
        merged.filter(~F.col("new").eqNullSafe(F.col("old"))), months=months
    )
    affected_months = changes.measures["months"]
    unchanged = table.read(affected_months).join(
        changes.for_join(), "sender", "left_anti"
    )
    table.replace(
        unchanged.unionByName(changes.rows.select("sender", "new.*")), affected_months
    )


def _aggregate_token_stats(history: DataFrame) -> DataFrame:
    """Aggregate the changelog into daily stats, netting out retracted versions."""
    weight = F.col("weight")
    amount = F.col("version.amount_raw")
    sender_day_key = [
        "blockchain",
        "version.token_address",
        "day",
        "version.from_address",
    ]
    per_sender = history.groupBy(*sender_day_key).agg(
        F.sum(weight).alias("transfers"),
        F.sum(F.when(amount.isNotNull(), weight)).alias("amounts"),
        F.sum(amount * weight).alias("volume"),
    )
    return (
        per_sender.filter(F.col("transfers") > 0)
        .groupBy(*_GROUP_KEY)
        .agg(
            F.sum("transfers").alias("transfers"),
            F.count("from_address").alias("senders"),
            F.sum(F.when(F.col("amounts") > 0, F.col("volume"))).alias("volume_raw"),
        )
    )
