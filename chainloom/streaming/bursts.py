"""Sessionize each sender's transfers into bursts, which are typical of payout jobs and bots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainloom.functions import ColumnOrName
from chainloom.functions.amounts import AMOUNT
from chainloom.functions.utc import instant, period_index, week_bucket
from chainloom.operators.filters import of_token
from chainloom.operators.joins import matching
from chainloom.sources.daily import distinct_months
from chainloom.sources.schemas import BYTES, DATE, LONG, TIME, schema
from chainloom.sources.store import Store
from chainloom.sources.table import TableSpec
from chainloom.streaming.base import StreamJob
from chainloom.workspace import stage

# Partitioned by the week in which the burst ends.
BURSTS = TableSpec(
    "sender_bursts",
    schema(
        sender=BYTES,
        first_time=TIME,
        last_time=TIME,
        transfers=LONG,
        total_sent=AMOUNT,
        week=DATE,
    ),
    partition_by="week",
)


class BurstStream(StreamJob):
    """Maintains each sender's bursts, including open ones. A late transfer can merge two bursts.

    A session window would need a watermark to emit results, and would cause skew by sending all
    rows of a high-volume sender to one task. Instead, transfers are pre-aggregated into time
    buckets one session gap long, within which they always belong to the same burst. Only these
    buckets and the stored bursts are sorted, and only the weekly partitions that lose or gain a
    burst are rewritten.
    """

    inputs = ("erc20_transfers",)

    def __init__(self, store: Store, token: str, pause_seconds: int = 1800):
        super().__init__(store, BURSTS.name)
        self._token = token
        self._pause_seconds = pause_seconds

    def prepare(self, transfers: DataFrame) -> DataFrame:
        return transfers.filter(of_token(self._token)).select(
            F.col("from_address").alias("sender"),
            F.col("block_time").alias("first_time"),
            F.col("block_time").alias("last_time"),
            F.lit(1).alias("transfers"),
            F.col("amount_raw").alias("total_sent"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        table = self.store.table(BURSTS)
        if table.has_batch(batch_id):
            return
        session_gap = F.make_dt_interval(secs=F.lit(self._pause_seconds))
        time_buckets = stage(
            _merge_bursts(batch, period_index("first_time", self._pause_seconds)),
            first_week=week_bucket(F.min("first_time") - session_gap).cast("string"),
            reach=F.unix_micros(F.max("last_time") + session_gap),
        )
        if not time_buckets.count:
            return
        candidate_weeks = [
            week
            for week in table.partitions()
            if week >= time_buckets.measures["first_week"]
        ]
        starts_in_range = F.col("first_time") <= instant(time_buckets.measures["reach"])
        candidate_bursts = matching(
            table.read(candidate_weeks).filter(starts_in_range),
            time_buckets,
            ["sender"],
        )

        sender_window = Window.partitionBy("sender").orderBy("first_time")
        session_end = (
            F.max("last_time").over(
                sender_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            + session_gap
        )
        burst_window = Window.partitionBy("sender", "burst")
        is_stored = F.isnotnull("week")
        changed = stage(
            time_buckets.rows.unionByName(candidate_bursts, allowMissingColumns=True)
            .withColumn("opens", F.col("first_time") > session_end)
            .withColumn("burst", F.count_if("opens").over(sender_window))
            .withColumn("new_week", week_bucket(F.max("last_time").over(burst_window)))
            .withColumn("unchanged", F.bool_and(is_stored).over(burst_window))
            .filter(~F.col("unchanged")),
            weeks=distinct_months("week", "new_week"),
        )
        affected_weeks = changed.measures["weeks"]
        replaced = changed.for_join().filter(is_stored)
        unchanged = table.read(affected_weeks).join(
            replaced, ["sender", "first_time"], "left_anti"
        )
        merged = _merge_bursts(changed.rows, "burst").withColumn(
            "week", week_bucket("last_time")
        )
        table.replace(unchanged.unionByName(merged), affected_weeks, batch_id)

    def result(self) -> DataFrame:
        return self.store.read(BURSTS).drop("week")


def _merge_bursts(partial_bursts: DataFrame, burst_key: ColumnOrName) -> DataFrame:
    aggregations = {
        "first_time": F.min,
        "last_time": F.max,
        "transfers": F.sum,
        "total_sent": F.sum,
    }
    merged = partial_bursts.groupBy("sender", burst_key).agg(
        *[agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    )
    return merged.select("sender", *aggregations)
