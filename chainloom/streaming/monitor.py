"""Monitor the landing zone to detect outages and spikes in removed logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.hexadecimal import parse_quantity
from chainloom.functions.utc import hour_bucket
from chainloom.sources.schemas import LONG, TIME, schema
from chainloom.sources.store import Store
from chainloom.sources.table import TableSpec
from chainloom.streaming.base import AggregateStream

HOURLY_LANDINGS = TableSpec(
    "hourly_landings",
    schema(hour_start=TIME, logs=LONG, withdrawals=LONG, highest_block=LONG),
    key=("hour_start",),
)


class LandingMonitorStream(AggregateStream):
    """Counts total and removed logs for each arrival hour.

    No watermark is set: late files indicate the outages this job is meant to report, and the
    state is only one row per hour.
    """

    inputs = ("raw_logs",)

    def __init__(self, store: Store):
        super().__init__(store, HOURLY_LANDINGS)

    def prepare(self, logs: DataFrame) -> DataFrame:
        return logs.groupBy(hour_bucket("landed_at").alias("hour_start")).agg(
            F.count("*").alias("logs"),
            F.count_if("removed").alias("withdrawals"),
            F.max(parse_quantity("block_number")).alias("highest_block"),
        )
