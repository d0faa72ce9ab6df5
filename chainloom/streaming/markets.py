"""Streaming aggregations over swaps and trades."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.amounts import AMOUNT, USD_TOTAL
from chainloom.functions.utc import day_bucket
from chainloom.operators.filters import on_venue
from chainloom.pools.prices import SWAP_ORDER
from chainloom.sources.daily import (
    on_days,
    read_days,
    replace_days,
    collect_distinct_days,
    with_month,
)
from chainloom.sources.schemas import (
    BYTES,
    DATE,
    DEX_TRADES,
    INT,
    LONG,
    TEXT,
    TIME,
    schema,
)
from chainloom.sources.store import Store
from chainloom.sources.table import TableSpec
from chainloom.streaming.base import AggregateStream, StreamJob
from chainloom.workspace import stage

_POOL_STATE_FIELDS = {
    "block_number": LONG,
    "block_time": TIME,
    "sqrt_price_x96": AMOUNT,
    "liquidity": AMOUNT,
    "tick": INT,
}
POOL_STATE = TableSpec(
    "pool_state",
    schema(pool_address=BYTES, **_POOL_STATE_FIELDS, swaps=LONG),
    key=("pool_address",),
)

SEEN_TRADES = TableSpec(
    "seen_trades",
    schema(DEX_TRADES, day=DATE, month=DATE),
    key=tuple(DEX_TRADES.names),
    nulls_match=True,
    partition_by="month",
    sort_by=("day",),
)
PAIR_VOLUME = TableSpec(
    "pair_volume",
    schema(
        pair=TEXT,
        period_start=TIME,
        trades=LONG,
        volume_usd=USD_TOTAL,
        day=DATE,
        month=DATE,
    ),
    partition_by="month",
)


class PoolStateStream(AggregateStream):
    """Maintains each pool's state as of its latest swap in chain order, not arrival order.

    The state store holds one row per pool and emits the rows that each micro-batch updates.
    """

    inputs = ("uniswap_v3_swaps",)

    def __init__(self, store: Store):
        super().__init__(store, POOL_STATE)

    def prepare(self, swaps: DataFrame) -> DataFrame:
        latest_state = F.max_by(F.struct(*_POOL_STATE_FIELDS), F.struct(*SWAP_ORDER))
        pools = swaps.groupBy("pool_address").agg(
            latest_state.alias("last"), F.count("*").alias("swaps")
        )
        return pools.select("pool_address", "last.*", "swaps")


class PairVolumeStream(StreamJob):
    """Maintains each pair's USD volume over 24-hour windows that slide every six hours.

    A duplicate trade has the same timestamp as the original, so deduplication only needs to check
    that day. Windows that overlap the micro-batch's days are then recomputed.
    """

    inputs = ("dex_trades",)
    appended = (SEEN_TRADES,)

    def __init__(self, store: Store, chain: str, exchange: str):
        super().__init__(store, PAIR_VOLUME.name)
        self._chain, self._exchange = chain, exchange

    def prepare(self, trades: DataFrame) -> DataFrame:
        has_two_symbols = F.size(F.split("token_pair", "-")) == 2
        venue_trades = trades.filter(
            on_venue(self._chain, self._exchange) & has_two_symbols
        )
        return with_month(venue_trades.withColumn("day", day_bucket()))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        seen_table = self.store.table(SEEN_TRADES)
        incoming = stage(batch.distinct())
        days = collect_distinct_days(incoming.rows)
        seen_table.insert_new(incoming.rows, incoming, read_days(seen_table, days))

        start_days = _with_adjacent_days(days, -1)
        pair = F.array_join(F.sort_array(F.split("token_pair", "-")), "-")
        volumes = (
            read_days(seen_table, _with_adjacent_days(start_days, 1))
            .groupBy(pair.alias("pair"), F.window("block_time", "24 hours", "6 hours"))
            .agg(F.count("*").alias("trades"), F.sum("amount_usd").alias("volume_usd"))
            .withColumns(
                {
                    "period_start": F.col("window.start"),
                    "day": day_bucket("window.start"),
                }
            )
            .drop("window")
        )
        replace_days(
            self.store.table(PAIR_VOLUME),
            volumes.filter(on_days(start_days)),
            start_days,
        )

    def result(self) -> DataFrame:
        return self.store.read(PAIR_VOLUME).drop("day", "month")


def _with_adjacent_days(days: Sequence[date], offset_days: int) -> list[date]:
    return sorted({*days, *(day + timedelta(days=offset_days) for day in days)})
