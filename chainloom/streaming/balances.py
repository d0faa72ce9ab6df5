"""Streaming net balances from raw logs, with retraction of transfers removed by reorgs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from chainloom.decoding.repeats import (
    OBSERVATION_KEY,
    TRANSFER_FIELDS,
    get_transfer_observations,
)
from chainloom.decoding.totals import with_limbs
from chainloom.functions.amounts import AMOUNT, limbs_to_amount, scale_limbs, sum_limbs
from chainloom.operators.changes import to_weighted_deltas
from chainloom.operators.projections import explode_structs, build_struct
from chainloom.sources.schemas import BYTES, LONG, schema
from chainloom.sources.store import Store
from chainloom.sources.table import TableSpec
from chainloom.streaming.base import StreamJob, stamped
from chainloom.workspace import stage

# One row per address, partitioned by hash bucket. Net amounts are stored as limbs so that a very
# large transfer that is later retracted cannot overflow the balance.
BALANCES = TableSpec(
    "net_balances",
    schema(address=BYTES, sides=LONG, net=ArrayType(AMOUNT), bucket=LONG),
    key=("address",),
    partition_by="bucket",
)
_NUM_BUCKETS = 32


class BalanceStream(StreamJob):
    """Maintains the net flow of one token for each address.

    Spark's state store holds every state seen for each observation. The minimum is the effective
    state, so a removal (`counts` is false) takes precedence regardless of arrival order. When the
    effective state changes, its old contribution is subtracted and the new one is added. Only the
    affected buckets are read and rewritten. They are committed with the batch ID, so a retried
    batch skips the write.
    """

    inputs = ("raw_logs",)
    output_mode = "update"

    def __init__(self, store: Store, token: str):
        super().__init__(store, BALANCES.name)
        self._token = token

    def prepare(self, logs: DataFrame) -> DataFrame:
        state = F.struct((~F.col("withdrawn")).alias("counts"), *TRANSFER_FIELDS)
        prior_entries = F.filter("seen", lambda entry: entry["batch"] != F.col("batch"))
        return (
            stamped(get_transfer_observations(logs, self._token))
            .groupBy(*OBSERVATION_KEY)
            .agg(F.collect_set(build_struct(state=state, batch="batch")).alias("seen"))
            .transform(stamped)
            .select(
                F.array_min("seen.state").alias("state"),
                F.array_min(prior_entries["state"]).alias("previous"),
            )
            .filter(~F.equal_null("state", "previous"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("address"), _NUM_BUCKETS)
        # Evaluate the batch even on a retry, because evaluating it updates the state store.
        deltas = stage(
            _sum_by_address(_compute_balance_deltas(batch)),
            buckets=F.collect_set(bucket),
        )
        balances = self.store.table(BALANCES)
        affected_buckets = deltas.measures["buckets"]
        if not balances.has_batch(batch_id):
            updated = _sum_by_address(
                balances.read(affected_buckets).drop("bucket").unionByName(deltas.rows)
            )
            active_balances = updated.filter(F.col("sides") > 0).withColumn(
                "bucket", bucket
            )
            balances.replace(active_balances, affected_buckets, batch_id)

    def result(self) -> DataFrame:
        return self.store.read(BALANCES).select(
            "address", limbs_to_amount("net").alias("net_raw")
        )


def _sum_by_address(balances: DataFrame) -> DataFrame:
    sides = F.sum("sides").alias("sides")
    net = sum_limbs("net").alias("net")
    return balances.groupBy("address").agg(sides, net)


def _compute_balance_deltas(changes: DataFrame) -> DataFrame:
    """Convert changed observations to `net` and `sides` deltas for the sender and recipient."""
    sign = F.col("weight")
    transfers = (
        to_weighted_deltas(changes, "state")
        .filter("state.counts")
        .select("state.*", sign)
    )
    return with_limbs(transfers).select(
        explode_structs(
            build_struct(
                address="to_address", sides=sign, net=scale_limbs("limbs", sign)
            ),
            build_struct(
                address="from_address", sides=sign, net=scale_limbs("limbs", -sign)
            ),
        )
    )
