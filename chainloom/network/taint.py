"""Haircut taint analysis: each payment carries the same taint share as the sender's balance.

Transfers are applied sequentially in chain order. If an address pays more than its balance, the
shortfall is treated as an untainted opening balance. Mints are untainted.

The history is partitioned into slices of consecutive transfers, so no task holds more than one
slice, even for the most active address. All slices are replayed in parallel, each from the opening
taint shares of its addresses. The taint retained and gained in each slice is then carried forward
into new opening shares, and the replay repeats until they converge. Each iteration makes at least
one more slice exact, which guarantees termination without a minimum amount or a hop limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainloom.defaults import ZERO_ADDRESS
from chainloom.functions.amounts import exact_negate, integer_divide
from chainloom.functions.hexadecimal import address_literal
from chainloom.network.edges import ENDPOINT_COLUMNS
from chainloom.operators.filters import moves_value
from chainloom.operators.joins import lookup_join
from chainloom.operators.ordered import with_row_number
from chainloom.operators.projections import explode_structs, build_struct
from chainloom.workspace import keeps_only_its_result, stage

SLICE_ROWS = 500_000

_MIN_SLICES = 4
# Relative tolerance: changes in a share up to this size are treated as rounding error.
_CONVERGENCE_TOLERANCE = 1e-13
_ACCOUNT_SCHEMA = """
    address binary, slice long, opening decimal(38,0), opening_share double,
    balance decimal(38,0), kept double, gained double, received double
"""


@dataclass(slots=True)
class _AccountState:
    """State of an address in a slice. `kept` is the fraction of its balance held since opening."""

    balance: int
    opening_share: float
    kept: float = 1.0
    gained: float = 0.0
    received: float = 0.0

    def receive(self, amount: int, share: float) -> None:
        new_balance = self.balance + amount
        dilution_factor = self.balance / new_balance
        self.kept *= dilution_factor
        self.gained = self.gained * dilution_factor + share * (amount / new_balance)
        self.received += share * amount
        self.balance = new_balance

    def pay(self, amount: int) -> float:
        """Debit `amount` and return the taint share of the payment."""
        if amount > self.balance:
            self.receive(amount - self.balance, 0.0)
        self.balance -= amount
        return self.kept * self.opening_share + self.gained


@keeps_only_its_result
def taint_shares(
    transfers: DataFrame, source: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return the final `balance_raw`, its tainted portion and total taint received per `address`.

    `slice_rows` caps the number of transfers replayed per task and does not affect the result.
    """
    source_address = address_literal(source)
    flows = _build_flows(transfers, slice_rows).withColumn(
        "flagged", F.col("source") == source_address
    )
    return _iterate_until_converged(
        flows,
        _compute_opening_balances(flows).filter(F.col("address") != source_address),
    )


@keeps_only_its_result
def listed_taint_shares(
    transfers: DataFrame, sources: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Compute `taint_shares` using every `address` in `sources`, which can be of any size.

    Sources are deduplicated, and mints stay untainted even if the zero address is listed.
    """
    # The flag is only read for senders without account state: the sources and the zero address.
    is_not_mint = F.col("source") != address_literal(ZERO_ADDRESS)
    flows = _build_flows(transfers, slice_rows).withColumn("flagged", is_not_mint)
    source_addresses = sources.select("address").distinct()
    balances = lookup_join(
        _compute_opening_balances(flows), source_addresses, ["address"], "left_anti"
    )
    return _iterate_until_converged(flows, stage(balances).rows)


def _iterate_until_converged(flows: DataFrame, balances: DataFrame) -> DataFrame:
    """Replay the slices until the opening shares converge. `balances` must exclude the sources."""
    is_not_zero_address = F.col("address") != address_literal(ZERO_ADDRESS)
    openings = balances.filter(is_not_zero_address).withColumn(
        "opening_share", F.lit(0.0)
    )
    carried_share = F.col("carried_share")
    has_changed = (
        F.abs(carried_share - F.col("opening_share"))
        > _CONVERGENCE_TOLERANCE * carried_share
    )
    while True:
        cogrouped = flows.groupBy("slice").cogroup(openings.groupBy("slice"))
        accounts = stage(
            cogrouped.applyInArrow(_replay_slice, _ACCOUNT_SCHEMA)
            .repartition("address")
            .sortWithinPartitions("address", "slice")
            .mapInArrow(
                _carry_forward_shares, f"{_ACCOUNT_SCHEMA}, carried_share double"
            ),
            moving=F.count_if(has_changed),
        )
        if not accounts.measures["moving"]:
            return _aggregate_holdings(accounts.rows)
        openings = accounts.rows.withColumn("opening_share", carried_share).select(
            *openings.columns
        )


def _build_flows(transfers: DataFrame, slice_rows: int) -> DataFrame:
    """Convert transfers to edges with an `amount`, a chain-order index `place` and a `slice`."""
    order_cols = ["block_number", "log_index", "tx_hash"]
    value_transfers = transfers.filter(moves_value()).select(
        "from_address", "to_address", "amount_raw", *order_cols
    )
    numbered = with_row_number(
        value_transfers.toDF(*ENDPOINT_COLUMNS, "amount", *order_cols),
        order_cols,
        "place",
    )
    slice_size = max(min(slice_rows, ceil(numbered.count() / _MIN_SLICES)), 1)
    return numbered.select(
        *ENDPOINT_COLUMNS,
        "amount",
        "place",
        integer_divide(F.col("place"), slice_size).alias("slice"),
    )


def _compute_opening_balances(flows: DataFrame) -> DataFrame:
    """Compute the `opening` balance of each `address` for every `slice` it appears in."""
    balance_changes = explode_structs(
        build_struct(address="source", change=exact_negate("amount")),
        build_struct(address="target", change="amount"),
    )
    slice_window = Window.partitionBy("address", "slice").orderBy("place")
    address_window = Window.partitionBy("address").orderBy("slice")
    prior_slices_window = address_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_net_change = F.col("before")
    min_prior_balance = F.least(
        F.min(prior_net_change + F.col("lowest")).over(prior_slices_window), F.lit(0)
    )
    return (
        flows.select("slice", "place", balance_changes)
        .withColumn("running", F.sum("change").over(slice_window))
        .groupBy("address", "slice")
        .agg(F.sum("change").alias("net"), F.min("running").alias("lowest"))
        .withColumn("before", F.zeroifnull(F.sum("net").over(prior_slices_window)))
        .select(
            "address", "slice", (prior_net_change - min_prior_balance).alias("opening")
        )
    )


def _replay_slice(flows: pa.Table, openings: pa.Table) -> pa.Table:
    """Replay one slice in order. Flagged sources and the zero address have no account state."""
    opening_rows = zip(
        *(
            openings[name].to_pylist()
            for name in ("address", "opening", "opening_share")
        )
    )
    accounts = {
        address: _AccountState(int(balance), share)
        for address, balance, share in opening_rows
    }
    sorted_flows = flows.sort_by("place").select(
        [*ENDPOINT_COLUMNS, "amount", "flagged"]
    )
    for payer, payee, amount, flagged in zip(*sorted_flows.to_pydict().values()):
        share = (
            accounts[payer].pay(int(amount)) if payer in accounts else float(flagged)
        )
        if payee in accounts:
            accounts[payee].receive(int(amount), share)

    def get_closing_values(name: str, dtype: pa.DataType = pa.float64()) -> pa.Array:
        return pa.array(
            [getattr(account, name) for account in accounts.values()], dtype
        )

    result = openings.append_column(
        "balance", get_closing_values("balance", openings["opening"].type)
    )
    for name in ("kept", "gained", "received"):
        result = result.append_column(name, get_closing_values(name))
    return result


def _carry_forward_shares(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append `carried_share`, the taint share an address carries over from its earlier slices."""
    previous_address, closing_share = None, 0.0
    for batch in batches:
        carried_shares = []
        columns = batch.select(["address", "kept", "gained"]).to_pydict()
        for address, kept, gained in zip(*columns.values()):
            carried_shares.append(closing_share if address == previous_address else 0.0)
            previous_address = address
            closing_share = kept * carried_shares[-1] + gained
        yield batch.append_column(
            "carried_share", pa.array(carried_shares, pa.float64())
        )


def _aggregate_holdings(accounts: DataFrame) -> DataFrame:
    closing_share = F.least(
        F.col("kept") * F.col("carried_share") + F.col("gained"), F.lit(1.0)
    )
    balance = F.max_by("balance", "slice")
    share = F.when(balance > 0, F.max_by(closing_share, "slice")).otherwise(0.0)
    return accounts.groupBy("address").agg(
        balance.alias("balance_raw"),
        share.alias("taint_share"),
        (share * balance).alias("tainted_raw"),
        F.sum("received").alias("tainted_received_raw"),
    )
