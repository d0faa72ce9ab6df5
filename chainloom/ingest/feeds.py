"""Feed definitions: the contracts and event to ingest, the target table and the ledger name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.decoding.events import SWAP, TRANSFER, Event
from chainloom.decoding.logs import (
    is_event,
    parse_logs,
    pack_raw_log,
    filter_block_range,
)
from chainloom.defaults import CHAIN, POOL, TOKEN, TOKEN_DECIMALS
from chainloom.functions import ColumnOrName
from chainloom.functions.hexadecimal import parse_address, format_hex
from chainloom.operators.filters import all_not_null
from chainloom.operators.joins import lookup_join
from chainloom.plans.resume import get_max_loaded_block
from chainloom.sources.store import SWAPS, TRANSFERS
from chainloom.sources.table import TableSpec
from chainloom.workspace import StagedFrame, stage


class Feed(Protocol):
    """Maps one event type from a set of contracts on one chain to a fact table."""

    event: Event
    table: TableSpec
    chain: str

    def may_own(self) -> Column:
        """Return a prefilter that matches all of this feed's raw logs without decoding them."""

    def parse(
        self, logs: DataFrame, extra_columns: Sequence[ColumnOrName] = ()
    ) -> DataFrame:
        """Parse logs into `load_table`, the raw `log` and all fact columns except block time."""

    def due(self, logs: DataFrame, ledger: DataFrame) -> tuple[DataFrame, int]:
        """Return raw logs at or after their contract's resume block, and the lowest such block."""


@dataclass(frozen=True)
class ContractFeed:
    """Feed for a single contract. `constants` supplies the fact columns that its logs lack."""

    event: Event
    table: TableSpec
    chain: str
    contract: str
    ledger_name: str
    constants: Mapping[str, str | int] = field(default_factory=dict)

    def may_own(self) -> Column:
        return is_event(self.event, self.contract)

    def parse(
        self, logs: DataFrame, extra_columns: Sequence[ColumnOrName] = ()
    ) -> DataFrame:
        constants = {**self.constants, "load_table": self.ledger_name}
        events = parse_logs(
            logs, self.event, self.contract, [pack_raw_log(), *extra_columns]
        )
        return events.withColumns(
            {name: F.lit(value) for name, value in constants.items()}
        )

    def due(self, logs: DataFrame, ledger: DataFrame) -> tuple[DataFrame, int]:
        start_block = self.last_block(ledger) or 0
        return (
            filter_block_range(logs, first=start_block).filter(self.may_own()),
            start_block,
        )

    def last_block(self, ledger: DataFrame) -> int | None:
        """Return the highest loaded block, which is where this feed resumes."""
        return get_max_loaded_block(ledger, [self.ledger_name]).first().last_block


@dataclass(frozen=True)
class WatchListFeed:
    """Feed that loads all `contracts` in one pass. Each row specifies its own `load_table`."""

    event: Event
    table: TableSpec
    chain: str
    contracts: StagedFrame

    def may_own(self) -> Column:
        return is_event(self.event)

    def parse(
        self, logs: DataFrame, extra_columns: Sequence[ColumnOrName] = ()
    ) -> DataFrame:
        events = parse_logs(logs, self.event, keep=[pack_raw_log(), *extra_columns])
        return lookup_join(events, self.contracts, [self.event.contract], "inner")

    def due(self, logs: DataFrame, ledger: DataFrame) -> tuple[DataFrame, int]:
        watermarks = ledger.groupBy("load_table").agg(
            F.max("block_number").alias("start")
        )
        contract_col = self.event.contract
        contract_watermarks = self.contracts.rows.join(watermarks, "load_table", "left")
        start_blocks = stage(
            contract_watermarks.select(contract_col, "start").fillna(0),
            lowest=F.min("start"),
        )
        min_block = start_blocks.measures["lowest"] or 0
        keyed_logs = filter_block_range(logs, first=min_block).withColumn(
            contract_col, parse_address("address")
        )
        pending_logs = filter_block_range(
            lookup_join(keyed_logs, start_blocks, [contract_col], "inner"),
            first=F.col("start"),
        )
        return pending_logs.filter(self.may_own()).select(*logs.columns), min_block


def create_token_feed(
    token: str = TOKEN,
    decimals: int = TOKEN_DECIMALS,
    chain: str = CHAIN,
    ledger_name: str | None = None,
) -> ContractFeed:
    """Create a feed for the transfers of one token."""
    ledger_name = ledger_name or _get_ledger_name(TRANSFERS, token, TOKEN)
    constants = {"blockchain": chain, "amount_decimals": decimals}
    return ContractFeed(TRANSFER, TRANSFERS, chain, token, ledger_name, constants)


def create_pool_feed(
    pool: str = POOL, ledger_name: str | None = None, chain: str = CHAIN
) -> ContractFeed:
    """Create a feed for the swaps of one pool."""
    return ContractFeed(
        SWAP, SWAPS, chain, pool, ledger_name or _get_ledger_name(SWAPS, pool, POOL)
    )


def create_watched_tokens_feed(
    watchlist: DataFrame, chain: str = CHAIN
) -> WatchListFeed:
    """Create a transfer feed for watched tokens with known decimals, with one ledger per token."""
    tokens = watchlist.filter(
        (F.col("kind") == "token") & all_not_null("decimals")
    ).select(
        F.col("address").alias(TRANSFER.contract),
        F.lit(chain).alias("blockchain"),
        F.col("decimals").alias("amount_decimals"),
        _contract_ledger_name(TRANSFERS).alias("load_table"),
    )
    return WatchListFeed(TRANSFER, TRANSFERS, chain, stage(tokens))


def create_watched_pools_feed(
    watchlist: DataFrame, ledger_name: str | None = None, chain: str = CHAIN
) -> WatchListFeed:
    """Create a swap feed for watched pools, with one ledger each unless `ledger_name` is set."""
    load_table = F.lit(ledger_name) if ledger_name else _contract_ledger_name(SWAPS)
    pools = watchlist.filter(F.col("kind") == "pool").select(
        F.col("address").alias(SWAP.contract), load_table.alias("load_table")
    )
    return WatchListFeed(SWAP, SWAPS, chain, stage(pools))


def _get_ledger_name(table: TableSpec, contract: str, default_contract: str) -> str:
    """Return the table name, suffixed with the address for any non-default contract.

    The suffix prevents other contracts from inheriting the default contract's resume block.
    """
    address = "0x" + contract.lower().removeprefix("0x")
    return table.name if address == default_contract else f"{table.name}-{address}"


def _contract_ledger_name(table: TableSpec) -> Column:
    return F.concat(F.lit(f"{table.name}-"), format_hex("address"))
