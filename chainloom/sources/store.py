"""The store that load jobs write to: two fact tables and their metadata tables under one root.

Amounts are stored as decimals. The rare value that overflows 38 digits is null in the decimal
column and is stored exactly in a string column of the same name with a `_wide` suffix.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainloom.files import Directory
from chainloom.functions.amounts import AMOUNT
from chainloom.functions.hexadecimal import ADDRESS_BYTES, WORD_BYTES
from chainloom.functions.utc import month_bucket
from chainloom.sources import schemas
from chainloom.sources.schemas import BYTES, DATE, INT, LONG, TEXT, schema
from chainloom.sources.table import Table, TableSpec
from chainloom.workspace import new_staging_path

EVENT_KEY = ("tx_hash", "log_index")
_WIDE_SUFFIX = "_wide"
_CHAIN_FILE = "_chain"


def amount_columns(table_schema: StructType) -> list[str]:
    """Return the names of the amount columns, whose values can exceed 38 digits."""
    return [field.name for field in table_schema if field.dataType == AMOUNT]


def _build_fact_table_spec(name: str, base_schema: StructType) -> TableSpec:
    overflow_columns = {
        column + _WIDE_SUFFIX: TEXT for column in amount_columns(base_schema)
    }
    return TableSpec(
        name,
        schema(base_schema, **overflow_columns, block_month=DATE),
        key=EVENT_KEY,
        partition_by="block_month",
        sort_by=("block_number",),
    )


TRANSFERS = _build_fact_table_spec("erc20_transfers", schemas.ERC20_TRANSFERS)
SWAPS = _build_fact_table_spec("uniswap_v3_swaps", schemas.UNISWAP_V3_SWAPS)
FACT_TABLES = (TRANSFERS, SWAPS)

BLOCK_CACHE = TableSpec("block_cache", schemas.BLOCK_CACHE, key=("block_number",))
LOAD_LEDGER = TableSpec(
    "block_load", schemas.BLOCK_LOAD, key=("load_table", "block_number")
)
# Listed in required write order: the ledger goes last because it marks the others as complete.
LOADED_TABLES = (*FACT_TABLES, BLOCK_CACHE, LOAD_LEDGER)

QUARANTINE = TableSpec(
    "quarantine",
    schema(source=TEXT, reason=TEXT, log=schemas.RAW_LOGS),
    key=("source", "reason", "log"),
)
# Fetched logs. `batch_id` identifies the response and `position` is the log's index within it.
# `block` is the block number as an integer, which lets loads skip files.
LANDED_LOGS = TableSpec(
    "raw_logs",
    schema(schemas.RAW_LOGS, position=INT, block=LONG),
    key=("batch_id", "position"),
    sort_by=("block",),
)
FAILED_REQUESTS = TableSpec(
    "failed_requests",
    schema(schemas.LOG_REQUESTS, failure=TEXT),
    key=tuple(schemas.LOG_REQUESTS.names),
)


@dataclass(frozen=True)
class Store:
    """A collection of tables under `root`. A table that was never written reads as empty."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Store:
        """Open the store at `root`, or a new one in the shared staging directory."""
        return cls(spark, root or new_staging_path(spark, "store"))

    def table(self, spec: TableSpec) -> Table:
        """Open a table at its latest version."""
        return Table(self.spark, self.root, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(spec).read()

    def require_chain(self, chain: str) -> None:
        """Record the chain on the first load, and raise ValueError if a later load uses another.

        Block numbers are not unique across chains, so the block cache and ledger cannot be shared.
        """
        root_dir = Directory(self.spark, self.root)
        if not root_dir.has(_CHAIN_FILE):
            root_dir.create_text(_CHAIN_FILE, chain)
        elif (stored_chain := root_dir.read_text(_CHAIN_FILE)) != chain:
            raise ValueError(
                f"This store holds the chain {stored_chain!r}; {chain!r} needs one of its own."
            )


def fact_columns(spec: TableSpec) -> list[str]:
    """Return a fact table's column names, key first, excluding partition and overflow columns."""
    return [
        *spec.key,
        *[
            name
            for name in schemas.SCHEMAS_BY_TABLE[spec.name].names
            if name not in spec.key
        ],
    ]


def primary_amount_column(spec: TableSpec) -> str:
    """Return the name of the fact table column that is summed for control totals."""
    return amount_columns(spec.schema)[0]


def row_checks(spec: TableSpec) -> Mapping[str, Column]:
    """Return a validation check per column: not null, and full length for hashes and addresses."""

    def build_check(name: str) -> Column:
        if spec.schema[name].dataType != BYTES:
            return F.col(name).isNotNull()
        return F.octet_length(name) == (
            WORD_BYTES if name == "tx_hash" else ADDRESS_BYTES
        )

    return {name: build_check(name) for name in fact_columns(spec)}


def to_stored_layout(facts_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert fact rows to the storage schema. Amounts may be decimals or decimal strings."""
    columns = {"block_month": month_bucket()}
    for name in amount_columns(spec.schema):
        as_decimal = F.col(name).try_cast(AMOUNT)
        columns |= {
            name: as_decimal,
            name + _WIDE_SUFFIX: F.when(as_decimal.isNull(), F.col(name).cast(TEXT)),
        }
    return facts_df.withColumns(columns).select(*spec.schema.names)


def with_amount_strings(stored_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return stored fact rows with amounts as decimal strings, including those over 38 digits."""
    amount_strings = {
        name: F.coalesce(F.col(name).cast(TEXT), name + _WIDE_SUFFIX)
        for name in amount_columns(spec.schema)
    }
    return stored_df.withColumns(amount_strings).select(*fact_columns(spec))


def with_checked_amounts(stored_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return stored fact rows for analysis, where an overflowed amount fails the job if used.

    Without this check, the amount would be null and silently skipped.
    """

    def raise_on_overflow(name: str) -> Column:
        message = F.concat(F.lit(f"{name} exceeds 38 digits: "), name + _WIDE_SUFFIX)
        return F.when(F.col(name + _WIDE_SUFFIX).isNull(), F.col(name)).otherwise(
            F.raise_error(message)
        )

    amounts = {name: raise_on_overflow(name) for name in amount_columns(spec.schema)}
    return stored_df.withColumns(amounts).select(*fact_columns(spec), "block_month")


def to_common_fact_schema(stored_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the columns common to both fact tables, with the primary amount as `amount_raw`."""
    amount = F.col(primary_amount_column(spec)).alias("amount_raw")
    return with_amount_strings(stored_df, spec).select(
        *spec.key, "block_number", "block_time", amount
    )
