"""Publish provider exports as month-partitioned tables so date filters can prune partitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.operators.filters import since_month
from chainloom.sources import schemas
from chainloom.sources.table import Table, TableSpec

# Within each partition, rows are sorted by the columns that queries filter on.
MONTHLY_TABLES = (
    TableSpec(
        "token_transfers",
        schemas.TOKEN_TRANSFERS,
        partition_by="block_month",
        sort_by=("token_address", "blockchain", "block_time"),
    ),
    TableSpec(
        "dex_trades",
        schemas.DEX_TRADES,
        partition_by="block_month",
        sort_by=("token_pair", "blockchain", "block_time"),
    ),
)


def publish_months(table: Table, export: DataFrame, since: date | None = None) -> int:
    """Overwrite monthly partitions from the export, and return the number of rows written.

    Overwrites the month containing `since` and all later months, or every month if `since` is None.
    Raises ValueError before writing anything if the export's schema does not match the table's.
    """
    schemas.require_schema(export, table.spec.schema)
    if since is None:
        return table.replace(export)
    months_to_replace = [
        month for month in table.partitions() if month >= str(since.replace(day=1))
    ]
    return table.replace(export.filter(since_month(since)), months_to_replace)


def summarize_by_month(table: Table) -> DataFrame:
    """Return a table's row count, transaction count and time range per month and chain."""
    return (
        table.read()
        .groupBy(
            F.lit(table.spec.name).alias("source_table"), "block_month", "blockchain"
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("tx_hash").alias("transactions"),
            F.min("block_time").alias("first_time"),
            F.max("block_time").alias("last_time"),
        )
    )
