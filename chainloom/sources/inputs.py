"""Read input tables from a data directory.

Table `name` is stored at `name.parquet`, either a single file or an optionally partitioned
directory. A store is also a valid data directory, so every report can run on the output of load
and publish jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chainloom.files import Directory
from chainloom.session import run_concurrently
from chainloom.sources import schemas
from chainloom.sources.store import (
    FACT_TABLES,
    LOAD_LEDGER,
    Store,
    to_stored_layout,
    with_checked_amounts,
)
from chainloom.sources.table import COMMITS_DIR, TableSpec


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a plain Parquet table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    table_schema = schemas.SCHEMAS_BY_TABLE[name]
    directory = Directory(spark, data_dir)
    fact_spec = next((spec for spec in FACT_TABLES if spec.name == name), None)
    # Once a store has a load ledger, a fact table that was never loaded reads as empty.
    marker_tables = (name, LOAD_LEDGER.name) if fact_spec else (name,)
    in_store = any(directory.has(f"{table}/{COMMITS_DIR}") for table in marker_tables)
    if not in_store:
        return spark.read.schema(table_schema).parquet(table_path(data_dir, name))
    stored_df = Store(spark, data_dir).read(fact_spec or TableSpec(name, table_schema))
    return (
        with_checked_amounts(stored_df, fact_spec).select(*table_schema.names)
        if fact_spec
        else stored_df
    )


def create_seeded_store(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[TableSpec],
    root: str | None = None,
) -> Store:
    """Open a store and seed the given tables from `data_dir`, skipping any that already exist."""
    store = Store.at(spark, root)

    def seed_table(spec: TableSpec) -> None:
        table = store.table(spec)
        if not table.version:
            df = read_table(spark, data_dir, spec.name)
            table.rewrite(
                to_stored_layout(df, spec) if spec in FACT_TABLES else df.distinct()
            )

    run_concurrently(spark, seed_table, specs)
    return store
