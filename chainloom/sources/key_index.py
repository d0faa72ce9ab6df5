"""A key index for finding the month partitions that may contain given keys without a full scan.

An event can be redelivered in any month, so a load must check its keys against the full history.
The index is a narrow table of each key's hash and month, partitioned by the hash's first byte. It
is refreshed periodically, and data written since the last refresh is scanned directly, so lookups
have no false negatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.operators.joins import matching, exclude_existing_keys
from chainloom.sources.daily import distinct_months
from chainloom.sources.schemas import DATE, LONG, schema
from chainloom.sources.store import Store
from chainloom.sources.table import TableSpec
from chainloom.workspace import stage

# Scanning this much fact data directly is cheaper than adding a file to every index partition.
MAX_UNINDEXED_BYTES = 256 << 20


def index_of(facts: TableSpec) -> TableSpec:
    """Return the spec of a fact table's index, whose batch id is the last indexed table version."""
    index_schema = schema(key_hash=LONG, block_month=DATE, prefix=LONG)
    return TableSpec(
        f"{facts.name}_keys",
        index_schema,
        tuple(index_schema.names),
        partition_by="prefix",
    )


def read_candidate_rows(
    store: Store, facts: TableSpec, keys_df: DataFrame
) -> DataFrame:
    """Return a superset of the stored rows whose key is in `keys_df`."""
    table = store.table(facts)
    index = store.table(index_of(facts))
    if not index.version:
        return table.read()
    staged_keys = stage(_hash_keys(keys_df, facts), prefixes=F.collect_set("prefix"))
    matched_df = matching(
        index.read(staged_keys.measures["prefixes"]), staged_keys, ["key_hash"]
    )
    months = matched_df.agg(distinct_months("block_month")).first()[0]
    unindexed_df = table.written_since(index.last_batch)
    return table.read(months).unionByName(
        unindexed_df.filter(~F.col("block_month").isin(months))
    )


def refresh_index(
    store: Store, facts: TableSpec, max_unindexed_bytes: int = MAX_UNINDEXED_BYTES
) -> None:
    """Index the data written since the last refresh if it exceeds `max_unindexed_bytes`."""
    table = store.table(facts)
    index = store.table(index_of(facts))
    indexed_version = max(index.last_batch, 0)
    if table.size_since(indexed_version) > max_unindexed_bytes:
        entries_df = _hash_keys(
            table.written_since(indexed_version), facts, "block_month"
        )
        index.append(
            exclude_existing_keys(entries_df, index.read(), index.spec.key),
            batch_id=table.version,
        )
        index.merge_small_folders()


def _hash_keys(df: DataFrame, facts: TableSpec, *extra_columns: str) -> DataFrame:
    key_hash = F.xxhash64(*facts.key)
    prefix = F.shiftrightunsigned(key_hash, 56)
    return df.select(key_hash.alias("key_hash"), prefix.alias("prefix"), *extra_columns)
