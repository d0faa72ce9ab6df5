"""Two-pass shuffle of an arbitrarily large corpus into shards with equal row counts.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniform random
permutation, which is then split into shards.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from chainloom.llm.texts import utf8
from chainloom.operators.joins import lookup_join, sparse_lookup_join
from chainloom.operators.ordered import OrderedRows, with_row_number
from chainloom.session import get_shuffle_partitions
from chainloom.workspace import stage, temporary_stages

# Estimated per-record overhead, excluding the text.
RECORD_BYTES = 16
BUCKET_BYTES = 16 << 20


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of `shuffle_into_shards` to a new directory and read it back.

    Each shard is a partition directory whose Parquet files, read by part number, are in slot order.
    """
    with temporary_stages():
        rows = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
        sorted_rows = rows.sortWithinPartitions("shard", "slot")
        sorted_rows.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a `shard` and a contiguous, zero-based `slot` within that shard.

    Shard sizes differ by at most one row, so some shards are empty if there are fewer rows than
    shards, and all are for empty input. The order depends on the ids, texts and arguments, never
    on partitioning or retries. Null ids and texts are treated like any other value, and duplicate
    rows are all kept and shuffled independently. Existing `shard` and `slot` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    records = docs.drop("shard", "slot").select(
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
        F.struct("*").alias("row"),
    )
    size = (F.length(utf8("row.text")) + RECORD_BYTES).alias("size")
    record_sizes = stage(records.select("key", size), size=F.sum("size"))
    records, keys = _disambiguate_duplicate_keys(records, record_sizes.rows)
    buckets = max(num_shards, ceil((record_sizes.measures["size"] or 0) / bucket_bytes))
    bucket = F.pmod("key", F.lit(buckets)).alias("bucket")
    bucket_counts = stage(keys.groupBy(bucket).count()).rows
    bucket_offsets = (
        OrderedRows.of(bucket_counts, [], ["bucket"]).sum_before("start", "count").rows
    )

    output_schema = StructType([records.schema["row"]]).add("position", LongType())
    shuffled = (
        _group_by_bucket(records.select("*", bucket), buckets)
        .cogroup(_group_by_bucket(bucket_offsets, buckets))
        .applyInArrow(
            lambda bucket_records, start: _shuffle_bucket(bucket_records, start, seed),
            output_schema,
        )
    )
    total_rows = max(record_sizes.count, 1)
    shard_expr = f"position * {num_shards} div {total_rows}"
    slot_expr = f"position - (({shard_expr}) * {total_rows} + {num_shards - 1}) div {num_shards}"
    return shuffled.selectExpr(
        "row.*", f"{slot_expr} AS slot", f"int({shard_expr}) AS shard"
    )


def fisher_yates(size: int, *seeds: int) -> list[int]:
    """Return a uniform random permutation of `range(size)`, reproducible across machines."""
    random_values = (
        np.random.PCG64([seed % 2**64 for seed in seeds]).random_raw(size).tolist()
    )
    permutation = list(range(size))
    for i in range(size - 1, 0, -1):
        j = random_values[i] % (i + 1)
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _shuffle_bucket(bucket_records: pa.Table, start: pa.Table, seed: int) -> pa.Table:
    """Shuffle one bucket, sorting by key first because input order can differ between retries."""
    if start["count"].to_pylist() != [len(bucket_records)]:
        raise RuntimeError(
            "The input changed between the two passes; write or stage it first."
        )
    sort_keys = [("key", "ascending"), (pc.field("row", "doc_id"), "ascending")]
    permutation = fisher_yates(len(bucket_records), seed, start["bucket"][0].as_py())
    rows = bucket_records["row"].take(
        pc.sort_indices(bucket_records, sort_keys).take(permutation)
    )
    return pa.table(
        {"row": rows, "position": start["start"][0].as_py() + np.arange(len(rows))}
    )


def _disambiguate_duplicate_keys(
    records: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt duplicate keys so that each row has its own, and return the updated records and keys."""
    duplicate_keys = stage(keys.groupBy("key").count().filter(F.col("count") > 1))
    if not duplicate_keys.count:
        return records, keys
    joined = sparse_lookup_join(records, duplicate_keys, ["key"])
    duplicates = joined.filter(F.isnotnull("count")).withColumn(
        "copy", F.monotonically_increasing_id()
    )
    numbered = with_row_number(
        stage(duplicates).rows, ["key", "row.doc_id", "copy"], "copy"
    )
    salted = numbered.select(F.xxhash64("key", "copy").alias("key"), "row")
    return (
        joined.filter(F.isnull("count")).select("key", "row").union(salted),
        lookup_join(keys, duplicate_keys, ["key"], "left_anti")
        .select("key")
        .union(salted.select("key")),
    )


def _group_by_bucket(rows: DataFrame, buckets: int) -> GroupedData:
    """Group by bucket, assigning each task an equal range of consecutive buckets."""
    num_tasks = min(buckets, get_shuffle_partitions(rows.sparkSession))
    task_id = F.expr(f"int(bucket * {num_tasks} div {buckets})")
    return (
        rows.withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
        .groupBy("task", "bucket")
    )
