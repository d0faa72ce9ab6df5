"""Joins that broadcast based on measured size and otherwise use a skew-aware shuffle."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.session import get_broadcast_threshold, get_shuffle_partitions
from chainloom.workspace import StagedFrame, stage

SHARD_COLUMN = "_shard"

# Size of one broadcast key filter row, and the maximum useful keys per 64-bit Bloom filter word.
_FILTER_ROW_BYTES = 24
_KEYS_PER_WORD = 32

# A sketch with this many counters detects every key that accounts for at least 0.1% of the rows.
_TRACKED_KEYS = 4096
_MAX_HOT_KEYS = 1024
# Multiple shards per partition reduce the random imbalance of hash partitioning.
_SHARDS_PER_PARTITION = 4
_UNSTABLE_TYPE_PATTERN = re.compile(r"\b(double|float|map|variant)\b")


class HotKeys:
    """Salts the keys that would overload a shuffle partition; all others stay in one shard."""

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        row_count, top_keys = (
            rows.select(F.xxhash64(*key).alias("key"))
            .agg(
                F.count("*"),
                F.expr(f"approx_top_k(key, {_MAX_HOT_KEYS}, {_TRACKED_KEYS})"),
            )
            .first()
        )
        self.hashes = [
            key_hash
            for key_hash, count in top_keys
            if 4 * count * num_partitions > row_count
        ]
        is_hot = F.xxhash64(*key).isin(self.hashes)
        self._shards = F.when(is_hot, _SHARDS_PER_PARTITION * num_partitions).otherwise(
            1
        )

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one shard of its key using a deterministic salt.

        The salt hashes the partition ID and the columns with stable types. It does not depend on
        randomness, row order or floating-point sums, so a retried task assigns the same shards.
        """
        stable_cols = [
            name
            for name, dtype in rows.dtypes
            if not _UNSTABLE_TYPE_PATTERN.search(dtype)
        ]
        salt = F.hash(*stable_cols, F.spark_partition_id())
        return rows.withColumn(SHARD_COLUMN, F.pmod(salt, self._shards))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row across all shards of its key."""
        return rows.withColumn(
            SHARD_COLUMN, F.explode(F.sequence(F.lit(0), self._shards - 1))
        )


def lookup_join(
    rows: DataFrame,
    dimension: DataFrame | StagedFrame,
    key: Sequence[str],
    how: str = "left",
    keys_in: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a dimension table that has few rows per key.

    `how` is `left`, `inner`, `left_semi` or `left_anti`. A small dimension is broadcast.
    Otherwise, one scan detects the hot keys, which are then salted across all partitions. If `rows`
    is expensive to compute, pass a cheaper table with the same keys as `keys_in` for that scan.
    """
    if isinstance(dimension, DataFrame):
        dimension = stage(dimension)
    if dimension.is_small:
        return rows.join(dimension.for_join(), list(key), how)
    hot_keys = HotKeys(rows if keys_in is None else keys_in, key)
    if not hot_keys.hashes:
        return rows.join(dimension.rows, list(key), how)
    return (
        hot_keys.scatter(rows)
        .join(hot_keys.replicate(dimension.rows), [*key, SHARD_COLUMN], how)
        .drop(SHARD_COLUMN)
    )


def sparse_lookup_join(
    rows: DataFrame, dimension: StagedFrame, key: Sequence[str]
) -> DataFrame:
    """Run a left `lookup_join` on wide rows with few matches. Non-candidates skip the shuffle."""
    key_filter = None if dimension.is_small else _build_key_filter(rows, dimension, key)
    if key_filter is None:
        return lookup_join(rows, dimension, key)
    candidates, unmatched = (
        rows.join(*key_filter, how) for how in ("left_semi", "left_anti")
    )
    return lookup_join(candidates, dimension, key).unionByName(
        unmatched, allowMissingColumns=True
    )


def prefilter_by_keys(
    existing: DataFrame, batch: StagedFrame, key: Sequence[str]
) -> DataFrame:
    """Return the existing rows whose key may be in the batch, without shuffling them."""
    key_filter = _build_key_filter(existing, batch, key)
    return existing if key_filter is None else existing.join(*key_filter, "left_semi")


def _build_key_filter(
    rows: DataFrame, batch: StagedFrame, key: Sequence[str]
) -> tuple[DataFrame, Column] | None:
    """Return a key filter table that fits the broadcast threshold, and its join condition.

    The table holds a hash of each batch key, or the words of a Bloom filter if there are too many
    keys. Return None if the batch is so large that nearly every row would pass the filter.
    """
    capacity = get_broadcast_threshold(rows.sparkSession) // _FILTER_ROW_BYTES
    if batch.count > capacity * _KEYS_PER_WORD:
        return None
    dtypes = dict(rows.dtypes)
    build_hash = F.xxhash64(*(F.col(name).cast(dtypes[name]) for name in key))
    probe_hash = F.xxhash64(*key)
    if batch.count <= capacity:
        return F.broadcast(
            batch.rows.select(build_hash.alias("_hash"))
        ), probe_hash == F.col("_hash")
    bloom_words = batch.rows.groupBy(F.pmod(build_hash, capacity).alias("_word")).agg(
        F.bit_or(_bloom_bit_mask(build_hash)).alias("_bits")
    )
    missing_bits = _bloom_bit_mask(probe_hash).bitwiseAND(F.bitwise_not("_bits"))
    return F.broadcast(bloom_words), (
        F.pmod(probe_hash, capacity) == F.col("_word")
    ) & (missing_bits == 0)


def _bloom_bit_mask(key_hash: Column) -> Column:
    one = F.lit(1).cast("long")
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        )
        for offset in (52, 58)
    )
    return first_bit.bitwiseOR(second_bit)


def matching(existing: DataFrame, batch: StagedFrame, key: Sequence[str]) -> DataFrame:
    """Return the existing rows whose key is in the batch (a left semi join)."""
    candidates = existing if batch.is_small else prefilter_by_keys(existing, batch, key)
    return candidates.join(batch.for_join(), list(key), "left_semi")


def exclude_existing_keys(
    rows: DataFrame, existing: DataFrame, key: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key is not in `existing`.

    An anti join cannot broadcast its left side, so reduce a large `existing` table with
    `prefilter_by_keys` first.
    """
    if not nulls_match:
        return rows.join(existing, list(key), "left_anti")
    null_safe_conditions = [
        F.equal_null(f"rows.{name}", f"stored.{name}") for name in key
    ]
    return rows.alias("rows").join(
        existing.alias("stored"), null_safe_conditions, "left_anti"
    )
