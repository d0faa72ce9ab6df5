"""Compact the small files produced by frequent loads into fewer, larger files."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from chainloom.functions.amounts import AMOUNT
from chainloom.sources.table import Table

TARGET_FILE_BYTES = 256 * 1024**2


class CompactionError(RuntimeError):
    """Raised when the compacted files do not contain the same rows as the original files."""


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite each partition that would fit in fewer files, and return the number rewritten.

    Each partition is verified and committed separately, so an interrupted run keeps its progress
    and never loses or duplicates rows. Output files cover disjoint ranges of the table's sort order.
    """
    spec, num_rewritten = table.spec, 0
    for partitions in (
        [[value] for value in table.partitions()] if spec.partition_by else [None]
    ):
        df = table.read(partitions)
        num_files = math.ceil(table.size(partitions) / target_file_bytes)
        if num_files < len(df.inputFiles()):
            sort_columns = [*spec.sort_by, *spec.key] or df.columns
            verify = partial(_require_same_rows, df)
            table.rewrite(
                df.repartitionByRange(num_files, *sort_columns),
                partitions,
                verify=verify,
            )
            num_rewritten += 1
    return num_rewritten


def summarize_transfer_files_by_month(table: Table) -> DataFrame:
    """Return control totals and the data file count for each month of a transfer table."""
    return (
        table.read()
        .withColumn("file", F.input_file_name())
        .groupBy("block_month", "block_number", "file")
        .agg(F.count("*").alias("rows"), F.sum("amount_raw").alias("amount"))
        .groupBy("block_month")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("block_number").alias("blocks"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
            F.sum("amount").alias("total_raw"),
            F.count_distinct("file").alias("files"),
        )
    )


def _require_same_rows(old: DataFrame, new: DataFrame) -> None:
    expected = _compute_fingerprint(old)
    actual = _compute_fingerprint(new)
    if expected != actual:
        raise CompactionError(f"Expected {expected}, but the new files hold {actual}.")


def _compute_fingerprint(df: DataFrame) -> Row:
    """Return the row count and an order-independent checksum."""
    checksum = F.sum(F.xxhash64(*df.columns).cast(AMOUNT))
    return df.agg(F.count("*").alias("rows"), checksum.alias("checksum")).first()
