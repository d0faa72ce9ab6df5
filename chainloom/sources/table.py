"""Parquet tables with atomic commits.

An append or overwrite on a plain Parquet folder can be interrupted partway through. Instead, each
write goes to a new folder, and a small commit file then lists the folders that make up the table:

    <table>/_writes/write=<id>/block_month=2025-11-01/part-*.parquet
    <table>/_commits/7.json

An interrupted write is never committed. Replaced folders are retained for active readers, so a
tool that read every file would double-count rows; a non-Parquet guard file makes it fail instead.

A table supports one writer at a time. On file systems where rename is atomic and never overwrites,
such as HDFS, a concurrent writer fails at commit. Object stores offer no such guarantee.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainloom.files import Directory, UniqueDirectory
from chainloom.operators.joins import prefilter_by_keys, exclude_existing_keys
from chainloom.session import get_broadcast_threshold
from chainloom.sources.schemas import TEXT, schema
from chainloom.workspace import StagedFrame, observe

# Values of a table's partition column. None selects the whole table.
Partitions = Collection[date | int | str] | None

COMMITS_DIR = "_commits"
MAX_FOLDERS = 8

_GUARD_FILE = "read-this-table-through-its-commits.parquet"
_WRITE_PARALLELISM = 16


class CommitLog:
    """A log of sequentially numbered JSON commit files. The highest is the current version."""

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Directory(spark, f"{root}/{COMMITS_DIR}")
        self.version = self._highest_version()
        self.current = self.at(self.version)

    def at(self, version: int) -> dict[str, Any]:
        """Return the commit metadata for the given version."""
        return json.loads(self._folder.read_text(f"{version}.json")) if version else {}

    def add(self, metadata: dict[str, Any]) -> None:
        """Commit a new version. Raises FileExistsError if another writer committed first."""
        self._folder.create_text(
            f"{self.version + 1}.json", json.dumps(metadata, indent=1)
        )
        self.version, self.current = self.version + 1, metadata

    def _highest_version(self) -> int:
        """Find the latest version by exponential search; streams write too many commits to list."""
        version, step = 0, 1
        while step:
            if self._folder.has(f"{version + step}.json"):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, key and file layout.

    Set `nulls_match` for null-safe key comparison when key columns are nullable.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    nulls_match: bool = False
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()


class Table:
    """A snapshot of a table taken when it was opened, plus commits made through this instance."""

    def __init__(self, spark: SparkSession, parent_dir: str, spec: TableSpec):
        self.spark, self.spec = spark, spec
        self.root = f"{parent_dir}/{spec.name}"
        self._writes = f"{self.root}/_writes"
        self._commits = CommitLog(spark, self.root)
        self._partition_by = [spec.partition_by] if spec.partition_by else []

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._commits.version

    @property
    def last_batch(self) -> int:
        """The highest committed batch id, or -1 if there is none."""
        return self._commits.current.get("batch_id", -1)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a streaming micro-batch has already been committed."""
        return self.last_batch >= batch_id

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted({_parse_partition_value(folder) for folder in self._folders()})

    def size(self, partitions: Partitions = None) -> int:
        """Return the total file size in bytes."""
        return sum(self._folders(partitions).values())

    def unused_paths(self) -> list[str]:
        """List the folders of replaced and uncommitted writes, for a retention policy to delete."""
        write_dirs = Directory(self.spark, self._writes).names("write=")
        all_folders = {
            folder for write_dir in write_dirs for folder in self._folders_of(write_dir)
        }
        return [
            f"{self._writes}/{folder}"
            for folder in sorted(all_folders - self._folders().keys())
        ]

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read a snapshot of the table. Later commits do not affect the result."""
        return self._read(self._folders(partitions))

    def written_since(self, version: int) -> DataFrame:
        """Read the rows in files added after `version`."""
        return self._read(self._folders_since(version))

    def size_since(self, version: int) -> int:
        """Return the size in bytes of the files added after `version`."""
        return sum(self._folders_since(version).values())

    def append(self, rows: DataFrame, batch_id: int | None = None) -> int:
        """Append rows and return the number written."""
        return self.replace(rows, partitions=(), batch_id=batch_id)

    def insert_new(
        self,
        rows: DataFrame,
        staged_batch: StagedFrame | None = None,
        among: DataFrame | None = None,
    ) -> int:
        """Insert the rows whose key is not already in the table, and return the number inserted.

        Passing the `staged_batch` that the rows come from can avoid shuffling a large table. To
        avoid a full scan, pass as `among` a subset of stored rows containing every possible match.
        """
        existing_df = self.read() if among is None else among
        key = self.spec.key
        if staged_batch and self.size() > get_broadcast_threshold(self.spark):
            existing_df = prefilter_by_keys(existing_df, staged_batch, key)
        return self.append(
            exclude_existing_keys(rows, existing_df, key, self.spec.nulls_match)
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Partitions = None,
        batch_id: int | None = None,
    ) -> int:
        """Overwrite the given partitions with `rows` and return the number of rows written."""
        return self.rewrite(self._gathered(rows), partitions, batch_id)

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Partitions = None,
        batch_id: int | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Like `replace`, but write `rows` with its existing partitioning instead of rebalancing.

        `verify` is called on the written data before the commit, and may raise to abort it.
        """
        row_count, new_folders = self._write(rows)
        if verify:
            verify(self._read(new_folders))
        self._commit(new_folders, self._folders(partitions), batch_id)
        return row_count

    def merge_small_folders(self) -> None:
        """Compact the smaller folders of each partition that has more than `MAX_FOLDERS`.

        The largest folders are skipped as long as each is bigger than all smaller ones combined.
        This limits write amplification: a row is rewritten only a few times however many appends
        follow it.
        """
        size_of, to_compact = self._folders().get, []
        for _, folders in groupby(
            sorted(self._folders(), key=_parse_partition_value), _parse_partition_value
        ):
            if len(folders := sorted(folders, key=size_of, reverse=True)) > MAX_FOLDERS:
                sizes = list(map(size_of, folders))
                num_skipped = 0
                while num_skipped < MAX_FOLDERS - 1 and sizes[num_skipped] > sum(
                    sizes[num_skipped + 1 :]
                ):
                    num_skipped += 1
                to_compact += folders[num_skipped:]
        if to_compact:
            rows = self._read(to_compact).hint("rebalance", *self._partition_by)
            self._commit(self._write(rows)[1], to_compact)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Salt and rebalance the rows so that each table partition is written by a few tasks.

        This avoids both a single write task per partition and a small file from every task. Spark
        coalesces small salt buckets and splits large ones.
        """
        if not self._partition_by:
            return rows
        salted_df = rows.withColumn(
            "_lane", F.spark_partition_id() % _WRITE_PARALLELISM
        )
        return salted_df.hint("rebalance", *self._partition_by, "_lane")

    def _commit(
        self,
        new_folders: Collection[str],
        removed_folders: Collection[str],
        batch_id: int | None = None,
    ) -> None:
        if not (new_folders or removed_folders):
            return
        if not self.version and not (root := Directory(self.spark, self.root)).has(
            _GUARD_FILE
        ):
            root.create_text(
                _GUARD_FILE,
                f"The newest file in {COMMITS_DIR} names the current folders.",
            )
        retained = {
            name: size
            for name, size in self._folders().items()
            if name not in removed_folders
        }
        added = {
            name: Directory(self.spark, f"{self._writes}/{name}").size()
            for name in new_folders
        }
        batch_metadata = {} if batch_id is None else {"batch_id": batch_id}
        self._commits.add(
            {**self._commits.current, **batch_metadata, "folders": retained | added}
        )

    def _folders_since(self, version: int) -> dict[str, int]:
        previous_folders = self._commits.at(version).get("folders", {})
        return {
            name: size
            for name, size in self._folders().items()
            if name not in previous_folders
        }

    def _folders(self, partitions: Partitions = None) -> dict[str, int]:
        folders = self._commits.current.get("folders", {})
        if partitions is None:
            return folders
        partition_values = set(map(str, partitions))
        return {
            name: size
            for name, size in folders.items()
            if _parse_partition_value(name) in partition_values
        }

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self._partition_by:
            return [write_dir]
        partition_dirs = Directory(self.spark, f"{self._writes}/{write_dir}").names(
            f"{self.spec.partition_by}="
        )
        return [f"{write_dir}/{name}" for name in partition_dirs] or [write_dir]

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self._writes}/{folder}" for folder in sorted(folders)]
        if not paths:
            # limit(0) tells the optimizer the relation is empty, so it can prune joins and unions.
            return self.spark.createDataFrame([], self.spec.schema).limit(0)
        reader = self.spark.read.schema(schema(self.spec.schema, write=TEXT))
        rows = reader.option("basePath", self._writes).parquet(*paths)
        return rows.select(*self.spec.schema.names)

    def _write(self, rows: DataFrame) -> tuple[int, list[str]]:
        folder = UniqueDirectory(self.spark, self._writes, "write=")
        rows = rows.select(*self.spec.schema.names).to(self.spec.schema)
        if self.spec.sort_by:
            rows = rows.sortWithinPartitions(*self._partition_by, *self.spec.sort_by)
        observed_df, observation = observe(rows)
        observed_df.write.partitionBy(*self._partition_by).parquet(folder.path)
        if row_count := observation.get["rows"]:
            return row_count, self._folders_of(folder.name)
        folder.discard()
        return 0, []


def _parse_partition_value(folder: str) -> str:
    """Return the partition value in a folder path, or an empty string if unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]
