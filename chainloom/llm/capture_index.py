"""Build a web archive index of all captures, sorted by URL key and capture time.

Each task sorts its input into a run on shared storage. The runs are then range-partitioned into
ranges of bounded size, and one task per range performs a k-way merge using a loser tree.
The captures of a frequently crawled URL may span many ranges.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from math import ceil
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.llm.batches import changes, make_row_udf
from chainloom.session import get_shuffle_partitions
from chainloom.workspace import stage

Key = TypeVar("Key")

_SORT_KEY = ("url_key", "captured_at", "record_id", "place")
_ADDED_COLUMNS = ("url_key", "place", "part", "position", "visit")
# `monotonically_increasing_id` stores the row offset in the low 33 bits and the partition id above.
_RUN_SHIFT = 33
_URL_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?(?:www\d*\.)?(?P<host>[^/?#]*?)\.?"
    r"(?P<port>:\d+)?(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?",
    re.DOTALL,
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def build_capture_index(captures: DataFrame, range_rows: int = 200_000) -> DataFrame:
    """Add `url_key`, a zero-based index `position` and a `visit` number to each capture.

    The index is ordered by `url_key`, `captured_at` and `record_id`, and `visit` numbers each key's
    captures from 1. A null URL maps to the empty key, null timestamps and ids sort first, and
    duplicate rows count as separate visits. Other columns are preserved unless their names collide
    with the three added columns, `place` or `part`. Each task merges at most roughly `range_rows`
    captures.
    """
    runs = stage(
        captures.drop(*_ADDED_COLUMNS)
        .withColumn("url_key", make_row_udf(url_key, "string")("url"))
        .sortWithinPartitions(*_SORT_KEY[:-1])
        .withColumn("place", F.monotonically_increasing_id())
    )
    num_ranges = max(
        ceil(runs.count / range_rows), get_shuffle_partitions(captures.sparkSession)
    )
    counters = dict.fromkeys(("position", "visit"), F.lit(0).cast("long"))
    merged = stage(
        runs.rows.repartitionByRange(num_ranges, *_SORT_KEY)
        # A shuffle does not preserve row order, so sort to restore the contiguous runs.
        .sortWithinPartitions("place")
        .mapInArrow(_merge_range, runs.rows.withColumns(counters).schema)
        .withColumn("part", F.spark_partition_id())
        .drop("place")
    )
    return _apply_range_offsets(merged.rows)


def url_key(url: str | None) -> str:
    """Canonicalize a URL into a SURT-style key, so pages sort by site and trivial variants match.

    For example, `https://www.Example.org/a/?y=2&x=1#top` becomes `org,example)/a?x=1&y=2`. Input
    that is not a URL with a host is only trimmed and lowercased.
    """
    url = (url or "").strip().lower()
    if not (parts := _URL_PATTERN.fullmatch(url)):
        return url
    host = ",".join(reversed(parts["host"].split(".")))
    port = (
        ""
        if parts["port"] in (None, _DEFAULT_PORTS.get(parts["scheme"]))
        else parts["port"]
    )
    path = (parts["path"] or "").rstrip("/") or "/"
    query = "?" + "&".join(sorted(parts["query"].split("&"))) if parts["query"] else ""
    return f"{host}{port}){path}{query}"


def merge_sorted_runs(runs: Sequence[Iterable[Key]]) -> Iterator[Key]:
    """Merge sorted runs using a loser tree. The merge is stable: ties go to the earlier run.

    Each internal node stores the loser of its comparison, so replacing the winner takes one
    comparison per level along the path from its leaf to the root.
    """
    iterators = list(map(iter, runs))
    num_runs = len(runs)

    def next_entry(run_index: int) -> tuple:
        # An exhausted run returns a sentinel that sorts after every key.
        return next(
            ((False, key, run_index) for key in iterators[run_index]),
            (True, run_index, run_index),
        )

    if not num_runs:
        return
    losers = [None] * num_runs
    winners = [None] * num_runs + list(map(next_entry, range(num_runs)))
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1]
    while not winner[0]:
        _, key, run_index = winner
        yield key
        winner = next_entry(run_index)
        node = num_runs + run_index
        while node := node // 2:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batch_list := list(batches)):
        return
    table = pa.Table.from_batches(batch_list)
    timestamps = table["captured_at"].cast(pa.int64()).fill_null(np.iinfo(np.int64).min)
    sort_columns = table["url_key"], timestamps, table["record_id"].fill_null("")
    keys = list(
        zip(*(column.to_pylist() for column in sort_columns), range(len(table)))
    )
    run_boundaries = [
        *np.flatnonzero(changes(table["place"].to_numpy() >> _RUN_SHIFT)),
        len(table),
    ]
    merged = table.take(
        [
            key[-1]
            for key in merge_sorted_runs(
                [keys[start:end] for start, end in pairwise(run_boundaries)]
            )
        ]
    )

    positions = np.arange(len(merged))
    group_starts = np.maximum.accumulate(
        positions * changes(merged["url_key"].to_numpy())
    )
    indexed = merged.append_column("position", [positions])
    yield from indexed.append_column(
        "visit", [positions - group_starts + 1]
    ).to_batches()


def _apply_range_offsets(merged: DataFrame) -> DataFrame:
    """Convert per-range counters to global ones, collecting one row per range to the driver."""
    range_stats = merged.groupBy("part").agg(
        F.count("*"), F.min("url_key"), F.max("url_key"), F.max_by("visit", "position")
    )
    offsets = []
    row_offset = 0
    prev_key = None
    prev_visits = 0
    for partition_id, row_count, first_key, last_key, last_visit in sorted(
        range_stats.collect()
    ):
        visit_offset = prev_visits if first_key == prev_key else 0
        offsets.append(
            {
                "part": partition_id,
                "place": {"rows": row_offset, "visits": visit_offset},
            }
        )
        row_offset = row_offset + row_count
        prev_key = last_key
        prev_visits = last_visit + (visit_offset if last_key == first_key else 0)
    offset_type = pa.struct({"rows": pa.int64(), "visits": pa.int64()})
    offsets_table = pa.Table.from_pylist(
        offsets, pa.schema({"part": pa.int32(), "place": offset_type})
    )
    position = F.col("position")
    visit = F.col("visit")
    global_counters = {
        "position": position + F.col("place.rows"),
        "visit": visit
        + F.when(visit == position + 1, F.col("place.visits")).otherwise(0),
    }
    joined = merged.join(
        F.broadcast(merged.sparkSession.createDataFrame(offsets_table)), "part"
    )
    return joined.withColumns(global_counters).drop("part", "place")
