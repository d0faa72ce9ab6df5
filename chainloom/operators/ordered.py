"""Window functions for skewed groups that are too large for a single task.

A standard window sorts an entire group, such as all swaps of the busiest pool, in one task.
This module instead range-partitions the table and splits it into chunks ("pieces") of consecutive
rows. Windows run within each chunk, and one aggregate row per chunk propagates the result across
chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chainloom.functions import ColumnOrName, as_column
from chainloom.workspace import stage

CHUNK_BITS = 16

_POSITION = "_position"
_PIECE = "_piece"
_CARRY = "_carry"
# monotonically_increasing_id() puts the row offset in the low 33 bits and the partition ID above.
_PARTITION_SHIFT = 33


def _with_position_ids(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add IDs that increase with `order_by`, materialized so they are stable across reads."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return stage(sorted_df.withColumn(_POSITION, F.monotonically_increasing_id())).rows


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a global zero-based row number, collecting only per-partition counts to the driver."""
    indexed_df = _with_position_ids(df, order_by)
    partition_id = F.shiftright(_POSITION, _PARTITION_SHIFT).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = F.lit(list(accumulate(preceding_sizes, initial=0)))
    row_number = offsets[partition_id] + F.col(_POSITION) % 2**_PARTITION_SHIFT
    return indexed_df.withColumn(name, row_number).drop(_POSITION)


@dataclass(frozen=True)
class OrderedRows:
    """Rows sorted within groups. Each window method returns a copy with one added column."""

    _rows: DataFrame
    _group: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[ColumnOrName],
        piece_bits: int = CHUNK_BITS,
    ) -> OrderedRows:
        """Sort `df` into chunks of up to 2^`piece_bits` rows. Group columns must not be null."""
        indexed_df = _with_position_ids(df, [*group_by, *order_by])
        return cls(
            indexed_df.withColumn(_PIECE, F.shiftright(_POSITION, piece_bits)),
            tuple(group_by),
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding internal helper columns."""
        return self._rows.drop(_POSITION, _PIECE)

    def sum_before(self, name: str, value: ColumnOrName) -> OrderedRows:
        """Add the running sum over the group's preceding rows; 0 for the first row."""
        return self._across_pieces(
            name,
            value,
            summary=F.sum,
            scan=lambda column, window: F.zeroifnull(
                F.sum(column).over(_preceding_rows_frame(window))
            ),
            merge=lambda chunk_sum, carry: chunk_sum + carry,
        )

    def min_before(self, name: str, value: ColumnOrName) -> OrderedRows:
        """Add the minimum non-null value over the group's preceding rows."""
        return self._across_pieces(
            name,
            value,
            summary=F.min,
            scan=lambda column, window: F.min(column).over(
                _preceding_rows_frame(window)
            ),
            merge=F.least,
        )

    def last_before(self, name: str, value: ColumnOrName) -> OrderedRows:
        """Add the last non-null value over the group's preceding rows."""
        return self._across_pieces(
            name,
            value,
            summary=lambda column: F.max_by(column, _position_if_not_null(column)),
            scan=lambda column, window: F.last(column, ignorenulls=True).over(
                _preceding_rows_frame(window)
            ),
            merge=F.coalesce,
        )

    def following(self, name: str, value: ColumnOrName) -> OrderedRows:
        """Add the lead of `value`, which must be non-null; null for the group's last row."""
        return self._across_pieces(
            name,
            value,
            summary=lambda column: F.min_by(column, _POSITION),
            scan=lambda column, window: F.lead(column).over(window),
            merge=F.coalesce,
        )

    def _across_pieces(
        self,
        name: str,
        value: ColumnOrName,
        summary: Callable[[Column], Column],
        scan: Callable[[Column, WindowSpec], Column],
        merge: Callable[[Column, Column], Column],
    ) -> OrderedRows:
        """Apply `scan` within each chunk and over per-chunk aggregates, then merge the results."""
        value = as_column(value)
        chunk_key = [_PIECE, *self._group]
        carry_df = (
            self._rows.groupBy(*chunk_key)
            .agg(summary(value).alias(_CARRY))
            .withColumn(
                _CARRY,
                scan(F.col(_CARRY), Window.partitionBy(*self._group).orderBy(_PIECE)),
            )
        )
        chunk_result = scan(value, Window.partitionBy(*chunk_key).orderBy(_POSITION))
        merged_df = self._rows.join(carry_df, chunk_key).withColumn(
            name, merge(chunk_result, F.col(_CARRY))
        )
        return replace(self, _rows=merged_df.select(*self._rows.columns, name))


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _position_if_not_null(value: Column) -> Column:
    return F.when(value.isNotNull(), F.col(_POSITION))
