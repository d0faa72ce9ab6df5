"""Projection helpers for exploding rows and avoiding repeated expression evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainloom.functions import ColumnOrName, as_column


def build_struct(**fields: ColumnOrName) -> Column:
    """Build a struct column with the given field names."""
    return F.struct(*[as_column(value).alias(name) for name, value in fields.items()])


def explode_structs(*structs: Column) -> Column:
    """Return a generator for `select` that emits one row per struct, with its fields as columns.

    Unlike a union of projections, this scans the input only once.
    """
    return F.inline(F.array(*structs))


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive columns in a generator for `select`, so they are not recomputed downstream.

    Predicate pushdown inlines the expressions of a regular projection into every downstream
    filter. A generator acts as an optimization barrier.
    """
    return explode_structs(build_struct(**columns))
