"""Change detection for batches written to an append-only history.

The history stores every value a key has had, and the current value is its minimum or maximum.
This avoids rewriting the history and makes reprocessing a batch idempotent.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.operators.joins import matching
from chainloom.operators.projections import explode_structs, build_struct
from chainloom.workspace import stage


def get_changed_values(
    history: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    value_col: str,
    lowest_wins: bool,
) -> DataFrame:
    """Return the keys whose value the batch changes, with the `previous` value or null if new.

    The result reads only staged data, so it is safe to reuse.
    """
    agg_func, supersedes = (F.min, operator.lt) if lowest_wins else (F.max, operator.gt)
    incoming = stage(batch.groupBy(*key).agg(agg_func(value_col).alias(value_col)))
    existing = (
        matching(history, incoming, key)
        .groupBy(*key)
        .agg(agg_func(value_col).alias("previous"))
    )
    joined = incoming.rows.join(stage(existing).for_join(), list(key), "left")
    return joined.filter(
        F.isnull("previous") | supersedes(F.col(value_col), F.col("previous"))
    )


def to_weighted_deltas(changes: DataFrame, value_col: str) -> DataFrame:
    """Emit each new value with `weight` 1 and retract the value it replaces with `weight` -1."""
    deltas = explode_structs(
        build_struct(**{value_col: value_col}, weight=F.lit(1)),
        build_struct(**{value_col: "previous"}, weight=F.lit(-1)),
    )
    return changes.select(*changes.drop(value_col, "previous").columns, deltas).dropna(
        subset=[value_col]
    )
