"""Curriculum data mixing, with source weights that change over the course of training.

A source's schedule lists its weight at evenly spaced points from the start to the end of training,
linearly interpolated in between. The schedule's integral determines the source's share of all
words, and its cumulative integral gives the number of words due at each point. Each source's
documents are shuffled with a seed and repeated in that order for every epoch. A document is
scheduled at the point where the cumulative word count reaches its midpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.llm.texts import identity, word_count
from chainloom.operators.joins import lookup_join
from chainloom.operators.ordered import OrderedRows, with_row_number
from chainloom.operators.projections import build_struct
from chainloom.workspace import keeps_only_its_result, stage

DOCUMENT_KEY = ("source", "identity")
TRAINING_ORDER = ("position", *DOCUMENT_KEY)


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin as `weights` to each `source`, in code point order, nulls last."""
    sources = stage(docs.select("source").distinct()).rows
    ranked = with_row_number(sources, [F.col("source").asc_nulls_last()], "rank")
    schedule_array = F.lit([list(map(float, weights)) for weights in schedules])
    schedule_index = (F.col("rank") % len(schedules)).cast("int")
    return ranked.select("source", schedule_array[schedule_index].alias("weights"))


@keeps_only_its_result
def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's positions in the training order, without shuffling any text.

    `schedules` has one row per `source` with its non-negative `weights`. A total of `budget` times
    the corpus word count is allocated across sources. Each `target` is capped at `max_epochs` times
    the `source_size`, and the excess is redistributed to the other sources. Documents are never
    split, so a source's word count differs from its target by at most half a document.

    The plan gives each `identity` in a `source` its `size` in words and its `positions`, from 0 to
    1. Rows with the same source, id and text are collapsed into one entry and counted in `copies`.
    Null sources and null ids are valid keys. Texts without words and sources without a schedule
    are never selected. Other columns are ignored, and empty input returns an empty plan.
    """
    entries = stage(
        docs.groupBy(
            _null_safe_source(),
            identity().alias("identity"),
            word_count().alias("size"),
        )
        .agg(F.count("*").alias("copies"))
        .withColumn("words", F.col("size") * F.col("copies"))
    ).rows
    source_sizes = entries.groupBy("source").agg(F.sum("words").alias("source_size"))
    source_segments = schedules.select(
        _null_safe_source(), _schedule_segments("weights").alias("segments")
    )
    sources = stage(
        source_sizes.join(source_segments, "source", "left"), words=F.sum("source_size")
    )
    target = _target_word_count(
        sources.rows, budget * (sources.measures["words"] or 0), max_epochs
    )
    shuffle_order = [F.xxhash64(F.lit(seed), "identity"), "identity"]
    with_offsets = (
        OrderedRows.of(entries, ["source"], shuffle_order)
        .sum_before("before", "words")
        .rows
    )
    targets = sources.narrowed(sources.rows.withColumn("target", target))

    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(max(ceil(max_epochs) - 1, 0))),
        lambda epoch: epoch * F.col("source_size")
        + F.col("before")
        + F.col("words") / 2,
    )
    selected = F.filter(
        midpoints, lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        selected, lambda midpoint: _inverse_cdf("segments", midpoint / F.col("target"))
    )
    return lookup_join(with_offsets, targets, ["source"], keys_in=entries).select(
        *DOCUMENT_KEY,
        "size",
        "copies",
        "source_size",
        "target",
        positions.alias("positions"),
    )


def explode_plan(plan: DataFrame) -> DataFrame:
    """Explode the plan into one row per entry and training `position`."""
    return plan.select(*DOCUMENT_KEY, F.explode("positions").alias("position"))


def apply_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row once per planned position and range-sort by position, keeping all columns.

    Ties are broken by source and id.
    """
    keyed_docs = docs.select(
        _null_safe_source(), identity().alias("identity"), F.struct("*").alias("row")
    )
    return (
        keyed_docs.join(explode_plan(plan), list(DOCUMENT_KEY))
        .orderBy(*TRAINING_ORDER)
        .select("row.*")
    )


def stored_order_key() -> Column:
    """Return a sort key that restores row order when sorted output is read back from files."""
    file_name = F.input_file_name()
    return F.struct(
        # Part numbers can exceed their zero padding, so sort by file name length first.
        F.length(file_name).alias("name_length"),
        file_name.alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


def _null_safe_source() -> Column:
    """Wrap `source` in a struct to make a non-null join key, so that null sources also match."""
    return F.struct(F.col("source").alias("name")).alias("source")


def _schedule_segments(weights_col: str) -> Column:
    """Split a schedule into segments with `start` and `end` weights; a single weight is constant."""
    segment_indices = F.sequence(
        F.lit(0), F.greatest(F.size(weights_col) - 2, F.lit(0))
    )
    return F.transform(
        segment_indices,
        lambda i: F.struct(
            F.get(weights_col, i).cast("double").alias("start"),
            F.coalesce(F.get(weights_col, i + 1), F.get(weights_col, i))
            .cast("double")
            .alias("end"),
        ),
    )


def _segment_area(segment: Column) -> Column:
    return (segment["start"] + segment["end"]) / 2


def _integrate_segments(segments_col: str) -> Column:
    return F.aggregate(
        segments_col, F.lit(0.0), lambda acc, segment: acc + _segment_area(segment)
    )


def _inverse_cdf(segments_col: str, quantile: Column) -> Column:
    """Return the time, from 0 to 1, at which a schedule has consumed `quantile` of its words."""

    def accumulate_segment(acc: Column, segment: Column) -> Column:
        remaining, start = acc["rest"], segment["start"]
        weight_at_quantile = F.sqrt(
            F.abs(start * start + 2 * (segment["end"] - start) * remaining)
        )
        elapsed = (
            F.when(remaining <= 0, 0.0)
            .when(remaining >= _segment_area(segment), 1.0)
            .otherwise(2 * remaining / (start + weight_at_quantile))
        )
        return build_struct(
            rest=remaining - _segment_area(segment), time=acc["time"] + elapsed
        )

    initial = build_struct(
        rest=quantile * _integrate_segments(segments_col), time=F.lit(0.0)
    )
    return F.aggregate(segments_col, initial, accumulate_segment)["time"] / F.size(
        segments_col
    )


def _target_word_count(
    sources: DataFrame, word_budget: float, max_epochs: float
) -> Column:
    """Return each source's capped word target, at the lowest rate per weight that uses the budget."""
    # Decimal sums do not depend on row order, so results are exactly reproducible across runs.
    weight = F.zeroifnull(_integrate_segments("segments") / F.size("segments")).cast(
        "decimal(28,12)"
    )
    cap = F.col("source_size") * float(max_epochs)
    rate = 0.0
    while True:
        is_capped = weight * rate >= cap
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, weight)).cast("double"),
        ).first()
        if (
            not uncapped_weight
            or (new_rate := (word_budget - max_epochs * capped_size) / uncapped_weight)
            <= rate
        ):
            return F.least(weight * rate, cap)
        rate = new_rate
