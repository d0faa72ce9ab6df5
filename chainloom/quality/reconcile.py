"""Reconcile stored transfers ("ours") against a provider's ("theirs").

Both inputs must be filtered to the same single token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.functions.amounts import sum_or_zero
from chainloom.functions.utc import day_bucket
from chainloom.operators.filters import all_not_null
from chainloom.session import get_shuffle_partitions
from chainloom.sources.store import EVENT_KEY

VALUE_COLUMNS = (
    "block_number",
    "block_time",
    "from_address",
    "to_address",
    "amount_raw",
)

_COPIES_PER_CHUNK = 10_000


def in_stored_block_range(stored_df: DataFrame, block_number: Column) -> Column:
    """Return a predicate that checks whether `block_number` is within the stored block range."""
    min_df = stored_df.agg(F.min("block_number"))
    max_df = stored_df.agg(F.max("block_number"))
    return block_number.between(min_df.scalar(), max_df.scalar())


def find_unmatched_rows(stored_df: DataFrame, provider_df: DataFrame) -> DataFrame:
    """Return the multiset difference in both directions, within the stored block range.

    Each extra occurrence yields one row, tagged with its `side`. Stored rows count as +1 and
    provider rows as -1, so a single aggregation covers both directions.
    """
    compare_columns = [*EVENT_KEY, *VALUE_COLUMNS]
    provider_df = provider_df.filter(
        in_stored_block_range(stored_df, F.col("block_number"))
    )
    signed_df = stored_df.select(*compare_columns, F.lit(1).alias("sign")).unionByName(
        provider_df.select(*compare_columns, F.lit(-1).alias("sign"))
    )
    surplus = F.col("surplus")
    diff_df = (
        signed_df.groupBy(*compare_columns)
        .agg(F.sum("sign").alias("surplus"))
        .filter(surplus != 0)
    )
    side = F.when(surplus > 0, "ours").otherwise("theirs").alias("side")
    return _repeat_rows(diff_df, F.abs(surplus)).select(side, *compare_columns)


def compute_daily_completeness(
    stored_df: DataFrame, provider_df: DataFrame
) -> DataFrame:
    """Return daily row counts and volumes for each side, and the number of events in both.

    Provider events are deduplicated by event key, keeping the most recently loaded version.
    """
    tagged_df = stored_df.select(
        *EVENT_KEY, F.struct("block_time", "amount_raw").alias("our")
    ).unionByName(
        provider_df.filter(all_not_null("log_index")).select(
            *EVENT_KEY, F.struct("loaded_at", "block_time", "amount_raw").alias("their")
        ),
        allowMissingColumns=True,
    )
    events_df = tagged_df.groupBy(*EVENT_KEY).agg(
        F.max("our").alias("our"), F.max("their").alias("their")
    )
    stored_day = day_bucket("our.block_time")
    provider_day = day_bucket("their.block_time")
    days = F.explode(F.array(stored_day, F.nullif(provider_day, stored_day)))
    in_store = stored_day == F.col("day")
    in_provider = provider_day == F.col("day")
    return (
        events_df.withColumn("day", days)
        .filter(all_not_null("day"))
        .groupBy("day")
        .agg(
            F.count_if(in_store).alias("our_rows"),
            F.count_if(in_provider).alias("their_rows"),
            F.count_if(in_store & in_provider).alias("shared_rows"),
            sum_or_zero(F.when(in_store, F.col("our.amount_raw"))).alias("our_volume"),
            sum_or_zero(F.when(in_provider, F.col("their.amount_raw"))).alias(
                "their_volume"
            ),
        )
    )


def _repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row `num_copies` times, in repartitioned chunks so large counts avoid skew."""
    chunks_df = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), num_copies, F.lit(_COPIES_PER_CHUNK)))
    )
    copy_ids = F.sequence(
        "_first", F.least(F.col("_first") + (_COPIES_PER_CHUNK - 1), num_copies)
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    return repartitioned_df.withColumn("_copy", F.explode(copy_ids)).select(*df.columns)
