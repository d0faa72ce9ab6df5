"""Compute exact totals directly from raw logs, where amounts can have up to 78 digits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.decoding.events import TRANSFER
from chainloom.decoding.headers import attach_block_time
from chainloom.decoding.logs import dedup_events, get_valid_events
from chainloom.functions.amounts import (
    AMOUNT,
    limbs_to_amount,
    limbs_to_digits,
    sum_limbs,
    to_limbs,
)
from chainloom.functions.utc import day_bucket, start_of_day
from chainloom.functions.words import word_to_decimal_string, word_literal
from chainloom.operators.aggregates import get_latest_days
from chainloom.operators.filters import all_not_null
from chainloom.sources.store import EVENT_KEY
from chainloom.workspace import StagedFrame


def with_limbs(transfers: DataFrame) -> DataFrame:
    """Add a `limbs` column holding the `amount_raw` word in the format `sum_limbs` expects."""
    digits_df = transfers.withColumn("limbs", word_to_decimal_string("amount_raw"))
    return digits_df.withColumn("limbs", to_limbs("limbs"))


def compute_token_totals(logs: DataFrame) -> DataFrame:
    """Compute distinct transfer counts and max and total amounts (decimal strings) per token."""
    transfers = dedup_events(
        get_valid_events(logs, TRANSFER), TRANSFER, (*EVENT_KEY, "token_address")
    )
    is_wide = F.col("amount_raw") >= word_literal(10**AMOUNT.precision)
    totals = (
        with_limbs(transfers)
        .groupBy("token_address")
        .agg(
            F.count("*").alias("transfers"),
            F.count_if(is_wide).alias("wide_transfers"),
            F.max("amount_raw").alias("max_amount"),
            sum_limbs("limbs").alias("total_amount"),
        )
    )
    return totals.withColumns(
        {
            "max_amount": word_to_decimal_string("max_amount"),
            "total_amount": limbs_to_digits("total_amount"),
        }
    )


def compute_daily_volume_from_logs(
    logs: DataFrame,
    block_times: DataFrame | StagedFrame,
    token: str,
    since: date,
    days: int,
) -> DataFrame:
    """Compute a token's deduplicated raw volume for its latest `days` days on or after `since`.

    Totals are cast to decimal after the days are selected, so only a returned total can fail
    the job by overflowing 38 digits.
    """
    valid_events = get_valid_events(logs, TRANSFER, token)
    timestamped_events = attach_block_time(valid_events, block_times, logs).filter(
        all_not_null("block_time")
    )
    transfers = dedup_events(timestamped_events, TRANSFER).filter(
        F.col("block_time") >= start_of_day(since)
    )
    daily_totals = (
        with_limbs(transfers)
        .groupBy(day_bucket().alias("day"))
        .agg(sum_limbs("limbs").alias("limbs"))
    )
    return get_latest_days(daily_totals, days).select(
        "day", limbs_to_amount("limbs").alias("volume_usdc")
    )
