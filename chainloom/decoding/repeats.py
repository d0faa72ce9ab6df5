"""Resolve duplicate events and events removed by chain reorganizations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.decoding.events import TRANSFER
from chainloom.decoding.logs import get_valid_events
from chainloom.functions.hexadecimal import parse_hash, parse_quantity, strip_hex_prefix
from chainloom.operators.filters import all_not_null
from chainloom.operators.projections import evaluate_once, build_struct
from chainloom.sources.store import EVENT_KEY

OBSERVATION_KEY = ("block_hash", *EVENT_KEY)
TRANSFER_FIELDS = tuple(field.name for field in TRANSFER.fields)


def deduplicate_logs(logs: DataFrame) -> DataFrame:
    """Return one row per event, with a `copies` count and a `conflicting` flag.

    Duplicates conflict if their block number or data differs. The data can be many kilobytes,
    so it is compared by SHA-256 digest to keep it out of the shuffle.
    """
    hashed_logs = logs.select(
        "landed_at",
        evaluate_once(
            tx_hash=parse_hash("transaction_hash"),
            log_index=parse_quantity("log_index"),
            block_number=parse_quantity("block_number"),
            digest=F.unhex(F.sha2(F.lower(strip_hex_prefix("data")), 256)),
        ),
    ).filter(all_not_null(*EVENT_KEY, "block_number"))
    version = F.struct("block_number", "digest")
    return hashed_logs.groupBy(*EVENT_KEY).agg(
        F.min("block_number").alias("block_number"),
        F.count("*").alias("copies"),
        F.min("landed_at").alias("first_landed_at"),
        (F.min(version) != F.max(version)).alias("conflicting"),
    )


def get_observation_columns() -> list[Column]:
    """Return a raw log's `block_hash`, `withdrawn` (its `removed` flag) and `landed_at` columns."""
    return [
        parse_hash("block_hash").alias("block_hash"),
        F.coalesce("removed", F.lit(False)).alias("withdrawn"),
        F.col("landed_at"),
    ]


def get_transfer_observations(logs: DataFrame, token: str) -> DataFrame:
    """Return a token's valid transfers that have a block hash, with the observation columns."""
    return get_valid_events(logs, TRANSFER, token, get_observation_columns()).filter(
        all_not_null("block_hash")
    )


def get_canonical_transfers(logs: DataFrame, token: str) -> DataFrame:
    """Return one transfer per event after resolving chain reorganizations.

    A removed log cancels the event only for its block hash, regardless of arrival order. Of the
    remaining observations, the highest block is kept, with ties broken by latest `landed_at`.
    """
    sort_key = build_struct(
        depth=-F.col("block_number"),
        age=-F.unix_micros("landed_at"),
        **{name: name for name in (*TRANSFER_FIELDS, "block_number")},
    )
    return (
        get_transfer_observations(logs, token)
        .groupBy(*OBSERVATION_KEY)
        .agg(F.bool_or("withdrawn").alias("withdrawn"), F.min(sort_key).alias("best"))
        .filter(~F.col("withdrawn"))
        .groupBy(*EVENT_KEY)
        .agg(F.min("best").alias("best"))
        .select(
            *EVENT_KEY, *[f"best.{name}" for name in ("block_number", *TRANSFER_FIELDS)]
        )
    )
