"""Node health checks: failed responses and blocks orphaned by chain reorgs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.hexadecimal import parse_hash, parse_quantity
from chainloom.functions.utc import day_bucket
from chainloom.operators.joins import lookup_join
from chainloom.operators.projections import evaluate_once
from chainloom.sources.answers import parse_header_responses, parse_log_responses
from chainloom.sources.store import EVENT_KEY


def count_response_outcomes(
    log_responses: DataFrame, header_responses: DataFrame
) -> DataFrame:
    """Count responses (`answers`) by `day`, `request` type and `outcome`."""

    def select_outcomes(request_type: str, responses: DataFrame) -> DataFrame:
        return responses.select(
            day_bucket("received_at").alias("day"),
            F.lit(request_type).alias("request"),
            F.coalesce("failure", F.lit("good")).alias("outcome"),
        )

    log_outcomes = select_outcomes("logs", parse_log_responses(log_responses))
    outcomes = log_outcomes.unionByName(
        select_outcomes("headers", parse_header_responses(header_responses))
    )
    return outcomes.groupBy(*outcomes.columns).agg(F.count("*").alias("answers"))


def find_abandoned_blocks(logs: DataFrame) -> DataFrame:
    """Find blocks with removed logs, with total and removed event counts and first removal time."""
    parsed_keys = evaluate_once(
        block_number=parse_quantity("block_number"),
        block_hash=parse_hash("block_hash"),
        tx_hash=parse_hash("transaction_hash"),
        log_index=parse_quantity("log_index"),
    )
    block_key = ["block_number", "block_hash"]
    valid_logs = logs.select(parsed_keys, "removed", "landed_at").dropna(
        subset=[*block_key, *EVENT_KEY]
    )
    abandoned_blocks = valid_logs.filter("removed").select(*block_key).distinct()
    return (
        lookup_join(valid_logs, abandoned_blocks, block_key, "left_semi")
        .groupBy(*block_key, *EVENT_KEY)
        .agg(F.min(F.when(F.col("removed"), F.col("landed_at"))).alias("withdrawn_at"))
        .groupBy(*block_key)
        .agg(
            F.count("*").alias("events"),
            F.count("withdrawn_at").alias("withdrawn_events"),
            F.min("withdrawn_at").alias("first_withdrawn_at"),
        )
    )
