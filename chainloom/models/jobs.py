"""Model jobs that read from a data directory and save artifacts to a new `model_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chainloom.defaults import CHAIN, TOKEN
from chainloom.functions.hexadecimal import with_binary_as_hex
from chainloom.models import outliers
from chainloom.models.contracts import score_contracts
from chainloom.models.forecast import forecast_week
from chainloom.models.returning import score_returning_senders
from chainloom.models.segments import segment_addresses
from chainloom.operators.filters import of_token, on_chain
from chainloom.sources.inputs import read_table
from chainloom.tokens.activity import address_profiles
from chainloom.workspace import new_staging_path


def sender_return_model(
    spark: SparkSession,
    data_dir: str,
    token: str = TOKEN,
    chain: str = CHAIN,
    cutoff: date = date(2025, 11, 17),
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each sender sends the token again within two weeks of `cutoff`."""
    transfers = read_table(spark, data_dir, "token_transfers").filter(
        of_token(token, chain)
    )
    output_dir = model_dir or new_staging_path(spark, "model")
    return with_binary_as_hex(score_returning_senders(transfers, cutoff, output_dir))


def contract_classifier(
    spark: SparkSession, data_dir: str, chain: str = CHAIN, model_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each address is a contract rather than a wallet."""
    profiles = address_profiles(
        read_table(spark, data_dir, "token_transfers").filter(on_chain(chain))
    )
    labels = read_table(spark, data_dir, "owner_labels").filter(on_chain(chain))
    return with_binary_as_hex(
        score_contracts(profiles, labels, model_dir or new_staging_path(spark, "model"))
    )


def address_segments(
    spark: SparkSession, data_dir: str, chain: str = CHAIN, model_dir: str | None = None
) -> DataFrame:
    """Cluster addresses into five segments, ranging from one-time users to hubs."""
    profiles = address_profiles(
        read_table(spark, data_dir, "token_transfers").filter(on_chain(chain))
    )
    return with_binary_as_hex(
        segment_addresses(profiles, model_dir or new_staging_path(spark, "model"))
    )


def activity_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 11, 24),
    model_dir: str | None = None,
) -> DataFrame:
    """Return forecast and actual daily transfer counts per token for the week from `start`."""
    transfers = read_table(spark, data_dir, "token_transfers")
    return with_binary_as_hex(
        forecast_week(transfers, start, model_dir or new_staging_path(spark, "model"))
    )


def unusual_transfer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transfer by how unusual its amount, hour and recipient are for its sender."""
    transfers = read_table(spark, data_dir, "token_transfers")
    return with_binary_as_hex(outliers.score_unusual_transfers(transfers))
