"""Batch jobs that build token reports from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainloom.defaults import CHAIN, TOKEN
from chainloom.functions.hexadecimal import with_binary_as_hex
from chainloom.operators.filters import of_token, on_chain
from chainloom.operators.labels import get_address_owners
from chainloom.sources.inputs import read_table
from chainloom.tokens import activity, flows


def address_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute received, sent and net amounts per chain, token and address."""
    return with_binary_as_hex(
        flows.net_flows(read_table(spark, data_dir, "token_transfers"))
    )


def daily_balances(spark: SparkSession, data_dir: str, token: str = TOKEN) -> DataFrame:
    """Compute each address's closing balance of a token for every day it was active."""
    balances = flows.daily_balances(
        read_table(spark, data_dir, "erc20_transfers").filter(of_token(token))
    )
    return with_binary_as_hex(
        balances.select("address", "day", "net_change", "balance")
    )


def daily_supply_and_holders(
    spark: SparkSession, data_dir: str, token: str = TOKEN
) -> DataFrame:
    """Compute a token's daily minted and burned amounts, net supply and holder count."""
    transfers = read_table(spark, data_dir, "erc20_transfers").filter(of_token(token))
    return flows.daily_supply_and_holders(transfers).drop("token_address")


def owner_flows(
    spark: SparkSession, data_dir: str, token: str = TOKEN, chain: str = CHAIN
) -> DataFrame:
    """Compute a token's monthly flows between owners, grouping unlabelled addresses together."""
    transfers = read_table(spark, data_dir, "token_transfers").filter(
        of_token(token, chain)
    )
    return flows.owner_flows(
        transfers,
        get_address_owners(read_table(spark, data_dir, "owner_labels"), chain),
    )


def netted_daily_volume(
    spark: SparkSession, data_dir: str, token: str = TOKEN
) -> DataFrame:
    """Compute a token's daily volume without double counting router hops."""
    transfers = read_table(spark, data_dir, "erc20_transfers").filter(of_token(token))
    return flows.netted_daily_volume(transfers)


def rolling_active_senders(
    spark: SparkSession, data_dir: str, token: str = TOKEN
) -> DataFrame:
    """Count a token's exact 1-, 7- and 30-day active senders for each day, across all chains."""
    transfers = read_table(spark, data_dir, "token_transfers").filter(of_token(token))
    return activity.rolling_active_senders(transfers).drop("token_address")


def sender_retention(
    spark: SparkSession, data_dir: str, token: str = TOKEN, chain: str = CHAIN
) -> DataFrame:
    """Compute weekly cohort retention for a token's senders."""
    transfers = read_table(spark, data_dir, "token_transfers").filter(
        of_token(token, chain)
    )
    return activity.sender_retention(transfers)


def sender_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each token's monthly volume is among its senders."""
    transfers = read_table(spark, data_dir, "token_transfers")
    return with_binary_as_hex(activity.sender_concentration(transfers))


def address_profiles(
    spark: SparkSession, data_dir: str, chain: str = CHAIN
) -> DataFrame:
    """Build an activity profile for each address on a chain, across all tokens."""
    transfers = read_table(spark, data_dir, "token_transfers").filter(on_chain(chain))
    return with_binary_as_hex(activity.address_profiles(transfers))


def activity_spikes(
    spark: SparkSession, data_dir: str, days: int = 14, factor: float = 2.0
) -> DataFrame:
    """Find days when a token's transfer count spikes above its trailing median."""
    transfers = read_table(spark, data_dir, "token_transfers")
    return with_binary_as_hex(activity.activity_spikes(transfers, days, factor))
