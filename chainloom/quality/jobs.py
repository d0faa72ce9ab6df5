"""Jobs that check whether the store is complete and consistent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainloom.defaults import CHAIN, POOL, TOKEN
from chainloom.functions.hexadecimal import with_binary_as_hex
from chainloom.operators.filters import of_token
from chainloom.quality import audit, node, reconcile
from chainloom.sources.inputs import read_table
from chainloom.sources.store import FACT_TABLES, TRANSFERS


def reconcile_transfers(
    spark: SparkSession, data_dir: str, token: str = TOKEN, chain: str = CHAIN
) -> DataFrame:
    """Find transfers missing from either the store or the provider, over the store's blocks."""
    stored_transfers = read_table(spark, data_dir, "erc20_transfers").filter(
        of_token(token, chain)
    )
    provider_transfers = read_table(spark, data_dir, "token_transfers").filter(
        of_token(token, chain)
    )
    return with_binary_as_hex(
        reconcile.find_unmatched_rows(stored_transfers, provider_transfers)
    )


def daily_completeness(
    spark: SparkSession, data_dir: str, token: str = TOKEN, chain: str = CHAIN
) -> DataFrame:
    """Compute the store's daily coverage of the provider's transfers, by event count and volume."""
    stored_transfers = read_table(spark, data_dir, "erc20_transfers").filter(
        of_token(token, chain)
    )
    provider_transfers = read_table(spark, data_dir, "token_transfers").filter(
        of_token(token, chain)
    )
    return reconcile.compute_daily_completeness(stored_transfers, provider_transfers)


def ledger_gaps(
    spark: SparkSession,
    data_dir: str,
    token: str = TOKEN,
    chain: str = CHAIN,
    ledger_name: str = TRANSFERS.name,
) -> DataFrame:
    """Find gaps in the transfer ledger and count the provider's transfers in each."""
    provider_transfers = read_table(spark, data_dir, "token_transfers").filter(
        of_token(token, chain)
    )
    return audit.find_ledger_gaps(
        read_table(spark, data_dir, "block_load"), ledger_name, provider_transfers
    )


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks where the fact tables, block cache and ledger are inconsistent."""
    facts = {
        table.name: read_table(spark, data_dir, table.name) for table in FACT_TABLES
    }
    block_cache = read_table(spark, data_dir, "block_cache")
    ledger = read_table(spark, data_dir, "block_load")
    return audit.find_store_issues(facts, block_cache, ledger)


def swap_transfer_match(
    spark: SparkSession, data_dir: str, pool: str = POOL, token0: str = TOKEN
) -> DataFrame:
    """Reconcile a pool's swap amounts with its token0 transfers per transaction."""
    swaps = read_table(spark, data_dir, "uniswap_v3_swaps")
    transfers = read_table(spark, data_dir, "erc20_transfers").filter(of_token(token0))
    return with_binary_as_hex(
        audit.reconcile_swaps_with_transfers(swaps, transfers, pool)
    )


def node_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the node's successful, rate-limited and otherwise failed responses per day."""
    log_responses = read_table(spark, data_dir, "log_responses")
    return node.count_response_outcomes(
        log_responses, read_table(spark, data_dir, "header_responses")
    )


def abandoned_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks with logs removed by a chain reorg, whose stored rows may need repair."""
    return with_binary_as_hex(
        node.find_abandoned_blocks(read_table(spark, data_dir, "raw_logs"))
    )
