"""Consistency checks across the store's tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.amounts import exact_negate
from chainloom.functions.hexadecimal import address_literal
from chainloom.operators.filters import all_not_null, of_pool
from chainloom.operators.ordered import OrderedRows
from chainloom.sources.store import LOAD_LEDGER


def count_facts_per_block(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count (`fact_rows`) and timestamp range per fact table and block."""
    tagged_dfs = [
        df.select(F.lit(name).alias("load_table"), "block_number", "block_time")
        for name, df in facts.items()
    ]
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(*LOAD_LEDGER.key)
        .agg(
            F.count("*").alias("fact_rows"),
            F.min("block_time").alias("earliest"),
            F.max("block_time").alias("latest"),
        )
    )


def find_store_issues(
    facts: Mapping[str, DataFrame], block_cache: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Find mismatches among facts, block cache and ledger; one row per table, block and issue."""
    entries = ledger.filter(F.col("load_table").isin(*facts)).distinct()
    ledger_blocks = entries.withColumn("recorded", F.lit(True))
    blocks = (
        count_facts_per_block(facts)
        .join(ledger_blocks, list(LOAD_LEDGER.key), "full")
        .join(block_cache, "block_number", "left")
    )
    cached_time = F.col("block_time")
    issue_conditions = {
        "not_in_ledger": F.isnull("recorded"),
        "no_facts": F.isnull("fact_rows"),
        "not_in_cache": cached_time.isNull(),
        "time_differs": (F.col("earliest") != cached_time)
        | (F.col("latest") != cached_time),
    }
    issue = F.explode(
        F.array(
            *[F.when(condition, name) for name, condition in issue_conditions.items()]
        )
    )
    check_results = blocks.select(
        *LOAD_LEDGER.key,
        issue.alias("issue"),
        F.zeroifnull("fact_rows").alias("fact_rows"),
    )
    return check_results.filter(all_not_null("issue"))


def find_ledger_gaps(
    ledger: DataFrame, load_table: str, provider_transfers: DataFrame
) -> DataFrame:
    """Find block gaps within a load's ledger and count the provider's rows in each.

    The ledger only lists blocks that had logs, so a gap means data loss only if the provider has
    rows in it. To avoid a range join, both sides are unioned, counted per block and sorted, then
    grouped by the preceding ledger block.
    """
    ledger_blocks = ledger.filter(F.col("load_table") == load_table).select(
        *LOAD_LEDGER.key, F.lit(True).alias("recorded")
    )
    provider_blocks = provider_transfers.select(
        F.lit(load_table).alias("load_table"),
        "block_number",
        F.lit(False).alias("recorded"),
    )
    blocks = (
        ledger_blocks.unionByName(provider_blocks)
        .groupBy(*LOAD_LEDGER.key)
        .agg(F.bool_or("recorded").alias("recorded"), F.count("*").alias("rows"))
    )
    recorded_block = F.when(F.col("recorded"), F.col("block_number"))
    gaps = (
        OrderedRows.of(blocks, ["load_table"], ["block_number"])
        .last_before("previous", recorded_block)
        .rows.groupBy((F.col("previous") + 1).alias("first_block"))
        .agg(
            (F.max(recorded_block) - 1).alias("last_block"),
            F.sum(F.when(F.col("recorded"), 0).otherwise(F.col("rows"))).alias(
                "provider_rows"
            ),
        )
    )
    gap_size = F.col("last_block") - F.col("first_block") + 1
    return gaps.filter(gap_size > 0).select(
        "first_block", "last_block", gap_size.alias("blocks"), "provider_rows"
    )


def reconcile_swaps_with_transfers(
    swaps: DataFrame, token0_transfers: DataFrame, pool: str
) -> DataFrame:
    """Compare the net token0 amounts of a pool's swaps and transfers per transaction.

    Both sides are summed in one aggregation, which avoids join fan-out when a transaction has
    multiple swaps and transfers.
    """
    is_inflow = F.col("to_address") == address_literal(pool)
    is_outflow = F.col("from_address") == address_literal(pool)
    net_amount = (
        F.when(is_inflow & is_outflow, 0)
        .when(is_inflow, F.col("amount_raw"))
        .otherwise(exact_negate("amount_raw"))
    )
    pool_transfers = token0_transfers.filter(is_inflow | is_outflow).select(
        "tx_hash", net_amount.alias("transferred")
    )
    status = (
        F.when(F.isnull("transfer_net_raw"), "no_transfers")
        .when(F.col("transfer_net_raw") == F.col("swap_net_raw"), "match")
        .otherwise("differs")
    )
    return (
        swaps.filter(of_pool(pool))
        .select("tx_hash", "amount0_raw")
        .unionByName(pool_transfers, allowMissingColumns=True)
        .groupBy("tx_hash")
        .agg(
            F.count("amount0_raw").alias("swaps"),
            F.sum("amount0_raw").alias("swap_net_raw"),
            F.sum("transferred").alias("transfer_net_raw"),
        )
        .filter(F.col("swaps") > 0)
        .withColumn("status", status)
    )
