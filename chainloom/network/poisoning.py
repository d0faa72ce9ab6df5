"""Detect address poisoning: zero-value transfers to a lookalike of a victim's real payee."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.operators.filters import all_not_null
from chainloom.operators.joins import lookup_join
from chainloom.operators.ordered import OrderedRows
from chainloom.sources.store import EVENT_KEY
from chainloom.workspace import stage


def find_lookalike_transfers(transfers: DataFrame, visible_bytes: int = 2) -> DataFrame:
    """Find poisoning transfers with their `victim`, `lookalike` and lowest prior payee `imitated`.

    Addresses are lookalikes if they share the prefix and suffix bytes that a wallet displays.
    Instead of being joined pairwise, zero-value transfers and payees are unioned into one timeline
    per victim and truncated address. The timeline tracks the two lowest payees so far, since at
    least one of them differs from the lookalike.
    """
    truncated_address = F.concat(
        F.substring("to_address", 1, visible_bytes),
        F.substring("to_address", -visible_bytes, visible_bytes),
    )
    outgoing = transfers.withColumns(
        {"victim": F.col("from_address"), "look": truncated_address}
    )
    group_key = ["victim", "look"]
    amount = F.col("amount_raw")
    recipient = F.col("to_address")
    candidate_cols = [
        *group_key,
        "block_number",
        *EVENT_KEY,
        recipient.alias("lookalike"),
    ]
    candidates = stage(outgoing.filter(amount == 0).select(*candidate_cols))
    candidate_keys = candidates.narrowed(candidates.rows.select(*group_key).distinct())
    payments = outgoing.filter(amount > 0).select(
        *group_key, "block_number", recipient.alias("payee")
    )
    payees = (
        lookup_join(payments, candidate_keys, group_key, "left_semi")
        .groupBy(*group_key, "payee")
        .agg(F.min("block_number").alias("block_number"))
    )
    timeline = candidates.rows.unionByName(payees, allowMissingColumns=True)
    # Zero-value transfers have a null payee, so they sort first within a block.
    with_lowest_payees = (
        OrderedRows.of(timeline, group_key, ["block_number", "payee", *EVENT_KEY])
        .min_before("lowest", "payee")
        .min_before(
            "second",
            F.when(all_not_null("payee", "lowest"), F.greatest("payee", "lowest")),
        )
    )
    imitated = F.coalesce(F.nullif("lowest", "lookalike"), "second").alias("imitated")
    result = with_lowest_payees.rows.select(*EVENT_KEY, "victim", "lookalike", imitated)
    return result.filter(all_not_null("lookalike", "imitated"))
