"""Merge a provider's transfers into the store to correct for skipped and orphaned blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.hexadecimal import address_literal
from chainloom.functions.utc import month_bucket
from chainloom.operators.filters import all_not_null, of_token
from chainloom.quality.reconcile import VALUE_COLUMNS, in_stored_block_range
from chainloom.sources.daily import distinct_months
from chainloom.sources.schemas import LONG, TEXT, schema
from chainloom.sources.store import EVENT_KEY, TRANSFERS, Store, to_stored_layout
from chainloom.sources.table import TableSpec
from chainloom.workspace import stage, temporary_stages

# Audit table: one row per change, with the transfer table version it was applied to.
REPAIRS = TableSpec(
    "transfer_repairs",
    schema(
        table_version=LONG,
        **{name: TRANSFERS.schema[name].dataType for name in EVENT_KEY},
        action=TEXT,
        **{name: TRANSFERS.schema[name].dataType for name in VALUE_COLUMNS},
    ),
    key=("table_version", *EVENT_KEY),
)


def plan_repairs(
    stored: DataFrame, provided: DataFrame, token: str, chain: str
) -> DataFrame:
    """Return one row for each of the token's event keys needing an `insert`, `update` or `delete`.

    Provider rows are deduplicated to the most recently loaded row per key with no null values.
    Keys with only incomplete provider rows are left unchanged, and nothing is inserted outside the
    stored block range.
    """
    complete_record = F.when(
        all_not_null(*VALUE_COLUMNS),
        F.struct("loaded_at", F.struct(*VALUE_COLUMNS).alias("values")),
    )
    latest_provider_rows = (
        provided.filter(of_token(token, chain) & all_not_null(*EVENT_KEY))
        .groupBy(*EVENT_KEY)
        .agg(
            F.max(complete_record)["values"].alias("theirs"),
            F.count("*").alias("their_rows"),
        )
    )
    stored_rows = stored.select(
        *EVENT_KEY,
        F.struct(*VALUE_COLUMNS).alias("ours"),
        of_token(token, chain).alias("takes_part"),
        "amount_decimals",
        F.col("block_month").alias("stored_month"),
    )
    stored_values = F.col("ours")
    provider_values = F.col("theirs")
    is_target_token = F.col("takes_part")
    in_block_range = in_stored_block_range(
        stored.filter(of_token(token, chain)), provider_values.block_number
    )
    action = (
        F.when(stored_values.isNull() & in_block_range, "insert")
        .when(is_target_token & (stored_values != provider_values), "update")
        .when(is_target_token & F.isnull("their_rows"), "delete")
    )
    return (
        stored_rows.join(latest_provider_rows, list(EVENT_KEY), "full")
        .withColumns(
            {"action": action, "result": F.coalesce(provider_values, stored_values)}
        )
        .filter(all_not_null("action"))
        .select(*EVENT_KEY, "action", "result.*", "amount_decimals", "stored_month")
    )


@temporary_stages()
def repair_transfers(
    store: Store, provided: DataFrame, token: str, chain: str, decimals: int
) -> DataFrame:
    """Apply the planned repairs to the transfer table, and return them from the audit table.

    Only affected months are rewritten, in a single atomic commit. The audit table is written
    first, so no change can go unrecorded.
    """
    table = store.table(TRANSFERS)
    version = table.version
    planned_repairs = plan_repairs(table.read(), provided, token, chain)
    changes = stage(
        planned_repairs, months=distinct_months("stored_month", month_bucket())
    )
    if changes.count:
        store.table(REPAIRS).insert_new(
            changes.rows.withColumn("table_version", F.lit(version))
        )
        months = changes.measures["months"]
        token_columns = {
            "blockchain": F.lit(chain),
            "token_address": address_literal(token),
            "amount_decimals": F.coalesce("amount_decimals", F.lit(decimals)),
        }
        upserts = changes.rows.filter(F.col("action") != "delete").withColumns(
            token_columns
        )
        unchanged_rows = table.read(months).join(
            changes.for_join(), list(EVENT_KEY), "left_anti"
        )
        table.replace(
            unchanged_rows.unionByName(to_stored_layout(upserts, TRANSFERS)), months
        )
    return (
        store.read(REPAIRS)
        .filter(F.col("table_version") == version)
        .drop("table_version")
    )
