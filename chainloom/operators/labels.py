"""Address labels deduplicated to one row per address, so that label joins never fan out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.operators.filters import all_not_null, on_chain
from chainloom.operators.joins import lookup_join
from chainloom.workspace import StagedFrame


def get_address_owners(owner_labels: DataFrame, chain: str) -> DataFrame:
    """Return the minimum non-null `account_owner` for each `address` on the given chain."""
    chain_labels = owner_labels.filter(on_chain(chain) & all_not_null("account_owner"))
    return chain_labels.groupBy("address").agg(
        F.min("account_owner").alias("account_owner")
    )


def with_owners(transfers: DataFrame, owners: StagedFrame) -> DataFrame:
    """Add `from_owner` and `to_owner` from staged `get_address_owners` output; null if unknown."""
    labelled = transfers
    for side in ("from", "to"):
        labels = owners.narrowed(owners.rows.toDF(f"{side}_address", f"{side}_owner"))
        labelled = lookup_join(labelled, labels, [f"{side}_address"], keys_in=transfers)
    return labelled


def min_name_per_address(name_labels: DataFrame, address_col: str) -> DataFrame:
    """Return the minimum registered `name` per address, aliasing the address as `address_col`."""
    return name_labels.groupBy(F.col("address").alias(address_col)).agg(
        F.min("name").alias("name")
    )
