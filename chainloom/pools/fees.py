"""Pool inflows and fee revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.amounts import apply_ppm_rate
from chainloom.functions.utc import day_bucket


def compute_daily_fees(swaps: DataFrame, watched_contracts: DataFrame) -> DataFrame:
    """Compute inflows and fees per pool and day. Fees are null if the fee rate is unknown."""
    sides = (0, 1)
    daily_inflows = swaps.groupBy("pool_address", day_bucket().alias("day")).agg(
        F.count("*").alias("swaps"),
        *[
            F.sum(F.greatest(f"amount{side}_raw", F.lit(0))).alias(f"paid_in{side}_raw")
            for side in sides
        ],
    )
    fee_rates = watched_contracts.select(F.col("address").alias("pool_address"), "fee")
    fee_cols = {
        f"fees{side}_raw": apply_ppm_rate(f"paid_in{side}_raw", F.col("fee"))
        for side in sides
    }
    return (
        daily_inflows.join(fee_rates, "pool_address", "left")
        .withColumns(fee_cols)
        .drop("fee")
    )
