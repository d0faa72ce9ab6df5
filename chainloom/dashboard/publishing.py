"""Atomic panel publishing: readers see either the new refresh or the previous one, never a mix."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainloom.files import UniqueDirectory
from chainloom.functions.amounts import USD_TOTAL
from chainloom.session import run_concurrently
from chainloom.sources.table import CommitLog


def publish_panels(
    spark: SparkSession, panels: Mapping[str, DataFrame], dashboard_dir: str
) -> None:
    """Write one table per panel to a new subdirectory, then commit it as the current refresh."""
    commit_log = CommitLog(spark, dashboard_dir)
    refresh_dir = UniqueDirectory(spark, dashboard_dir, "refresh-")

    def write_panel(name: str) -> None:
        panels[name].write.parquet(f"{refresh_dir.path}/{name}")

    run_concurrently(spark, write_panel, panels)
    schemas = {name: df.schema.jsonValue() for name, df in panels.items()}
    commit_log.add({"refresh": refresh_dir.name, "panels": schemas})


def read_panels(spark: SparkSession, dashboard_dir: str) -> dict[str, DataFrame]:
    """Read the panels of the latest committed refresh, or return an empty dict if there is none."""
    commit = CommitLog(spark, dashboard_dir).current

    def read_panel(name: str) -> DataFrame:
        schema = StructType.fromJson(commit["panels"][name])
        return spark.read.schema(schema).parquet(
            f"{dashboard_dir}/{commit['refresh']}/{name}"
        )

    return {name: read_panel(name) for name in commit.get("panels", {})}


def compute_control_totals(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Return each `panel` with its `row_count` and the `total` of its measure (the last column)."""

    def summarize_panel(name: str, panel: DataFrame) -> DataFrame:
        total = F.sum(panel.columns[-1]).cast(USD_TOTAL).alias("total")
        return panel.select(
            F.lit(name).alias("panel"), F.count("*").alias("row_count"), total
        )

    return reduce(DataFrame.unionByName, starmap(summarize_panel, panels.items()))
