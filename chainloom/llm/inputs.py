"""Read the document and page tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainloom.sources.inputs import table_path
from chainloom.workspace import stage


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table with enough partitions to keep the cluster busy.

    Spark sizes scan partitions for cheap expressions, but text processing costs far more per byte.
    A table that would leave at least half of the cores idle is first staged as one file per core.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    num_cores = spark.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > num_cores:
        return df
    return stage(df.repartition(num_cores)).rows
