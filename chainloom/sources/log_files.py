"""Read and write logs as JSON Lines files, using the node's JSON-RPC field names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions.utc import week_bucket
from chainloom.operators.projections import evaluate_once
from chainloom.sources.schemas import RAW_LOGS, TEXT, schema
from chainloom.sources.table import Table, TableSpec
from chainloom.workspace import stage

# Maps raw log column names to the corresponding fields of a JSON-RPC log object.
NODE_FIELDS = {
    "address": "address",
    "topics": "topics",
    "data": "data",
    "block_number": "blockNumber",
    "block_hash": "blockHash",
    "transaction_hash": "transactionHash",
    "log_index": "logIndex",
    "removed": "removed",
}
NODE_LOG_SCHEMA = schema(
    **{field: RAW_LOGS[name].dataType for name, field in NODE_FIELDS.items()}
)

UNREADABLE_LINES = TableSpec(
    "unreadable_lines", schema(file=TEXT, line=TEXT), key=("file", "line")
)


def log_columns(node_log: Column) -> list[Column]:
    """Return the fields of a JSON-RPC log object, aliased to the raw log column names."""
    return [node_log[field].alias(name) for name, field in NODE_FIELDS.items()]


def write_log_files(logs_df: DataFrame, landing_dir: str) -> None:
    """Append logs to a landing directory partitioned by week of arrival."""
    fields = [F.col(name).alias(field) for name, field in NODE_FIELDS.items()]
    output_df = logs_df.select(*fields, week_bucket("landed_at").alias("landed_week"))
    output_df.write.partitionBy("landed_week").json(landing_dir, mode="append")


def scan_log_files(
    spark: SparkSession, landing_dir: str, predicate: Column, quarantine_dir: str
) -> DataFrame:
    """Recursively read the logs in `landing_dir` that match `predicate`, keeping duplicates.

    Lines that do not match the declared schema are written to the `unreadable_lines` table in
    `quarantine_dir`. Each file is parsed only once.
    """
    # Wrap each line so that a second object on it is a parse error instead of being ignored.
    entry = F.from_json(
        F.concat(F.lit('{"log":'), "value", F.lit("}")),
        schema(log=NODE_LOG_SCHEMA, error=TEXT),
        {"columnNameOfCorruptRecord": "error"},
    )
    is_corrupt = F.col("entry.error").isNotNull() | F.col("entry.log").isNull()
    lines_df = (
        spark.read.text(landing_dir, recursiveFileLookup=True)
        .filter(F.trim("value") != "")
        .select("value", F.col("_metadata.file_path").alias("file"))
        .select("*", evaluate_once(entry=entry))
        .select(
            *log_columns(F.col("entry.log")),
            "file",
            F.when(is_corrupt, F.col("value")).alias("line"),
        )
    )
    is_quarantined = F.col("line").isNotNull()
    staged = stage(
        lines_df.filter(is_quarantined | predicate), unreadable=F.count("line")
    )
    if staged.measures["unreadable"]:
        Table(spark, quarantine_dir, UNREADABLE_LINES).insert_new(
            staged.rows.filter(is_quarantined)
        )
    return staged.rows.filter(~is_quarantined).select(*NODE_FIELDS)
