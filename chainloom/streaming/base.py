"""Shared streaming job logic: reading the inbox, checkpointing and applying micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainloom.sources import schemas
from chainloom.sources.store import Store
from chainloom.sources.table import TableSpec
from chainloom.workspace import stage, temporary_stages


def read_inbox(
    spark: SparkSession, inbox: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Read an input table's inbox subdirectory as a stream of Parquet files."""
    reader = spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{inbox}/{table}")


def stamped(stream: DataFrame) -> DataFrame:
    """Add a `batch` column with the micro-batch timestamp, which is stable across retries."""
    return stream.withColumn("batch", F.current_timestamp())


class StreamJob(ABC):
    """Base class for streaming jobs. Tables and checkpoint share one store to stay consistent."""

    # Input tables whose streams are passed to `prepare`, in argument order.
    inputs: tuple[str, ...]
    # Tables that micro-batches append to. Their small directories are compacted as the stream runs.
    appended: tuple[TableSpec, ...] = ()
    output_mode = "append"

    def __init__(self, store: Store, name: str):
        self.store, self.name = store, name

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the query plan."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, as a batch can be retried after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self,
        inbox: str,
        trigger_interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start the query from its checkpoint, polling at `trigger_interval` (e.g. '1 minute').

        Without an interval, the query processes all available files and then stops.
        """
        streams = [
            read_inbox(self.store.spark, inbox, table, max_files)
            for table in self.inputs
        ]
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/_checkpoints/{self.name}")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
            .start()
        )

    @temporary_stages()
    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.apply(batch, batch_id)
        for spec in self.appended:
            self.store.table(spec).merge_small_folders()


class AggregateStream(StreamJob):
    """A streaming aggregation that upserts changed rows by key into a small table."""

    output_mode = "update"

    def __init__(self, store: Store, spec: TableSpec):
        super().__init__(store, spec.name)
        self._spec = spec

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        table = self.store.table(self._spec)
        updates = stage(batch)
        unchanged = table.read().join(
            updates.for_join(), list(self._spec.key), "left_anti"
        )
        table.replace(unchanged.unionByName(updates.rows))

    def result(self) -> DataFrame:
        return self.store.read(self._spec)
