"""Store a tokenized corpus in compressed files that support random access.

The output directory contains the token files under `tokens/` and the Parquet table `documents`,
which is written last and locates each document's ids. File layout (little-endian 8-byte integers):

    blocks   see `chainloom.llm.pfor`
    index    the offset of each block, followed by the offset of the index itself
    footer   the number of ids and the magic bytes `PFORIDS1`
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain, groupby
from math import ceil
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainloom.files import Directory
from chainloom.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from chainloom.llm.task_files import open_file, publish
from chainloom.llm.tokenization import TextEncoder
from chainloom.operators.joins import lookup_join
from chainloom.operators.ordered import OrderedRows, with_row_number
from chainloom.session import get_shuffle_partitions
from chainloom.workspace import stage, temporary_stages

_MAGIC_BYTES = b"PFORIDS1"
_FOOTER_FORMAT = "<Q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_OFFSET_DTYPE = np.dtype("<i8")
# Encoding uses about ten times as much memory as the input text.
_BATCH_BYTES = 8 << 20
_IDS_PER_READ = 1 << 20
_LOCATION_SCHEMA = "file string, offset long, n_tokens long"

EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


class TokenFileReader:
    """Random-access token file reader that decodes only the blocks in the requested range."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_start = file.size() - _FOOTER_BYTES
        self.count, magic = struct.unpack(
            _FOOTER_FORMAT, file.read_at(_FOOTER_BYTES, footer_start)
        )
        if magic != _MAGIC_BYTES:
            raise ValueError("This is not a complete token file.")
        self._index_start = footer_start - _OFFSET_DTYPE.itemsize * (
            ceil(self.count / BLOCK_SIZE) + 1
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids from `start` (inclusive) to `end` (exclusive)."""
        if not 0 <= start < end <= self.count:
            raise IndexError(
                f"A file of {self.count} ids has no range from {start} to {end}."
            )
        first_block = start // BLOCK_SIZE
        offset_size = _OFFSET_DTYPE.itemsize
        num_offsets = ceil(end / BLOCK_SIZE) - first_block + 1
        index = self._file.read_at(
            offset_size * num_offsets, self._index_start + offset_size * first_block
        )
        offsets = np.frombuffer(index, _OFFSET_DTYPE)
        blocks = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        return decode_blocks(blocks, offsets[:-1] - offsets[0])[start % BLOCK_SIZE :][
            : end - start
        ]


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    reading_order: Column | None = None,
    percentile: float = 90,
    file_ids: int = 32 << 20,
) -> None:
    """Tokenize each full text, append `end_id`, and write to a new directory in `doc_id` order.

    A null or empty text produces only `end_id`. Duplicate rows are kept, ties on `doc_id` are
    broken by a hash of the text, and null `doc_id`s sort last. Other columns are ignored, and empty
    input produces no token files. Each task rolls over to a new file after `file_ids` token ids.

    If `reading_order` is given (e.g. a curriculum), the `documents` table also stores each
    document's zero-based position in that order as `turn`, so a trainer can read in that order.
    """
    spark = docs.sparkSession
    tokens_dir = Directory(spark, f"{path}/tokens").uri
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # A worker reuses a broadcast across its tasks in a stage, which preserves the encoder's cache.
    worker_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = TextEncoder(
                worker_state.value["definition"]
            )
        encoded_batches = _encode_batches(
            batches, worker_state.value["encoder"], end_id
        )
        for file_index, first_batch in enumerate(encoded_batches):
            stem = f"part-{TaskContext.get().partitionId():08d}-{file_index:05d}"
            yield _write_token_file(
                tokens_dir,
                stem,
                chain([first_batch], encoded_batches),
                percentile,
                file_ids,
            )

    order_columns = {} if reading_order is None else {"turn": reading_order}
    selected_docs = docs.select(
        "doc_id",
        *(column.alias(name) for name, column in order_columns.items()),
        "text",
    )
    # Duplicate rows are interchangeable, so salt them with the source partition id to reduce skew.
    sort_keys = [
        F.col("doc_id").asc_nulls_last(),
        F.xxhash64("text"),
        *order_columns,
        "origin",
    ]
    sorted_docs = (
        selected_docs.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
        .withColumn("text", F.make_valid_utf8(F.coalesce("text", F.lit(""))))
    )
    entry_schema = StructType(
        [*selected_docs.drop("text").schema, *StructType.fromDDL(_LOCATION_SCHEMA)]
    )
    with temporary_stages():
        entries = stage(sorted_docs.mapInArrow(write_partition, entry_schema)).rows
        file_totals = stage(entries.groupBy("file").agg(F.sum("n_tokens").alias("ids")))
        file_starts = (
            OrderedRows.of(file_totals.rows, [], ["file"])
            .sum_before("start", "ids")
            .rows
        )
        if order_columns:
            entries = with_row_number(entries, ["turn", "file", "offset"], "turn")
        joined = lookup_join(
            entries, file_totals.narrowed(file_starts.drop("ids")), ["file"]
        )
        joined.withColumn("start", F.col("start") + F.col("offset")).write.parquet(
            _documents_path(path)
        )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents at `path` in order, with `ids` packed as little-endian 32-bit integers.

    `start` is the total token count of all preceding documents, and `n_tokens` is the document's
    own token count.
    """
    tokens_dir = Directory(spark, f"{path}/tokens").uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, reads in groupby(
            chain.from_iterable(map(_plan_reads, batches)), itemgetter(0)
        ):
            with open_file(f"{tokens_dir}/{file_name}") as file:
                reader = TokenFileReader(file)
                yield from (_with_token_ids(entries, reader) for _, entries in reads)

    entries = spark.read.parquet(_documents_path(path))
    return (
        entries.repartitionByRange(get_shuffle_partitions(spark), "start")
        .sortWithinPartitions("start")
        .mapInArrow(read_partition, entries.withColumn("ids", F.lit(b"")).schema)
        .drop("file", "offset")
    )


def _documents_path(path: str) -> str:
    return f"{path}/documents"


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[EncodedBatch]:
    """Yield (metadata columns, concatenated token ids, token counts) per chunk of documents."""
    for batch in batches:
        chunk_size = ceil(len(batch) / ceil(batch.nbytes / _BATCH_BYTES))
        chunks = (
            batch["text"].slice(start, chunk_size)
            for start in range(0, len(batch), chunk_size)
        )
        metadata = batch.drop_columns("text")
        for ids, ends in chain.from_iterable(map(encoder.encode, chunks)):
            yield metadata[: len(ends)], np.insert(ids, ends, end_id), np.diff(
                ends, prepend=0
            ) + 1
            metadata = metadata[len(ends) :]


def _write_token_file(
    directory: str,
    stem: str,
    encoded_batches: Iterator[EncodedBatch],
    percentile: float,
    file_ids: int,
) -> pa.RecordBatch:
    """Write batches to one file until it reaches `file_ids` ids, and return the document entries."""
    metadata_batches, lengths = [], []

    def iter_id_arrays() -> Iterator[np.ndarray]:
        num_ids = 0
        for batch_metadata, ids, batch_lengths in encoded_batches:
            metadata_batches.append(batch_metadata.take(np.arange(len(batch_metadata))))
            lengths.append(batch_lengths)
            yield ids
            if (num_ids := num_ids + len(ids)) >= file_ids:
                return

    file_name = publish(
        directory, stem, ".pfor", serialize_token_file(iter_id_arrays(), percentile)
    )
    n_tokens = np.concatenate(lengths, dtype=np.int64)
    return (
        pa.concat_batches(metadata_batches)
        .append_column("file", pa.repeat(file_name, len(n_tokens)))
        .append_column("offset", pa.array(np.cumsum(n_tokens) - n_tokens))
        .append_column("n_tokens", pa.array(n_tokens))
    )


def serialize_token_file(
    id_arrays: Iterator[np.ndarray], percentile: float
) -> Iterator[bytes]:
    """Serialize a stream of token id arrays, yielding the file's bytes incrementally."""
    sizes = [np.zeros(1, _OFFSET_DTYPE)]
    remainder = np.empty(0, "<u4")
    num_ids = 0

    def emit_blocks(ids: np.ndarray) -> Iterator[bytes]:
        if len(ids):
            data, block_sizes = encode_blocks(ids, percentile)
            sizes.append(block_sizes)
            yield data

    for ids in id_arrays:
        num_ids += len(ids)
        full_blocks, remainder = np.split(
            np.concatenate([remainder, ids]),
            [len(remainder) + len(ids) - num_ids % BLOCK_SIZE],
        )
        yield from emit_blocks(full_blocks)
    yield from emit_blocks(remainder)
    yield np.cumsum(np.concatenate(sizes), dtype=_OFFSET_DTYPE).tobytes()
    yield struct.pack(_FOOTER_FORMAT, num_ids, _MAGIC_BYTES)


def _plan_reads(entries: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Group sorted entries by file and by the `_IDS_PER_READ`-sized range in which they start."""
    read_keys = zip(
        entries["file"].to_pylist(), entries["offset"].to_numpy() // _IDS_PER_READ
    )
    for (file_name, _), group in groupby(read_keys):
        count = len(list(group))
        yield file_name, entries[:count]
        entries = entries[count:]


def _with_token_ids(entries: pa.RecordBatch, tokens: TokenFileReader) -> pa.RecordBatch:
    starts = entries["offset"].to_numpy()
    ends = starts + entries["n_tokens"].to_numpy()
    ids = tokens.read(starts[0], ends[-1])
    ids_per_doc = [
        ids[start:end].tobytes()
        for start, end in zip(starts - starts[0], ends - starts[0])
    ]
    return entries.append_column("ids", pa.array(ids_per_doc, pa.binary()))
