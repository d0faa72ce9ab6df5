"""Read and write WARC 1.1 (ISO 28500) web archives with payload deduplication.

The output directory contains the archives under `archives/` and the Parquet table `manifest`,
which is written last and lists them. Each record is a separate gzip member, so it can be read
directly by offset.
"""

from __future__ import annotations

import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1
from io import BufferedReader, BytesIO
from itertools import chain
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.files import Directory
from chainloom.llm.batches import map_partition_rows
from chainloom.llm.task_files import open_file, publish
from chainloom.llm.texts import utf8
from chainloom.operators.joins import sparse_lookup_join
from chainloom.session import get_shuffle_partitions
from chainloom.workspace import stage, temporary_stages

_GZIP_WBITS = 31
_READ_BYTES = 16 << 10
_HEADER_TERMINATOR = b"\r\n\r\n"
# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_PLACEHOLDER_URL = "about:blank"

_CAPTURE_SCHEMA = """
    page_id long, url string, captured_at timestamp, record_type string, record_id string,
    refers_to_record string, payload_digest string, stored_bytes long,
    file string, offset long, length long, payload binary
"""


class WarcRecord(NamedTuple):
    """A record with its offset and length in the compressed archive. Header names are lowercase."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id becomes
    the response record and the others become revisit records. Null ids rank lowest, and ties are
    broken by capture time, then URL. An exact duplicate of the response row is written as the same
    response again.

    Null `html` defaults to an empty payload, a null URL to `about:blank`, and a null capture time
    to the Unix epoch. Other columns are ignored, and empty input produces no archives. Each task
    rolls over to a new archive after `archive_bytes`.
    """
    capture = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.zeroifnull(F.unix_seconds(captured_at)).alias("seconds"),
        F.coalesce(F.nullif("url", F.lit("")), F.lit(_PLACEHOLDER_URL)).alias("url"),
    )
    hashed_pages = pages.select(
        F.unhex(F.sha2(utf8("html"), 256)).alias("content"),
        capture.alias("capture"),
        utf8("html").alias("payload"),
    )
    canonical_responses = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("capture").alias("response"), F.count("*").alias("pages"))
        .filter(F.col("pages") > 1)
        .drop("pages")
    )
    archives_dir = Directory(pages.sparkSession, f"{path}/archives").uri
    with temporary_stages():
        joined = sparse_lookup_join(
            hashed_pages, stage(canonical_responses), ["content"]
        )
        map_partition_rows(
            joined.select("capture", F.coalesce("response", "capture"), "payload"),
            partial(_write_warc_files, archives_dir, archive_bytes),
            "file string",
        ).write.parquet(f"{path}/manifest")


def read_captures(
    spark: SparkSession, path: str, with_payload: bool = False
) -> DataFrame:
    """Read the response and revisit records at `path`, each with its file, offset and length.

    The job fails on a truncated archive or a response whose payload does not match its digest.
    Revisit records have null `stored_bytes` and reference their response in `refers_to_record`.
    """
    manifest = spark.read.schema("file string").parquet(f"{path}/manifest")
    captures = map_partition_rows(
        manifest.repartitionByRange(get_shuffle_partitions(spark), "file"),
        partial(
            _read_warc_files, Directory(spark, f"{path}/archives").uri, with_payload
        ),
        _CAPTURE_SCHEMA,
        batch_rows=64 if with_payload else 4096,
    )
    return captures if with_payload else captures.drop("payload")


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record as a gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        _HEADER_TERMINATOR.join([header_bytes, block, b""]), wbits=_GZIP_WBITS
    )


def decode_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Stream the records of an archive, holding only one in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise EOFError(f"The record at offset {offset} is cut off.")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        header_bytes, _, body = b"".join(chunks).partition(_HEADER_TERMINATOR)
        fields = (
            line.partition(":") for line in header_bytes.decode().split("\r\n")[1:]
        )
        headers = {name.lower(): value.strip() for name, _, value in fields}
        yield WarcRecord(
            offset, length, headers, body[: int(headers["content-length"])]
        )
        offset += length


def _write_warc_files(
    folder: str, archive_bytes: int, rows: Iterator[tuple]
) -> Iterator[tuple[str]]:
    page_records = (_build_page_record(*row) for row in rows)
    for file_index, first_record in enumerate(page_records):
        stem = f"part-{TaskContext.get().partitionId():08d}-{file_index:05d}"
        next_records = _take_until_full(archive_bytes - len(first_record), page_records)
        records = chain(
            [_build_warcinfo_record(stem, first_record), first_record], next_records
        )
        yield (publish(folder, stem, ".warc.gz", records),)


def _take_until_full(remaining_bytes: int, records: Iterator[bytes]) -> Iterator[bytes]:
    while remaining_bytes > 0 and (record := next(records, None)):
        remaining_bytes -= len(record)
        yield record


def _build_warcinfo_record(stem: str, first_record: bytes) -> bytes:
    """Build an archive's leading record, using the first page's date so reruns are identical."""
    first_headers = next(decode_records(BytesIO(first_record))).headers
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(stem, first_headers["warc-record-id"]),
        "WARC-Date": first_headers["warc-date"],
        "Content-Type": "application/warc-fields",
    }
    return encode_record(
        headers, b"software: chainloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(capture: dict, response: dict, payload: bytes) -> bytes:
    digest = _payload_digest(payload)
    is_response = capture == response
    headers = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": _record_id(*capture.values(), digest),
        "WARC-Date": _format_warc_date(capture),
        "WARC-Target-URI": _escape_target_uri(capture),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload) + _HEADER_TERMINATOR
    if is_response:
        return encode_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(*response.values(), digest),
        "WARC-Refers-To-Target-URI": _escape_target_uri(response),
        "WARC-Refers-To-Date": _format_warc_date(response),
    }
    return encode_record(headers | revisit_headers, http_header)


def _read_warc_files(
    folder: str, with_payload: bool, files: Iterator[tuple[str]]
) -> Iterator[tuple]:
    for (file_name,) in files:
        with open_file(f"{folder}/{file_name}") as stream:
            for offset, length, headers, block in decode_records(
                BufferedReader(stream, 1 << 20)
            ):
                if (record_type := headers["warc-type"]) not in ("response", "revisit"):
                    continue
                payload = (
                    block.partition(_HEADER_TERMINATOR)[2]
                    if record_type == "response"
                    else None
                )
                digest = headers["warc-payload-digest"].removeprefix("sha1:")
                if payload is not None and _payload_digest(payload) != digest:
                    raise ValueError(
                        f"The payload at offset {offset} of {file_name} is damaged."
                    )
                yield (
                    int(page_id) if (page_id := headers.get("warc-page-id")) else None,
                    headers["warc-target-uri"],
                    datetime.fromisoformat(headers["warc-date"]),
                    record_type,
                    headers["warc-record-id"],
                    headers.get("warc-refers-to"),
                    digest,
                    None if payload is None else len(payload),
                    file_name,
                    offset,
                    length,
                    payload if with_payload else None,
                )


def _payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _record_id(*parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _format_warc_date(capture: dict) -> str:
    return (
        datetime.fromtimestamp(capture["seconds"], UTC)
        .isoformat()
        .replace("+00:00", "Z")
    )


def _escape_target_uri(capture: dict) -> str:
    """Percent-encode whitespace and non-ASCII characters so the URL cannot terminate the header."""
    return quote(capture["url"], safe=punctuation)
