"""Tests that WARC archives round-trip their pages and the capture index matches a reference sort."""

import gzip
import random
from collections import Counter
from io import BytesIO

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from chainloom.llm.capture_index import build_capture_index, merge_sorted_runs, url_key
from chainloom.llm.warc import (
    decode_records,
    encode_record,
    read_captures,
    write_archives,
)
from tests.llm.corpus import sort_rows, pages, generate_text
from tests.llm.plain import payload_digest
from tests.support.results import values

# A synthetic page that mimics the boundary between two WARC records.
EMBEDDED_WARC_RECORD = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
)
PAGES = [
    (1, "https://a.example/1", EMBEDDED_WARC_RECORD),
    (3, "https://a.example/3\r\nWARC-Type: revisit", EMBEDDED_WARC_RECORD),
    (None, "https://a.example/ü", EMBEDDED_WARC_RECORD),
    (4, None, None),
    (5, "", ""),
    (6, "https://b.example/", generate_text(6, 60_000)),
    (7, "https://b.example/7", "twice"),
    (7, "https://b.example/7", "twice"),
]


def capture_time_column():
    return F.timestamp_seconds(F.col("page_id") + 1_700_000_000)


def collect_capture_roles(captures):
    page_id_by_record = {row.record_id: row.page_id for row in captures}
    roles = [
        (row.page_id, row.record_type, page_id_by_record.get(row.refers_to_record))
        for row in captures
    ]
    return sort_rows(roles)


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path, no_broadcasts):
    write_archives(
        pages(spark, PAGES),
        str(tmp_path / "warc"),
        capture_time_column(),
        archive_bytes=500,
    )
    captures = read_captures(spark, str(tmp_path / "warc"), with_payload=True).collect()
    assert collect_capture_roles(captures) == [
        (None, "revisit", 3),
        (1, "revisit", 3),
        (3, "response", None),
        (4, "revisit", 5),
        (5, "response", None),
        (6, "response", None),
        (7, "response", None),
        (7, "response", None),
    ]
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    for row in captures:
        payload = payloads[row.page_id]
        expected_payload = payload if row.record_type == "response" else None
        assert row.payload == expected_payload
        assert row.payload_digest == payload_digest(payload)
        archive = (tmp_path / "warc" / "archives" / row.file).read_bytes()
        assert gzip.decompress(archive).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        record = gzip.decompress(archive[row.offset : row.offset + row.length])
        assert record.endswith(
            b"Length: %d\r\n\r\n%b\r\n\r\n" % (len(payload), expected_payload or b"")
        )


def test_small_payloads_are_not_deduplicated_and_corruption_is_detected(
    spark, tmp_path
):
    path = tmp_path / "warc"
    write_archives(
        pages(spark, PAGES[:5]), str(path), capture_time_column(), min_revisit_bytes=1
    )
    record_types = dict(
        values(read_captures(spark, str(path)), "page_id", "record_type")
    )
    assert [
        page_id
        for page_id, record_type in record_types.items()
        if record_type == "revisit"
    ] == [None, 1]

    headers = {"WARC-Type": "response", "WARC-Payload-Digest": "sha1:WRONG"}
    next((path / "archives").iterdir()).write_bytes(
        encode_record(headers, b"head\r\n\r\nbody")
    )
    with pytest.raises(PythonException, match="damaged"):
        read_captures(spark, str(path)).collect()
    with pytest.raises(EOFError):
        list(decode_records(BytesIO(encode_record(headers, b"body")[:-3])))


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "warc"), capture_time_column())
    assert build_capture_index(read_captures(spark, str(tmp_path / "warc"))).isEmpty()


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org/A/?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://user@m.example.org.:80", "org,example,m)/"),
        ("https://example.org:8443?", "org,example:8443)/"),
        ("Not a URL", "not a url"),
        (None, ""),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 8, 33])
def test_loser_tree_merges_any_number_of_runs(count):
    rng = random.Random(count)
    runs = [sorted(rng.choices(range(20), k=rng.randrange(9))) for _ in range(count)]
    assert list(merge_sorted_runs(runs)) == sorted(key for run in runs for key in run)


def test_loser_tree_merge_is_stable():
    assert list(map(repr, merge_sorted_runs([[1.0], [0, 1], [True]]))) == [
        "0",
        "1.0",
        "1",
        "True",
    ]


def test_visit_numbering_continues_across_range_partitions(spark):
    rng = random.Random(0)
    urls = ["http://hot.example/", "https://www.hot.example"] * 6 + [
        None,
        "http://a.example/x",
    ]
    rows = [(rng.choice(urls), rng.randrange(40), f"id{i}") for i in range(300)]
    rows += [rows[0], ("http://z.example", None, None), ("http://z.example", 0, None)]
    captures_df = spark.createDataFrame(
        rows, "url string, seconds long, record_id string"
    ).select(
        "*",
        F.timestamp_seconds("seconds").alias("captured_at"),
        F.lit("own").alias("visit"),
    )
    index_df = build_capture_index(captures_df.repartition(5), range_rows=20)
    visit_counts, expected = Counter(), []
    for position, row in enumerate(
        sort_rows((url_key(url), *rest) for url, *rest in rows)
    ):
        visit_counts[row[0]] += 1
        expected.append((position, *row, visit_counts[row[0]]))
    assert (
        values(index_df, "position", "url_key", "seconds", "record_id", "visit")
        == expected
    )
