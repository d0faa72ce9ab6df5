"""Exact round-trip tests for blocks, files and corpora, compared with whole-text tokenization."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainloom.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from chainloom.llm.settings import get_tokenizer_path
from chainloom.llm.token_files import (
    TokenFileReader,
    serialize_token_file,
    read_tokens,
    write_tokens,
)
from chainloom.llm.tokenization import TextEncoder
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.plain import load_reference_encoder
from tests.support.results import values

HYPOTHESIS_SETTINGS = settings(max_examples=150, deadline=None, database=None)
TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85   　àé🙂1.",
    "  ",
    "the",
    "'s",
    "'",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = Path(get_tokenizer_path()).with_name(request.param)
    return TextEncoder(
        path.read_text(encoding="utf-8"), known_pieces=300
    ), load_reference_encoder(path)


@HYPOTHESIS_SETTINGS
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_batch_encoding_matches_reference_encoder(encoders, texts):
    encoder, reference_encoder = encoders
    results = encoder.encode(pa.array(["sliced off", *texts])[1:])
    actual = [
        doc_tokens.tolist()
        for token_ids, end_offsets in results
        for doc_tokens in np.split(token_ids, end_offsets[:-1])
    ]
    assert actual == list(map(reference_encoder, texts))


@HYPOTHESIS_SETTINGS
@given(
    st.integers(1, 1500), st.integers(0, 32), st.integers(0, 32), st.integers(0, 100)
)
def test_blocks_round_trip_at_every_bit_width(
    size, typical_bits, outlier_bits, percentile
):
    rng = np.random.default_rng(size)
    bit_widths = np.where(rng.random(size) < 0.05, outlier_bits, typical_bits)
    numbers = (rng.integers(0, 1 << bit_widths) + size) % 2**32
    data, block_sizes = encode_blocks(numbers, percentile)
    assert (
        decode_blocks(data, np.cumsum(block_sizes) - block_sizes)[:size].tolist()
        == numbers.tolist()
    )


def test_outlier_does_not_increase_block_bit_width():
    numbers = 1000 + np.arange(BLOCK_SIZE) % 4
    numbers[9] = 1000 + (0x1234 << 2) + 1
    header = bytes.fromhex("e8030000 02 01 02")
    outlier = bytes.fromhex("09 3412")
    assert encode_blocks(numbers, 90)[0] == header + bytes([0b11100100]) * 64 + outlier


def test_token_file_supports_range_reads():
    token_ids = np.random.default_rng(0).zipf(1.3, 2000).astype("<u4")
    content = b"".join(
        serialize_token_file(iter(np.split(token_ids, [1, 256, 256, 900])), 90)
    )
    reader = TokenFileReader(pa.BufferReader(content))
    for start, end in [(0, 2000), (0, 1), (255, 257), (256, 512), (1999, 2000)]:
        assert reader.read(start, end).tolist() == token_ids[start:end].tolist()
    with pytest.raises(IndexError):
        reader.read(1999, 2001)
    with pytest.raises(ValueError, match="complete"):
        TokenFileReader(pa.BufferReader(content[:-1]))


def test_corpus_round_trips_in_doc_id_order(spark, tmp_path):
    rows = make_edge_case_documents() + [
        (doc_id, generate_text(doc_id, 5)) for doc_id in range(5000, 100, -1)
    ]
    path = str(tmp_path / "a folder")
    reference_encoder = load_reference_encoder(get_tokenizer_path())
    descending_key = -F.col("doc_id").cast("double")
    write_tokens(
        documents(spark, rows),
        path,
        get_tokenizer_path(),
        2,
        descending_key,
        file_ids=1000,
    )
    # An orphan file from a lost task is not referenced by the table, so it is never read.
    Path(path, "tokens", "part-00000000-00000-lost.pfor").write_bytes(b"cut off")

    stored_rows = read_tokens(spark, path).collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, [*reference_encoder(text), 2]) for doc_id, text in rows
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*non_null_ids, None, None]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]
    by_turn = sorted((row.turn, row.doc_id) for row in stored_rows)
    assert by_turn == list(enumerate([None, None, *reversed(non_null_ids)]))


def test_write_tokens_handles_invalid_utf8_and_empty_input(spark, tmp_path):
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF' AS string) AS text")
    for name, docs_df in {
        "broken": invalid_utf8_df,
        "empty": invalid_utf8_df.limit(0),
    }.items():
        write_tokens(docs_df, str(tmp_path / name), get_tokenizer_path(), 2)
    expected = len(load_reference_encoder(get_tokenizer_path())("a�")) + 1
    assert values(read_tokens(spark, str(tmp_path / "broken")), "n_tokens") == [
        expected
    ]
    assert read_tokens(spark, str(tmp_path / "empty")).isEmpty()
