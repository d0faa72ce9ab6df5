"""Test word counts against a reference implementation and compression bands on adversarial text."""

import base64
import random
import re

from chainloom.llm.quality_rules import (
    CompressionBand,
    QualityRules,
    assess_quality,
    drop_low_quality,
    fit_compression_bands,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support.results import get_final_plan, values

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    starts_by_ngram = {}
    for start in range(len(words) - 4):
        starts_by_ngram.setdefault(tuple(words[start : start + 5]), []).append(start)
    repeated_starts = [
        start
        for starts in starts_by_ngram.values()
        if len(starts) > 1
        for start in starts
    ]
    repeated_positions = {
        start + offset for start in repeated_starts for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:index] for index, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def make_encoded_text(size):
    """Return random base64 data with MIME-style line wrapping."""
    return base64.encodebytes(random.Random(size).randbytes(size * 3 // 4)).decode()


def make_numbered_lines(num_lines):
    """Return lines that differ only by a number, so that no word 5-gram repeats."""
    return "\n".join(
        f"status=pending_confirmation queue=background {index}"
        for index in range(num_lines)
    )


def test_counts_match_reference_implementation(spark):
    fragments = ["a", "b", "é<", "\n", "\r\n", " ", " a b a b ", "\n#a\n", " ", "🙂"]
    random_texts = [
        "".join(random.Random(seed).choices(fragments, k=seed)) for seed in range(80)
    ]
    boundary_texts = [
        f"a b c d e {generate_text(1, num_words)} a b c d e" for num_words in (39, 40)
    ]
    rows = make_edge_case_documents() + list(
        enumerate(random_texts + boundary_texts, 100)
    )
    expected = sort_rows((doc_id, *counts(text or "")) for doc_id, text in rows)
    assert (
        values(assess_quality(documents(spark, rows)), "doc_id", *COUNT_COLUMNS)
        == expected
    )


def test_keeps_prose_of_varied_lengths_and_reports_rejection_reasons(spark):
    reason_by_text = {
        **{
            generate_text(num_words, num_words): None
            for num_words in (10, 30, 70, 150, 400, 2000, 8000, 40_000)
        },
        None: "too_few_words",
        "buy it now or never " * 20: "repeated_words",
        make_numbered_lines(30): "repetitive",
        make_numbered_lines(5000): "repetitive",
        make_encoded_text(2000): "incompressible",
        make_encoded_text(200_000): "incompressible",
        make_numbered_lines(200) + make_encoded_text(10_000): "odd_chunks",
        generate_text(1, 3000) + make_numbered_lines(20): None,
    }
    assessed_df = assess_quality(documents(spark, list(enumerate(reason_by_text))))
    expected = [
        (doc_id, reason, reason is None)
        for doc_id, reason in enumerate(reason_by_text.values())
    ]
    assert values(assessed_df, "doc_id", "reason", "kept") == expected
    assert "Exchange" not in get_final_plan(assessed_df)


def test_compression_thresholds_depend_on_text_length(spark):
    rules = QualityRules(
        bands=(
            CompressionBand(0, 0, 2),
            CompressionBand(500, 0.99, 2),
            CompressionBand(1000, 0, 2),
        )
    )
    rows = [
        (size, generate_text(size, 400).encode()[:size].decode()) for size in (499, 500)
    ]
    docs = documents(spark, rows)
    assert values(drop_low_quality(docs, rules), "doc_id") == [499]


def test_fitted_bands_reject_mild_outlier_despite_many_duplicates(spark):
    padded_text = "### ".join(generate_text("padded", 350).split())
    rows = (
        [(seed, generate_text(seed, 520)) for seed in range(30)]
        + [(99, padded_text)] * 100
        + [(98, None)]
    )
    docs = documents(spark, rows)
    assert 99 in values(drop_low_quality(docs), "doc_id")
    assert values(
        drop_low_quality(docs, fit_compression_bands(docs, 0.15)), "doc_id"
    ) == list(range(30))
    assert fit_compression_bands(documents(spark, []), 0.15) == QualityRules()


def test_drop_low_quality_preserves_passing_rows_and_columns(spark):
    docs = documents(spark, make_edge_case_documents())
    filtered_df = drop_low_quality(docs)
    assert values(filtered_df, "doc_id") == [None, -(2**63), 6, 9, 9, 2**63 - 1]
    assert_columns_preserved(filtered_df, docs)
    assert assess_quality(documents(spark, [])).isEmpty()
