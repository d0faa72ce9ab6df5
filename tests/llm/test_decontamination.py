"""Test the matching automaton against a brute-force n-gram search."""

import random
import re

import pytest

from chainloom.llm.decontamination import (
    MatchConfig,
    find_benchmark_hits,
    drop_contaminated,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support.results import NO_BROADCAST_CONF, get_final_plan, settings, values

QUESTION = generate_text("question", 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, " ".join(QUESTION.split()[15:]) + " and more"),
    (9, "a b, A"),
    (3, "B"),
    (None, "only"),
    (4, None),
    (5, " ?! "),
]


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def compute_expected_overlap(text):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = split_words(item_text)
        for ngram in (
            item_words[start : start + 10]
            for start in range(max(len(item_words) - 9, bool(item_words)))
        ):
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize(
    ("matching", "session"),
    [(MatchConfig(), {}), (MatchConfig(automaton_bytes=300), NO_BROADCAST_CONF)],
)
def test_hits_match_brute_force_search(spark, matching, session):
    words = QUESTION.split()
    excerpts = [
        " ".join(words[start : start + size])
        for start in (0, 17)
        for size in (9, 10, 13)
    ]
    excerpts += [
        f"x{QUESTION}x",
        "--".join(words).title(),
        f"{generate_text(1, 20_000)} {QUESTION}",
    ]
    random_texts = [
        "".join(random.Random(seed).choices("ab AB,é\n", k=seed)) for seed in range(60)
    ]
    rows = make_edge_case_documents() + list(enumerate(excerpts + random_texts, 100))
    with settings(spark, session):
        hits_df = find_benchmark_hits(
            documents(spark, rows), benchmark(spark), matching
        )
    expected = sort_rows(
        (doc_id, *compute_expected_overlap(text)) for doc_id, text in rows
    )
    assert values(hits_df, "doc_id", "n_words", "n_hit", "items") == expected
    assert "Exchange" not in get_final_plan(hits_df)


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(automaton_bytes=300)])
def test_every_arrow_batch_is_matched_against_full_benchmark(spark, matching):
    rows = [
        (doc_id, f"{generate_text(doc_id, 20)} {QUESTION} b") for doc_id in range(7)
    ]
    docs = documents(spark, rows).coalesce(1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = values(
            find_benchmark_hits(docs, benchmark(spark), matching).drop("spans")
        )
    assert actual == [
        (doc_id, *compute_expected_overlap(text)) for doc_id, text in rows
    ]


def test_question_and_answer_spans_index_original_text(spark):
    items = spark.createDataFrame(
        [("q", "what is 2 + 2", "it's four")], ["item_id", "ask", "say"]
    )
    text = "Ünï 🙂 … WHAT  is\n2+2?! Well, what is it: It's FOUR."
    config = MatchConfig(text_columns=("ask", "say"))
    hits_df = find_benchmark_hits(documents(spark, [(1, text)]), items, config)
    assert [text[start:end] for start, end in hits_df.first().spans] == [
        "WHAT  is\n2+2",
        "It's FOUR",
    ]


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs = documents(
        spark,
        [
            (1, None),
            (2, f"So: {QUESTION}"),
            (3, generate_text(3)),
            (3, generate_text(3)),
        ],
    )
    clean_df = drop_contaminated(docs, benchmark(spark))
    assert values(clean_df, "doc_id") == [1, 3, 3]
    assert_columns_preserved(clean_df, docs)
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 4
    assert find_benchmark_hits(documents(spark, []), benchmark(spark)).isEmpty()
