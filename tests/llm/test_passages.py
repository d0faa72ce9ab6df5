"""Test compact windows and passage deduplication against brute-force searches."""

import random

import numpy as np
import pyarrow as pa
import pytest

from chainloom.llm.compact_windows import build_compact_windows, rehash_tokens
from chainloom.llm.passage_steps import PassageSearchConfig, windows
from chainloom.llm.passages import drop_repeated_passages, repeated_passages
from tests.llm.corpus import (
    documents,
    replace_words,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.plain import find_exact_duplicate_words
from tests.support.results import values


def unique(prefix, num_words):
    return " ".join(f"{prefix}{index}" for index in range(num_words))


def collect_removed_positions(passages_df):
    return {
        (row.doc_id, pos)
        for row in passages_df.collect()
        for pos in range(row.start, row.end)
    }


def has_quorum(passage, other_passage, config=PassageSearchConfig()):
    signature, other_signature = (
        rehash_tokens(config.tokens(text.encode()), config.hashes).min(axis=1)
        for text in (passage, other_passage)
    )
    return (signature == other_signature).sum() >= config.quorum


def parts_of(passage):
    words = passage.split()
    return [
        " ".join([unique(f"{words[start]}-", 60), *words[start : start + 30]])
        for start in (0, 10, 20)
    ]


@pytest.mark.parametrize(
    "size, width, kinds", [(0, 3, 9), (2, 3, 9), (60, 1, 99), (90, 7, 5)]
)
def test_each_long_subsequence_is_covered_once_by_its_min_hash_window(
    size, width, kinds
):
    sizes = np.array([size, 0, width - 1, 2 * size, width])
    hashes = (
        np.random.default_rng(size).integers(kinds, size=sum(sizes), dtype=np.uint64)
        << 40
    )
    covered = [
        (text_index, first, last, min_pos, min_hash)
        for text_index, left, min_pos, right, min_hash in zip(
            *build_compact_windows(hashes, sizes, width)
        )
        for first in range(left, min_pos + 1)
        for last in range(max(min_pos, first + width - 1), right + 1)
    ]
    assert sorted(covered) == [
        (
            text_index,
            first,
            last,
            first + text_hashes[first : last + 1].argmin(),
            text_hashes[first : last + 1].min(),
        )
        for text_index, text_hashes in enumerate(np.split(hashes, np.cumsum(sizes)))
        for first in range(len(text_hashes))
        for last in range(first + width - 1, len(text_hashes))
    ]


def test_finds_all_exact_duplicates_when_every_shingle_is_common(spark, no_broadcasts):
    rows = [
        (seed, " ".join(random.Random(seed).choices("ab", k=9 * seed)))
        for seed in range(40)
    ]
    config = PassageSearchConfig(min_words=14, shingle_words=9, similarity=1.0)
    removed_positions = collect_removed_positions(
        repeated_passages(documents(spark, rows), config)
    )
    assert (
        find_exact_duplicate_words(rows, 14)
        <= removed_positions
        <= find_exact_duplicate_words(rows, 9)
    )
    assert len(removed_positions - find_exact_duplicate_words(rows, 14)) < 0.01 * len(
        removed_positions
    )


def test_finds_passage_when_earlier_documents_contain_all_its_fragments(spark):
    words = unique("shared", 50).split()
    fragment_rows = [
        (start, f"{unique(f'a{start}-', 60)} {' '.join(words[start : start + 30])}")
        for start in range(0, 21, 2)
    ]
    passage_rows = [
        (doc_id, " ".join([unique(f"b{doc_id}-", doc_id), *words]))
        for doc_id in (70, 80)
    ]
    passages_df = repeated_passages(documents(spark, fragment_rows + passage_rows))
    assert values(passages_df) == [(80, 80, 130, 70, 1.0)]


def test_removes_only_the_duplicate_passage_from_later_documents(spark):
    passage = unique("p", 51)
    long_text = generate_text("long text", 1500)
    rows = [
        (10, f"{unique('a', 300)} {passage}"),
        *(
            (20 + n, f" b{n}\n{passage.upper()}\n\n{unique(f'c{n}-', 70)}")
            for n in range(30)
        ),
        (60, f"{unique('d', 40)} {unique('p', 40)} {unique('e', 40)}"),
        (61, f"{unique('f', 80)} {unique('f', 80)}"),
        (70, long_text),
        (71, replace_words(long_text, *range(30, 1500, 60)).replace(" edit750 ", " ")),
        *make_edge_case_documents(),
    ]
    result = drop_repeated_passages(documents(spark, rows)).collect()
    changed = {row.doc_id: row for row in result if row.has_repeats}
    assert sorted(changed) == [*range(20, 50), 71]
    for n in range(30):
        row, expected_text = changed[20 + n], f" b{n}\n{unique(f'c{n}-', 70)}"
        assert (row.text, row.n_removed, row.source_ids) == (expected_text, 51, [10])
    assert changed[71].n_removed == changed[71].n_words == 1499
    assert all(0.8 <= match.similarity < 1 for match in changed[71].passages)
    originals = [row for row in result if row.shares_text and not row.has_repeats]
    assert {row.doc_id: row.n_copiers for row in originals} == {10: 30, 70: 1}
    unchanged = [(row.doc_id, row.text) for row in result if not row.n_removed]
    assert sort_rows(unchanged) == sort_rows(
        row for row in rows if row[0] not in changed
    )


def test_high_recall_for_standalone_passages_with_one_edited_word(spark):
    originals = [(n, unique(f"w{n}-", 50)) for n in range(300)]
    edited_rows = [(1000 + n, replace_words(text, 25)) for n, text in originals]
    matches = values(repeated_passages(documents(spark, originals + edited_rows)))
    assert len(matches) >= 0.94 * len(edited_rows)
    assert all(row[1:] == (0, 50, row[0] - 1000, 41 / 51) for row in matches)


@pytest.mark.parametrize(
    "forerunners",
    [parts_of, lambda text: [replace_words(text, 12)]],
    ids=["parts", "other version"],
)
def test_finds_near_duplicates_when_earliest_candidates_are_dissimilar(
    spark, forerunners
):
    source_rows = [(1000 + n, unique(f"w{n}-", 50)) for n in range(100)]
    earlier_rows = list(
        enumerate(variant for _, text in source_rows for variant in forerunners(text))
    )
    edited_rows = [
        (1000 + doc_id, replace_words(text, 37)) for doc_id, text in source_rows
    ]
    matches = repeated_passages(
        documents(spark, earlier_rows + source_rows + edited_rows)
    )
    matches = values(matches.filter("doc_id >= 2000"))
    assert len(matches) >= 0.94 * len(edited_rows)
    assert all(row[1:] == (0, 50, row[0] - 1000, 41 / 51) for row in matches)
    expected_source_ids = {
        doc_id
        for doc_id, text in source_rows
        if has_quorum(text, replace_words(text, 37))
    }
    assert expected_source_ids <= {row[3] for row in matches}


@pytest.mark.parametrize("block_windows", [16, 4096])
@pytest.mark.parametrize(
    "form",
    [unique("f", 50), f"{unique('f', 38)} {unique('f', 12)}"],
    ids=["plain", "refrain"],
)
def test_checks_every_candidate_sharing_a_common_min_hash(
    spark, no_broadcasts, monkeypatch, form, block_windows
):
    monkeypatch.setattr("chainloom.llm.passage_holders._BLOCK_WINDOWS", block_windows)
    rows = [
        (n, replace_words(form, *random.Random(n).sample(range(50), 2)))
        for n in range(300)
    ]
    token_sets = [
        set(PassageSearchConfig().tokens(text.encode()).tolist()) for _, text in rows
    ]
    similar_pairs = {
        (doc_id, source_id)
        for doc_id, doc_tokens in enumerate(token_sets)
        for source_id, source_tokens in enumerate(token_sets[:doc_id])
        if len(doc_tokens & source_tokens) / len(doc_tokens | source_tokens) >= 0.8
    }
    expected_ids = {
        doc_id
        for doc_id, source_id in similar_pairs
        if has_quorum(rows[doc_id][1], rows[source_id][1])
    }
    matched_pairs = set(
        values(repeated_passages(documents(spark, rows)), "doc_id", "source_id")
    )
    assert matched_pairs <= similar_pairs
    assert len(expected_ids) > 50 and expected_ids <= {
        doc_id for doc_id, _ in matched_pairs
    }


def test_repetitive_text_needs_few_windows_and_all_duplicates_are_found(spark):
    passage = unique("r", 60)
    rows = [(1, "la " * 70), (2, "la " * 1_000_000), (3, passage)]
    rows.append((4, " ".join(f"{passage} {unique(f'v{n}-', 100)}" for n in range(3))))
    batch = pa.record_batch({"doc_id": [2], "text": [rows[1][1].encode()]})
    assert (
        sum(map(len, windows(PassageSearchConfig(), iter([batch]))))
        == PassageSearchConfig().hashes
    )
    matches = values(repeated_passages(documents(spark, rows)).drop("similarity"))
    assert matches == [
        (2, 0, 1_000_000, 1),
        *((4, start, start + 60, 3) for start in (0, 160, 320)),
    ]


def test_handles_duplicate_ids_and_empty_input(spark):
    rows = [
        (1, generate_text(1, 400)),
        (1, generate_text(2, 60)),
        (2, generate_text(1, 400)),
        (2, generate_text(3, 10)),
        (2, None),
    ]
    assert drop_repeated_passages(documents(spark, rows)).count() == len(rows)
    assert drop_repeated_passages(documents(spark, [])).isEmpty()
