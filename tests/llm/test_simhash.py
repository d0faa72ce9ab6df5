"""Test fingerprints against a reference SimHash and components against an all-pairs comparison."""

import random
from itertools import combinations

import pytest

from chainloom.llm.grid_join import (
    embed_fingerprint,
    choose_grid_masks,
    find_hamming_edges,
)
from chainloom.llm.simhash import drop_near_duplicates, find_near_duplicates
from chainloom.workspace import stage
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    replace_words,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.plain import (
    find_near_duplicate_pairs,
    connected_components,
    signed,
    simhash,
)
from tests.support.results import settings, values


def test_components_match_all_pairs_comparison(spark, no_broadcasts):
    original = generate_text("original", 900)
    edit_chain = [
        (100 + step, replace_words(original, *range(0, 9 * step, 9)))
        for step in range(40)
    ]
    duplicates = [(200 + index, generate_text("copied").upper()) for index in range(30)]
    rows = (
        make_edge_case_documents()
        + edit_chain
        + duplicates
        + [(300 + seed, generate_text(seed)) for seed in range(20)]
    )
    fingerprints = [simhash(text) for _, text in rows]
    components = connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 4)
    )
    rows_with_id = [
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
        if doc_id is not None
    ]
    expected = [
        (
            doc_id,
            fingerprint,
            min(
                (
                    id_
                    for id_, other in rows_with_id
                    if other in components[fingerprint]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    assert values(find_near_duplicates(documents(spark, rows))) == sort_rows(expected)
    all_component_pairs = find_near_duplicate_pairs(components[simhash(original)], 64)
    assert len(find_near_duplicate_pairs(components[simhash(original)], 4)) < len(
        all_component_pairs
    )


@pytest.mark.parametrize(
    ("distance", "segment_bits", "block_rows"), [(4, 2, 8), (3, 4, 512)]
)
def test_grid_join_yields_same_components_as_brute_force(
    spark, distance, segment_bits, block_rows
):
    rng = random.Random(distance)

    def flip_random_bits(value, count, bits=range(64)):
        return signed(value ^ sum(1 << bit for bit in rng.sample(bits, count)))

    centres = [signed(rng.getrandbits(64)) for _ in range(200)] + [0, -1]
    dense_cluster = {
        flip_random_bits(centres[0], 7, range(0, 64, 3)) for _ in range(120)
    }
    fingerprints = {
        *centres,
        *dense_cluster,
        *(flip_random_bits(centre, rng.randint(2, 6)) for centre in centres),
    }
    table = stage(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = values(find_hamming_edges(table, distance, segment_bits, block_rows))
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("points", [0, 10**6, 10**8, 10**11])
def test_some_grid_mask_is_disjoint_from_any_four_segments(points):
    masks = [mask % 2**64 for mask in choose_grid_masks(points, 4, 2).tolist()]
    for segment_offsets in combinations(range(0, 64, 2), 4):
        changed_bits = sum(3 << offset for offset in segment_offsets)
        assert any(not mask & changed_bits for mask in masks)


def test_embedding_encodes_popcount_of_each_segment(spark):
    df = spark.createDataFrame([(signed(0xF000_0000_0000_8A70),)], "value long")
    assert values(df.select(embed_fingerprint("value", 4))) == [
        signed(0xF000_0000_0000_1370)
    ]


def test_deduplication_keeps_exactly_one_row_per_component(spark):
    text = generate_text("shared", 2000)
    rows = make_edge_case_documents() + [
        (22, text),
        (21, replace_words(text, 7)),
        (None, text),
        (9, generate_text("other")),
    ]
    docs = documents(spark, rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        deduplicated_df = stage(drop_near_duplicates(docs)).rows
    assert values(deduplicated_df, "doc_id") == [
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        7,
        9,
        9,
        21,
        2**63 - 1,
    ]
    assert_columns_preserved(deduplicated_df, docs)


def test_empty_table_has_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
