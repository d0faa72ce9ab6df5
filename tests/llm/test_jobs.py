"""Test the jobs and the pipeline on the sample tables, and the pipeline stages on edge cases."""

import html
import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate, cycle

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chainloom.catalog import get_public_functions
from chainloom.llm.__main__ import main
from chainloom.llm.settings import get_tokenizer_path
from chainloom.workspace import stage
from tests.llm.corpus import (
    assert_columns_preserved,
    replace_words,
    make_edge_case_documents,
    generate_text,
    make_documents_df,
)
from tests.llm.plain import (
    find_near_duplicate_pairs,
    connected_components,
    payload_digest,
    load_reference_encoder,
    simhash,
    find_similar_passages,
    find_exact_duplicate_words,
)
from tests.support.results import assert_matches_statement, run_concurrently, values

JOBS = get_public_functions("chainloom.llm.jobs") | {"pipeline": corpus_pipeline.run}
TABLES = ("documents", "pages", "labels", "benchmark")


@pytest.fixture(scope="module")
def data_dir(sample_tables):
    return f"{sample_tables}/sf0.01"


@pytest.fixture(scope="module")
def tables(data_dir):
    """Return the rows of each table, keyed by ID."""
    rows = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist() for name in TABLES
    }
    return {
        name: {next(iter(row.values())): row for row in rows[name]} for name in TABLES
    }


@pytest.fixture(scope="module")
def texts(tables):
    return {doc_id: row["text"] for doc_id, row in sorted(tables["documents"].items())}


@pytest.fixture(scope="module")
def result(spark, data_dir):
    futures = run_concurrently(
        lambda name: stage(JOBS[name](spark, data_dir)).rows, JOBS
    )
    return lambda name: futures[name].result()


def test_simhash_components(result, texts):
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    components = connected_components(
        fingerprints.values(), find_near_duplicate_pairs(set(fingerprints.values()), 4)
    )
    min_doc_ids = {}
    assert values(result("simhash_components")) == [
        (
            doc_id,
            f"{fingerprint % 2**64:016x}",
            min_doc_ids.setdefault(components[fingerprint], doc_id),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]


def test_shuffled_shards(result, texts):
    shards = result("shuffled_shards")
    assert values(shards, "doc_id", "size", "text_crc32", "law", "grown_shard") == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert values(shards, "shard", "slot") == [
        divmod(index, 25) for index in range(len(texts))
    ]


def test_compression_bands_reject_no_documents_labelled_good(result, tables):
    rejected_ids = values(
        result("compression_quality").where("NOT (kept OR base_failed)"), "doc_id"
    )
    assert not [
        doc_id
        for doc_id in rejected_ids
        if tables["labels"].get(doc_id, {}).get("quality")
    ]
    assert 0.85 < np.mean(values(result("compression_quality"), "kept")) < 0.99


def test_curriculum_mix(result, tables, texts):
    mix_pdf = result("curriculum_mix").toPandas().set_index("doc_id").sort_index()
    assert list(mix_pdf["size"]) == [len(text.split()) for text in texts.values()]
    assert (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
    assert sorted(np.concatenate(list(mix_pdf.turns))) == list(
        range(mix_pdf.turns.map(len).sum())
    )
    by_source = mix_pdf.groupby(lambda doc_id: tables["documents"][doc_id]["source"])
    targets = by_source.target.first()
    limits = 3 * by_source["size"].sum()
    assert (abs(by_source.taken.sum() - targets) <= by_source["size"].max() / 2).all()
    weights = np.fromiter(cycle((5, 2, 1)), int, len(targets))
    assert np.allclose(targets, np.minimum(max(targets / weights) * weights, limits))
    assert targets.sum() == pytest.approx(mix_pdf["size"].sum())


def test_quality_scores_generalize_to_held_out_labels(result, tables, texts):
    rows = result("quality_scores").collect()
    assert len(rows) == len(texts)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out_rows = [
        row for row in rows if row.held_out and row.doc_id in tables["labels"]
    ]
    confusion_matrix = Counter(
        (tables["labels"][row.doc_id]["quality"], row.predicted)
        for row in held_out_rows
    )
    assert all(
        confusion_matrix[label, label] >= 9 * confusion_matrix[label, 1 - label]
        for label in (0, 1)
    )


def test_held_out_labels_do_not_affect_scores(spark, result, data_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    ).write.parquet(str(tmp_path / "labels.parquet"))
    assert values(JOBS["quality_scores"](spark, str(tmp_path))) == values(
        result("quality_scores")
    )


def test_archived_pages(spark, tables, tmp_path):
    pages = [tuple(row.values()) for row in tables["pages"].values()]
    pages += [(-1 - page_id, url, page) for page_id, url, page in pages[:20]]
    pages_df = spark.createDataFrame(pages, ["page_id", "url", "html"])
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    max_id_by_html = {page: page_id for page_id, _, page in sorted(pages)}
    main(
        ["archived_pages", "--data-dir", str(tmp_path), "--output", f"{tmp_path}/out"],
        spark,
    )
    assert [row[:5] for row in values(spark.read.parquet(f"{tmp_path}/out"))] == [
        (page_id, len(page.encode()), payload_digest(page.encode()))
        + (
            ("response", None)
            if max_id_by_html[page] == page_id
            else ("revisit", max_id_by_html[page])
        )
        for page_id, _, page in sorted(pages)
    ]


def test_passage_dedup_removes_long_duplicates_and_preserves_clean_documents(
    result, texts
):
    rows = result("passage_dedup").collect()
    removed_positions = {
        (row.doc_id, pos)
        for row in rows
        for passage in row.passages
        for pos in range(*passage[:2])
    }
    lowered = [(doc_id, text.encode().lower()) for doc_id, text in texts.items()]
    assert find_exact_duplicate_words(lowered, 50) <= removed_positions
    assert {doc_id for doc_id, _ in removed_positions} <= {
        doc_id for doc_id, _ in find_exact_duplicate_words(lowered, 20)
    }
    assert all(len(row.text.split()) == row.n_words - row.n_removed for row in rows)
    assert sum(row.n_removed for row in rows) == len(removed_positions) > 0


def test_passage_dedup_matches_exhaustive_similarity_search(result, texts):
    rows = result("passage_dedup").collect()
    similar_passages = find_similar_passages(texts.items())
    removed_positions = {
        (row.doc_id, pos)
        for row in rows
        for passage in row.passages
        for pos in range(*passage[:2])
    }
    assert {
        (doc_id, start + 25) for doc_id, start in similar_passages
    } <= removed_positions
    assert {doc_id for doc_id, _ in removed_positions} == {
        doc_id for doc_id, _ in similar_passages
    }


def test_benchmark_overlap(result, data_dir):
    overlap = result("benchmark_overlap")
    assert_matches_statement(overlap.toArrow(), "benchmark_overlap", data_dir)
    assert {sha256().hexdigest()} < set(values(overlap, "items_sha256"))


def test_packed_tokens(result, texts):
    reference_encoder = load_reference_encoder(get_tokenizer_path())
    token_ids = [
        np.array([*reference_encoder(text), 2], "<u4") for text in texts.values()
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = zip(texts, offsets, map(len, token_ids), map(zlib.crc32, token_ids))
    assert values(result("packed_tokens")) == list(expected)


def test_main_text(result, tables):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    assert values(result("main_text")) == sorted(
        map(build_expected_row, tables["pages"].values())
    )


def test_pipeline_outputs_only_documents_that_pass_all_filters(result):
    doc_counts = Counter(values(result("pipeline"), "doc_id"))
    assert doc_counts.keys() <= set(
        values(result("compression_quality").where("kept"), "doc_id")
    )
    assert not doc_counts.keys() & values(
        result("benchmark_overlap").where("contaminated"), "doc_id"
    )
    component_by_doc = dict(
        values(result("simhash_components"), "doc_id", "component_id")
    )
    assert len(set(map(component_by_doc.get, doc_counts))) == len(doc_counts) > 400
    assert {1, 2} <= set(doc_counts.values()) <= {1, 2, 3}
    assert values(result("pipeline"), "turn") == list(range(doc_counts.total()))
    checksums = dict(values(result("packed_tokens"), "doc_id", "ids_crc32"))
    assert set(values(result("pipeline"), "doc_id", "ids_crc32")) <= checksums.items()


def test_each_stage_handles_edge_cases_and_preserves_columns(spark, tables, data_dir):
    long_text = generate_text("copied", 3000)
    question = tables["benchmark"][0]["text"]
    injected_rows = [
        (20, long_text),
        (21, replace_words(long_text, 5)),
        (22, f"{generate_text(22)} {question}"),
    ]
    rows = [(*row, None) for row in make_edge_case_documents()] + [
        (*row, "web") for row in injected_rows
    ]
    input_df = docs = make_documents_df(spark, rows)
    clean_ids = [None, -(2**63), 6, 9, 20, 2**63 - 1]
    expected_ids_by_stage = [[*clean_ids, 9, 21, 22], [*clean_ids, 22], clean_ids]
    for (_, stage_fn), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        docs = stage(stage_fn(spark, docs, data_dir)).rows
        assert Counter(values(docs, "doc_id")) == Counter(expected_ids)
    mixed_df = stage(corpus_pipeline.mix_sources(spark, docs, data_dir)).rows
    assert_columns_preserved(mixed_df, input_df)
    part_tables = (
        pq.read_table(file, columns=["doc_id"])
        for file in sorted(mixed_df.inputFiles())
    )
    ordered_ids = [
        doc_id for table in part_tables for doc_id in table["doc_id"].to_pylist()
    ]
    assert (ordered_ids.count(20), ordered_ids.count(6)) == (3, 1)
    encoded_df = corpus_pipeline.encode_tokens(spark, mixed_df, data_dir)
    assert values(encoded_df, "turn", "doc_id") == list(enumerate(ordered_ids))


def test_empty_tables_yield_empty_results(spark, result, data_dir, tmp_path):
    for name in TABLES:
        empty_table = pq.read_schema(f"{data_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    futures = run_concurrently(
        lambda name: stage(JOBS[name](spark, str(tmp_path))), JOBS
    )
    for name, future in futures.items():
        assert (future.result().count, future.result().rows.dtypes) == (
            0,
            result(name).dtypes,
        )
