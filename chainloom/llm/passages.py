"""Passage-level deduplication: remove exact and near duplicates of passages in earlier documents.

A passage is `min_words` consecutive words, identified by its start offset. Longer duplicates are
runs of such passages. A passage's tokens are its word shingles. The search has five steps:

1. Compute the compact windows of every text. For each hash function, these are the intervals of
   start offsets that share a min-hash.
2. Join each window to the first window in the corpus with the same min-hash. A passage shared by
   a million documents therefore produces a million rows rather than all pairs.
3. Join the intervals of all hash functions within each document. Where enough of them overlap,
   compare the passages to the aligned passages of the first occurrences by Jaccard similarity.
4. A passage may share all its min-hashes with first occurrences that turn out to be dissimilar.
   Group those passages by their full content, so that no exact duplicate is missed.
5. Compare still-unmatched passages that have enough known min-hashes to all other earlier
   occurrences of those min-hashes, and pick the earliest similar one; see `passage_holders`.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.llm import passage_steps as steps
from chainloom.llm.batches import map_partition_rows, make_row_udf, find_true_runs
from chainloom.llm.passage_holders import find_earliest_matches
from chainloom.llm.passage_steps import PassageSearchConfig
from chainloom.llm.texts import utf8, word_count
from chainloom.operators.joins import (
    prefilter_by_keys,
    lookup_join,
    exclude_existing_keys,
    sparse_lookup_join,
)
from chainloom.workspace import keeps_only_its_result, stage

_WORD_PATTERN = re.compile(rb"\S+")
_CHECK_COLUMNS = ("first", "last", "source_id", "tokens", "signature", "node")
_SPAN_COLUMNS = ("doc_id", "start", "end", "source_id", "similarity")


@keeps_only_its_result
def repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return the spans of each `doc_id` that duplicate a document with a lower id (`source_id`).

    `start` and `end` are zero-based word offsets, end exclusive, and `similarity` is the mean over
    the span's passages. Spans from different sources may overlap. Duplicates within one document
    or under one id are ignored, as are null or too-short texts. Rows with a null id cannot be
    ordered and are skipped. Ids should be unique: different texts under one id each receive the
    matches of all of them, and may mask each other's matches. Other columns are ignored, and empty
    input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), utf8().alias("text")).dropna(
        subset="doc_id"
    )
    checks = _build_checks(texts, search)
    checks_with_tokens = _with_source_tokens(checks, texts, search)
    check_results = stage(
        _run_checks(texts, checks_with_tokens, checks.select("doc_id"), search)
    ).rows
    verified_spans = check_results.filter(F.col("source_id").isNotNull()).select(
        *_SPAN_COLUMNS
    )
    unmatched_spans = check_results.filter(F.col("digest").isNotNull()).select(
        *_SPAN_COLUMNS, "digest"
    )
    exact_spans = stage(_find_exact_duplicates(unmatched_spans).drop("digest")).rows
    near_spans = _find_near_duplicates(
        texts, check_results.filter(F.col("signature").isNotNull()), exact_spans, search
    )
    known_spans = verified_spans.unionByName(exact_spans)
    return known_spans.unionByName(
        _drop_covered_spans(near_spans, known_spans)
    ).distinct()


def drop_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, its `text` without `repeated_passages`, and the removed spans.

    The first occurrence of a passage is kept. `n_words` is the original word count and `n_removed`
    the number of words removed. `source_ids` lists the earlier documents that this one duplicates,
    `n_copiers` counts the later documents that duplicate it, and `shares_text` is true if either
    exist. Texts without duplicates, including nulls, are unchanged. Every input row is returned,
    including duplicate rows.
    """
    duplicate_spans = repeated_passages(docs, search)
    passage = F.struct("start", "end", "source_id", "similarity")
    passages_by_doc = duplicate_spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(passage)).alias("passages")
    )
    copier_counts = duplicate_spans.groupBy("source_id").agg(F.count_distinct("doc_id"))
    doc_matches = passages_by_doc.join(
        copier_counts.toDF("doc_id", "n_copiers"), "doc_id", "full"
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    joined = sparse_lookup_join(texts, stage(doc_matches), ["doc_id"])
    has_repeats = F.col("passages").isNotNull()
    cleaned = make_row_udf(_remove_passages, "text string, words long")(
        F.when(has_repeats, utf8()), "passages"
    )
    passages = F.coalesce("passages", F.array())
    return joined.withColumn("cut", cleaned).select(
        "doc_id",
        has_repeats.alias("has_repeats"),
        (has_repeats | F.isnotnull("n_copiers")).alias("shares_text"),
        word_count().alias("n_words"),
        F.zeroifnull("cut.words").alias("n_removed"),
        F.zeroifnull("n_copiers").alias("n_copiers"),
        F.array_sort(F.array_distinct(passages["source_id"])).alias("source_ids"),
        passages.alias("passages"),
        F.coalesce("cut.text", "text").alias("text"),
    )


@keeps_only_its_result
def _build_checks(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Build the start-offset intervals to compare to a source; those without one feed later steps."""
    windows = stage(
        texts.mapInArrow(partial(steps.windows, search), steps.WINDOWS_SCHEMA)
    ).rows
    first_occurrences = (
        windows.groupBy("signature")
        .agg(
            F.min("doc_id").alias("source_id"),
            F.min_by("window", F.when(F.col("is_first"), F.col("doc_id"))).alias(
                "source_window"
            ),
            F.count_if("is_first").alias("holders"),
            (F.count("*") > 2).alias("has_others"),
        )
        .filter(F.col("holders") > 1)
        .drop("holders")
    )
    shared_signature = F.when(F.col("has_others"), F.col("signature")).alias(
        "signature"
    )
    window_pairs = (
        lookup_join(windows.drop("is_first"), first_occurrences, ["signature"], "inner")
        .filter("doc_id != source_id OR window != source_window")
        .select("doc_id", "window", "source_id", "source_window", shared_signature)
        .repartition("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return window_pairs.mapInArrow(
        partial(steps.joined_intervals, search), steps.CHECKS_SCHEMA
    )


def _with_source_tokens(
    checks: DataFrame, texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Add the source `tokens` to each check. Only the required source chunks are shuffled."""
    checks_with_source = checks.filter(F.col("source_id").isNotNull())
    required_chunks = stage(
        checks_with_source.groupBy(F.col("source_id").alias("doc_id")).agg(
            F.collect_set("chunk").alias("chunks")
        )
    )
    sources = prefilter_by_keys(texts, required_chunks, ["doc_id"]).join(
        required_chunks.for_join(), "doc_id"
    )
    chunks = map_partition_rows(
        sources, partial(steps.source_chunks, search), steps.CHUNKS_SCHEMA
    )
    token_bytes = steps.TOKEN_DTYPE.itemsize
    num_tokens = F.col("last") - F.col("first") + search.width
    return (
        lookup_join(checks_with_source, chunks, ["source_id", "chunk"], "inner")
        .withColumn(
            "tokens",
            F.substring(
                "tokens", token_bytes * F.col("skipped") + 1, token_bytes * num_tokens
            ),
        )
        .unionByName(
            checks.filter(F.col("source_id").isNull()), allowMissingColumns=True
        )
    )


def _run_checks(
    texts: DataFrame, checks: DataFrame, doc_ids: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Run the checks against their texts, using `doc_ids` to prefilter the texts."""
    checks_by_doc = (
        checks.groupBy("doc_id")
        .agg(F.collect_list(F.struct(*_CHECK_COLUMNS)).alias("checks"))
        .select("doc_id", *(f"checks.{name}" for name in _CHECK_COLUMNS))
    )
    candidates = prefilter_by_keys(texts, stage(doc_ids.distinct()), ["doc_id"]).join(
        checks_by_doc, "doc_id"
    )
    return map_partition_rows(
        candidates, partial(steps.findings, search), steps.FINDINGS_SCHEMA
    )


def _find_near_duplicates(
    texts: DataFrame,
    windows: DataFrame,
    exact_spans: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Find spans similar to a non-first occurrence of their min-hashes, excluding `exact_spans`."""
    exact_keys = exact_spans.select("doc_id", F.col("start").alias("first"))
    matches = stage(
        exclude_existing_keys(
            find_earliest_matches(windows, search), exact_keys, exact_keys.columns
        )
    ).rows
    null_long = F.lit(None).cast("long")
    checks = matches.withColumns(
        {"last": F.col("first"), "signature": null_long, "node": null_long}
    )
    return _run_checks(texts, checks, matches.select("doc_id"), search).select(
        *_SPAN_COLUMNS
    )


def _drop_covered_spans(spans: DataFrame, known_spans: DataFrame) -> DataFrame:
    """Drop spans that are fully covered by the `known_spans` of the same document."""
    known_by_doc = known_spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )

    def extend_coverage(covered_end: Column, span: Column) -> Column:
        return F.greatest(
            covered_end, F.when(span["start"] <= covered_end, span["end"])
        )

    first_uncovered = F.aggregate(
        F.coalesce("spans", F.array()), "start", extend_coverage
    )
    return (
        spans.join(known_by_doc, "doc_id", "left")
        .filter(first_uncovered < F.col("end"))
        .drop("spans")
    )


def _find_exact_duplicates(unmatched_spans: DataFrame) -> DataFrame:
    first_occurrences = (
        unmatched_spans.groupBy("digest")
        .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("latest"))
        .filter(F.col("source_id") < F.col("latest"))
        .drop("latest")
    )
    duplicates = lookup_join(
        unmatched_spans.drop("source_id"), first_occurrences, ["digest"], "inner"
    )
    return duplicates.filter(F.col("source_id") < F.col("doc_id"))


def _remove_passages(
    text: bytes | None, passages: list[dict] | None
) -> tuple[str, int] | None:
    """Remove the passages and the whitespace after them; return the text and removed word count."""
    if not text:
        return None
    word_offsets = [*(word.start() for word in _WORD_PATTERN.finditer(text)), len(text)]
    keep_mask = np.ones(len(word_offsets) - 1, bool)
    for passage in passages:
        keep_mask[passage["start"] : passage["end"]] = False
    kept_segments = [
        text[word_offsets[start] : word_offsets[end]]
        for start, end in find_true_runs(keep_mask)
    ]
    cleaned_text = b"".join([text[: word_offsets[0]], *kept_segments])
    return cleaned_text.decode(errors="replace"), int(np.count_nonzero(~keep_mask))
