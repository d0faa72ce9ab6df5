"""Jobs that run each text operator on its full input table in a data directory.

Jobs that write files use `output_dir`, which must be a new directory. By default they create one
under the cluster's shared directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.llm import classifier, curriculum, settings, sharding, token_files, warc
from chainloom.llm.capture_index import build_capture_index
from chainloom.llm.decontamination import find_benchmark_hits
from chainloom.llm.extraction import extract_main_text
from chainloom.llm.inputs import read_corpus
from chainloom.llm.passages import drop_repeated_passages
from chainloom.llm.quality_rules import assess_quality, fit_compression_bands
from chainloom.llm.simhash import find_near_duplicates
from chainloom.llm.texts import utf8
from chainloom.operators.joins import lookup_join
from chainloom.operators.ordered import with_row_number
from chainloom.sources.inputs import table_path
from chainloom.workspace import new_staging_path

_FOLDS, _HELD_OUT_FOLD = 4, 2


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its near-duplicate cluster."""
    clusters = find_near_duplicates(read_corpus(spark, data_dir))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int = settings.NUM_SHARDS,
    seed: int = 0,
) -> DataFrame:
    """Shuffle the documents into shards with equal row counts and return the shard assignments."""
    path = output_dir or new_staging_path(spark, "shards")
    return sharding.write_shards(
        read_corpus(spark, data_dir), path, shards, seed
    ).select(
        "doc_id",
        (F.length(utf8()).cast("long") + sharding.RECORD_BYTES).alias("size"),
        F.crc32(utf8()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def compression_quality(
    spark: SparkSession, data_dir: str, tolerance: float | None = None
) -> DataFrame:
    """Return each document's word counts, compression ratios and quality filter result.

    The default compression bands suit general prose. Pass `tolerance` to fit narrower bands to
    this corpus.
    """
    docs = read_corpus(spark, data_dir)
    return (
        assess_quality(docs)
        if tolerance is None
        else assess_quality(docs, fit_compression_bands(docs, tolerance))
    )


def curriculum_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return each document's sampled word count and its positions in the training order."""
    docs = read_corpus(spark, data_dir)
    schedules = curriculum.assign_schedules_round_robin(docs, settings.SOURCE_SCHEDULES)
    plan = curriculum.plan_curriculum(docs, schedules, seed=seed)
    training_positions = (
        with_row_number(
            curriculum.explode_plan(plan), curriculum.TRAINING_ORDER, "turn"
        )
        .groupBy(*curriculum.DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    return (
        plan.join(training_positions, list(curriculum.DOCUMENT_KEY), "left")
        .withColumn("turns", F.coalesce("turns", F.array()))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size("turns")).alias("taken"),
            "turns",
        )
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = settings.SCORE_THRESHOLD
) -> DataFrame:
    """Train a quality classifier, holding out a quarter of the ids, and score every document."""
    held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % _FOLDS
        == _HELD_OUT_FOLD
    )
    docs = read_corpus(spark, data_dir)
    labels = _read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    return classifier.score_documents(
        docs, classifier.fit(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    crawl_day: date = date(2026, 1, 1),
) -> DataFrame:
    """Write the pages as WARC archives, read them back and return the merged capture index.

    A revisit record takes its payload size and `refers_to` from the response it references.
    """
    path = output_dir or new_staging_path(spark, "warc")
    captured_at = F.lit(f"{crawl_day}T00:00:00Z").cast("timestamp")
    warc.write_archives(read_corpus(spark, data_dir, "pages"), path, captured_at)
    index = build_capture_index(warc.read_captures(spark, path))
    responses = index.filter(F.col("record_type") == "response").select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        F.col("stored_bytes").alias("response_bytes"),
    )
    is_revisit = F.col("record_type") == "revisit"
    revisits = lookup_join(
        index.filter(is_revisit), responses.distinct(), ["refers_to_record"]
    )
    return revisits.unionByName(
        index.filter(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        F.coalesce("stored_bytes", "response_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "visit",
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return drop_repeated_passages(read_corpus(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    docs = read_corpus(spark, data_dir)
    benchmark = _read_table(spark, data_dir, "benchmark")
    return find_benchmark_hits(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, read them back and return a checksum per document."""
    path = output_dir or new_staging_path(spark, "tokens")
    docs = read_corpus(spark, data_dir)
    tokenizer_path = settings.get_tokenizer_path(tokenizer_dir)
    token_files.write_tokens(docs, path, tokenizer_path, settings.EOD_TOKEN_ID)
    stored_tokens = token_files.read_tokens(spark, path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing markup and the host's template boilerplate."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
