"""Turn raw documents into token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents` and `benchmark` tables. All stages but the last return unmodified input rows and
preserve every column, regardless of its name. Empty input yields empty output, and texts are
never truncated.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom import cli
from chainloom.llm import curriculum, settings, token_files
from chainloom.llm.decontamination import drop_contaminated
from chainloom.llm.inputs import read_corpus
from chainloom.llm.quality_rules import drop_low_quality
from chainloom.llm.simhash import drop_near_duplicates
from chainloom.sources.inputs import table_path
from chainloom.workspace import new_staging_path, keeps_only_its_result, stage

logger = logging.getLogger("chainloom.llm")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, too short, repetitive or incompressible texts using row-level rules."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each cluster (nulls last)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times based on its source weight, and sort into training order.

    A null source is weighted like any other. Texts without words are never sampled.
    """
    schedules = curriculum.assign_schedules_round_robin(docs, settings.SOURCE_SCHEDULES)
    return curriculum.apply_training_order(
        docs, curriculum.plan_curriculum(docs, schedules)
    )


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return a manifest read from them.

    The files are sorted by `doc_id` (nulls last), and a null text encodes to just the
    end-of-document token. The index preserves the stored order of the input rows: a trainer
    should read documents in ascending `turn` order.
    """
    path = output_dir or new_staging_path(spark, "tokens")
    tokenizer_path = settings.get_tokenizer_path()
    order_key = curriculum.stored_order_key()
    token_files.write_tokens(
        docs, path, tokenizer_path, settings.EOD_TOKEN_ID, order_key
    )
    tokens = token_files.read_tokens(spark, path)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "turn"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


@keeps_only_its_result
def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`, materializing the data as Parquet between stages.

    Token files are written to `output_dir`, which must be a new directory. It defaults to a
    staging path under the shared root.
    """
    *selection_stages, (_, encode) = STAGES
    docs = read_corpus(spark, sf_dir)
    for name, transform in selection_stages:
        staged = stage(transform(spark, docs, sf_dir))
        logger.info("%s left %d rows.", name, staged.count)
        docs = staged.rows
    return encode(spark, docs, sf_dir, output_dir)


if __name__ == "__main__":
    cli.run(cli.build_parser("corpus_pipeline.py", {}, {"run": run}), None, None)
