"""Test that reading a corpus may repartition it but never changes its rows."""

from chainloom.llm.inputs import read_corpus
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
)
from tests.support.results import settings, values


def test_only_single_partition_input_is_repartitioned_across_cores(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    docs = documents(spark, make_edge_case_documents() * cores)
    docs.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    repartitioned_df = read_corpus(spark, str(tmp_path))
    assert len(repartitioned_df.inputFiles()) == cores
    assert values(repartitioned_df) == values(docs)
    assert_columns_preserved(repartitioned_df, docs)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        (file,) = read_corpus(spark, str(tmp_path)).inputFiles()
    assert str(tmp_path) in file
