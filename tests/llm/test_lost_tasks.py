"""Test that file-writing jobs give the same result when every write task fails once, midway."""

import pytest
from pyspark import TaskContext

from chainloom.llm import jobs, sharding, token_files, warc
from tests.support.results import values


@pytest.mark.parametrize(
    ("job", "module", "step"),
    [
        (jobs.packed_tokens, token_files, "publish"),
        (jobs.archived_pages, warc, "encode_record"),
        (jobs.shuffled_shards, sharding, "fisher_yates"),
    ],
    ids=["after a file", "inside a file", "in a bucket"],
)
def test_task_retry_produces_same_result(
    spark, sample_tables, tmp_path, monkeypatch, job, module, step
):
    data_dir = f"{sample_tables}/sf0.001"
    original_step = getattr(module, step)
    expected = values(job(spark, data_dir))

    def run_step_and_fail_first_attempt(*args):
        result = original_step(*args)
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (tmp_path / f"lost-{task_context.partitionId()}").touch()
            raise ConnectionError("This task is lost on purpose.")
        return result

    monkeypatch.setattr(module, step, run_step_and_fail_first_attempt)
    assert values(job(spark, data_dir)) == expected
    assert any(tmp_path.iterdir())
