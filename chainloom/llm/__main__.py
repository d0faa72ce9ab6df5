"""CLI entry point for the text jobs: `python -m chainloom.llm NAME --data-dir FOLDER`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from chainloom import cli
from chainloom.catalog import get_public_functions


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job and display or write its output."""
    jobs = get_public_functions("chainloom.llm.jobs")
    cli.run(cli.build_parser("python -m chainloom.llm", {}, jobs), argv, spark)


if __name__ == "__main__":
    main()
