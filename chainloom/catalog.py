"""Registry of the available blockchain jobs and commands, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_JOB_MODULES = (
    "dashboard.jobs",
    "decoding.jobs",
    "ingest.jobs",
    "maintenance.jobs",
    "models.jobs",
    "network.jobs",
    "plans.jobs",
    "pools.jobs",
    "quality.jobs",
    "sketches.jobs",
    "steps.column_jobs",
    "steps.load_jobs",
    "steps.report_jobs",
    "streaming.jobs",
    "tokens.jobs",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. Each job takes a SparkSession and a data directory."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in get_public_functions(f"chainloom.{module}").items()
    }


def commands() -> dict[str, Callable]:
    """Return all commands by name. Commands operate on a persistent store."""
    return get_public_functions("chainloom.commands")


def get_public_functions(module: str) -> dict[str, Callable]:
    """Return the public functions defined in a module, excluding imported ones."""
    return {
        name: function
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module and not name.startswith("_")
    }
