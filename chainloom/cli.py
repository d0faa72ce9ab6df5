"""Command-line interface. Each job or command is a subcommand with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from datetime import date
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from chainloom import catalog
from chainloom.session import build_session
from chainloom.workspace import temporary_stages

_MAX_DISPLAY_ROWS = 30

_OPTION_TYPES: dict[Any, dict[str, Any]] = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    tuple[str, str]: {"nargs": 2, "metavar": "SYMBOL"},
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run a chainloom command or job."""
    run(build_parser("chainloom", catalog.commands(), catalog.jobs()), arguments, spark)


def run(
    parser: argparse.ArgumentParser,
    arguments: Sequence[str] | None,
    spark: SparkSession | None,
) -> None:
    """Run a subcommand. Show or write a job's DataFrame, or print a command's result as JSON."""
    options = vars(parser.parse_args(arguments))
    function = options.pop("function")
    output = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("chainloom").setLevel(logging.INFO)
    with temporary_stages():
        result = function(spark or build_session(), **options)
        if not isinstance(result, DataFrame):
            print(json.dumps(result, default=asdict, indent=1))
        elif output:
            result.write.parquet(output)
        else:
            result.show(_MAX_DISPLAY_ROWS, truncate=False)


def build_parser(
    program: str, commands: Mapping[str, Callable], jobs: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per command and job."""
    parser = argparse.ArgumentParser(prog=program)
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for function in commands.values():
        _add_subcommand(subparsers.add_parser, function)
    for function in jobs.values():
        job_parser = _add_subcommand(subparsers.add_parser, function)
        job_parser.add_argument(
            "--output", help="write all rows as Parquet to this new folder"
        )
    return parser


def _add_subcommand(
    add_parser: Callable[..., argparse.ArgumentParser], function: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = add_parser(function.__name__, help=summary, description=description)
    parser.set_defaults(function=function)
    for name, parameter in inspect.signature(
        function, eval_str=True
    ).parameters.items():
        kwargs = _get_argument_kwargs(parameter.annotation)
        if kwargs is None:
            continue
        if parameter.default is parameter.empty:
            kwargs = {**kwargs, "required": True}
        else:
            kwargs = {
                **kwargs,
                "default": parameter.default,
                "help": "default: %(default)s",
            }
        parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)
    return parser


def _get_argument_kwargs(annotation: Any) -> dict[str, Any] | None:
    """Return the `add_argument` kwargs for a type annotation, or None if it is unsupported."""
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    return _OPTION_TYPES.get(annotation)
