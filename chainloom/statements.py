"""Reference SQL statements that define expected job results independently of the Spark code.

Each package stores them in its `sql` directory. They use the DuckDB dialect and query views named
after the input tables. A `{{name}}` placeholder includes another statement as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the job `name` has a reference SQL statement."""
    return name in _find_statement_files()


def load_statement(name: str) -> str:
    """Load the statement `name`, recursively expanding its includes into subqueries."""
    sql = _find_statement_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
