"""Column expressions for blockchain data, using only built-in Spark functions (no UDFs)."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass."""
    (name, condition), *remaining_checks = checks.items()
    failure = F.when(~condition.eqNullSafe(True), name)
    for name, condition in remaining_checks:
        failure = failure.when(~condition.eqNullSafe(True), name)
    return failure
