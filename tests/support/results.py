"""Helpers for comparing DataFrames with expected rows and reference SQL results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb

from chainloom.statements import load_statement

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def settings(spark, changed):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def run_concurrently(func, names):
    """Run `func` for each name in a thread pool and return the futures keyed by name.

    Small Spark jobs spend most of their time waiting, so overlapping them saves time.
    """
    with ThreadPoolExecutor(5) as executor:
        return {name: executor.submit(func, name) for name in names}


def get_selected_names(request, fixture_name):
    """Return the distinct `name` parameters of the selected tests that use the given fixture."""
    selected_tests = [
        item for item in request.session.items if fixture_name in item.fixturenames
    ]
    return sorted({item.callspec.params["name"] for item in selected_tests})


def values(df, *columns):
    """Collect the given columns (default: all) as sorted tuples, or scalars for a single column."""
    selected_df = df.select(*columns) if columns else df
    rows = sorted(map(tuple, selected_df.collect()), key=_nulls_first_key)
    return [value for (value,) in rows] if len(selected_df.columns) == 1 else rows


def get_final_plan(df):
    """Execute the query so that AQE finalizes its physical plan, and return the plan as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def assert_matches_statement(actual, name, data_dir):
    """Assert that an Arrow table matches the result of the named SQL statement."""
    expected = run_sql(data_dir, load_statement(name))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_comparable_rows(actual), _to_comparable_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_comparable_rows(table):
    def normalize(value):
        return Decimal(str(value.timestamp())) if isinstance(value, datetime) else value

    def floats_last_key(row):
        exact_values = [str(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    rows = [[normalize(value) for value in row.values()] for row in table.to_pylist()]
    return sorted(rows, key=floats_last_key)


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return found == wanted


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]
