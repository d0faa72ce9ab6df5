"""Row filters that compare stored columns with literals to allow predicate pushdown."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainloom.functions.hexadecimal import address_literal
from chainloom.functions.utc import start_of_day

TRAILING_MONTHS = 2


def on_chain(chain: str) -> Column:
    """Match rows from the given blockchain."""
    return F.col("blockchain") == chain


def of_token(token: str, chain: str | None = None) -> Column:
    """Match transfers of a token, optionally restricted to one chain."""
    matches_token = F.col("token_address") == address_literal(token)
    return matches_token if chain is None else matches_token & on_chain(chain)


def moves_value() -> Column:
    """Match transfers with a positive amount, excluding self-transfers."""
    return (F.col("amount_raw") > 0) & (F.col("from_address") != F.col("to_address"))


def of_pool(pool: str) -> Column:
    """Match swaps in the given pool."""
    return F.col("pool_address") == address_literal(pool)


def on_venue(chain: str, exchange: str) -> Column:
    """Match trades on the given chain and exchange."""
    return on_chain(chain) & (F.col("project") == exchange)


def of_pair(pair: tuple[str, str]) -> Column:
    """Match trades of a token pair, with the symbols in either order."""
    first, second = pair
    return F.col("token_pair").isin(f"{first}-{second}", f"{second}-{first}")


def since_month(day: date) -> Column:
    """Match rows in the month partition containing `day` or a later one."""
    return F.col("block_month") >= day.replace(day=1)


def since_day(day: date) -> Column:
    """Match rows on or after `day`. The month bound enables partition pruning."""
    return (F.col("block_time") >= start_of_day(day)) & since_month(day)


def in_trailing_window(today: date, days: int) -> Column:
    """Match rows since midnight `days` days before `today`, with no upper bound.

    The partition filter looks back two months, or further if the window requires it.
    """
    start = today - timedelta(days=days)
    min_month = F.least(
        F.add_months(F.lit(today), -TRAILING_MONTHS), F.lit(start.replace(day=1))
    )
    return (F.col("block_time") >= start_of_day(start)) & (
        F.col("block_month") >= min_month
    )


def all_not_null(*columns: str) -> Column:
    """Match rows where all of the given columns are non-null."""
    return all_of([F.isnotnull(name) for name in columns])


def all_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with AND. An empty sequence matches every row."""
    return reduce(operator.and_, conditions) if conditions else F.lit(True)
