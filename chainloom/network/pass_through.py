"""Detect pass-through transfers: funds that an address forwards almost in full soon after receipt.

Outgoing transfers are bucketed into grid cells by address, time period and amount band, sized so
that each incoming transfer probes about four cells. Most cells are a single page of a few rows. A
skewed cell, such as an exchange paying the same amount all day, is split into pages in chain
order and indexed by a tree of summary statistics. A search descends only into branches that may
contain its first match, so it scans a few pages instead of the whole cell.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainloom.functions.amounts import apply_ppm_rate
from chainloom.functions.utc import HOUR_SECONDS, period_index
from chainloom.operators.filters import moves_value
from chainloom.operators.joins import lookup_join
from chainloom.operators.ordered import OrderedRows
from chainloom.operators.projections import evaluate_once, build_struct
from chainloom.sources.store import EVENT_KEY
from chainloom.workspace import stage

_NODE_KEY = ["cell", "node"]
_BOUNDARY_FIELDS = ("first", "last", "smallest", "largest")


def find_pass_through_transfers(
    transfers: DataFrame, hours: int = 24, kept_ppm: int = 10_000, page_bits: int = 5
) -> DataFrame:
    """Match each forwarded incoming transfer to the first outgoing transfer that forwarded it.

    A match is a later transfer by the recipient, in a different transaction and within `hours`, of
    the same amount minus at most `kept_ppm` parts per million. Pages hold 2^`page_bits` rows.
    """
    value_transfers = transfers.filter(moves_value())
    grid = _GridIndex(hours * HOUR_SECONDS, kept_ppm)
    outgoing = grid.outgoing(value_transfers)
    cell_sizes = stage(
        outgoing.groupBy("cell").agg(F.count("*").alias("size")), largest=F.max("size")
    )
    searches = stage(
        lookup_join(grid.searches(value_transfers), cell_sizes, ["cell"], "inner")
    )
    searched_cells = searches.narrowed(searches.rows.select("cell", "size").distinct())
    pages = lookup_join(outgoing, searched_cells, ["cell"], "inner")
    page_searches = searches.rows
    if (cell_sizes.measures["largest"] or 0) > 2**page_bits:
        page_searches, pages = _split_skewed_cells(
            page_searches, pages, cell_sizes.measures["largest"], page_bits
        )
    return (
        lookup_join(page_searches, pages.select(*_NODE_KEY, "out"), _NODE_KEY, "inner")
        .filter(_is_forwarding_transfer(F.col("out")))
        .groupBy(*EVENT_KEY, "address")
        .agg(F.min("out").alias("out"))
        .select(
            *EVENT_KEY,
            "address",
            F.col("out.tx_hash").alias("out_tx_hash"),
            F.col("out.position.log_index").alias("out_log_index"),
            F.col("out.recipient").alias("next_address"),
        )
    )


@dataclass(frozen=True)
class _GridIndex:
    """Buckets transfers into cells that span one search range in both time and amount.

    Cells are keyed by a hash. Collisions are harmless and only add candidates to a search. All
    rows start at `node` 0, which is the only page of a small cell or the root of a skewed one.
    """

    seconds: int
    kept_ppm: int

    def outgoing(self, transfers: DataFrame) -> DataFrame:
        """Assign each transfer to its sender's cell as an `out` struct sorting in chain order."""
        out_transfer = build_struct(
            position=F.struct("block_number", "log_index"),
            tx_hash="tx_hash",
            time=F.unix_micros("block_time"),
            amount="amount_raw",
            sender="from_address",
            recipient="to_address",
        )
        period = period_index("block_time", self.seconds)
        cell = F.xxhash64("from_address", period, self._band("amount_raw"))
        return transfers.select(
            cell.alias("cell"), F.lit(0).alias("node"), out_transfer.alias("out")
        )

    def searches(self, transfers: DataFrame) -> DataFrame:
        """Return each transfer with its search bounds, once per recipient cell they overlap."""
        amount = F.col("amount_raw")
        window_start = F.unix_micros("block_time")
        bounds = evaluate_once(
            address=F.col("to_address"),
            position=F.struct("block_number", "log_index"),
            opens=window_start,
            closes=window_start + self.seconds * 1_000_000,
            at_least=amount - apply_ppm_rate(amount, self.kept_ppm),
            at_most=amount,
            period=period_index("block_time", self.seconds),
        )
        return (
            transfers.select(*EVENT_KEY, bounds, F.lit(0).alias("node"))
            .withColumn(
                "band", F.explode(F.sequence(*map(self._band, ("at_least", "at_most"))))
            )
            .withColumn("period", F.explode(F.array("period", F.col("period") + 1)))
            .withColumn("cell", F.xxhash64("address", "period", "band"))
            .drop("period", "band")
        )

    def _band(self, amount_col: str) -> Column:
        return F.floor(
            F.log(amount_col) / -math.log1p(-max(self.kept_ppm, 1) / 1_000_000)
        )


def _is_forwarding_transfer(out_transfer: Column) -> Column:
    return (
        (out_transfer.sender == F.col("address"))
        & (out_transfer.position > F.col("position"))
        & (out_transfer.tx_hash != F.col("tx_hash"))
        & out_transfer.time.between(F.col("opens"), F.col("closes"))
        & out_transfer.amount.between(F.col("at_least"), F.col("at_most"))
    )


def _split_skewed_cells(
    searches: DataFrame, outgoing: DataFrame, max_cell_size: int, page_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Split skewed cells into pages and route their searches to the candidate pages."""
    is_skewed = F.col("size") > 2**page_bits
    ordered = OrderedRows.of(outgoing.filter(is_skewed), ["cell"], ["out"])
    ranked = stage(ordered.sum_before("rank", F.lit(1)).rows).rows
    pages = ranked.withColumn("node", F.shiftright("rank", page_bits)).drop("rank")
    skewed_searches = searches.filter(is_skewed)
    for shift in reversed(
        range(page_bits, (max_cell_size - 1).bit_length(), page_bits)
    ):
        skewed_searches = _descend_search_tree(
            skewed_searches, _summarize_branches(ranked, shift, page_bits)
        )
    return (
        searches.filter(~is_skewed).unionByName(skewed_searches),
        outgoing.filter(~is_skewed).unionByName(pages),
    )


def _summarize_branches(ranked: DataFrame, shift: int, page_bits: int) -> DataFrame:
    """Summarize each run of 2^`shift` transfers in a cell, keyed by its parent `node`."""
    return (
        ranked.groupBy("cell", F.shiftright("rank", shift).alias("branch"))
        .agg(
            F.min("out").alias("first"),
            F.max("out").alias("last"),
            F.min_by("out", "out.amount").alias("smallest"),
            F.max_by("out", "out.amount").alias("largest"),
            F.min("out.time").alias("earliest"),
            F.max("out.time").alias("latest"),
            (F.min("out.tx_hash") != F.max("out.tx_hash")).alias(
                "several_transactions"
            ),
        )
        .withColumn("node", F.shiftright("branch", page_bits))
    )


def _descend_search_tree(searches: DataFrame, branches: DataFrame) -> DataFrame:
    """Route each search to its candidate branches, up to the first with a confirmed match."""
    may_match = (
        (F.col("last.position") > F.col("position"))
        & (F.col("several_transactions") | (F.col("first.tx_hash") != F.col("tx_hash")))
        & (F.col("latest") >= F.col("opens"))
        & (F.col("earliest") <= F.col("closes"))
        & (F.col("largest.amount") >= F.col("at_least"))
        & (F.col("smallest.amount") <= F.col("at_most"))
    )
    has_confirmed_match = F.greatest(
        *[_is_forwarding_transfer(F.col(field)) for field in _BOUNDARY_FIELDS]
    )
    search_window = Window.partitionBy(*EVENT_KEY, "cell")
    first_confirmed_branch = F.min(F.when(has_confirmed_match, F.col("branch"))).over(
        search_window
    )
    return (
        lookup_join(searches, branches, _NODE_KEY, "inner")
        .filter(may_match)
        .withColumn("node", F.least("branch", first_confirmed_branch))
        .filter(F.col("node") == F.col("branch"))
        .select(*searches.columns)
    )
