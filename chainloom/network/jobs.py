"""Network analysis and investigation jobs over the stored transfers of a single token."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.defaults import CHAIN, POOL, TOKEN
from chainloom.functions.hexadecimal import with_binary_as_hex
from chainloom.network import pass_through, poisoning, taint
from chainloom.network.clusters import connected_components
from chainloom.network.communities import communities
from chainloom.network.cycles import count_short_cycles
from chainloom.network.edges import join_endpoints, build_payment_edges
from chainloom.network.pagerank import pagerank
from chainloom.network.reach import find_earliest_arrivals, find_nearest_owners
from chainloom.operators.filters import of_token, on_chain
from chainloom.operators.labels import get_address_owners
from chainloom.sources.inputs import read_table
from chainloom.workspace import stage


def _read_token_transfers(spark: SparkSession, data_dir: str, token: str) -> DataFrame:
    return read_table(spark, data_dir, "erc20_transfers").filter(of_token(token))


def pass_through_transfers(
    spark: SparkSession, data_dir: str, token: str = TOKEN, hours: int = 24
) -> DataFrame:
    """Find transfers whose recipient forwarded at least 99% of the amount within `hours`."""
    return with_binary_as_hex(
        pass_through.find_pass_through_transfers(
            _read_token_transfers(spark, data_dir, token), hours
        )
    )


def lookalike_transfers(
    spark: SparkSession, data_dir: str, token: str = TOKEN
) -> DataFrame:
    """Find zero-value transfers to a lookalike of an earlier payee (address poisoning)."""
    return with_binary_as_hex(
        poisoning.find_lookalike_transfers(
            _read_token_transfers(spark, data_dir, token)
        )
    )


def transfer_cycles(
    spark: SparkSession, data_dir: str, token: str = TOKEN
) -> DataFrame:
    """Count the short payment cycles each address is part of, an indicator of wash trading."""
    payments = _read_token_transfers(spark, data_dir, token).filter(
        F.col("amount_raw") > 0
    )
    return with_binary_as_hex(count_short_cycles(build_payment_edges(payments)))


def address_pagerank(
    spark: SparkSession, data_dir: str, token: str = TOKEN, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank of each address in a token's payment graph."""
    return with_binary_as_hex(
        pagerank(
            build_payment_edges(_read_token_transfers(spark, data_dir, token)),
            iterations,
        )
    )


def address_clusters(
    spark: SparkSession, data_dir: str, token: str = TOKEN, chain: str = CHAIN
) -> DataFrame:
    """Find the connected components of the payment graph, excluding labelled addresses."""
    labels = read_table(spark, data_dir, "owner_labels").filter(on_chain(chain))
    labelled_addresses = stage(labels.select("address").distinct())
    edges = join_endpoints(
        build_payment_edges(_read_token_transfers(spark, data_dir, token)),
        labelled_addresses,
        "left_anti",
    )
    return with_binary_as_hex(
        connected_components(edges).toDF("address", "cluster", "cluster_size")
    )


def address_communities(
    spark: SparkSession, data_dir: str, token: str = TOKEN
) -> DataFrame:
    """Detect communities in the payment graph, each identified by its lowest address."""
    memberships = communities(
        build_payment_edges(_read_token_transfers(spark, data_dir, token))
    )
    return with_binary_as_hex(
        memberships.toDF("address", "community", "community_size")
    )


def nearest_owner(
    spark: SparkSession, data_dir: str, token: str = TOKEN, chain: str = CHAIN
) -> DataFrame:
    """Find each address's nearest known owner in the payment graph and its distance in hops."""
    owners = get_address_owners(read_table(spark, data_dir, "owner_labels"), chain)
    return with_binary_as_hex(
        find_nearest_owners(
            build_payment_edges(_read_token_transfers(spark, data_dir, token)), owners
        )
    )


def trace_funds(
    spark: SparkSession,
    data_dir: str,
    token: str = TOKEN,
    source: str = POOL,
    since: date = date(2025, 11, 1),
) -> DataFrame:
    """Find the addresses that funds from `source` could reach and the earliest arrival at each."""
    return with_binary_as_hex(
        find_earliest_arrivals(
            _read_token_transfers(spark, data_dir, token), source, since
        )
    )


def taint_shares(
    spark: SparkSession, data_dir: str, token: str = TOKEN, source: str = POOL
) -> DataFrame:
    """Compute the share of each address's balance that originates from a flagged source."""
    return with_binary_as_hex(
        taint.taint_shares(_read_token_transfers(spark, data_dir, token), source)
    )


def reported_taint_shares(
    spark: SparkSession, data_dir: str, token: str = TOKEN, chain: str = CHAIN
) -> DataFrame:
    """Compute the share of each balance that originates from addresses reported for abuse."""
    flagged_addresses = read_table(spark, data_dir, "flagged_addresses").filter(
        on_chain(chain)
    )
    return with_binary_as_hex(
        taint.listed_taint_shares(
            _read_token_transfers(spark, data_dir, token), flagged_addresses
        )
    )
