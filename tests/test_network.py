"""Test network analyses against brute force on graphs with hubs, long chains and skewed buckets."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import pytest

from chainloom.defaults import CHAIN, POOL
from chainloom.network import jobs
from chainloom.network.communities import communities
from chainloom.network.edges import build_payment_edges
from chainloom.network.pass_through import find_pass_through_transfers
from chainloom.network.taint import taint_shares
from chainloom.sources.inputs import read_table
from tests.support.results import values
from tests.support.rows import address, frame, transfer, write_tables

TAINT_SOURCE = int(POOL, 16)


def make_sequential_transfers(payments):
    """Build one transfer per (sender, receiver, amount) tuple, in consecutive blocks."""
    return [transfer(block, block, *payment) for block, payment in enumerate(payments)]


def stored(spark, payments):
    return frame(spark, "erc20_transfers", make_sequential_transfers(payments))


@pytest.fixture(scope="module")
def hub_and_chain(tmp_path_factory):
    """Write a graph with a random core, a high-degree hub and a 20-hop chain of shuffled IDs."""
    rng = random.Random(3)
    core_edges = [(rng.randint(1, 40), rng.randint(1, 40)) for _ in range(120)]
    hub_edges = [
        edge for node in range(1, 90) for edge in ((99, node), (node, 99))[: node % 3]
    ]
    chain_edges = list(pairwise([TAINT_SOURCE, *rng.sample(range(100, 200), 20), 5]))
    payments = [
        *core_edges[:60],
        *chain_edges,
        *hub_edges,
        *core_edges[60:],
        (300, 301),
        (0, 302),
    ]
    label = {"address": address(7), "blockchain": CHAIN, "account_owner": "Acme"}
    return write_tables(
        tmp_path_factory.mktemp("network"),
        erc20_transfers=make_sequential_transfers(payments),
        owner_labels=[label],
    )


def test_pass_through_amount_bounds_are_exact_at_38_digits(spark):
    amount = 10**38 - 1
    lower_bound = -(-amount * 99 // 100)
    rows = [
        transfer(1, 0, 1, 2, amount),
        transfer(2, 1, 2, 3, lower_bound - 1),
        transfer(3, 24, 2, 4, lower_bound),
    ]
    result_df = find_pass_through_transfers(frame(spark, "erc20_transfers", rows))
    assert values(result_df, "next_address") == [address(4)]


def test_lookalike_transfers_exclude_self_matches(spark, tmp_path):
    low, middle, high = (i << 40 for i in (1, 2, 3))
    payments = [
        (1, low, 5),
        (1, low, 0),
        (1, high, 5),
        (1, middle, 5),
        (1, low, 0),
        (1, high, 0),
    ]
    result_df = jobs.lookalike_transfers(
        spark,
        write_tables(tmp_path, erc20_transfers=make_sequential_transfers(payments)),
    )
    pairs = [
        tuple(int(hex_str, 16) for hex_str in row)
        for row in values(result_df, "lookalike", "imitated")
    ]
    assert pairs == [(low, middle), (high, low)]


def test_detects_planted_communities_despite_hub(spark):
    rng = random.Random(5)
    planted = [range(start, start + 12) for start in range(100, 700, 100)]
    intra_edges = [
        edge
        for group in planted
        for edge in permutations(group, 2)
        if rng.random() < 0.5
    ]
    members = [member for group in planted for member in group]
    noise_edges = [tuple(rng.sample(members, 2)) for _ in range(25)]
    result_df = communities(
        build_payment_edges(
            stored(
                spark, intra_edges + noise_edges + [(1, member) for member in members]
            )
        )
    )
    assignments = {
        int.from_bytes(member): (group, size)
        for member, group, size in values(result_df)
    }
    assert [len({assignments[member] for member in group}) for group in planted] == [
        1
    ] * 6
    assert len({assignments[group[0]] for group in planted}) == 6
    assert set(Counter(group for group, _ in assignments.values()).items()) == set(
        assignments.values()
    )


def test_merging_any_two_communities_does_not_increase_modularity(spark):
    ring = [(node, node % 40 + 1) for node in range(1, 41)]
    result_df = communities(build_payment_edges(stored(spark, ring)))
    community_by_node = {
        int.from_bytes(member): community for member, community, _ in values(result_df)
    }
    volumes = Counter(community_by_node[node] for edge in ring for node in edge)
    edge_counts = Counter(frozenset(map(community_by_node.get, edge)) for edge in ring)
    for left, right in permutations(volumes, 2):
        expected_edges = volumes[left] * volumes[right] / (2 * len(ring))
        assert edge_counts[frozenset((left, right))] <= expected_edges


def compute_haircut_taint(payments):
    """Replay transfers sequentially and return each address's balance and tainted amount."""
    balance = defaultdict(int)
    tainted = defaultdict(float)
    for sender, receiver, amount in payments:
        if sender in (0, TAINT_SOURCE):
            taint_sent = amount if sender else 0
        else:
            balance[sender] = max(balance[sender], amount)
            taint_sent = tainted[sender] * amount / balance[sender]
            tainted[sender] *= (balance[sender] - amount) / balance[sender]
        balance[sender] -= amount
        balance[receiver] += amount
        tainted[receiver] += taint_sent
    return {
        holder: (balance[holder], tainted[holder])
        for holder in balance.keys() - {0, TAINT_SOURCE}
    }


def assert_taint_matches(result_df, payments):
    expected = compute_haircut_taint(payments)
    rows = values(result_df, "address", "balance_raw", "taint_share", "tainted_raw")
    assert len(rows) == len(expected)
    for holder, balance, share, tainted in rows:
        expected_balance, expected_taint = expected[int.from_bytes(holder)]
        assert balance == expected_balance and 0 <= share <= 1
        assert tainted == pytest.approx(expected_taint, rel=1e-9, abs=1e-200)


def test_taint_matches_sequential_reference_regardless_of_slice_size(spark):
    rng = random.Random(8)
    addresses = [0, TAINT_SOURCE, *range(1, 12)]
    payments = [(*rng.sample(addresses, 2), rng.randint(1, 100)) for _ in range(50)]
    assert_taint_matches(taint_shares(stored(spark, payments), POOL), payments)
    assert_taint_matches(
        taint_shares(stored(spark, payments), POOL, slice_rows=3), payments
    )


def test_taint_matches_sequential_reference_on_sample_data(spark, sample_tables):
    transfers_df = read_table(spark, f"{sample_tables}/sf0.1", "erc20_transfers")
    sorted_rows = transfers_df.orderBy("block_number", "log_index", "tx_hash").collect()
    payments = [
        (
            int.from_bytes(row.from_address),
            int.from_bytes(row.to_address),
            int(row.amount_raw),
        )
        for row in sorted_rows
        if row.amount_raw and row.from_address != row.to_address
    ]
    assert_taint_matches(taint_shares(transfers_df, POOL), payments)


def test_taint_propagates_through_large_balance_only_to_later_transfers(spark):
    payments = [
        (0, 1, 3 * 10**9),
        (1, 2, 10**9),
        (TAINT_SOURCE, 1, 10**6),
        (1, 3, 2 * 10**9 + 10**6),
    ]
    actual = values(
        taint_shares(stored(spark, payments), POOL), "address", "tainted_raw"
    )
    assert dict(actual) == pytest.approx(
        {address(1): 0, address(2): 0, address(3): 10**6}
    )


def test_taint_stays_accurate_under_high_balance_turnover(spark):
    payments = [(TAINT_SOURCE, 1, 10**6), (2, 1, 10**6), (1, 3, 2 * 10**6 - 1)] * 150
    assert_taint_matches(taint_shares(stored(spark, payments), POOL), payments)


def test_taint_propagates_to_end_of_long_peel_chain(spark):
    payments = [(50, 9000, 5), (TAINT_SOURCE, 1, 10_000)]
    for hop in range(1, 1000):
        payments += [(hop, 5000 + hop, 3), (hop, hop + 1, 10_000 - 2 * hop)]
    assert_taint_matches(taint_shares(stored(spark, payments), POOL), payments)


def test_taint_is_seeded_from_all_addresses_flagged_on_selected_chain(spark, tmp_path):
    payments = [
        (1, 5, 30),
        (2, 5, 10),
        (3, 5, 40),
        (0, 5, 20),
        (5, 6, 50),
        (6, 1, 10),
        (1, 2, 5),
    ]
    # Synthetic reports, including a duplicate, one for another chain and one for the mint address.
    reports = [
        (1, CHAIN),
        (1, CHAIN),
        (2, CHAIN),
        (3, "elsewhere"),
        (0, CHAIN),
        (9, None),
    ]
    data_dir = write_tables(
        tmp_path,
        erc20_transfers=make_sequential_transfers(payments),
        flagged_addresses=[
            {"address": address_id.to_bytes(20), "blockchain": chain}
            for address_id, chain in reports
        ],
    )
    rows = values(jobs.reported_taint_shares(spark, data_dir))
    assert {
        int(holder, 16): list(map(float, metrics)) for holder, *metrics in rows
    } == {
        3: [0, 0, 0, 0],
        5: pytest.approx([50, 0.4, 20, 40]),
        6: pytest.approx([40, 0.4, 16, 20]),
    }
