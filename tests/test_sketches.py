"""Compare sketch estimates with exact results, at a cardinality that forces approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from chainloom.functions.utc import day_bucket
from chainloom.sketches import estimates
from chainloom.workspace import stage
from tests.support.results import values


@pytest.fixture(scope="module")
def transfers(spark):
    """Generate 150,000 synthetic transfers with skewed senders, one rare token, and nulls."""
    df = spark.range(150_000).selectExpr(
        "if(id % 11 = 0, 'sidechain', 'ethereum') AS blockchain",
        "binary(string(nullif(if(id < 3, 9, pmod(hash(id, 1), 4)), 3))) AS token_address",
        "binary(string(nullif(if(id % 3 = 0, 70 div (1 + pmod(hash(id), 70)), id div 2), 2)))"
        " AS from_address",
        "nullif(cast(exp(pmod(hash(id, 2), 6000) / 100) AS decimal(38, 0)), 1) AS amount_raw",
        "timestamp_seconds(1761000000 + id * 10) AS block_time",
        "DATE '2025-10-01' AS block_month",
    )
    return stage(df.withColumn("day", day_bucket())).rows


@pytest.fixture(scope="module")
def rows(transfers):
    return list(transfers.toPandas().itertuples())


def test_active_sender_estimates_are_within_tolerance_for_every_period(transfers, rows):
    senders_by_period = defaultdict(set)
    for row in rows:
        if row.token_address and row.from_address:
            week_start = row.day - timedelta(days=row.day.weekday())
            for period in (
                ("day", row.day),
                ("week", week_start),
                ("month", row.day.replace(day=1)),
            ):
                senders_by_period[row.token_address, *period].add(row.from_address)
    sketches_df = estimates.daily_sender_sketches(transfers)
    assert max(values(sketches_df, F.length("sketch"))) < 17_000
    actual = {row[:3]: row[3] for row in values(estimates.active_senders(sketches_df))}
    expected = {period: len(senders) for period, senders in senders_by_period.items()}
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_quantiles_are_observed_amounts_within_rank_tolerance(transfers, rows):
    amounts_by_token = defaultdict(list)
    for row in rows:
        if row.token_address and row.amount_raw is not None:
            amounts_by_token[row.blockchain, row.token_address].append(
                float(row.amount_raw)
            )
    actual = values(estimates.estimate_amount_quantiles(transfers))
    assert len(actual) == len(amounts_by_token)
    for chain, token, _, count, *quantiles in actual:
        amounts = sorted(amounts_by_token[chain, token])
        tolerance = 1 + count / 1000
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_finds_all_heavy_hitters_and_excludes_infrequent_senders(transfers, rows):
    sender_counts = Counter(
        (row.blockchain, row.from_address) for row in rows if row.from_address
    )
    chain_totals = Counter(row.blockchain for row in rows if row.from_address)
    actual = {
        row[:2]: row[2:]
        for row in values(estimates.find_heavy_senders(transfers, 0.01))
    }
    heavy_hitters = {
        key
        for key, count in sender_counts.items()
        if count >= 0.01 * chain_totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= actual.keys()
    for (chain, sender), (estimate, chain_rows) in actual.items():
        assert (
            chain_rows == chain_totals[chain]
            and sender_counts[chain, sender] >= 0.005 * chain_rows
        )
        assert abs(estimate - sender_counts[chain, sender]) <= 0.005 * chain_rows


def test_sender_overlap_is_within_tolerance_for_every_token_pair(transfers, rows):
    senders = defaultdict(set)
    for row in rows:
        if row.token_address and row.from_address:
            senders[row.token_address].add(row.from_address)
    actual = values(estimates.estimate_sender_overlap(transfers))
    assert [row[:2] for row in actual] == list(combinations(sorted(senders), 2))
    for token_a, token_b, union_size, intersection_size in actual:
        expected = (
            len(senders[token_a] | senders[token_b]),
            len(senders[token_a] & senders[token_b]),
        )
        assert (union_size, intersection_size) == pytest.approx(
            expected, abs=max(2, 0.06 * expected[0])
        )
        assert 0 <= intersection_size <= union_size
