"""Tests for token, pool and data quality reports, using inputs small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from chainloom.defaults import POOL
from chainloom.pools import fees, patterns, prices
from chainloom.quality import audit, reconcile
from chainloom.tokens import activity, flows
from tests.support.hostile import OTHER_POOL, make_watch_list
from tests.support.results import values
from tests.support.rows import digest, frame, hex_to_bytes, swap, transfer

BLOCKS_PER_DAY = 24


@pytest.fixture
def transfers(spark):
    return lambda *rows: frame(spark, "token_transfers", rows)


@pytest.fixture
def swaps(spark):
    return lambda *rows: frame(spark, "uniswap_v3_swaps", rows)


@pytest.fixture
def watched(spark):
    return frame(spark, "watched_contracts", make_watch_list())


def collect_by_day(df, *columns):
    return values(df, F.dayofmonth("day"), *columns)


def test_supply_and_holders_carry_forward_over_inactive_days(transfers):
    transfers_df = transfers(
        transfer(1, 0, 0, 1, 9),
        transfer(2, 1, 1, 2, 4),
        transfer(3, 2 * BLOCKS_PER_DAY, 2, 0, 4),
    )
    actual = collect_by_day(
        flows.daily_supply_and_holders(transfers_df),
        "minted",
        "burned",
        "net_supply",
        "holders",
    )
    assert actual == [(1, 9, 0, 9, 2), (2, 0, 0, 9, 2), (3, 0, 4, 5, 1)]


def test_netted_volume_counts_multi_hop_payment_once(transfers):
    hops = [
        transfer(1, 1, *pair, log_index=index)
        for index, pair in enumerate([(1, 2), (2, 3), (4, 4)])
    ]
    assert values(flows.netted_daily_volume(transfers(*hops)).drop("day")) == [
        (1, 3, 30, 10)
    ]


def test_rolling_window_counts_sender_once_until_it_expires(transfers):
    transfers_df = transfers(
        transfer(1, 0),
        transfer(2, BLOCKS_PER_DAY),
        transfer(3, 9 * BLOCKS_PER_DAY, sender=5),
    )
    active_7d = [
        count
        for _, count in collect_by_day(
            activity.rolling_active_senders(transfers_df), "active_7d"
        )
    ]
    assert active_7d == [1] * 8 + [0, 1]


def test_sender_concentration_computes_top_share_and_gini(transfers):
    transfers_df = transfers(
        *[
            transfer(sender=sender, amount=amount)
            for sender, amount in enumerate([1, 1, 6])
        ]
    )
    actual = values(
        activity.sender_concentration(transfers_df, top=2),
        "senders",
        "top2_share",
        "gini",
    )
    assert actual == [pytest.approx((3, 7 / 8, 20 / 48))]


def test_spike_baseline_includes_inactive_days(transfers):
    days = [0, 1, 2, 3, 4, 5, 13, 14, 14]
    spikes_df = activity.activity_spikes(
        transfers(*[transfer(1, day * BLOCKS_PER_DAY) for day in days])
    )
    assert collect_by_day(spikes_df, "transfers", "baseline", "ratio") == [
        (15, 2, 0.5, 4.0)
    ]


def test_candles_follow_chain_order_and_token_decimals(swaps, watched):
    swaps_df = swaps(
        *[
            swap(9 - index, root=sqrt_price << 96, log_index=index)
            for index, sqrt_price in enumerate([2, 4, 1, 3])
        ]
    )
    candle = prices.compute_hourly_candles(swaps_df, watched).first()
    assert [price * 1e12 for price in candle[2:6]] == pytest.approx([4, 16, 1, 9])


def test_tick_carries_forward_across_midnight_and_inactive_days(swaps):
    swaps_df = swaps(
        swap(1, 12, tick=7),
        swap(2, 12, tick=100),
        swap(3, 2 * BLOCKS_PER_DAY + 6, tick=200),
    )
    actual = collect_by_day(
        prices.compute_time_weighted_ticks(swaps_df), "mean_tick", "swaps"
    )
    assert actual == [(1, 100, 2), (2, 100, 0), (3, 175, 1)]


def test_asof_price_uses_latest_priced_swap_at_or_before_block(spark, swaps):
    swaps_df = swaps(swap(1, 2), swap(2, 2, root=2**97), swap(3, 3, root=0))
    priced_df = prices.with_asof_price(
        spark.range(1, 5).toDF("block_number"), swaps_df, POOL
    )
    assert values(priced_df) == [(1, None, None), (2, 2, 4.0), (3, 2, 4.0), (4, 2, 4.0)]


def test_fees_are_truncated_after_daily_aggregation(swaps, watched):
    swaps_df = swaps(swap(1, amounts=(20_000, -1)), swap(2, amounts=(20_000, -1)))
    assert values(
        fees.compute_daily_fees(swaps_df, watched), "fees0_raw", "fees1_raw"
    ) == [(1, 0)]


def test_sandwich_requires_all_swaps_in_same_block(swaps):
    trades = [((10, -20), 1), ((5, -8), 2), ((-12, 20), 1)] * 2
    blocks = [1, 1, 1, 2, 2, 3]
    swaps_df = swaps(*[swap(tx, blocks[tx], *trade) for tx, trade in enumerate(trades)])
    assert values(
        patterns.find_sandwich_swaps(swaps_df), "tx_hash", "gain0_raw", "gain1_raw"
    ) == [(digest(1), 2, 0)]


def test_cyclic_arbitrage_excludes_split_routes(swaps, watched):
    other_pool = {"pool_address": hex_to_bytes(OTHER_POOL), "log_index": 1}
    swaps_df = swaps(
        swap(1), swap(1, amounts=(-6, 7), **other_pool), swap(2), swap(2, **other_pool)
    )
    gains = values(
        patterns.find_cyclic_arbitrage(swaps_df, watched), "tx_hash", "gain_raw"
    )
    assert gains == [(digest(1), 0), (digest(1), 1)]


def test_unmatched_rows_include_every_extra_duplicate(transfers):
    ours_df = transfers(transfer(1, 1), transfer(2, 2))
    duplicated_df = transfers(transfer(1, 1), transfer(3, 3)).withColumn(
        "copy", F.expr("explode(sequence(0, 25000))")
    )
    unmatched_counts_df = (
        reconcile.find_unmatched_rows(ours_df, duplicated_df).groupBy("side").count()
    )
    assert values(unmatched_counts_df) == [("ours", 1), ("theirs", 25_000)]


def test_ledger_gaps_count_only_rows_within_each_gap(spark, transfers):
    ledger_df = frame(
        spark,
        "block_load",
        [{"block_number": block, "load_table": "t"} for block in (2, 3, 6, 9)],
    )
    reference_df = transfers(*[transfer(1, block) for block in (1, 3, 4, 4, 5, 6, 10)])
    assert values(audit.find_ledger_gaps(ledger_df, "t", reference_df)) == [
        (4, 5, 2, 3),
        (7, 8, 2, 0),
    ]
