"""Test resume point calculation and RPC request planning."""

import json

import pytest

from chainloom.decoding.events import TRANSFER
from chainloom.defaults import TOKEN
from chainloom.plans.headers import build_header_requests
from chainloom.plans.ranges import (
    build_block_ranges,
    log_request_payload,
    build_log_requests,
    find_unfetched_ranges,
)
from chainloom.plans.resume import compute_catch_up_start, compute_resume_range
from tests.support.results import values
from tests.support.rows import make_rpc_response, frame


def test_lookback_limit_advances_start_block_and_reports_gap(spark):
    last_loaded_blocks = {"a": 950, "b": 900, "c": 899, "d": 500, "e": 1005}
    ledger_df = spark.createDataFrame(
        last_loaded_blocks.items(), "load_table string, block_number long"
    )
    block_times_df = spark.range(1001).toDF("block_number")
    actual = values(
        compute_resume_range(ledger_df, block_times_df, [*last_loaded_blocks, "f"])
    )
    expected = [(950, 0), (900, 0), (900, 0), (900, 399), (1005, 0), (900, 0)]
    assert [row[-2:] for row in actual] == expected


@pytest.mark.parametrize(
    "last, first, limit, start, skipped",
    [
        (None, 7, None, 7, 0),
        (None, 7, 100, 900, 893),
        (5, 7, None, 5, 0),
        (5, None, 100, 900, 894),
        (899, None, 100, 900, 0),
    ],
)
def test_catch_up_skips_blocks_only_with_lookback_limit(
    last, first, limit, start, skipped
):
    assert compute_catch_up_start(last, first, 1000, limit) == (start, skipped)


def test_block_ranges_cover_requested_interval(spark):
    assert values(build_block_ranges(spark, 0, 18, overlap=1)) == [
        (0, 9),
        (9, 18),
        (18, 27),
    ]
    assert build_block_ranges(spark, 30, 18).isEmpty()


def test_log_requests_are_disjoint_and_end_at_chain_head(spark):
    requests_df = build_log_requests(spark, TOKEN[2:].upper(), TRANSFER.topic, 5, 17)
    assert values(requests_df, "from_block", "to_block") == [(5, 14), (15, 17)]
    call = json.loads(
        requests_df.filter("from_block = 15").select(log_request_payload()).first()[0]
    )
    expected_filter = {
        "fromBlock": "0xf",
        "toBlock": "0x11",
        "address": TOKEN,
        "topics": [TRANSFER.topic],
    }
    assert (call["method"], call["params"]) == ("eth_getLogs", [expected_filter])


def test_header_requests_pack_sparse_blocks_into_full_batches(spark):
    requests_df = build_header_requests(
        spark.range(0, 5 * 10**12, 10**12).toDF("block_number"), size=2
    )
    assert values(requests_df, "batch_no", "blocks") == [(0, 2), (1, 2), (2, 1)]
    calls = json.loads(requests_df.filter("batch_no = 0").first().payload)
    assert [call["params"] for call in calls] == [["0x0", False], [hex(10**12), False]]


def test_successful_ranges_are_subtracted_from_failed_ranges_of_any_length(spark):
    attempts = [
        (0, 9, 200),
        (9, 18, 429),
        (19, 10**15, 502),
        (100, 109, 200),
        (50, 40, 502),
    ]
    responses = [
        make_rpc_response(
            {"result": []},
            http_status=status,
            address=TOKEN,
            topic0="0x",
            from_block=from_block,
            to_block=to_block,
        )
        for from_block, to_block, status in attempts
    ]
    unfetched_df = find_unfetched_ranges(frame(spark, "log_responses", responses))
    assert values(unfetched_df, "first_block", "last_block") == [
        (10, 99),
        (110, 10**15),
    ]
