"""Tests for SimulatedNode: point-in-time replay of recorded responses and its shuffle size."""

import json
from datetime import timedelta

from pyspark.sql import functions as F

from chainloom.defaults import TOKEN
from chainloom.ingest.node import REPLAY_REQUEST_POLICY
from chainloom.ingest.recorded_chain import SimulatedNode
from chainloom.plans.ranges import build_log_requests
from tests.support.exchanges import collect_exchanges
from tests.support.results import values
from tests.support.rows import START_TIME, make_rpc_response, frame, header

TOPIC = "0xab"


def day(offset):
    return (START_TIME + timedelta(days=offset)).date()


def make_log_response(response_id, day_offset, from_block, logs=(), status=200):
    """Build a synthetic log response for a ten-block range from (block number, data) pairs."""
    return make_rpc_response(
        {"result": [{"blockNumber": hex(block), "data": data} for block, data in logs]},
        response_id,
        address=TOKEN,
        topic0=TOPIC,
        from_block=from_block,
        to_block=from_block + 9,
        http_status=status,
        received_at=START_TIME + timedelta(days=day_offset),
    )


def make_recorded_responses(spark, log_responses, head):
    header_responses = [make_rpc_response([header(head)], asked_blocks=[head])]
    return (
        frame(spark, "catch_up_log_responses", log_responses),
        frame(spark, "catch_up_header_responses", header_responses),
    )


def summarize_responses(responses_df):
    """Return (HTTP status, log data, day received) for each request, in block order."""
    day_offset = (F.unix_seconds("received_at") - START_TIME.timestamp()) / 86_400
    return [
        (status, [log["data"] for log in json.loads(body)["result"]], received_day)
        for _, status, body, received_day in values(
            responses_df, "from_block", "http_status", "body", day_offset
        )
    ]


def test_does_not_shuffle_one_row_per_empty_block(spark, no_broadcasts):
    log_responses = [make_log_response(1, 0, 25, [(29, "a"), (31, "c"), (32, "b")])]
    node = SimulatedNode.before(
        day(1), *make_recorded_responses(spark, log_responses, head=9999)
    )
    requests_df = build_log_requests(spark, TOKEN, TOPIC, 0, 9999)
    responses_df = node.log_answers(requests_df, REPLAY_REQUEST_POLICY, retry=False)
    empty = (200, [], None)
    with_logs = [(200, ["a"], 0), (200, ["b", "c"], 0)]
    assert summarize_responses(responses_df) == [empty] * 2 + with_logs + [empty] * 996
    assert max(exchange.rows for exchange in collect_exchanges(responses_df)) < 2000


def test_replays_only_responses_received_before_each_cutoff_date(spark):
    log_responses = [
        make_log_response(5, 0, 0, [(3, "early")]),
        make_log_response(4, 1, 0, [(3, "lower id")]),
        make_log_response(4, 1, 0, [(3, "lower id")]),
        make_log_response(6, 0, 10, status=429),
        make_log_response(7, 1, 10, [(12, "retried")]),
        make_log_response(8, 0, 20, [(29, "overlap")]),
        make_log_response(9, 1, 29, [(29, "overlap")]),
    ]
    nodes = SimulatedNode.before_each(
        [day(1), day(2)], *make_recorded_responses(spark, log_responses, head=29)
    )
    requests_df = build_log_requests(spark, TOKEN, TOPIC, 0, 29)
    first_day, second_day = (
        summarize_responses(node.log_answers(requests_df, REPLAY_REQUEST_POLICY, True))
        for node in nodes
    )
    assert first_day == [(200, ["early"], 0), (None, [], None), (200, ["overlap"], 0)]
    assert second_day == [
        (200, ["lower id"], 1),
        (200, ["retried"], 1),
        (200, ["overlap"] * 2, 0),
    ]
    without_retry = summarize_responses(
        nodes[1].log_answers(requests_df, REPLAY_REQUEST_POLICY, retry=False)
    )
    assert [status for status, _, _ in without_retry] == [200, 429, 200]
