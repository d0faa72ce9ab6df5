"""Test fetching from a node: rate limiting, retries and resuming after failures."""

from dataclasses import replace
from unittest.mock import MagicMock
from urllib.error import HTTPError, URLError

import pyarrow as pa
import pytest

from chainloom.decoding.jobs import decode_transfers
from chainloom.defaults import TOKEN
from chainloom.ingest import node
from chainloom.ingest.batch import LoadReport
from chainloom.ingest.catch_up import CatchUpFailed, CatchUpReport, catch_up
from chainloom.ingest.feeds import create_pool_feed, create_token_feed
from chainloom.ingest.fetch import fetch_logs, land_logs
from chainloom.ingest.node import (
    REPLAY_REQUEST_POLICY,
    HttpTransport,
    LiveNode,
    RequestPolicy,
    ReplayNode,
)
from chainloom.operators import joins
from chainloom.sources.store import (
    FAILED_REQUESTS,
    LANDED_LOGS,
    LOAD_LEDGER,
    LOADED_TABLES,
    QUARANTINE,
    TRANSFERS,
)
from tests.support.results import settings, values
from tests.support.rows import make_rpc_response, frame, transfer_log
from tests.support.transport import RateLimitedStubTransport

NO_DELAY_PACE = RequestPolicy(interval=0, backoff=0, attempts=2)
# Dummy endpoint and API key; no requests are sent to this URL.
URL = "https://node.invalid/secret-key"


class FakeClock:
    """Fake `time` module whose clock advances only when `sleep` is called."""

    now = 0.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


def test_requests_are_throttled_and_back_off_after_429(monkeypatch):
    clock = FakeClock()
    statuses = iter([200, 429, 200, None])
    sent_at = []
    monkeypatch.setattr(node, "time", clock)

    def fake_transport(payload):
        sent_at.append(clock.now)
        return next(statuses), payload

    batches = [pa.record_batch({"payload": list(pair)}) for pair in ("ab", "cd")]
    responses = pa.Table.from_batches(
        node.send_throttled_requests(iter(batches), fake_transport, 0.1, 2.0)
    )
    assert sent_at == pytest.approx([0, 0.1, 2.1, 2.2])
    assert responses["body"].to_pylist() == list("abcd")


@pytest.mark.parametrize(
    "failure, expected",
    [
        (None, (200, "[]")),
        (HTTPError(URL, 429, "", None, None), (429, None)),
        (URLError("unreachable"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_transport_returns_errors_as_responses(monkeypatch, failure, expected):
    mock_urlopen = MagicMock(side_effect=failure)
    mock_urlopen.return_value.__enter__.return_value = MagicMock(
        status=200, read=lambda: b"[]"
    )
    monkeypatch.setattr(node, "urlopen", mock_urlopen)
    assert HttpTransport(URL)("{}") == expected
    assert "secret" not in repr(LiveNode(HttpTransport(URL)))


@pytest.mark.parametrize(
    "reply", [(502, None), (200, "<html>"), (200, "[]"), (200, '{"error":1}')]
)
def test_head_raises_on_invalid_response(reply):
    with pytest.raises(ConnectionError):
        LiveNode(lambda payload: reply).head(NO_DELAY_PACE)


def run_catch_up(store, transport, feed=None, **options):
    live_node = LiveNode(transport, connections=2)
    return catch_up(
        store,
        feed or create_token_feed(),
        live_node,
        NO_DELAY_PACE,
        **{"first_block": 0} | options
    )


def test_catch_up_handles_rate_limits_and_fails_until_all_blocks_are_fetched(
    store, tmp_path
):
    logs = [transfer_log(tx, block) for tx, block in enumerate([3, 3, 14, 25, 31])]
    transport = RateLimitedStubTransport(str(tmp_path), logs, head=27, failing_block=14)
    with pytest.raises(CatchUpFailed) as exc_info:
        run_catch_up(store, transport)
    assert exc_info.value.report == CatchUpReport(
        0, 27, skipped_blocks=0, unfetched_blocks=1
    )
    assert [store.table(table).version for table in LOADED_TABLES] == [0] * 4
    assert values(store.read(FAILED_REQUESTS), "from_block", "failure") == [
        (14, "http_error")
    ]

    report = run_catch_up(store, replace(transport, head=40, failing_block=None))
    assert report == CatchUpReport(0, 40, 0, loaded=LoadReport(5, 5, 0, 4, 4))
    assert values(store.read(TRANSFERS), "block_number") == [3, 3, 14, 25, 31]
    assert store.read(FAILED_REQUESTS).isEmpty()
    assert transport.asked_headers() == [[3, 14, 25, 31], [3, 25]]


def test_multi_batch_catch_up_stops_at_missing_header_and_resumes_on_next_run(
    store, tmp_path
):
    logs = [*map(transfer_log, (1, 2, 3), (4, 5, 11)), transfer_log(4, 6, data="")]
    transport = RateLimitedStubTransport(str(tmp_path), logs, head=11, missing_header=5)
    with pytest.raises(CatchUpFailed) as exc_info:
        run_catch_up(store, transport, blocks_per_load=5)
    report = exc_info.value.report
    assert (report.untimed_blocks, report.loaded.rows_inserted) == (1, 1)
    assert values(store.read(LOAD_LEDGER), "block_number") == [4]
    assert values(store.read(FAILED_REQUESTS), "from_block", "failure") == [
        (5, "no_header")
    ]

    report = run_catch_up(store, replace(transport, missing_header=None))
    assert (report.start_block, report.loaded.rows_inserted) == (4, 2)
    assert values(store.read(TRANSFERS), "block_number") == [4, 5, 11]
    assert values(store.read(QUARANTINE), "reason") == ["data"]


def test_catch_up_requires_first_block_reports_skipped_blocks_and_rejects_other_chains(
    store, tmp_path
):
    transport = RateLimitedStubTransport(str(tmp_path), [], head=500)
    with pytest.raises(ValueError, match="first block"):
        run_catch_up(store, transport, first_block=None)
    assert run_catch_up(store, transport, max_lookback=5) == CatchUpReport(
        495, 500, 495
    )
    for feed in (
        create_token_feed(chain="sidechain"),
        create_pool_feed(chain="sidechain"),
    ):
        with pytest.raises(ValueError, match="holds the chain 'ethereum'"):
            run_catch_up(store, transport, feed)


def test_fetch_logs_stages_only_non_empty_or_failed_responses(spark):
    # Synthetic responses, each recorded twice: 20 empty, 2 with malformed logs and 3 invalid.
    malformed_log_bodies = [{"result": [None]}, {"result": [{"data": "a"}] * 2}]
    bodies = (
        [{"result": []}] * 20
        + malformed_log_bodies
        + [{"result": None}, "<html>", None]
    )
    responses = [
        make_rpc_response(
            body, block, address=TOKEN, topic0="0xab", from_block=block, to_block=block
        )
        for block, body in enumerate(bodies)
    ]
    replay_node = ReplayNode(
        frame(spark, "log_responses", responses * 2),
        frame(spark, "header_responses", []),
    )
    fetched = fetch_logs(replay_node, replay_node.requests(), REPLAY_REQUEST_POLICY)
    logs = values(fetched.rows, "batch_id", "position", "data")
    assert logs == [(20, 0, None), (21, 0, "a"), (21, 1, "a")]
    assert (values(fetched.failed, "from_block"), fetched.failures) == ([22, 23, 24], 3)
    staged_df = spark.read.parquet(*fetched.rows.inputFiles())
    assert set(values(staged_df, "from_block")) == {20, 21, 22, 23, 24}


def test_block_time_join_skips_hot_key_detection_for_many_logs_in_few_blocks(
    spark, store, tmp_path, monkeypatch
):
    hot_keys_spy = MagicMock(wraps=joins.HotKeys)
    monkeypatch.setattr(joins, "HotKeys", hot_keys_spy)
    logs = [transfer_log(tx, block=3 + tx % 2) for tx in range(40)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        report = run_catch_up(
            store, RateLimitedStubTransport(str(tmp_path), logs * 2, head=29)
        )
    assert report.loaded == LoadReport(80, 40, 0, 2, 2)
    hot_keys_spy.assert_not_called()


def test_replay_lands_first_successful_response_per_request_idempotently(spark, store):
    def make_attempt(batch_id, from_block, body, **overrides):
        request = {
            "address": TOKEN,
            "topic0": "0xab",
            "from_block": from_block,
            "to_block": from_block + 9,
        }
        return make_rpc_response(body, batch_id, **request | overrides)

    attempts = [
        make_attempt(1, 0, {"result": [{"data": "refused"}]}, http_status=429),
        make_attempt(2, 0, '{"result": [{"data": "cut off"}'),
        make_attempt(
            3, 0, {"result": [{"data": "first"}, {"data": "second"}]}, topic0="0xAB"
        ),
        make_attempt(4, 0, {"result": [{"data": "again"}]}),
        make_attempt(5, 9, {"error": {"code": -32005}}),
        make_attempt(6, 18, {"result": []}),
    ]
    replay_node = ReplayNode(
        frame(spark, "log_responses", attempts), frame(spark, "header_responses", [])
    )
    for expected_count in (2, 0):
        assert (
            land_logs(store, replay_node, replay_node.requests(), REPLAY_REQUEST_POLICY)
            == expected_count
        )
    logs = values(store.read(LANDED_LOGS), "batch_id", "position", "data")
    assert logs == [(3, 0, "first"), (3, 1, "second")]
    assert values(store.read(FAILED_REQUESTS), "from_block", "failure") == [
        (9, "no_result")
    ]
