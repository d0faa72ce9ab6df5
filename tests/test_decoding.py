"""Tests for validating and decoding logs and RPC responses. Malformed input is intentional."""

import json
from datetime import date, timedelta

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from chainloom.decoding import jobs, repeats, totals
from chainloom.decoding.events import SWAP, TRANSFER, Event, Field
from chainloom.decoding.headers import INVALID_HEADER_RESPONSES, block_times
from chainloom.decoding.logs import (
    dedup_events,
    get_invalid_logs,
    get_valid_events,
    with_decimal_strings,
)
from chainloom.defaults import POOL, TOKEN
from chainloom.sources.log_files import UNREADABLE_LINES, scan_log_files
from chainloom.sources.store import QUARANTINE
from tests.support.hostile import OTHER_TOPIC, make_watch_list
from tests.support.results import get_final_plan, values
from tests.support.rows import (
    START_TIME,
    address,
    make_rpc_response,
    frame,
    header,
    make_raw_log,
    make_swap_log,
    transfer_log,
    word,
    write_tables,
)


def test_invalid_logs_report_first_violation(spark):
    cases = [
        ("address", transfer_log(address=TOKEN[:-1], data=None)),
        ("transaction_hash", transfer_log(transaction_hash=None, log_index="")),
        ("block_number", transfer_log(block_number="0x" + "1" * 16)),
        ("log_index", transfer_log(log_index="0x")),
        ("topics", make_raw_log(TOKEN, TRANSFER.topic, [1, 2, 3], [])),
        ("topics", transfer_log(sender=2**160)),
        ("data", transfer_log(data="0x")),
        ("data", transfer_log(data=word(1) + "00")),
        ("data", make_swap_log(words=[1, 2, 3, 4])),
        ("width", make_swap_log(words=[1, 2, 2**160, 4, 5])),
        ("width", make_swap_log(words=[1, 2, 3, 2**128, 5])),
        ("width", make_swap_log(words=[1, 2, 3, 4, 2**24 - 1])),
    ]
    invalid_logs = [log | {"batch_id": index} for index, (_, log) in enumerate(cases)]
    unflagged_logs = [
        transfer_log(),
        make_swap_log(removed=True),
        make_raw_log("", OTHER_TOPIC, [], []),
    ]
    invalid_df = get_invalid_logs(
        frame(spark, "raw_logs", invalid_logs + unflagged_logs), [TRANSFER, SWAP]
    )
    assert [
        violation for _, violation in values(invalid_df, "log.batch_id", "violation")
    ] == [violation for violation, _ in cases]


def test_decodes_signed_and_boundary_swap_values(spark):
    boundary_values = [-(2**255), 2**255 - 1, 2**160 - 1, 2**128 - 1]
    logs_df = frame(
        spark, "raw_logs", [make_swap_log(words=[*boundary_values, -887272, 99])]
    )
    decoded_df = with_decimal_strings(get_valid_events(logs_df, SWAP), SWAP)
    actual = values(decoded_df, *[field.name for field in SWAP.fields])
    assert actual == [(address(1), address(2), *map(str, boundary_values), -887272)]


def test_dedup_compares_swap_versions_by_signed_value(spark):
    logs = [make_swap_log(words=[amount, 0, 1, 1, 0]) for amount in (3, -2, -10, 0)]
    deduped_df = dedup_events(
        get_valid_events(frame(spark, "raw_logs", logs), SWAP), SWAP
    )
    assert values(with_decimal_strings(deduped_df, SWAP), "amount0_raw") == ["-10"]


def test_decodes_custom_event_from_its_definition(spark):
    fields = (
        Field("delta", "int128"),
        Field("tick", "int24", True),
        Field("payer", "address"),
    )
    event = Event("moved", OTHER_TOPIC, "pool", fields)
    logs_df = frame(spark, "raw_logs", [make_raw_log(POOL, OTHER_TOPIC, [-5], [-6, 7])])
    decoded_df = with_decimal_strings(get_valid_events(logs_df, event), event)
    assert values(decoded_df, "delta", "tick", "payer") == [("-6", -5, address(7))]


@pytest.mark.parametrize("abi_type", ["bytes32", "uint0", "int257", "address8"])
def test_rejects_unsupported_abi_types(abi_type):
    with pytest.raises(ValueError, match="unsupported"):
        Field("value", abi_type)


def test_quarantines_entire_log_when_field_exceeds_abi_width(spark, store, tmp_path):
    logs = [
        make_raw_log(POOL, OTHER_TOPIC, [-5], [delta, 7])
        for delta in (-(2**127), 2**127)
    ]
    data_dir = write_tables(
        tmp_path, raw_logs=logs, watched_contracts=make_watch_list()
    )
    fields = values(
        jobs.decode_events(spark, data_dir, store.root), "field_name", "field_value"
    )
    assert fields == [
        ("delta", str(-(2**127))),
        ("payer", "0x" + address(7).hex()),
        ("tick", "-5"),
    ]
    assert values(store.read(QUARANTINE), "reason", "log.data") == [
        ("width", logs[1]["data"])
    ]


def test_validate_logs_is_idempotent(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_logs=[transfer_log(data=None)] * 2 + [transfer_log()]
    )
    for _ in range(2):
        assert jobs.validate_logs(spark, data_dir, store.root).count() == 2
    assert values(store.read(QUARANTINE), "reason") == ["data", "data"]


def test_decoding_plan_has_no_python_udf_or_shuffle(spark, tmp_path):
    plan = get_final_plan(
        jobs.decode_swaps(spark, write_tables(tmp_path, raw_logs=[make_swap_log()]))
    )
    assert "Python" not in plan and "Exchange" not in plan and "block_hash" not in plan


def test_block_times_skips_invalid_responses_and_malformed_items(
    spark, store, tmp_path
):
    malformed_items = [
        None,
        7,
        {"result": None},
        header(2, number=2),
        header(3, timestamp="f" * 10),
    ]
    responses = [
        make_rpc_response([header(1) | {"id": 99}, *malformed_items], 1),
        make_rpc_response(json.dumps([header(4)])[:-1], 2),
        make_rpc_response(json.dumps([header(5)]) + "]", 3),
        make_rpc_response(header(6), 4),
        make_rpc_response([header(7)], 5, http_status=429),
        make_rpc_response([header(8)], 6),
    ]
    block_times_df = jobs.block_times(
        spark, write_tables(tmp_path, header_responses=responses), store.root
    )
    assert values(block_times_df, "block_number") == [1, 8]
    expected_reasons = [
        "unusable_item",
        "broken_body",
        "broken_body",
        "no_result",
        "rate_limited",
    ]
    invalid_responses = values(
        store.read(INVALID_HEADER_RESPONSES), "response_id", "reason"
    )
    assert invalid_responses == list(enumerate(expected_reasons, start=1))


def test_block_times_prefers_latest_response_then_max_timestamp(spark):
    later_headers = [header(1, timestamp="0x5"), header(1, timestamp="0x6")]
    responses = [
        make_rpc_response([header(1)], 2),
        make_rpc_response(
            later_headers, 1, received_at=START_TIME + timedelta(seconds=1)
        ),
    ]
    block_times_df = block_times(frame(spark, "header_responses", responses))
    assert values(block_times_df, F.unix_seconds("block_time")) == [6]


def test_quarantines_malformed_json_lines(spark, store, tmp_path):
    valid_line = json.dumps({"address": TOKEN, "logIndex": "0x1"})
    malformed_lines = [
        valid_line[:-3],
        valid_line + valid_line,
        '{"topics": 5}',
        "[1]",
        "null",
    ]
    for subdir, lines in {
        "a": [valid_line, "", *malformed_lines],
        "b/c": [valid_line],
    }.items():
        (tmp_path / "landing" / subdir).mkdir(parents=True)
        (tmp_path / "landing" / subdir / "logs.json").write_text("\n".join(lines))
    logs_df = scan_log_files(spark, str(tmp_path / "landing"), F.lit(True), store.root)
    assert values(logs_df, "log_index") == ["0x1", "0x1"]
    assert values(store.read(UNREADABLE_LINES), "line") == sorted(malformed_lines)


def test_removed_log_invalidates_transfer_only_in_same_block(spark):
    logs = [
        transfer_log(
            tx=1, block=6, removed=True, landed_at=START_TIME - timedelta(days=1)
        ),
        transfer_log(tx=1, block=6),
        transfer_log(tx=1, block=5, removed=None),
        transfer_log(tx=2, block=7, removed=True),
    ]
    assert values(
        repeats.get_canonical_transfers(frame(spark, "raw_logs", logs), TOKEN),
        "block_number",
    ) == [5]


def test_daily_volume_raises_on_overflow_only_for_returned_days(spark):
    logs_df = frame(
        spark, "raw_logs", [transfer_log(1, 1, amount=10**38), transfer_log(2, 30)]
    )
    block_times_df = block_times(
        frame(spark, "header_responses", [make_rpc_response([header(1), header(30)])])
    )
    latest_day_df = totals.compute_daily_volume_from_logs(
        logs_df, block_times_df, TOKEN, START_TIME.date(), days=1
    )
    assert values(latest_day_df) == [(date(2025, 11, 2), 10)]
    with pytest.raises(ArithmeticException):
        totals.compute_daily_volume_from_logs(
            logs_df, block_times_df, TOKEN, START_TIME.date(), days=2
        ).collect()


def test_logs_to_daily_volume_writes_no_parquet(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "parquet")
    data_dir = write_tables(
        tmp_path,
        raw_logs=[transfer_log()],
        header_responses=[make_rpc_response([header(1)])],
    )
    assert values(jobs.logs_to_daily_volume(spark, data_dir)) == [
        (START_TIME.date(), 10)
    ]
