"""Test loading of landed logs: written output, reruns and interrupted runs."""

from dataclasses import replace

import pytest

from chainloom.decoding.headers import stage_block_times
from chainloom.defaults import TOKEN
from chainloom.functions.hexadecimal import parse_quantity
from chainloom.ingest.feeds import create_token_feed
from chainloom.ingest.strict import REJECTED_DELIVERIES, load_deliveries_all_or_nothing
from chainloom.maintenance.reorgs import roll_back
from chainloom.sources.store import (
    BLOCK_CACHE,
    LOAD_LEDGER,
    TRANSFERS,
)
from chainloom.sources.table import Table
from chainloom.tokens.jobs import netted_daily_volume
from tests.support.results import values
from tests.support.rows import (
    make_rpc_response,
    digest,
    frame,
    header,
    transfer,
    transfer_log,
)

# Block 4 has no header, and block 2000 is almost three months after the others.
BLOCKS_WITH_HEADERS = [1, 2, 3, 5, 6, 2000]


@pytest.fixture(scope="module")
def times(spark):
    responses_df = frame(
        spark,
        "header_responses",
        [make_rpc_response(list(map(header, BLOCKS_WITH_HEADERS)))],
    )
    return stage_block_times(responses_df).rows


def read_block_numbers(store, table):
    return values(store.read(table), "block_number")


def test_rejected_delivery_writes_only_rejection_reasons(spark, store, times):
    deliveries = {
        1: [transfer_log(1, 1), transfer_log(2, 4), transfer_log(3, 1, data="0x1")],
        2: [transfer_log(1, 5), transfer_log(1, 5)],
        3: [transfer_log(1, 3), transfer_log(4, 3)],
    }
    logs = [
        log | {"batch_id": batch_id}
        for batch_id, batch in deliveries.items()
        for log in batch
    ]
    report = load_deliveries_all_or_nothing(
        store, create_token_feed(), frame(spark, "raw_logs", logs), times
    )
    assert values(report) == [
        (1, "refused", 3, 0),
        (2, "loaded", 2, 1),
        (3, "loaded", 2, 1),
    ]
    assert [
        read_block_numbers(store, table)
        for table in (TRANSFERS, BLOCK_CACHE, LOAD_LEDGER)
    ] == [[3, 5]] * 3
    rejections = values(store.read(REJECTED_DELIVERIES), "batch_id", "reasons")
    assert rejections == [(1, ["data", "untimed"])]
