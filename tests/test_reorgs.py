"""Tests for reorg rollback of the transfer and swap feeds with edge-case removed logs."""

import pytest
from chainloom.maintenance import jobs
from tests.support.results import settings, values
from tests.support.rows import (
    make_rpc_response,
    header,
    swap,
    make_swap_log,
    transfer,
    transfer_log,
    word,
    write_tables,
)


@pytest.fixture
def data_dir(tmp_path):
    # Synthetic reorg edge cases: duplicates, non-canonical keys, malformed logs, and a removed
    # log that belongs to the other feed.
    logs = [
        *[transfer_log(10, 2, removed=True)] * 2,
        transfer_log(
            10, 3, amount=7, transaction_hash=word(10).upper(), log_index="00"
        ),
        transfer_log(11, 2, removed=True),
        transfer_log(11, 4),
        transfer_log(11, 3, block_number=None),
        transfer_log(12, 2, removed=True, data="0x"),
        transfer_log(13, 2, removed=True, block_hash=None),
        transfer_log(14, 2, removed=True, transaction_hash=None),
        transfer_log(15, 2, removed=None),
        make_swap_log(15, 2, removed=True),
    ]
    return write_tables(
        tmp_path / "data",
        raw_logs=logs,
        header_responses=[make_rpc_response([header(2), header(3)])],
        erc20_transfers=[transfer(tx, 2) for tx in range(2000)],
        uniswap_v3_swaps=[swap(15, 2)],
    )


@pytest.mark.parametrize("broadcast_bytes", ["10MB", "-1"])
def test_rollback_applies_only_valid_removed_logs_from_same_feed(
    spark, data_dir, broadcast_bytes
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        changes_df = jobs.roll_back_reorgs(spark, data_dir)
        assert values(
            changes_df, "load_table", "tx_hash", "action", "block_number", "amount_raw"
        ) == [
            ("erc20_transfers", f"0x{word(10)}", "replace", 3, "7"),
            ("erc20_transfers", f"0x{word(11)}", "delete", None, None),
            ("uniswap_v3_swaps", f"0x{word(15)}", "delete", None, None),
        ]
