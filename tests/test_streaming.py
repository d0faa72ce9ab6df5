"""Check each stream against its reference SQL, with out-of-order rows and crashes at commit."""

import random
from contextlib import suppress
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chainloom.decoding.headers import stage_block_times
from chainloom.defaults import CHAIN, EXCHANGE, TOKEN
from chainloom.functions.hexadecimal import with_binary_as_hex
from chainloom.ingest.feeds import create_token_feed, create_watched_pools_feed
from chainloom.operators.labels import get_address_owners
from chainloom.sources.inputs import read_table, create_seeded_store
from chainloom.sources.store import (
    BLOCK_CACHE,
    LOAD_LEDGER,
    QUARANTINE,
    SWAPS,
    TRANSFERS,
    Store,
)
from chainloom.streaming.balances import BALANCES, BalanceStream
from chainloom.streaming.bursts import BURSTS, BurstStream
from chainloom.streaming.ingest import PENDING_LOGS, IngestStream, LogHeaderJoinStream
from chainloom.streaming.markets import PairVolumeStream, PoolStateStream
from chainloom.streaming.monitor import LandingMonitorStream
from chainloom.streaming.transfers import (
    AlertStream,
    DailyDashboardStream,
    NewSendersStream,
)
from tests.support.hostile import AdversarialTableGenerator
from tests.support.results import run_concurrently, get_selected_names, values
from tests.support.rows import (
    START_TIME,
    address,
    make_rpc_response,
    make_arrow_table,
    header,
    transfer,
    transfer_log,
    write_tables,
)
from tests.support.stops import Stopped, stopping_once_per_table


def ingest_stream(store, data_dir, feed=None):
    block_times = stage_block_times(
        read_table(store.spark, data_dir, "header_responses")
    )
    return IngestStream(store, feed or create_token_feed(), lambda events: block_times)


def swap_stream(store, data_dir):
    while not store.table(SWAPS).version:
        with suppress(Stopped):
            create_seeded_store(store.spark, data_dir, [SWAPS], store.root)
    watched_df = read_table(store.spark, data_dir, "watched_contracts")
    return ingest_stream(
        store, data_dir, create_watched_pools_feed(watched_df, SWAPS.name)
    )


def alert_stream(store, data_dir):
    owners_df = get_address_owners(
        read_table(store.spark, data_dir, "owner_labels"), CHAIN
    )
    return AlertStream(store, TOKEN, CHAIN, 5 * 10**10, owners_df)


ORDER_DEPENDENT_STREAMS = {
    "stream_ingest_transfers": ingest_stream,
    "stream_ingest_swaps": swap_stream,
}
ORDER_INDEPENDENT_STREAMS = {
    "stream_landing_monitor": lambda store, _: LandingMonitorStream(store),
    "stream_logs_with_headers": lambda store, _: LogHeaderJoinStream(store),
    "stream_balances_with_reorgs": lambda store, _: BalanceStream(store, TOKEN),
    "stream_daily_dashboard": lambda store, _: DailyDashboardStream(store, TOKEN),
    "stream_new_senders": lambda store, _: NewSendersStream(store, TOKEN, CHAIN),
    "stream_pool_state": lambda store, _: PoolStateStream(store),
    "stream_pair_volume": lambda store, _: PairVolumeStream(store, CHAIN, EXCHANGE),
    "stream_sender_bursts": lambda store, _: BurstStream(store, TOKEN),
    "stream_large_transfer_alerts": alert_stream,
}
STREAMS = ORDER_DEPENDENT_STREAMS | ORDER_INDEPENDENT_STREAMS


def deliver(stream, **tables):
    """Write one file per input and run the stream to completion, restarting on injected crashes."""
    input_dir = Path(stream.store.root, "inbox")
    for name in stream.inputs:
        (input_dir / name).mkdir(parents=True, exist_ok=True)
        file_index = len(list((input_dir / name).iterdir()))
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            input_dir / name / f"{file_index}.parquet",
        )
    while True:
        try:
            return stream.start(str(input_dir)).awaitTermination()
        except StreamingQueryException as exc:
            if Stopped.__name__ not in str(exc):
                raise


@pytest.fixture(scope="module")
def after_crashes(spark, request, tmp_path_factory):
    tables = AdversarialTableGenerator(seed=2).build()
    data_dir = write_tables(tmp_path_factory.mktemp("streamed"), **tables)

    def split_into_batches(rows, preserve_order):
        if preserve_order:
            cutoff = START_TIME + timedelta(days=22)
            return [
                [row for row in rows if (row["landed_at"] >= cutoff) == after_cutoff]
                for after_cutoff in (0, 1)
            ]
        shuffled = random.Random(0).sample(rows, len(rows))
        return [shuffled[::2], shuffled[1::2]]

    def run_stream(name):
        stream = STREAMS[name](Store(spark, f"{data_dir}/{name}"), data_dir)
        batches_by_table = {
            table: split_into_batches(tables[table], name in ORDER_DEPENDENT_STREAMS)
            for table in stream.inputs
        }
        for batch_index in (0, 1):
            deliver(
                stream,
                **{
                    table: batches[batch_index]
                    for table, batches in batches_by_table.items()
                },
            )
            assert crashes_by_store.pop(stream.store.root)
        return with_binary_as_hex(stream.result()).toArrow()

    with stopping_once_per_table() as crashes_by_store:
        return (
            run_concurrently(run_stream, get_selected_names(request, "after_crashes")),
            data_dir,
        )


def test_log_stays_pending_until_its_header_arrives(store):
    stream = LogHeaderJoinStream(store)
    deliver(stream, raw_logs=[transfer_log(1, 1), transfer_log(2, 2)])
    assert (stream.result().count(), store.read(PENDING_LOGS).count()) == (0, 2)
    deliver(stream, header_responses=[make_rpc_response([header(2)])])
    assert (stream.result().count(), store.read(PENDING_LOGS).count()) == (1, 1)


def test_removed_max_uint256_transfer_is_fully_reverted(store):
    stream = BalanceStream(store, TOKEN)
    max_amount_log = transfer_log(2, receiver=3, amount=2**256 - 1)
    deliver(stream, raw_logs=[transfer_log(1), max_amount_log])
    deliver(stream, raw_logs=[max_amount_log | {"removed": True}, transfer_log(1)])
    assert values(stream.result()) == [(address(1), -10), (address(2), 10)]
    assert values(store.read(BALANCES), "address") == [address(1), address(2)]
    assert values(store.table(BALANCES).written_since(1), "address") == [address(1)]


def test_ingest_stream_compacts_its_tables(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr("chainloom.sources.table.MAX_FOLDERS", 2)
    data_dir = write_tables(
        tmp_path, header_responses=[make_rpc_response(list(map(header, range(4))))]
    )
    stream = ingest_stream(store, data_dir)
    for block in range(4):
        deliver(
            stream, raw_logs=[transfer_log(block, block), transfer_log(block, data="")]
        )
    for spec in (TRANSFERS, BLOCK_CACHE, LOAD_LEDGER, QUARANTINE):
        assert len({Path(file).parent for file in store.read(spec).inputFiles()}) <= 2
        assert store.read(spec).count() == 4


def test_late_transfer_rewrites_only_its_own_week(store):
    stream = BurstStream(store, TOKEN)
    deliver(stream, erc20_transfers=[transfer(week, week * 168) for week in range(4)])
    deliver(stream, erc20_transfers=[transfer(9, 168)])
    assert values(store.table(BURSTS).written_since(1), "transfers") == [2]
    assert values(stream.result(), "transfers") == [1, 1, 1, 2]


def test_late_transfer_merges_bursts_across_week_boundary(store):
    def make_transfer_at(minutes):
        return transfer(
            minutes + 100, block_time=START_TIME + timedelta(days=2, minutes=minutes)
        )

    stream = BurstStream(store, TOKEN)
    deliver(
        stream,
        erc20_transfers=[
            make_transfer_at(-20),
            make_transfer_at(40),
            make_transfer_at(71),
        ],
    )
    assert values(stream.result(), "transfers") == [1, 1, 1]
    deliver(stream, erc20_transfers=[make_transfer_at(10)])
    assert values(stream.result(), "transfers", "total_sent") == [(1, 10), (3, 30)]
