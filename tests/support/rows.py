"""Builders for test input rows. All addresses, hashes and amounts are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chainloom.decoding.events import SWAP, TRANSFER
from chainloom.defaults import CHAIN, POOL, TOKEN
from chainloom.sources import schemas

START_TIME = datetime(2025, 11, 1, tzinfo=timezone.utc)


def hex_to_bytes(text):
    return bytes.fromhex(text.removeprefix("0x"))


def address(number):
    return number.to_bytes(20, "big")


def digest(number):
    return number.to_bytes(32, "big")


def word(value):
    return f"{value % 2**256:064x}"


def get_block_time(block):
    """Return a block's timestamp on the test chain, which produces one block per hour."""
    return START_TIME + timedelta(hours=block)


def make_raw_log(contract, topic, indexed, words, tx=1, block=1, index=0, **changes):
    return {
        "address": contract,
        "topics": [topic, *[f"0x{word(value)}" for value in indexed]],
        "data": "0x" + "".join(map(word, words)),
        "block_number": hex(block),
        "block_hash": f"0x{word(block)}",
        "transaction_hash": f"0x{word(tx)}",
        "log_index": hex(index),
        "removed": False,
        "batch_id": 1,
        "landed_at": START_TIME,
    } | changes


def transfer_log(tx=1, block=1, sender=1, receiver=2, amount=10, **changes):
    return make_raw_log(
        TOKEN, TRANSFER.topic, [sender, receiver], [amount], tx, block, **changes
    )


def make_swap_log(tx=1, block=1, words=(5, -7, 2**96, 100, -3), **changes):
    return make_raw_log(POOL, SWAP.topic, [1, 2], words, tx, block, **changes)


def header(block, **changes):
    epoch_seconds = int(get_block_time(block).timestamp())
    result = {
        "number": hex(block),
        "hash": f"0x{word(block)}",
        "timestamp": hex(epoch_seconds),
    }
    return {"jsonrpc": "2.0", "id": block, "result": result | changes}


def make_rpc_response(body, response_id=1, **changes):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    row = {
        "response_id": response_id,
        "received_at": START_TIME,
        "http_status": 200,
        "body": text,
    }
    return row | changes


def transfer(tx=1, block=1, sender=1, receiver=2, amount=10, **changes):
    """Build a transfer row with the columns of both the store and provider schemas."""
    row = {
        "blockchain": CHAIN,
        "token_address": hex_to_bytes(TOKEN),
        "tx_hash": digest(tx),
        "log_index": 0,
        "block_number": block,
        "block_time": get_block_time(block),
        "from_address": address(sender),
        "to_address": address(receiver),
        "amount_raw": Decimal(amount),
        "amount_decimals": 6,
        "loaded_at": START_TIME,
    } | changes
    return {"block_month": row["block_time"].date().replace(day=1)} | row


def swap(tx=1, block=1, amounts=(5, -7), recipient=1, root=2**96, **changes):
    return {
        "pool_address": hex_to_bytes(POOL),
        "tx_hash": digest(tx),
        "log_index": 0,
        "block_number": block,
        "block_time": get_block_time(block),
        "sender": address(9),
        "recipient": address(recipient),
        "amount0_raw": Decimal(amounts[0]),
        "amount1_raw": Decimal(amounts[1]),
        "sqrt_price_x96": Decimal(root),
        "liquidity": Decimal(100),
        "tick": 0,
    } | changes


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schemas.SCHEMAS_BY_TABLE[table_name])
    )


def frame(spark, table_name, rows):
    """Create a DataFrame from `rows` using the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.SCHEMAS_BY_TABLE[table_name]
    )


def write_tables(data_dir, **tables):
    """Write every input table to `data_dir` as Parquet; omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for table_name in schemas.SCHEMAS_BY_TABLE:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            f"{data_dir}/{table_name}.parquet",
        )
    return str(data_dir)
