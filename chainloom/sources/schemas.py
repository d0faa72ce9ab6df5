"""Explicit schemas for the input tables. Schemas are never inferred from files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from chainloom.functions.amounts import AMOUNT

BYTES = BinaryType()
TEXT = StringType()
FLAG = BooleanType()
INT, LONG = IntegerType(), LongType()
DATE, TIME = DateType(), TimestampType()
USD = DecimalType(18, 2)


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base`, if given, followed by `columns`."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or ()), *new_fields])


def require_schema(df: DataFrame, expected: StructType) -> None:
    """Raise ValueError unless `df` has exactly the expected columns and types."""
    actual_fields = {field.simpleString() for field in df.schema}
    expected_fields = {field.simpleString() for field in expected}
    if actual_fields != expected_fields:
        raise ValueError(
            f"Missing columns: {sorted(expected_fields - actual_fields)}. Unexpected: {sorted(actual_fields - expected_fields)}."
        )


# Raw data from a node.

RAW_LOGS = schema(
    address=TEXT,
    topics=ArrayType(TEXT),
    data=TEXT,
    block_number=TEXT,
    block_hash=TEXT,
    transaction_hash=TEXT,
    log_index=TEXT,
    removed=FLAG,
    batch_id=LONG,
    landed_at=TIME,
)
LOG_REQUESTS = schema(address=TEXT, topic0=TEXT, from_block=LONG, to_block=LONG)
HEADER_RESPONSES = schema(
    response_id=LONG, received_at=TIME, http_status=INT, body=TEXT
)
LOG_RESPONSES = StructType([*LOG_REQUESTS, *HEADER_RESPONSES])
ASKED_HEADER_RESPONSES = schema(HEADER_RESPONSES, asked_blocks=ArrayType(LONG))

# Tables written by load jobs.

ERC20_TRANSFERS = schema(
    blockchain=TEXT,
    token_address=BYTES,
    tx_hash=BYTES,
    log_index=LONG,
    block_number=LONG,
    block_time=TIME,
    from_address=BYTES,
    to_address=BYTES,
    amount_raw=AMOUNT,
    amount_decimals=INT,
)
UNISWAP_V3_SWAPS = schema(
    pool_address=BYTES,
    tx_hash=BYTES,
    log_index=LONG,
    block_number=LONG,
    block_time=TIME,
    sender=BYTES,
    recipient=BYTES,
    amount0_raw=AMOUNT,
    amount1_raw=AMOUNT,
    sqrt_price_x96=AMOUNT,
    liquidity=AMOUNT,
    tick=INT,
)
BLOCK_CACHE = schema(block_number=LONG, block_time=TIME)
BLOCK_LOAD = schema(block_number=LONG, load_table=TEXT)

# Exports from an independent data provider.

TOKEN_TRANSFERS = schema(
    blockchain=TEXT,
    token_address=BYTES,
    tx_hash=BYTES,
    log_index=LONG,
    block_number=LONG,
    block_time=TIME,
    block_month=DATE,
    from_address=BYTES,
    to_address=BYTES,
    amount_raw=AMOUNT,
    amount_decimals=INT,
    loaded_at=TIME,
)
DEX_TRADES = schema(
    blockchain=TEXT,
    project=TEXT,
    token_pair=TEXT,
    tx_hash=BYTES,
    log_index=LONG,
    tx_from=BYTES,
    amount_usd=USD,
    block_time=TIME,
    block_month=DATE,
)
OWNER_LABELS = schema(
    address=BYTES, blockchain=TEXT, account_owner=TEXT, contract_name=TEXT
)
NAME_LABELS = schema(address=BYTES, name=TEXT)
FLAGGED_ADDRESSES = schema(address=BYTES, blockchain=TEXT, reason=TEXT)

# The user's watched tokens and pools, with their event ABIs.

_EVENT_INPUT_SCHEMA = schema(field_name=TEXT, abi_type=TEXT, is_indexed=FLAG)
_EVENT_SCHEMA = schema(
    event_name=TEXT, topic0=TEXT, inputs=ArrayType(_EVENT_INPUT_SCHEMA)
)
WATCHED_CONTRACTS = schema(
    address=BYTES,
    kind=TEXT,
    symbol=TEXT,
    decimals=INT,
    token0=BYTES,
    token1=BYTES,
    fee=INT,
    abi=ArrayType(_EVENT_SCHEMA),
)

SCHEMAS_BY_TABLE = {
    "raw_logs": RAW_LOGS,
    "log_responses": LOG_RESPONSES,
    "header_responses": HEADER_RESPONSES,
    "catch_up_log_responses": LOG_RESPONSES,
    "catch_up_header_responses": ASKED_HEADER_RESPONSES,
    "erc20_transfers": ERC20_TRANSFERS,
    "uniswap_v3_swaps": UNISWAP_V3_SWAPS,
    "block_cache": BLOCK_CACHE,
    "block_load": BLOCK_LOAD,
    "token_transfers": TOKEN_TRANSFERS,
    "dex_trades": DEX_TRADES,
    "owner_labels": OWNER_LABELS,
    "name_labels": NAME_LABELS,
    "flagged_addresses": FLAGGED_ADDRESSES,
    "watched_contracts": WATCHED_CONTRACTS,
}
