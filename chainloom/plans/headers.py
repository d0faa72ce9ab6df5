"""Batched header requests for blocks whose timestamps are not yet cached."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.amounts import integer_divide
from chainloom.functions.hexadecimal import as_quantity, format_hex
from chainloom.operators.ordered import with_row_number

HEADERS_PER_REQUEST = 100

# A single call in a JSON-RPC batch. `false` omits full transaction objects from the response.
_HEADER_REQUEST_TEMPLATE = (
    '{"jsonrpc":"2.0","id":%d,"method":"eth_getBlockByNumber","params":["%s",false]}'
)


def get_distinct_blocks(logs: DataFrame) -> DataFrame:
    """Return the distinct valid `block_number` values in raw or parsed logs."""
    return (
        logs.select(as_quantity(logs, "block_number").alias("block_number"))
        .dropna()
        .distinct()
    )


def get_uncached_blocks(logs: DataFrame, block_cache: DataFrame) -> DataFrame:
    """Return the blocks that have logs but no cached timestamp."""
    return get_distinct_blocks(logs).join(block_cache, "block_number", "left_anti")


def batch_blocks(blocks: DataFrame, size: int = HEADERS_PER_REQUEST) -> DataFrame:
    """Batch distinct blocks in ascending order, with up to `size` `numbers` per `batch_no`."""
    return (
        with_row_number(blocks, ["block_number"], "place")
        .groupBy(integer_divide(F.col("place"), size).alias("batch_no"))
        .agg(F.sort_array(F.collect_list("block_number")).alias("numbers"))
    )


def build_header_requests(
    blocks: DataFrame, size: int = HEADERS_PER_REQUEST
) -> DataFrame:
    """Build one JSON-RPC `payload` per batch of blocks. Each call's ID is its block number."""
    calls = F.transform(
        "numbers",
        lambda block: F.format_string(
            _HEADER_REQUEST_TEMPLATE, block, format_hex(block)
        ),
    )
    return batch_blocks(blocks, size).select(
        "batch_no",
        F.array_min("numbers").alias("first_block"),
        F.array_max("numbers").alias("last_block"),
        F.size("numbers").alias("blocks"),
        F.concat(F.lit("["), F.array_join(calls, ","), F.lit("]")).alias("payload"),
    )
