"""Jobs that show each column conversion next to its input. Invalid input produces null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.decoding.events import ADDRESS_BITS, SWAP, TRANSFER, Event
from chainloom.decoding.logs import is_event
from chainloom.functions import hexadecimal, utc, words
from chainloom.functions.hexadecimal import WORD_BYTES, with_binary_as_hex
from chainloom.operators.projections import evaluate_once
from chainloom.sources.answers import explode_header_items
from chainloom.sources.inputs import read_table


def address_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's contract address in raw and parsed form."""
    logs = read_table(spark, data_dir, "raw_logs")
    return with_binary_as_hex(
        logs.select("address", hexadecimal.parse_address("address").alias("stored"))
    )


def hash_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's transaction hash in raw and parsed form."""
    parsed = hexadecimal.parse_hash("transaction_hash").alias("stored")
    return with_binary_as_hex(
        read_table(spark, data_dir, "raw_logs").select("transaction_hash", parsed)
    )


def parse_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's block number as a hex string and as an integer."""
    number = hexadecimal.parse_quantity("block_number").alias("number")
    return read_table(spark, data_dir, "raw_logs").select("block_number", number)


def format_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored transfer's block number, transaction hash and log index as RPC hex."""
    hex_columns = [
        hexadecimal.format_hex(name).alias(name)
        for name in ("block_number", "tx_hash", "log_index")
    ]
    return read_table(spark, data_dir, "erc20_transfers").select(*hex_columns)


def topic_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode an address from every topic of each log except the first topic."""
    logs = read_table(spark, data_dir, "raw_logs")
    topics = logs.select(F.posexplode("topics").alias("position", "topic"))
    word = hexadecimal.parse_hash("topic")
    address = F.when(
        words.fits_in_bits(word, ADDRESS_BITS, signed=False),
        words.word_to_address(word),
    )
    return with_binary_as_hex(
        topics.filter(F.col("position") > 0).withColumn("address", address)
    )


def unsigned_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the first data word of each transfer log as an unsigned integer."""
    return _decode_first_data_words(read_table(spark, data_dir, "raw_logs"), TRANSFER)


def signed_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the first data word of each swap log as a signed integer."""
    return _decode_first_data_words(read_table(spark, data_dir, "raw_logs"), SWAP)


def epoch_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch seconds and UTC timestamp of each header in the RPC responses."""
    items = explode_header_items(read_table(spark, data_dir, "header_responses"))
    return items.select("epoch_seconds", "block_time").dropna()


def day_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cached block with the UTC date that reports group it by."""
    return read_table(spark, data_dir, "block_cache").withColumn(
        "day", utc.day_bucket()
    )


def _decode_first_data_words(logs: DataFrame, event: Event) -> DataFrame:
    word = words.word_at(hexadecimal.parse_log_data("data"), 0)
    valid_words = (
        logs.filter(is_event(event))
        .select(evaluate_once(word=word))
        .filter(F.octet_length("word") == WORD_BYTES)
    )
    return with_binary_as_hex(
        valid_words.withColumn(
            "value", words.word_to_decimal_string("word", event.data_fields[0].signed)
        )
    )
