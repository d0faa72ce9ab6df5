"""Metadata-driven log decoding. Event ABIs are read from a table, so new events need no code.

Each ABI entry is first converted to a layout that holds every field's word position and valid
range. Logs are then joined to their layout, so one query plan handles any number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.decoding.events import ABI_TYPE_PATTERN, ADDRESS_BITS, WORD_BITS
from chainloom.decoding.logs import pack_raw_log
from chainloom.functions import first_failed_check
from chainloom.functions.hexadecimal import (
    WORD_BYTES,
    parse_address,
    parse_log_data,
    format_hex,
    parse_hash,
    parse_quantity,
)
from chainloom.functions.words import (
    invert_bits,
    low_bits_mask,
    word_to_address,
    word_at,
    word_to_decimal_string,
)
from chainloom.operators.dedup import min_row_per_key
from chainloom.operators.joins import lookup_join
from chainloom.operators.projections import evaluate_once, build_struct
from chainloom.workspace import stage


def build_event_layouts(contracts: DataFrame) -> DataFrame:
    """Build one layout per `contract` and `topic` from the first `abi` entry with that topic."""
    abi_entries = contracts.select(
        "address", F.posexplode("abi").alias("place", "entry")
    ).select(
        F.col("address").alias("contract"),
        parse_hash("entry.topic0").alias("topic"),
        "place",
        "entry.event_name",
        F.coalesce("entry.inputs", F.array()).alias("inputs"),
    )
    return min_row_per_key(abi_entries, ["contract", "topic"], ["place"]).select(
        "contract",
        "topic",
        "event_name",
        (_count_indexed(F.col("inputs")) + 1).alias("topic_count"),
        F.transform("inputs", _build_field_layout).alias("fields"),
    )


def match_logs_to_layouts(logs: DataFrame, layouts: DataFrame) -> DataFrame:
    """Inner-join logs to their layouts, adding `words` and a `violation` that is null if valid."""
    staged_layouts = stage(layouts, most_topics=F.max("topic_count"))
    topics = [
        parse_hash(F.get("topics", index))
        for index in range(staged_layouts.measures["most_topics"] or 1)
    ]
    parsed_columns = evaluate_once(
        contract=parse_address("address"),
        tx_hash=parse_hash("transaction_hash"),
        log_index=parse_quantity("log_index"),
        topic=topics[0],
        topic_words=F.concat(*[F.coalesce(topic, F.lit(b"")) for topic in topics]),
        data_words=parse_log_data("data"),
    )
    parsed_df = logs.select(
        pack_raw_log(), F.size("topics").alias("topics"), parsed_columns
    )
    topic_count = F.col("topic_count")
    has_complete_topics = F.octet_length("topic_words") == topic_count * WORD_BYTES
    violation = first_failed_check(
        {
            "transaction_hash": F.isnotnull("tx_hash"),
            "log_index": F.isnotnull("log_index"),
            "topics": (F.col("topics") == topic_count) & has_complete_topics,
            "data": F.octet_length("words") >= (F.size("fields") + 1) * WORD_BYTES,
            "width": F.forall("fields", _is_in_range),
        }
    )
    matched_df = lookup_join(parsed_df, staged_layouts, ["contract", "topic"], "inner")
    words_df = matched_df.select(
        "*", evaluate_once(words=F.concat("topic_words", "data_words"))
    )
    return words_df.withColumn("violation", violation)


def decode_field_values(matched_df: DataFrame) -> DataFrame:
    """Explode valid logs into one row per field, as a hex address or an exact decimal string."""
    valid_logs = matched_df.filter(F.isnull("violation")).withColumns(
        {"address": format_hex("contract"), "tx_hash": format_hex("tx_hash")}
    )
    id_columns = ["address", "tx_hash", "log_index", "event_name"]
    address = format_hex(word_to_address("word"))
    number = word_to_decimal_string("word", "signed")
    value = F.when(F.col("is_address"), address).otherwise(number)
    return (
        valid_logs.select(*id_columns, "words", F.inline("fields"))
        .withColumn("word", word_at("words", F.col("position")))
        .select(*id_columns, "field_name", value.alias("field_value"))
    )


def _count_indexed(inputs: Column) -> Column:
    return F.size(F.filter(inputs, lambda field: field.is_indexed))


def _build_field_layout(field: Column, place: Column) -> Column:
    """Build a struct of a field's position among the topic and data words and its type's bounds."""
    indexed_before = _count_indexed(F.slice("inputs", 1, place))
    data_position = _count_indexed(F.col("inputs")) + place - indexed_before
    base_type, width = (
        F.regexp_extract(field.abi_type, ABI_TYPE_PATTERN, group) for group in (1, 2)
    )
    is_address = field.abi_type == "address"
    is_signed = base_type == "int"
    bits = F.when(is_address, ADDRESS_BITS).when(
        base_type.isin("uint", "int"),
        F.coalesce(width.try_cast("int"), F.lit(WORD_BITS)),
    )
    max_value = F.when(
        bits.between(1, WORD_BITS), low_bits_mask(bits - is_signed.cast("int"))
    )
    return build_struct(
        field_name=field.field_name,
        position=F.when(field.is_indexed, indexed_before).otherwise(data_position) + 1,
        is_address=is_address,
        signed=is_signed,
        highest=max_value,
        lowest_negative=F.when(is_signed, invert_bits(max_value)),
    )


def _is_in_range(field: Column) -> Column:
    word = word_at("words", field.position)
    return (word <= field.highest) | (word >= field.lowest_negative)
