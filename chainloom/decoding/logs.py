"""Validate and decode the logs of a known event in a single pass, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.decoding.events import WORD_BITS, Event, Field
from chainloom.functions import ColumnOrName, first_failed_check
from chainloom.functions.hexadecimal import (
    WORD_BYTES,
    parse_address,
    address_literal,
    parse_log_data,
    parse_hash,
    hex_literal,
    parse_quantity,
)
from chainloom.functions.words import (
    fits_in_bits,
    has_sign_bit,
    word_to_address,
    word_at,
    word_to_decimal_string,
    word_to_long,
)
from chainloom.operators.dedup import min_row_per_key
from chainloom.operators.filters import all_of
from chainloom.operators.projections import evaluate_once
from chainloom.sources.schemas import RAW_LOGS
from chainloom.sources.store import EVENT_KEY

_MAX_BLOCK_NUMBER = 2**63 - 1


def is_event(event: Event, contract: str | None = None) -> Column:
    """Return a predicate matching an event's raw logs, optionally limited to one contract."""
    topic_matches = get_event_topic() == hex_literal(event.topic, WORD_BYTES)
    if contract is None:
        return topic_matches
    return (parse_address("address") == address_literal(contract)) & topic_matches


def is_in_block_range(first_block: int, last_block: int) -> Column:
    """Return a predicate matching raw logs in an inclusive block range."""
    return parse_quantity("block_number").between(first_block, last_block)


def filter_block_range(
    logs: DataFrame, first: Column | int = 0, last: int = _MAX_BLOCK_NUMBER
) -> DataFrame:
    """Filter raw logs to an inclusive block range, keeping those with an unparseable block number.

    Such logs could belong to any range, so every load sends them to quarantine. If an integer
    `block` column is present, the filter uses it so that the scan can skip files.
    """
    if "block" in logs.columns:
        return logs.filter(
            F.col("block").between(first, last) | F.col("block").isNull()
        )
    return logs.filter(
        F.coalesce(parse_quantity("block_number").between(first, last), F.lit(True))
    )


def get_event_topic() -> Column:
    """Return a raw log's event signature (topic 0) as bytes."""
    return parse_hash(F.get("topics", 0))


def pack_raw_log() -> Column:
    """Pack the unmodified raw log columns into a `log` struct for the quarantine table."""
    return F.struct(*RAW_LOGS.names).alias("log")


def parse_logs(
    logs: DataFrame,
    event: Event,
    contract: str | None = None,
    keep: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Decode each log of the event into its fields and a `violation` column (null if valid).

    Addresses and hashes are parsed to bytes. Wide integers remain 32-byte words until converted
    by `with_decimal_strings`. `keep` lists raw log columns to pass through.
    """
    parsed = _parse_hex_columns(
        logs.filter(is_event(event, contract)), len(event.indexed_fields), keep
    )
    return parsed.select(
        F.col("contract").alias(event.contract),
        *EVENT_KEY,
        "block_number",
        *[
            _decode_field(field, _word(event, field)).alias(field.name)
            for field in event.fields
        ],
        *parsed.columns[: len(keep)],
        _get_first_violation(event).alias("violation"),
    )


def get_valid_events(
    logs: DataFrame,
    event: Event,
    contract: str | None = None,
    keep: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return the rows from `parse_logs` that pass validation."""
    parsed = parse_logs(logs, event, contract, keep)
    return parsed.filter(F.col("violation").isNull()).drop("violation")


def get_invalid_logs(logs: DataFrame, events: Sequence[Event]) -> DataFrame:
    """Return `log`, `event` and `violation` for each invalid log of the given events."""
    topics = F.array(*[hex_literal(event.topic, WORD_BYTES) for event in events])
    event_index = F.array_position(topics, get_event_topic()).cast("int") - 1
    event_name = F.get(F.lit([event.name for event in events]), event_index)
    event_logs = logs.select("*", evaluate_once(event=event_name)).filter(
        F.isnotnull("event")
    )
    num_indexed_topics = max(len(event.indexed_fields) for event in events)
    parsed = _parse_hex_columns(
        event_logs, num_indexed_topics, [pack_raw_log(), "event"]
    )
    violation = F.coalesce(
        *[
            F.when(F.col("event") == event.name, _get_first_violation(event))
            for event in events
        ]
    )
    validated = parsed.select("log", "event", violation.alias("violation"))
    return validated.filter(F.col("violation").isNotNull())


def with_decimal_strings(events: DataFrame, event: Event) -> DataFrame:
    """Convert the wide integer fields of parsed events from words to exact decimal strings."""
    wide_fields = [field for field in event.fields if field.is_wide]
    return events.withColumns(
        {
            field.name: word_to_decimal_string(field.name, field.signed)
            for field in wide_fields
        }
    )


def dedup_events(
    events: DataFrame,
    event: Event,
    key: Sequence[str] = EVENT_KEY,
    arrival: str | None = None,
) -> DataFrame:
    """Deduplicate parsed events by key.

    If an `arrival` column is given, the earliest arrival is kept. Ties are broken by the lowest
    block number, contract and field values, with integers compared numerically.
    """
    order_by: list[ColumnOrName] = [
        name
        for name in (arrival, "block_number", event.contract)
        if name and name not in key
    ]
    for field in event.fields:
        if field.is_wide and field.signed:
            order_by.append(~has_sign_bit(field.name))
        order_by.append(field.name)
    return min_row_per_key(events, key, order_by)


def _parse_hex_columns(
    logs: DataFrame, num_indexed_topics: int, keep: Sequence[ColumnOrName]
) -> DataFrame:
    """Select the `keep` columns, followed by the hex columns parsed to bytes and integers."""
    topics = {
        f"topic{index}": parse_hash(F.get("topics", index))
        for index in range(1, num_indexed_topics + 1)
    }
    parsed_columns = evaluate_once(
        contract=parse_address("address"),
        tx_hash=parse_hash("transaction_hash"),
        log_index=parse_quantity("log_index"),
        block_number=parse_quantity("block_number"),
        topic_count=F.size("topics"),
        words=parse_log_data("data"),
        **topics,
    )
    return logs.select(*keep, parsed_columns)


def _word(event: Event, field: Field) -> Column:
    if field.indexed:
        return F.col(f"topic{event.indexed_fields.index(field) + 1}")
    return word_at("words", event.data_fields.index(field))


def _decode_field(field: Field, word: Column) -> Column:
    if field.is_address:
        return word_to_address(word)
    return word if field.is_wide else word_to_long(word).try_cast("int")


def _get_first_violation(event: Event) -> Column:
    def build_range_checks(fields: Sequence[Field]) -> list[Column]:
        return [
            fits_in_bits(_word(event, field), field.bits, field.signed)
            for field in fields
        ]

    topic_count_matches = F.col("topic_count") == len(event.indexed_fields) + 1
    narrow_fields = [field for field in event.data_fields if field.bits < WORD_BITS]
    return first_failed_check(
        {
            "address": F.isnotnull("contract"),
            "transaction_hash": F.isnotnull("tx_hash"),
            "block_number": F.isnotnull("block_number"),
            "log_index": F.isnotnull("log_index"),
            "topics": all_of(
                [topic_count_matches, *build_range_checks(event.indexed_fields)]
            ),
            "data": F.octet_length("words") >= len(event.data_fields) * WORD_BYTES,
            "width": all_of(build_range_checks(narrow_fields)),
        }
    )
