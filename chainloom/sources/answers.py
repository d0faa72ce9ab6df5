"""Parse a node's JSON-RPC responses, many of which are rejections, errors or truncated.

Bodies are parsed as variants rather than with `from_json`, which would accept an object for an
array and a number for a string, and would let one malformed item corrupt the other items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.functions import first_failed_check
from chainloom.functions.hexadecimal import parse_hash, parse_quantity
from chainloom.functions.utc import epoch_to_timestamp
from chainloom.operators.projections import evaluate_once
from chainloom.sources.log_files import NODE_LOG_SCHEMA, log_columns

OK, TOO_MANY_REQUESTS = 200, 429

# Nine hex digits of epoch seconds cover dates beyond the year 4000.
_TIMESTAMP_DIGITS = 9
_END_SENTINEL = "end of body"
_HEADER_ITEM_SCHEMA = (
    "struct<result: struct<number: variant, hash: variant, timestamp: variant>>"
)


def _with_parsed_items(
    responses_df: DataFrame, json_path: str, item_type: str
) -> DataFrame:
    """Add the array at `json_path` in the body as `items`, or a `failure` reason."""
    # The parser stops after the first value, so append a sentinel to detect trailing garbage.
    wrapped_body = F.concat(F.lit("["), "body", F.lit(f',"{_END_SENTINEL}"]'))
    parsed_df = responses_df.select(
        "*", evaluate_once(frame=F.try_parse_json(wrapped_body))
    ).select(
        *responses_df.columns,
        evaluate_once(
            complete=F.try_variant_get("frame", "$[1]", "string") == _END_SENTINEL,
            items=F.try_variant_get("frame", f"$[0]{json_path}", f"array<{item_type}>"),
        ),
    )
    status = F.col("http_status")
    failure = first_failed_check(
        {
            "no_answer": status.isNotNull(),
            "rate_limited": status != TOO_MANY_REQUESTS,
            "http_error": status == OK,
            "broken_body": F.col("complete"),
            "no_result": F.col("items").isNotNull(),
        }
    )
    return parsed_df.select(
        *responses_df.columns,
        failure.alias("failure"),
        F.when(failure.isNull(), F.col("items")).alias("items"),
    )


def parse_log_responses(responses_df: DataFrame) -> DataFrame:
    """Parse log responses, adding either the logs as `items` or a `failure` reason."""
    return _with_parsed_items(responses_df, ".result", NODE_LOG_SCHEMA.simpleString())


def extract_raw_logs(responses_df: DataFrame) -> DataFrame:
    """Explode parsed log responses into raw logs with a `position`. Each response is one batch."""
    items_df = responses_df.select(
        F.col("response_id").alias("batch_id"),
        F.col("received_at").alias("landed_at"),
        F.posexplode("items").alias("position", "item"),
    )
    return items_df.select(
        *log_columns(F.col("item")), "batch_id", "landed_at", "position"
    )


def parse_header_responses(responses_df: DataFrame) -> DataFrame:
    """Parse header responses, adding either `items` or a `failure` reason."""
    return _with_parsed_items(responses_df, "", _HEADER_ITEM_SCHEMA)


def explode_header_items(responses_df: DataFrame) -> DataFrame:
    """Explode header responses into one row per item, keeping one row for responses without items.

    `block_number`, `block_hash` and `block_time` come from the item's result, never from its id.
    Each is null if missing or malformed.
    """

    def get_string_field(field: str) -> Column:
        value = F.col(f"item.result.{field}")
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))

    response_columns = ["response_id", "received_at", "failure"]
    return (
        parse_header_responses(responses_df)
        .select(*response_columns, F.explode_outer("items").alias("item"))
        .select(
            *response_columns,
            evaluate_once(
                **{
                    name: get_string_field(name)
                    for name in ("number", "hash", "timestamp")
                }
            ),
        )
        .select(
            *response_columns,
            parse_quantity("number").alias("block_number"),
            parse_hash("hash").alias("block_hash"),
            parse_quantity("timestamp", _TIMESTAMP_DIGITS).alias("epoch_seconds"),
        )
        .withColumn("block_time", epoch_to_timestamp("epoch_seconds"))
    )
