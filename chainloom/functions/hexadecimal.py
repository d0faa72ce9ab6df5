"""Conversions between a node's hex strings and bytes or integers.

Input is case-insensitive, may have a `0x` prefix and is never trimmed. Malformed input parses to
null; without validation, `unhex` would pad odd-length input and `conv` would stop at the first
invalid digit. Validation uses length checks and `unhex`, which is several times faster than a regex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chainloom.functions import ColumnOrName, as_column

ADDRESS_BYTES = 20
WORD_BYTES = 32

# The maximum number of hex digits guaranteed to fit in a signed 64-bit integer.
MAX_QUANTITY_DIGITS = 15


def hex_literal(text: str, num_bytes: int) -> Column:
    """Return a binary literal. Raises ValueError unless `text` is valid hex of `num_bytes` bytes."""
    value = bytes.fromhex(text.lower().removeprefix("0x"))
    if len(value) != num_bytes:
        raise ValueError(f"Expected {2 * num_bytes} hex digits, got {text!r}.")
    return F.lit(value)


def address_literal(text: str) -> Column:
    """Return an address literal for comparison with binary columns."""
    return hex_literal(text, ADDRESS_BYTES)


def strip_hex_prefix(text: ColumnOrName) -> Column:
    """Remove the `0x` or `0X` prefix, if present."""
    return F.substr(text, _prefix_length(text) + 1)


def parse_address(text: ColumnOrName) -> Column:
    """Parse a hex address to 20 bytes."""
    return _parse_fixed_bytes(text, ADDRESS_BYTES)


def parse_hash(text: ColumnOrName) -> Column:
    """Parse a hex hash or topic to 32 bytes."""
    return _parse_fixed_bytes(text, WORD_BYTES)


def parse_log_data(text: ColumnOrName) -> Column:
    """Parse a log's data to bytes. Its length must be a multiple of the word size."""
    is_word_aligned = F.octet_length(text) % (2 * WORD_BYTES) == _prefix_length(text)
    return F.when(is_word_aligned, F.unhex(strip_hex_prefix(text)))


def parse_quantity(text: ColumnOrName, max_digits: int = MAX_QUANTITY_DIGITS) -> Column:
    """Parse a block number or index to a long. Input is always base 16, so '100' is 256."""
    digits = strip_hex_prefix(text)
    valid_digits = F.when(F.octet_length(digits) <= max_digits, F.hex(F.unhex(digits)))
    return F.conv(valid_digits, 16, 10).cast("long")


def as_quantity(df: DataFrame, column: str) -> Column:
    """Like `parse_quantity`, but also accept a column that already holds integers."""
    is_string = isinstance(df.schema[column].dataType, StringType)
    return parse_quantity(column) if is_string else F.col(column).cast("long")


def format_hex(value: ColumnOrName) -> Column:
    """Format bytes or an integer as `0x`-prefixed lowercase hex. Integers are not zero-padded."""
    return F.concat(F.lit("0x"), F.lower(F.hex(value)))


def with_binary_as_hex(df: DataFrame) -> DataFrame:
    """Format all binary columns as hex. Apply this last, since hex doubles their shuffle size."""
    binary_columns = [name for name, dtype in df.dtypes if dtype == "binary"]
    return df.withColumns({name: format_hex(name) for name in binary_columns})


def _prefix_length(text: ColumnOrName) -> Column:
    return F.when(F.substring(text, 1, 2).isin("0x", "0X"), 2).otherwise(0)


def _parse_fixed_bytes(text: ColumnOrName, num_bytes: int) -> Column:
    num_digits = 2 * num_bytes
    has_valid_length = F.octet_length(text) - _prefix_length(text) == num_digits
    # Cast to binary so that substring does not have to count characters first.
    return F.when(
        has_valid_length,
        F.unhex(F.substring(as_column(text).cast("binary"), -num_digits, num_digits)),
    )
