"""Column expressions for the 32-byte big-endian ABI words that encode event fields.

Words stay binary for as long as possible. Binary ordering matches unsigned integer ordering, so
range checks, min and max need no arithmetic, and values of any width pass through without overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainloom.functions import ColumnOrName, as_column
from chainloom.functions.hexadecimal import ADDRESS_BYTES, WORD_BYTES

# A word fits in three 26-digit limbs, and a limb multiplied by 2^32 still fits in a decimal.
_PLACE_DIGITS = 26
_CHUNK_BYTES = 4


def word_literal(value: int) -> Column:
    """Return a word literal for `value`, using two's complement if it is negative."""
    return F.lit(_encode_word(value))


def word_at(data: ColumnOrName, index: Column | int) -> Column:
    """Return the word at a zero-based index in a log's data bytes."""
    return F.substring(data, index * WORD_BYTES + 1, WORD_BYTES)


def word_to_address(word: ColumnOrName) -> Column:
    """Extract the address from the last 20 bytes of a word."""
    return F.substring(word, -ADDRESS_BYTES, ADDRESS_BYTES)


def has_sign_bit(word: ColumnOrName) -> Column:
    """Return whether the word is negative when interpreted as a signed integer."""
    return as_column(word) >= word_literal(2**255)


def fits_in_bits(word: ColumnOrName, bits: int, signed: bool) -> Column:
    """Return whether the word is a zero- or sign-extended integer of `bits` bits."""
    word = as_column(word)
    if not signed:
        return word <= word_literal(2**bits - 1)
    return (word < word_literal(2 ** (bits - 1))) | (
        word >= word_literal(-(2 ** (bits - 1)))
    )


def low_bits_mask(bits: Column) -> Column:
    """Return a word with only the lowest `bits` bits set, where the width can vary by row."""
    leading_digit = F.get(F.lit(["0", "1", "3", "7"]), bits % 4)
    hex_digits = F.concat(leading_digit, F.repeat(F.lit("f"), F.shiftright(bits, 2)))
    return F.substring(
        F.unhex(F.lpad(hex_digits, 2 * WORD_BYTES + 2, "0")), -WORD_BYTES, WORD_BYTES
    )


def invert_bits(word: ColumnOrName) -> Column:
    """Return the bitwise NOT of a word."""
    return F.unhex(F.translate(F.hex(word), "0123456789ABCDEF", "FEDCBA9876543210"))


def word_to_long(word: ColumnOrName) -> Column:
    """Convert a word to a long, assuming its value fits in a signed 64-bit integer."""
    return F.conv(F.hex(F.substring(word, -8, 8)), 16, -10).cast("long")


def word_to_decimal_string(column: str, signed: bool | str = False) -> Column:
    """Convert a column of words to exact decimal strings, with a minus sign if signed and negative.

    `signed` may be the name of a boolean column. Nearly all real values fit in 64 or 127 bits and
    take one of two fast paths. The expression is written in SQL, which is much faster to build
    at this size.
    """
    word = f"`{column}`"

    def build_range_check(bits: int) -> str:
        max_hex = _encode_word(2**bits - 1).hex()
        min_hex = _encode_word(-(2**bits)).hex()
        return f"{word} <= X'{max_hex}' OR {signed} AND {word} >= X'{min_hex}'"

    upper = f"cast({_slice_to_decimal(word, -16, 8, signed=True)} AS decimal(19, 0))"
    lower = f"cast({_slice_to_decimal(word, -8, 8)} AS decimal(20, 0))"
    is_negative = f"({signed} AND {word} >= X'80')"
    return F.expr(f"""CASE
        WHEN {build_range_check(63)} THEN {_slice_to_decimal(word, -8, 8, signed=True)}
        WHEN {build_range_check(126)} THEN string({upper} * {2**64} + {lower})
        ELSE if({is_negative}, '-', '') || {_magnitude_to_decimal(word, is_negative)}
    END""")


def _encode_word(value: int) -> bytes:
    return value.to_bytes(WORD_BYTES, "big", signed=value < 0)


def _slice_to_decimal(
    word: str, start: str | int, num_bytes: int, signed: bool = False
) -> str:
    """Build SQL that converts up to eight bytes of a word to a decimal string."""
    return f"conv(hex(substring({word}, {start}, {num_bytes})), 16, {-10 if signed else 10})"


def _magnitude_to_decimal(word: str, is_negative: str) -> str:
    """Build SQL that converts the magnitude of any word to a decimal string.

    Uses Horner's method: multiply by 2^32, add the next four bytes and propagate the carry.
    """
    limb_base = 10**_PLACE_DIGITS
    chunk_base = 256**_CHUNK_BYTES
    limbs_type = f"array<decimal({_PLACE_DIGITS}, 0)>"
    last_start = WORD_BYTES - _CHUNK_BYTES + 1
    chunk = f"bigint({_slice_to_decimal(word, 'start', _CHUNK_BYTES)})"
    # The magnitude of a negative word is its bitwise complement plus one.
    negated_chunk = f"{chunk_base - 1} - {chunk} + int(start = {last_start})"
    low = f"(place[0] * {chunk_base} + if({is_negative}, {negated_chunk}, {chunk}))"
    middle = f"(place[1] * {chunk_base} + {low} div {limb_base})"
    high = f"(place[2] * {chunk_base} + {middle} div {limb_base})"
    padded_limbs = [
        f"lpad(string(place[{index}]), {_PLACE_DIGITS}, '0')" for index in (2, 1, 0)
    ]
    return f"""aggregate(
        sequence(1, {last_start}, {_CHUNK_BYTES}),
        cast(array(0, 0, 0) AS {limbs_type}),
        (place, start) -> cast(array({low} % {limb_base}, {middle} % {limb_base}, {high}) AS {limbs_type}),
        place -> trim(LEADING '0' FROM {" || ".join(padded_limbs)})
    )"""
