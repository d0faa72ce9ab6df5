"""Exact arithmetic on raw token amounts.

Amounts can have up to 78 digits, but Spark decimals are limited to 38. Wider numbers are summed
as limbs: an array of four decimals representing 20 digits each, least significant first. Each
limb uses a regular `sum`, so partial aggregation applies. Carries are propagated once at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from chainloom.functions import ColumnOrName, as_column

AMOUNT = DecimalType(38, 0)
USD_TOTAL = DecimalType(38, 2)

_NUM_LIMBS = 4
_LIMB_DIGITS = 20
_LIMB_BASE = Decimal(10**_LIMB_DIGITS)


def exact_negate(amount: ColumnOrName) -> Column:
    """Negate an amount exactly. Spark's unary minus keeps only 34 significant digits."""
    return F.lit(0) - as_column(amount)


def exact_abs(amount: ColumnOrName) -> Column:
    """Return the exact absolute value. Spark's `abs` keeps only 34 significant digits."""
    return F.greatest(amount, exact_negate(amount))


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def integer_divide(dividend: Column, divisor: Column | Decimal | int) -> Column:
    """Return the integer quotient, which must fit in 64 bits."""
    return F.call_function("div", dividend, F.lit(divisor))


def apply_ppm_rate(amount: ColumnOrName, rate: Column | int) -> Column:
    """Multiply a non-negative amount by `rate` parts per million, rounding down.

    The whole millions and the remainder are scaled separately, so no product exceeds 38 digits.
    """
    amount = as_column(amount)
    one_ppm = Decimal("0.000001")
    scaled_millions = F.floor(amount * one_ppm) * rate
    return (scaled_millions + F.floor(amount % 1_000_000 * rate * one_ppm)).cast(AMOUNT)


def to_limbs(digits: ColumnOrName) -> Column:
    """Split a non-negative decimal string into limbs. Unused high-order limbs are null."""
    length = F.octet_length(digits)

    def extract_limb(index: int) -> Column:
        limb_digits = F.substring(digits, -_LIMB_DIGITS * (index + 1), _LIMB_DIGITS)
        return F.when(length > _LIMB_DIGITS * index, limb_digits.cast(AMOUNT))

    return F.array(*[extract_limb(index) for index in range(_NUM_LIMBS)])


def scale_limbs(limbs: ColumnOrName, factor: Column | int) -> Column:
    """Multiply limbs by a small integer, such as a sign."""
    limbs = as_column(limbs)
    return F.array(*[limbs[index] * factor for index in range(_NUM_LIMBS)])


def sum_limbs(limbs: ColumnOrName) -> Column:
    """Aggregate function: sum up to 10^18 values exactly, as limbs that can be re-aggregated."""
    limbs = as_column(limbs)
    return F.array(*[sum_or_zero(limbs[index]) for index in range(_NUM_LIMBS)])


def limbs_to_digits(total: ColumnOrName) -> Column:
    """Convert a non-negative `sum_limbs` result to a decimal string."""
    total = as_column(total)
    padded_limbs, limb_with_carry = [], total[0]
    for index in range(1, _NUM_LIMBS):
        padded_limbs.insert(
            0, F.lpad((limb_with_carry % _LIMB_BASE).cast("string"), _LIMB_DIGITS, "0")
        )
        limb_with_carry = total[index] + integer_divide(limb_with_carry, _LIMB_BASE)
    return F.regexp_replace(
        F.concat(limb_with_carry.cast("string"), *padded_limbs), "^0+(?=.)", ""
    )


def limbs_to_amount(total: ColumnOrName) -> Column:
    """Convert a `sum_limbs` result to a decimal. The job fails if it exceeds 38 digits."""
    total = as_column(total)
    upper = total[_NUM_LIMBS - 1]
    for index in reversed(range(1, _NUM_LIMBS - 1)):
        upper = upper * _LIMB_BASE + total[index]
    upper += integer_divide(total[0], _LIMB_BASE)
    # Borrow one unit into the lowest limb so the product cannot overflow when the result just fits.
    borrow = F.sign(upper).cast("int")
    return (
        (upper - borrow) * _LIMB_BASE + (total[0] % _LIMB_BASE + borrow * _LIMB_BASE)
    ).cast(AMOUNT)
