"""Test column expressions against Python integer and date results."""

import random
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from chainloom.functions import amounts, first_failed_check, hexadecimal, utc, words
from tests.support.rows import digest

ADDRESS = "a1" * 20


def evaluate(spark, inputs, data_type, expression):
    df = spark.createDataFrame(list(enumerate(inputs)), f"place int, x {data_type}")
    return [value for _, value in sorted(df.select("place", expression).collect())]


@pytest.fixture(scope="module")
def numbers():
    rng = random.Random(0)
    bounds = [2**bits for bits in range(257)] + [10**digits for digits in range(78)]
    edge_cases = {
        sign * bound + offset
        for bound in bounds
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    }
    random_values = {
        rng.getrandbits(rng.randint(1, 256)) * rng.choice([1, -1]) for _ in range(999)
    }
    return sorted({number % 2**256 for number in edge_cases | random_values})


def signed(number):
    return number - 2**256 if number >= 2**255 else number


def test_parse_address_accepts_any_case_and_optional_prefix(spark):
    variants = [ADDRESS, "0x" + ADDRESS, "0X" + ADDRESS.upper()]
    actual = evaluate(spark, variants, "string", hexadecimal.parse_address("x"))
    assert actual == [bytes.fromhex(ADDRESS)] * 3


def test_parse_address_returns_null_for_malformed_input(spark):
    # Deliberately malformed addresses.
    malformed = [
        ADDRESS[1:],
        ADDRESS + "0",
        "00" + ADDRESS,
        "0x" + ADDRESS[2:],
        ADDRESS[1:] + "g",
    ]
    malformed += [
        ADDRESS[2:] + "é",
        ADDRESS + "\n",
        " " + ADDRESS[1:],
        "0x0x" + ADDRESS,
        "",
        None,
    ]
    assert set(
        evaluate(spark, malformed, "string", hexadecimal.parse_address("x"))
    ) == {None}


def test_parse_quantity_accepts_only_hex_up_to_15_digits(spark):
    cases = {
        "0x10": 16,
        "100": 256,
        "0XfF": 255,
        "0": 0,
        "f" * 15: 2**60 - 1,
        "0" * 16: None,
    }
    cases |= dict.fromkeys(["0x", "", "1g", "-1", " 1", "1\n", None])
    actual = evaluate(spark, cases, "string", hexadecimal.parse_quantity("x"))
    assert actual == list(cases.values())


def test_as_quantity_leaves_integers_unchanged(spark):
    blocks_df = spark.range(16, 17)
    assert blocks_df.select(hexadecimal.as_quantity(blocks_df, "id")).first()[0] == 16


def test_format_hex_omits_leading_zeros(spark):
    actual = evaluate(spark, [0, 255, None], "long", hexadecimal.format_hex("x"))
    assert actual == ["0x0", "0xff", None]


def test_address_literal_rejects_short_address():
    with pytest.raises(ValueError, match="40 hex digits"):
        hexadecimal.address_literal("0x1234")


def test_unsigned_word_to_decimal_string_is_lossless(spark, numbers):
    actual = evaluate(
        spark, map(digest, numbers), "binary", words.word_to_decimal_string("x")
    )
    assert actual == list(map(str, numbers))


def test_signed_word_to_decimal_string_is_lossless(spark, numbers):
    actual = evaluate(
        spark,
        map(digest, numbers),
        "binary",
        words.word_to_decimal_string("x", signed=True),
    )
    assert actual == [str(signed(number)) for number in numbers]


@pytest.mark.parametrize("bits", [8, 24, 160, 256])
def test_fits_in_bits_checks_unsigned_and_signed_ranges(spark, numbers, bits):
    checks = F.array(
        words.fits_in_bits("x", bits, signed=False),
        words.fits_in_bits("x", bits, signed=True),
    )
    signed_limit = 2 ** (bits - 1)
    expected = [
        [number < 2**bits, -signed_limit <= signed(number) < signed_limit]
        for number in numbers
    ]
    assert evaluate(spark, map(digest, numbers), "binary", checks) == expected


def test_low_bits_mask_for_every_bit_width(spark):
    actual = evaluate(spark, range(257), "int", words.low_bits_mask(F.col("x")))
    assert actual == [digest(2**bits - 1) for bits in range(257)]


def test_sum_limbs_is_exact_beyond_256_bits(spark, numbers):
    df = spark.createDataFrame([(str(number),) for number in numbers], "x string")
    total_df = df.agg(amounts.sum_limbs(amounts.to_limbs("x")).alias("total"))
    assert total_df.select(amounts.limbs_to_digits("total")).first()[0] == str(
        sum(numbers)
    )
    with pytest.raises(ArithmeticException):
        total_df.select(amounts.limbs_to_amount("total")).collect()


@pytest.mark.parametrize("net", [0, 5, -5, 10**38 - 1, 1 - 10**38])
def test_large_offsetting_amounts_sum_to_exact_net(spark, net):
    df = spark.createDataFrame(
        [(str(10**70 + net), 1), (str(10**70), -1)], "x string, sign int"
    )
    total_df = df.agg(
        amounts.sum_limbs(amounts.scale_limbs(amounts.to_limbs("x"), F.col("sign")))
    )
    assert (
        total_df.toDF("total").select(amounts.limbs_to_amount("total")).first()[0]
        == net
    )


def test_negate_abs_and_ppm_rate_preserve_38_digit_precision(spark):
    amount = 10**38 - 3
    results = F.array(
        amounts.exact_negate("x"),
        amounts.exact_abs(amounts.exact_negate("x")),
        amounts.apply_ppm_rate("x", 3000),
    )
    actual = evaluate(spark, [Decimal(amount)], "decimal(38,0)", results)
    assert actual == [[-amount, amount, amount * 3000 // 10**6]]


def test_date_buckets_use_utc_instead_of_session_time_zone(spark):
    datetime_parts = [
        (2025, 11, 30, 23, 59, 59, 999999),
        (2025, 12, 1),
        (1969, 12, 31, 12),
    ]
    timestamps = [datetime(*parts, tzinfo=timezone.utc) for parts in datetime_parts]
    buckets = F.array(utc.day_bucket("x"), utc.week_bucket("x"), utc.month_bucket("x"))
    assert evaluate(spark, timestamps, "timestamp", buckets) == [
        [date(2025, 11, 30), date(2025, 11, 24), date(2025, 11, 1)],
        [date(2025, 12, 1)] * 3,
        [date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1)],
    ]


def test_first_failed_check_treats_null_as_failure(spark):
    failure = first_failed_check(
        {"positive": F.col("x") > 0, "even": F.col("x") % 2 == 0}
    )
    assert evaluate(spark, [2, 1, -1, None], "int", failure) == [
        None,
        "even",
        *["positive"] * 2,
    ]
