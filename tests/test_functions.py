"""Test column expression helpers."""

import math
import struct

from pyspark.sql import functions as F
from earshot.functions.ids import name_id
from earshot.functions.numbers import double_bytes, is_finite
from earshot.functions.text import to_integer, to_number, trim
from earshot.sources.tables import create_small_df


def evaluate(spark, column_fn, values, sql_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"value {sql_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, expected, sql_type="string"):
    assert evaluate(spark, column_fn, expected, sql_type) == list(expected.values())


def test_name_id_hashes_utf16_code_units_to_signed_int32(spark):
    expected = {
        "u1": 3676,
        "": 0,
        "Aa": 2112,
        "BB": 2112,
        "Björk": 64350279,
        "Radiohead": 1034325051,
        "polygenelubricants": -(2**31),
        "\U0001f3b8": 0xD83C * 31 + 0xDFB8,
    }
    assert_maps(spark, name_id, expected)


def test_trim_strips_control_characters_and_preserves_unicode_spaces(spark):
    expected = {
        "a b": "a b",
        "\x00\t a  b \x1f\n": "a  b",
        " ": "",
        "": "",
        "é ": "é",
        " \u00a0é\u00a0": "\u00a0é\u00a0",
        " a \u2028": "a \u2028",
        None: None,
    }
    assert_maps(spark, trim, expected)


def test_to_integer_accepts_only_ascii_integers_in_int32_range(spark):
    valid_cases = {"0": 0, "+007": 7, "-2147483648": -(2**31), "0" * 30 + "5": 5}
    invalid_inputs = [
        "",
        "+",
        "5.0",
        "1e3",
        " 5",
        "5\u0085",
        "2147483648",
        "٣",
        "0x1F",
        "--1",
    ]
    assert_maps(spark, to_integer, valid_cases | dict.fromkeys(invalid_inputs))


def test_to_number_accepts_exponents_and_infinity_but_rejects_suffixes(spark):
    valid_cases = {
        "1": 1.0,
        "-.5": -0.5,
        "5.": 5.0,
        "2.5E-1": 0.25,
        "-Infinity": -math.inf,
    }
    invalid_inputs = ["", ".", "1,5", "1d", "1f", "inf", "nan", "0x1p3", "1e", "null"]
    assert_maps(spark, to_number, valid_cases | dict.fromkeys(invalid_inputs))
    assert all(map(math.isnan, evaluate(spark, to_number, ["NaN", "+NaN", "-NaN"])))


def test_is_finite(spark):
    expected = {
        0.0: True,
        -1e308: True,
        math.nan: False,
        math.inf: False,
        -math.inf: False,
    }
    assert_maps(spark, is_finite, expected, "double")


def test_double_bytes_matches_big_endian_ieee754(spark):
    values = [0.0, -0.0, 0.1, -1.5, 5e-324, 1.7976931348623157e308]
    encoded = evaluate(spark, double_bytes, values, "double")
    assert encoded == [struct.pack(">d", value) for value in values]
