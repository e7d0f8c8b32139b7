"""Parsing and formatting expressions on hand-picked odd inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopfloor.functions import text


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_missing_tokens_are_exact_and_untrimmed(spark):
    values = [None, "", "NA", " NA", "nan", "NaN", "-nan", "null", "None", "none", "N/A", "n/a", "#N/A N/A", "0"]
    assert _eval(spark, values, text.is_missing) == [
        True, True, True, False, True, True, True, True, True, False, True, True, True, False]


@pytest.mark.parametrize("raw,expected", [
    ("12", 12), ("12.0", 12), ("7.5", 7), ("3.99", 3), ("-2.5", -2), ("-0.5", 0), (" 4\t", 4),
    ("+5", 5), (".5", 0), ("5.", 5), ("1e3", 1000), ("2.5E1", 25), ("-1e-3", 0),
    ("12 pcs", None), ("1,200", None), ("4,99", None), ("free", None), ("inf", None), ("1_000", None),
    ("１２", None), ("12\n", None), ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None), ("123456789012345678901234567890", None), ("1e30", None),
])
def test_whole_number(spark, raw, expected):
    assert _eval(spark, [raw], text.whole_number) == [expected]


@pytest.mark.parametrize("raw,expected", [
    ("3", 3), (" 3 ", 3), ("+2", 2), ("05", 5), ("-1", -1), ("0", 0), ("\t7\n", 7),
    ("2.5", None), ("1e1", None), ("1_000", None), ("three", None), ("٣", None), ("", None), (None, None),
    ("99999999999999999999", None), ("9223372036854775807", 9223372036854775807), ("+-1", None),
])
def test_parse_quantity(spark, raw, expected):
    assert _eval(spark, [raw], text.parse_quantity) == [expected]


@pytest.mark.parametrize("raw,expected", [
    ("10", 10.0), (" 10.50 ", 10.5), ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0), ("-5", -5.0),
    ("0010", 10.0), ("nan", None), ("inf", None), ("abc", None), ("1_000", None), ("", None), (None, None),
    ("１０", None), ("10d", None),
])
def test_parse_cash(spark, raw, expected):
    assert _eval(spark, [raw], text.parse_cash) == [expected]


def test_strip_spaces_matches_python_strip(spark):
    # Made-up names and phones with assorted white space around them.
    values = [" Shopper A ", "\t0800 \x1c", "　名前 ", "  ", "", "x​y", " a b "]
    assert _eval(spark, values, text.strip_spaces) == [v.strip() for v in values]


def test_remove_spaces_and_padding(spark):
    assert _eval(spark, ["+999 7729\t8501 "], text.remove_spaces) == ["+99977298501"]
    assert _eval(spark, ["ab", "a-very-long-name-here"], lambda c: text.pad_right(c, 5)) == [
        "ab   ", "a-very-long-name-here"]
    assert _eval(spark, ["apple", "élan", "ßx", ""], text.upper_first) == ["Apple", "Élan", "SSx", ""]
