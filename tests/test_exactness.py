"""Numbers beyond the exact range of doubles and decimals, and empty event tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopfloor.functions.text import whole_number
from shopfloor.operators.checkout import two_decimals
from shopfloor.operators.events import validate_event_tables


def test_exponents_truncate_exactly(spark):
    cases = {"0.99999999999999999999e0": 0, "1.5e1": 15, "-29e-1": -2, "922337203685477580.7e1": 9223372036854775807,
             "1e19": None, "0e999999999999": 0, "5e-999999999999": 0, ".05e2": 5, "0.001e3": 1, "12e": None}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", whole_number("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == cases


def test_large_amounts_keep_their_digits(spark):
    assert spark.range(1).select(two_decimals(F.lit(9007199254740993))).first()[0] == "9007199254740993.00"


def test_empty_event_table_has_a_row(spark):
    empty = spark.createDataFrame([], "order_id long, seq long, ts timestamp")
    rows = validate_event_tables(empty, empty).collect()
    assert sorted((r.table_name, r.n_rows, r.n_distinct) for r in rows) == [("basket_requests", 0, 0), ("payment_attempts", 0, 0)]
