"""Operators that need their input several times must not compute it several times."""

from __future__ import annotations

import datetime as dt

import pytest

from shopfloor.operators.fulfilment import fulfil_claims
from shopfloor.operators.item_sets import frequent_item_sets

PAID_AT = dt.datetime(2024, 5, 1, 12)
PAID = [(order, seq, "fruit", name, 1, 5, PAID_AT)
        for order in range(4) for seq, name in enumerate(["apple", "banana", "cherry"])]
PAID_SCHEMA = ("order_id long, seq long, group_key string, name_key string, quantity long, available long, "
               "paid_ts timestamp")


@pytest.mark.parametrize("operator, rows", [(frequent_item_sets, 1), (fulfil_claims, 12)])
def test_input_is_computed_once(spark, operator, rows):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = spark.createDataFrame(PAID, PAID_SCHEMA).mapInArrow(count, PAID_SCHEMA)
    assert len(operator(lines).collect()) == rows
    assert read.value == len(PAID)
