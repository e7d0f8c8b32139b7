"""First come, first served stock against claims served one by one. Orders are made up."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from shopfloor.operators.fulfilment import FULFILMENT_COLUMNS, fulfil_claims, stock_function, stock_left

T0 = dt.datetime(2026, 3, 2)


def test_stock_function_equals_serving_any_stock():
    pick = random.Random(2)
    for _ in range(300):
        claims = [pick.choice([1, 1, 2, 3, 7, 0, -2, -9]) for _ in range(pick.randrange(12))]
        starts, shifts = stock_function(claims)
        for stock in range(-15, 30):
            left = stock
            for quantity in claims:
                left -= quantity if quantity <= left else 0
            assert stock + shifts[np.searchsorted(starts, stock, "right") - 1] == left, (claims, stock)


@pytest.mark.parametrize("block", [4096, 5])
def test_claims_are_served_in_the_order_of_payment(spark, block):
    pick = random.Random(4)
    stock = {("dairy", "milk"): 60, ("dairy", "brie"): 3, ("fruit", "pear"): -2, ("fruit", "fig"): 0, ("fruit", "lime"): 9}
    lines = []
    for order in range(130):
        item = ("dairy", "milk") if pick.random() < .7 else pick.choice(list(stock)[:4])
        lines += [(*item, T0 + dt.timedelta(minutes=pick.randrange(40)), order, seq, pick.choice([1, 1, 2, 3, 5, 0, -1]), stock[item]) for seq in range(pick.randrange(1, 3))]
    left, expected = dict(stock), set()
    for group, name, _, order, seq, quantity, _ in sorted(lines, key=lambda line: line[2:5]):
        before = left[group, name]
        left[group, name] -= quantity if quantity <= before else 0
        expected.add((order, seq, group, name, quantity, before, left[group, name], quantity <= before))
    found = fulfil_claims(spark.createDataFrame(lines, "group_key string, name_key string, paid_ts timestamp, order_id long, seq long, "
                                                       "quantity long, available long").repartition(4), block)
    assert {tuple(r) for r in found.select(FULFILMENT_COLUMNS).collect()} == expected and found.count() == len(lines)
    offers = spark.createDataFrame([(*item, n) for item, n in stock.items()], "group_key string, name_key string, available long")
    assert {(r.group_key, r.name_key): r.stock_left for r in stock_left(offers, found).collect()} == left
