"""Frequent item sets against counting all subsets of made-up baskets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from shopfloor.operators.item_sets import frequent_item_sets


def test_sets_equal_counts_of_all_subsets(spark):
    pick = random.Random(6)
    items = [("dairy", "milk"), ("dairy", "brie"), ("deli", "ham"), ("fruit", "fig"), ("fruit", "lime"), ("bakery", "bun"), ("bakery", "pie")]
    baskets = {order: set(pick.sample(items, pick.randrange(1, 6))) for order in range(60)}
    lines = [(order, *item) for order, basket in baskets.items() for item in basket for _ in range(pick.randrange(1, 3))]
    counts = Counter(tuple(sorted(s)) for basket in baskets.values() for n in range(3, 8) for s in combinations(basket, n))
    expected = {(tuple(g for g, _ in s), tuple(n for _, n in s), len(s), c) for s, c in counts.items() if c >= 3}
    found = frequent_item_sets(spark.createDataFrame(lines, "order_id long, group_key string, name_key string"))
    assert {(tuple(r[0]), tuple(r[1]), r[2], r[3]) for r in found.collect()} == expected and max(len(e[0]) for e in expected) > 3


def test_no_orders_give_no_sets(spark):
    assert frequent_item_sets(spark.createDataFrame([], "order_id long, group_key string, name_key string")).collect() == []
