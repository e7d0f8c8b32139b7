"""A small hand-worked shop: every request status, payment status and outcome.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from shopfloor.schemas import TABLE_SCHEMAS

T0 = dt.datetime(2026, 3, 2, 9, 0, 0)


def _ts(order_id: int, seq: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=order_id, minutes=seq)


STOCK_LIST = [
    (1, "1", "apple", "Fruit", "10", "3.99"),
    (2, "2", "apple", "FRUIT", "5.9", "7"),
    (3, "3", "Banana", "Fruit", "8", "2"),
    (4, "4", "apple", "Snacks", "4", "6"),
    (5, "5", "extra virgin olive oil", "Pantry", "2", "9"),
    (6, "6", 'salt, 5" tin', "Pantry", "0", "1"),
    (7, "7", "apple", None, "20", "5"),
    (8, None, "rice", "Pantry", "3", "4"),
    (9, "9", None, None, "7", "2"),
    (10, "10", "NA", "Pantry", "1", "1"),
    (11, "11", "milk", "Dairy", None, None),
    (12, "12", "APPLE", "fruit", "1", "8"),
    (13, "13", "pear", "Fruit", "12 pcs", "2"),
]

REQUESTS = [
    (1, 1, "Fruit", "Apple", "16"),
    (1, 1, "Fruit", "Apple", "16"),  # redelivered copy
    (1, 2, "fruit", "banana", " 2 "),
    (1, 3, "fruit", "apple", "17"),
    (2, 1, "pantry", "extra virgin olive oil", "2"),
    (2, 3, "pantry", "extra virgin olive oil", "1"),
    (2, 5, "fruit", "apple", "1"),
    (3, 1, "toys", "apple", "1"),
    (3, 2, "fruit ", "apple", "1"),
    (3, 3, "fruit", "kiwi", "1"),
    (3, 4, "fruit", "apple", "2.5"),
    (4, 1, "snacks", "apple", "1"),
    (5, 1, "pantry", 'salt, 5" tin', "0"),
    (5, 2, "snacks", "apple", "-1"),
    (5, 3, "fruit", "banana", "3"),
]

PAYMENTS = [
    (1, 4, "2", None, "60"),
    (2, 2, "2", None, "10"),
    (2, 4, "1", "YES", None),
    (2, 6, "1", "yes", None),
    (3, 5, "1", "yes", None),
    (4, 2, "1", "Cancelled", None),
    (4, 3, "1", "no", None),
    (4, 4, "2", None, "abc"),
    (4, 5, "3", None, None),
    (4, 6, "2", None, "nan"),
    (5, 4, "2", None, "0"),
    (6, 1, " 1", "yes", None),
]

SIGNUPS = [
    (101, T0, " YES\t", " Shopper A ", " 0800 "),
    (102, T0, "yes", "Shopper A", "0800"),
    (103, T0, "y", "Shopper B", "0801"),
    (104, T0 + dt.timedelta(days=1), "yes", "  ", ""),
    (105, T0 + dt.timedelta(days=1), None, "Shopper C", "0802"),
    (106, T0 + dt.timedelta(days=1), "No ", "Shopper D", "0803"),
]

ROSTER = [
    (1, T0 - dt.timedelta(days=30), "Shopper E", "0800"),
    (2, T0 - dt.timedelta(days=20), "shopper a", "0900"),
]


def write_tables(spark, folder: str) -> str:
    rows = {
        "stock_list": STOCK_LIST,
        "basket_requests": [(o, s, _ts(o, s), g, n, q) for o, s, g, n, q in REQUESTS],
        "payment_attempts": [(o, s, _ts(o, s), m, c, x) for o, s, m, c, x in PAYMENTS],
        "membership_signups": SIGNUPS,
        "member_roster": ROSTER,
    }
    for name, data in rows.items():
        spark.createDataFrame(data, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
