"""The stock ledger against a run of one day after the other. The shop is made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shopfloor.plans import checkout_queries as kq
from shopfloor.plans import jobs
from shopfloor.schemas import TABLE_SCHEMAS
from shopfloor.sources import snapshots

T0 = dt.datetime(2026, 3, 2, 22)
ITEMS = {"milk": 30, "brie": 4, "fig": 7, "salt": 0}


def write_shop(spark, folder: str, orders: dict) -> str:
    tables = {"stock_list": [(i, str(i), name, "Food", str(stock), str(2 + i)) for i, (name, stock) in enumerate(ITEMS.items())],
              "basket_requests": [row for requests, _ in orders.values() for row in requests],
              "payment_attempts": [row for _, payments in orders.values() for row in payments]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def orders() -> dict:
    pick, made = random.Random(8), {}
    for order in range(70):
        start = T0 + dt.timedelta(hours=pick.randrange(0, 24 * 6))
        lines = [(order, seq, start + dt.timedelta(minutes=seq), "food", pick.choice(["milk", "milk", "Brie", "fig", "salt", "jam"]),
                  str(pick.choice([1, 2, 3, 5, 0, -1]))) for seq in range(1, pick.randrange(2, 5))]
        # Cash of 15 pays small carts only, so a refused line can decide whether the order is paid.
        made[order] = lines, [(order, 9, start + dt.timedelta(minutes=9), "2", None, "15"), (order, 10, start + dt.timedelta(hours=3), "2", None, "4")]
    return made


def day_by_day(orders: dict) -> tuple[set, dict]:
    stock, rows = dict(ITEMS), set()
    prices = {name: 2 + i for i, name in enumerate(ITEMS)}
    for day in sorted({lines[0][2].date() for lines, _ in orders.values()}):
        sold: dict = {}
        for lines, payments in orders.values():
            if lines[0][2].date() != day:
                continue
            cart = [(line[4].lower(), int(line[5])) for line in lines if line[4].lower() in stock and int(line[5]) <= stock[line[4].lower()]]
            due = sum(prices[name] * n for name, n in cart)
            if cart and any(float(p[5]) >= due for p in payments):
                for name, n in cart:
                    sold[name] = sold.get(name, 0) + n
        rows |= {(day, "food", name, stock[name], n, stock[name] - n) for name, n in sold.items()}
        stock = {name: left - sold.get(name, 0) for name, left in stock.items()}
    return rows, stock


def test_ledger_equals_a_day_by_day_run(spark, orders, tmp_path):
    folder, out = write_shop(spark, str(tmp_path / "in"), orders), str(tmp_path / "out")
    expected, stock = day_by_day(orders)
    assert {tuple(r) for r in jobs.stock_ledger_job(spark, folder, out).collect()} == expected
    assert {r.name_key: r.closing_stock for r in snapshots.read_snapshot(spark, f"{out}/closing_stock").collect()} == stock
    assert snapshots.read_snapshot(spark, f"{out}/order_outcomes").count() == kq.order_outcomes(spark, folder).count()


def test_run_goes_on_from_earlier_passes_and_with_new_days(spark, orders, tmp_path):
    first = {o: v for o, v in orders.items() if v[0][0][2].date() < dt.date(2026, 3, 5)}
    out = str(tmp_path / "out")
    jobs.stock_ledger_job(spark, write_shop(spark, str(tmp_path / "some"), first), out)
    passes = len(snapshots.list_folders(spark, f"{out}/sold"))
    again = jobs.stock_ledger_job(spark, str(tmp_path / "some"), out)
    assert {tuple(r) for r in again.collect()} == day_by_day(first)[0]
    assert len(snapshots.list_folders(spark, f"{out}/sold")) == passes + 1
    grown = jobs.stock_ledger_job(spark, write_shop(spark, str(tmp_path / "all"), orders), out)
    assert {tuple(r) for r in grown.collect()} == day_by_day(orders)[0]


@pytest.mark.parametrize("pass_orders", [1, 25])
def test_passes_over_some_days_carry_the_stock_on(spark, orders, tmp_path, pass_orders):
    expected, stock = day_by_day(orders)
    written = jobs.run_stock_ledger(spark, write_shop(spark, str(tmp_path / "in"), orders), str(tmp_path / "out"), pass_orders)
    assert {tuple(r) for r in spark.read.parquet(written["ledger"]).collect()} == expected
    assert {r.name_key: r.closing_stock for r in spark.read.parquet(written["closing_stock"]).collect()} == stock
    if pass_orders == 1:
        assert len(snapshots.list_folders(spark, str(tmp_path / "out" / "sold"))) == len({lines[0][2].date() for lines, _ in orders.values()})
