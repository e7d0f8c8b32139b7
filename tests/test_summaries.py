"""Rolling reports from stored days against all orders, which are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

from shopfloor.operators.summaries import rolling_summary, summarise_days


def test_ranges_merge_from_stored_days(spark):
    pick, first = random.Random(9), dt.date(2026, 3, 2)
    orders = [(o, first + dt.timedelta(days=pick.choice([0, 1, 2, 5, 20, 30])), pick.randrange(500)) for o in range(400)]
    links = [(o, pick.randrange(60)) for o, _, _ in orders for _ in range(pick.randrange(3))]
    rows = [(o, "paid", dt.datetime.combine(day, dt.time(23, 59)), total) for o, day, total in orders] + [(999, "abandoned", None, 7)]
    days = summarise_days(spark.createDataFrame(rows, "order_id long, outcome string, paid_ts timestamp, total_amount long"),
                          spark.createDataFrame(links, "order_id long, signup_id long"))
    found = {(r.end_date, r.days): tuple(r)[2:] for r in rolling_summary(days).collect()}
    assert set(found) == {(first + dt.timedelta(days=d), n) for d in range(31) for n in (7, 28)}
    for (end, n), (count, members, median, p90) in found.items():
        inside = {o: total for o, day, total in orders if 0 <= (end - day).days < n}
        totals = sorted(inside.values())
        exact = len({m for o, m in links if o in inside})
        assert count == len(totals) and abs(members - exact) <= 0.05 * exact
        for p, value in ((0.5, median), (0.9, p90)):
            if not totals:
                assert value is None
                continue
            rank = math.ceil(p * len(totals))
            assert sum(t < value for t in totals) <= rank + 0.01 * len(totals) and sum(t <= value for t in totals) >= rank - 0.01 * len(totals)


def test_new_days_are_added_and_stored_ones_kept(spark, sf0001, tmp_path):
    from shopfloor.plans import jobs
    from shopfloor.sources.snapshots import list_folders

    first = {tuple(r) for r in jobs.rolling_sales_job(spark, sf0001, str(tmp_path)).collect()}
    assert first and {tuple(r) for r in jobs.rolling_sales_job(spark, sf0001, str(tmp_path)).collect()} == first
    versions = list_folders(spark, f"{tmp_path}/daily_summaries")
    assert spark.read.parquet(f"{tmp_path}/daily_summaries/{versions[1]}").count() == 0
