"""Operators without a SQL statement, checked against brute force or exact answers."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F
from pyspark.sql import Window

from shopfloor.operators.components import connected_components, star_edges
from shopfloor.operators.forecast import forecast_from_daily
from shopfloor.operators.ordering import prefix_aggregate, with_global_position
from shopfloor.plans import catalog_queries as cq
from shopfloor.plans import inputs
from shopfloor.plans import member_queries as mq
from shopfloor.plans import sales_queries as sq


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in links:
        by_key.setdefault(key, []).append(node)
    for members in by_key.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {n: find(n) for n in nodes}
    smallest = {}
    for n, c in comp.items():
        smallest[c] = min(smallest.get(c, n), n)
    return {n: smallest[c] for n, c in comp.items()}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = list(range(1, 400))
    # Long chains and random keys, so labels need several rounds.
    links = [(n, f"chain{n // 2}") for n in nodes] + [(n, f"chain{(n + 1) // 2}") for n in nodes]
    links += [(rng.choice(nodes), f"k{rng.randint(0, 60)}") for _ in range(150)]
    entities = spark.createDataFrame([(n,) for n in nodes], "id long")
    link_df = spark.createDataFrame(links, "id long, key string")
    labels = connected_components(entities, "id", star_edges(link_df, "id", "key"))
    got = {r.id: r.component for r in labels.collect()}
    assert got == _union_find(nodes, links)


def test_item_clusters_match_union_find(spark, sf0001):
    catalog = inputs.clean_catalog(spark, sf0001).collect()
    links = [(r.line_no, "i:" + r.item_id) for r in catalog]
    links += [(r.line_no, "n:" + r.item_group.lower() + "\0" + r.item_name.lower())
              for r in catalog if r.item_group is not None]
    expected = _union_find([r.line_no for r in catalog], links)
    got = {r.line_no: (r.cluster_id, r.cluster_size) for r in cq.item_identity_clusters(spark, sf0001).collect()}
    sizes = {}
    for c in expected.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {n: (c, sizes[c]) for n, c in expected.items()}


def test_member_clusters_cover_roster(spark, sf0001):
    roster = mq.membership_enrolment(spark, sf0001)
    clusters = mq.member_identity_clusters(spark, sf0001)
    assert clusters.count() == roster.count()
    assert clusters.where(F.col("cluster_id") > F.col("signup_id")).count() == 0


def test_global_position_matches_row_number(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["b", "a", None, "c"]), rng.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, g string, v long")
    order = [F.col("g").desc_nulls_last(), F.col("v").asc(), F.col("id").asc()]
    got = {r.id: r.pos for r in with_global_position(df, order, "pos", 7).collect()}
    want = {r.id: r.pos for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("pos")).collect()}
    assert got == want


def test_blocked_prefix_aggregate_matches_window(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["x", "y", None]), i * 3 + rng.randint(0, 2), rng.randint(-5, 9)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    for how, fn in (("sum", F.sum), ("max", F.max)):
        got = {(r.k, r.o): r.p for r in prefix_aggregate(df, ["k"], "o", "v", "p", how, block_size=16).collect()}
        w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
        want = {(r.k, r.o): r.p for r in df.select("k", "o", fn("v").over(w).alias("p")).collect()}
        assert got == want


def test_approx_distinct_within_bounds(spark, sf001):
    checks = inputs.checks(spark, sf001).where(~F.col("status").isin("unknown_group", "unknown_item"))
    exact = {(r.group_key, r.name_key): r.n for r in
             checks.groupBy("group_key", "name_key").agg(F.count_distinct("order_id").alias("n")).collect()}
    est = {(r.group_key, r.name_key): r.orders_estimate for r in
           sq.approx_distinct_orders_per_item(spark, sf001).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert est[key] == n, key
        else:
            assert abs(est[key] - n) <= 0.05 * n, key


def test_quantiles_rank_error(spark, sf001):
    totals = sorted(r.total_amount for r in inputs.summary(spark, sf001).where("outcome = 'paid'").collect())
    n = len(totals)
    for row in sq.order_total_quantiles(spark, sf001).collect():
        below = sum(1 for t in totals if t < row.total_amount)
        at_or_below = sum(1 for t in totals if t <= row.total_amount)
        target = math.ceil(row.p * n)
        assert row.total_amount in totals
        assert below <= target + 0.01 * n and at_or_below >= target - 0.01 * n


def test_heavy_hitters_exact_shares(spark, sf001):
    reqs = inputs.distinct_requests(spark, sf001).select(
        F.lower("item_group").alias("g"), F.lower("item_name").alias("n")).collect()
    counts = {}
    for r in reqs:
        counts[(r.g, r.n)] = counts.get((r.g, r.n), 0) + 1
    got = {(r.group_key, r.name_key): r.share_estimate for r in sq.heavy_hitter_items(spark, sf001).collect()}
    for key, c in counts.items():
        share = c / len(reqs)
        if share >= 0.01:
            assert abs(got[key] - share) <= 0.001
        if share < 0.009:
            assert key not in got


def test_forecast_beats_flat_mean_on_held_out_week(spark):
    # Made-up daily demand with a weekly rhythm: weekends sell three times more.
    start = dt.date(2026, 3, 2)
    rows = []
    for d in range(70):
        day = start + dt.timedelta(days=d)
        base = 30 if day.weekday() >= 5 else 10
        rows.append(("dairy", "milk", day, base + (d % 3)))
    daily = spark.createDataFrame(rows, "group_key string, name_key string, day date, units long")
    history = daily.where(F.col("day") < start + dt.timedelta(days=63))
    forecast = {r.forecast_date: r.forecast_units for r in forecast_from_daily(history, 7).collect()}
    actual = {r.day: r.units for r in daily.where(F.col("day") >= start + dt.timedelta(days=63)).collect()}
    assert set(forecast) == set(actual)
    flat = sum(r[3] for r in rows[35:63]) / 28
    ours = sum(abs(forecast[d] - actual[d]) for d in actual) / 7
    naive = sum(abs(flat - actual[d]) for d in actual) / 7
    assert ours < naive


def test_pair_counts_never_pair_an_item_with_itself(spark, sf001):
    pairs = sq.basket_pair_counts(spark, sf001)
    same = pairs.where((F.col("item_a_group") == F.col("item_b_group")) & (F.col("item_a_name") == F.col("item_b_name")))
    assert same.count() == 0
    assert pairs.where(F.col("n_orders") < 3).count() == 0


def test_sessions_brute_force(spark, sf0001):
    from shopfloor.operators import events as ev

    log = ev.event_log(inputs.distinct_requests(spark, sf0001), inputs.distinct_payments(spark, sf0001))
    orders = {}
    for r in log.collect():
        orders.setdefault(r.order_id, []).append((r.ts, r.seq))
    expected = []
    for order, actions in orders.items():
        last, number = None, 0
        for ts, _ in sorted(actions):
            if last is None or ts - last > dt.timedelta(minutes=30):
                number += 1
                expected.append([order, number, ts, ts])
            expected[-1][3] = last = ts
    got = ev.order_sessions(log).select("order_id", "session_no", "session_start", "session_end").collect()
    assert sorted(map(list, got)) == sorted(expected)


def test_pairs_of_a_very_large_order(spark):
    from shopfloor.operators.baskets import pair_counts

    # Made-up orders: one holds 3,000 items, of which the others share four.
    rows = [(1, "g", f"i{i:04d}") for i in range(3000)] + [(o, "g", f"i{i:04d}") for o in (2, 3) for i in range(4)]
    paid = spark.createDataFrame(rows + rows[:5], "order_id long, group_key string, name_key string")
    got = [(r.item_a_name, r.item_b_name, r.n_orders) for r in pair_counts(paid, 3).collect()]
    assert sorted(got) == [(f"i{a:04d}", f"i{b:04d}", 3) for a in range(4) for b in range(a + 1, 4)]


def test_forecast_beats_simple_rules_on_the_last_week(spark, data_root):
    from shopfloor.operators.forecast import daily_item_demand
    from shopfloor.session import materialize

    daily = materialize(daily_item_demand(inputs.checks(spark, f"{data_root}/sf0.1")), "test_daily_demand")
    last = daily.agg(F.max("day")).first()[0]
    cut = last - dt.timedelta(days=7)
    units = {}
    for r in daily.collect():
        units.setdefault((r.group_key, r.name_key), {})[r.day] = r.units
    first = min(day for days in units.values() for day in days)
    ours = flat = repeat = 0.0
    for r in forecast_from_daily(daily.where(F.col("day") <= cut), 7).collect():
        days = units[(r.group_key, r.name_key)]
        actual = days.get(r.forecast_date, 0)
        mean = sum(v for d, v in days.items() if d <= cut) / ((cut - first).days + 1)
        ours += (r.forecast_units - actual) ** 2
        flat += (mean - actual) ** 2
        repeat += (days.get(r.forecast_date - dt.timedelta(days=7), 0) - actual) ** 2
    assert ours < flat and ours < repeat


def test_price_conflicts_brute_force(spark, sf001):
    lines = {}
    for r in inputs.clean_catalog(spark, sf001).where("item_group IS NOT NULL").collect():
        lines.setdefault((r.item_group.lower(), r.item_name.lower()), []).append((r.line_no, r.price))
    expected = {}
    for key, rows in lines.items():
        prices = {p for _, p in rows}
        if len(prices) >= 2:
            charged = min(rows)[1]
            expected[key] = (charged, max(max(prices) - charged, charged - min(prices)))
    got = {(r.group_key, r.name_key): (r.charged_price, r.max_gap)
           for r in cq.price_conflicts_by_item(spark, sf001).collect()}
    assert got == expected


def test_late_event_report_brute_force(spark, sf001):
    import pyarrow.parquet as pq

    from shopfloor.plans import event_queries as eq

    expected = {}
    for name in ("basket_requests", "payment_attempts"):
        ts = pq.read_table(f"{sf001}/{name}.parquet", columns=["ts"]).column("ts").to_pylist()
        latest = None
        for t in ts:
            aware = t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
            micros = (aware - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
            lateness = 0 if latest is None else max(0, latest - micros)
            latest = micros if latest is None else max(latest, micros)
            day = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)).date()
            n, late, worst = expected.get((name, day), (0, 0, 0))
            expected[(name, day)] = (n + 1, late + (lateness > 600_000_000), max(worst, lateness))
    got = {(r.table_name, r.event_date): (r.n_rows, r.n_late, r.max_lateness_us)
           for r in eq.late_event_report(spark, sf001).collect()}
    assert got == expected
