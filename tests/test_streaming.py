"""Streaming jobs give the batch answer, across micro-batches and restarts.

Inputs are the hand-worked shop of ``tests.fixtures`` split into several
files (one per micro-batch). A made-up sentinel row of order -1, ten days
after the last event, moves the watermark so the last sessions and windows
close.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from shopfloor.operators import checkout as co
from shopfloor.operators import members
from shopfloor.plans import checkout_queries as kq
from shopfloor.plans import inputs
from shopfloor.plans import member_queries as mq
from shopfloor.schemas import TABLE_SCHEMAS
from shopfloor.streaming import holds
from shopfloor.streaming import jobs as sj
from tests.fixtures import PAYMENTS, REQUESTS, SIGNUPS, T0, _ts, write_tables

SENTINEL_TS = T0 + dt.timedelta(days=30)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("stream_shop")))


def _write_part(spark, folder, name, rows, index):
    path = f"{folder}/part-{index:03d}"
    spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(path)
    t = time.time() - 1000 + index
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (t, t))


def _requests_by_order(orders):
    return [(o, s, _ts(o, s), g, n, q) for o, s, g, n, q in REQUESTS if o in orders]


def _payments_by_order(orders):
    return [(o, s, _ts(o, s), m, c, x) for o, s, m, c, x in PAYMENTS if o in orders]


def _stage_orders(spark, base, batches, with_sentinel, start=0):
    for i, orders in enumerate(batches, start=start):
        _write_part(spark, f"{base}/requests", "basket_requests", _requests_by_order(orders), i)
        _write_part(spark, f"{base}/payments", "payment_attempts", _payments_by_order(orders), i)
    if with_sentinel:
        i = start + len(batches)
        _write_part(spark, f"{base}/requests", "basket_requests",
                    [(-1, 1, SENTINEL_TS, None, None, None)], i)
        _write_part(spark, f"{base}/payments", "payment_attempts",
                    [(-1, 2, SENTINEL_TS, None, None, None)], i)


def _sessions(spark, out):
    return sorted(tuple(r) for r in sj.read_closed_sessions(spark, out)
                  .where("order_id <> -1")
                  .select("order_id", "outcome", "paid_seq", "n_lines", "total_amount").collect())


def test_checkout_stream_equals_batch_and_survives_restart(spark, shop, tmp_path):
    catalog = inputs.clean_catalog(spark, shop)
    expected = sorted(tuple(r) for r in kq.order_outcomes(spark, shop).collect())
    base = str(tmp_path)
    # First run sees orders 1-3; a copy of request (1, 1) arrives again later.
    _stage_orders(spark, base, [[1, 2], [3]], with_sentinel=False)
    req_glob, pay_glob = f"{base}/requests/*/*.parquet", f"{base}/payments/*/*.parquet"
    q = sj.start_checkout_stream(spark, req_glob, pay_glob, catalog, f"{base}/out", f"{base}/ckpt",
                                 max_files_per_trigger=1, available_now=True)
    q.awaitTermination()
    _stage_orders(spark, base, [[4, 5, 6]], with_sentinel=True, start=2)
    _write_part(spark, f"{base}/requests", "basket_requests", _requests_by_order([1])[:1], 9)
    q = sj.start_checkout_stream(spark, req_glob, pay_glob, catalog, f"{base}/out", f"{base}/ckpt",
                                 max_files_per_trigger=1, available_now=True)
    q.awaitTermination()
    assert _sessions(spark, f"{base}/out") == expected
    stock = {r.line_no: r.stock_after for r in sj.read_current_stock(spark, f"{base}/out").collect()}
    assert stock == {r.line_no: r.stock_after for r in kq.stock_commit_allocated(spark, shop).collect()}


def test_request_status_stream_drops_late_copies(spark, shop, tmp_path):
    base = str(tmp_path)
    rows = [(o, s, _ts(o, s), g, n, q) for o, s, g, n, q in REQUESTS]
    _write_part(spark, f"{base}/requests", "basket_requests", rows[:8], 0)
    def run():
        sj.start_request_status_stream(
            spark, f"{base}/requests/*/*.parquet", inputs.clean_catalog(spark, shop), f"{base}/out", f"{base}/ckpt",
            max_files_per_trigger=1, available_now=True).awaitTermination()

    run()
    _write_part(spark, f"{base}/requests", "basket_requests", rows[8:] + rows[:3], 1)
    run()  # restarted where it left off
    got = sorted(tuple(r) for r in spark.read.parquet(f"{base}/out").collect())
    assert got == sorted(tuple(r) for r in kq.request_checks(spark, shop).collect())


def test_event_dedup_stream(spark, shop, tmp_path):
    base = str(tmp_path)
    for start, batches in ((0, [[1, 2, 3]]), (1, [[4, 5, 6], [1]])):  # the second run restarts the first
        _stage_orders(spark, base, batches, with_sentinel=False, start=start)
        sj.start_event_dedup_stream(spark, f"{base}/requests/*/*.parquet", f"{base}/payments/*/*.parquet",
                                    f"{base}/out", f"{base}/ckpt", max_files_per_trigger=1,
                                    available_now=True).awaitTermination()
    log = spark.read.parquet(f"{base}/out")
    n_distinct = len(set((o, s) for o, s, *_ in REQUESTS)) + len(PAYMENTS)
    assert log.count() == n_distinct
    assert log.select("order_id", "seq").distinct().count() == n_distinct


def test_membership_stream_restart(spark, shop, tmp_path):
    base = str(tmp_path)
    roster = spark.read.parquet(f"{shop}/member_roster.parquet")
    _write_part(spark, f"{base}/signups", "membership_signups", SIGNUPS[:3], 0)
    kwargs = dict(max_files_per_trigger=1, available_now=True)
    sj.start_membership_stream(spark, f"{base}/signups/*/*.parquet", roster, f"{base}/out", f"{base}/ckpt",
                               **kwargs).awaitTermination()
    _write_part(spark, f"{base}/signups", "membership_signups", SIGNUPS[3:] + SIGNUPS[:1], 1)
    sj.start_membership_stream(spark, f"{base}/signups/*/*.parquet", roster, f"{base}/out", f"{base}/ckpt",
                               **kwargs).awaitTermination()
    got = sorted(tuple(r) for r in sj.read_roster(spark, roster, f"{base}/out").collect())
    assert got == sorted(tuple(r) for r in mq.membership_enrolment(spark, shop).collect())
    assert members.ROSTER_COLUMNS == ["signup_id", "joined_at", "name", "phone_number"]


def test_replayed_batch_completes_outputs_a_stopped_run_missed(spark, shop, tmp_path):
    from shopfloor.sources import snapshots

    catalog = inputs.clean_catalog(spark, shop)
    base = str(tmp_path)
    _stage_orders(spark, base, [[1, 2, 3, 4, 5, 6]], with_sentinel=False)
    reqs = spark.read.schema(TABLE_SCHEMAS["basket_requests"]).parquet(f"{base}/requests/part-000")
    pays = spark.read.schema(TABLE_SCHEMAS["payment_attempts"]).parquet(f"{base}/payments/part-000")
    from shopfloor.operators.events import event_log
    batch = sj.checkout_sessions(event_log(reqs.distinct(), pays.distinct()), 30)
    # A first run of batch 0 stopped right after committing the event state.
    sink = sj.CheckoutSink(catalog, f"{base}/out")
    snapshots.write_batch_once(sj.settle_sessions(batch, sink.offers), f"{base}/out/events", 0)
    assert snapshots.committed_batch(spark, f"{base}/out/sessions", 0) is None
    sink(batch, 0)
    sink(batch, 0)  # a second replay writes nothing new
    assert len(snapshots.committed_batches(spark, f"{base}/out/sessions")) == 1
    expected = sorted(tuple(r) for r in kq.order_outcomes(spark, shop).collect())
    assert _sessions(spark, f"{base}/out") == expected
    stock = {r.line_no: r.stock_after for r in sj.read_current_stock(spark, f"{base}/out").collect()}
    assert stock == {r.line_no: r.stock_after for r in kq.stock_commit_allocated(spark, shop).collect()}


def test_holds_open_on_arrival_and_end_with_the_cart(spark, shop, tmp_path):
    catalog, out = inputs.clean_catalog(spark, shop), str(tmp_path / "out")

    def run():
        for query in holds.start_hold_streams(spark, f"{tmp_path}/requests/*", f"{tmp_path}/payments/*", catalog, out,
                                              str(tmp_path / "checkpoint"), max_files_per_trigger=1, available_now=True):
            query.awaitTermination()

    _stage_orders(spark, str(tmp_path), [[1, 2], [3, 4]], with_sentinel=False)
    run()
    # Order 4 has the newest event; its unpaid cart is the only one still open.
    assert [tuple(r) for r in holds.read_units_held(spark, out).collect()] == [("snacks", "apple", 1)]
    _stage_orders(spark, str(tmp_path), [[5, 6]], with_sentinel=True, start=2)
    run()
    assert holds.read_units_held(spark, out).collect() == []
    found = {(r.order_id, r.seq): r for r in holds.read_holds(spark, out).collect()}
    lines = {(r.order_id, r.seq): r for r in co.counted_lines(inputs.activity(spark, shop)).where("quantity > 0").collect()}
    assert set(found) == set(lines)
    for key, hold in found.items():
        paid, last = lines[key].paid_ts, max(_ts(*row[:2]) for row in REQUESTS + PAYMENTS if row[0] == key[0])
        assert (hold.held_from, hold.held_until, hold.result) == (
            lines[key].ts, paid or last + dt.timedelta(minutes=30), "sold" if paid else "released")


def test_open_carts_need_no_streaming_state(spark, shop, tmp_path):
    _stage_orders(spark, str(tmp_path), [[1, 2], [3]], with_sentinel=False)
    query = sj.start_checkout_stream(spark, f"{tmp_path}/requests/*", f"{tmp_path}/payments/*", inputs.clean_catalog(spark, shop),
                                     f"{tmp_path}/out", f"{tmp_path}/checkpoint", available_now=True)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []


def test_hourly_demand_keeps_a_row_per_order_and_hour_on_disk(spark, tmp_path):
    _stage_orders(spark, str(tmp_path), [[1, 2, 3]], with_sentinel=False)
    query = sj.start_demand_stream(spark, f"{tmp_path}/requests/*", f"{tmp_path}/out", f"{tmp_path}/checkpoint", available_now=True)
    query.awaitTermination()
    stores = query.recentProgress[0]["stateOperators"]
    assert [s["operatorName"] for s in stores] == ["stateStoreSave", "stateStoreSave"]
    assert all(any(metric.startswith("rocksdb") for metric in s["customMetrics"]) for s in stores)


def test_open_and_closed_carts_are_written_once_in_one_table(spark, shop, tmp_path):
    from shopfloor.operators.events import event_log
    from shopfloor.sources import snapshots

    _stage_orders(spark, str(tmp_path), [[1, 2, 3, 4, 5, 6]], with_sentinel=True)
    reqs = spark.read.schema(TABLE_SCHEMAS["basket_requests"]).parquet(f"{tmp_path}/requests/*")
    pays = spark.read.schema(TABLE_SCHEMAS["payment_attempts"]).parquet(f"{tmp_path}/payments/*")
    out = str(tmp_path / "out")
    sj.CheckoutSink(inputs.clean_catalog(spark, shop), out)(event_log(reqs, pays), 0)
    written = spark.read.parquet(*snapshots.committed_batches(spark, f"{out}/events"))
    assert written.count() == event_log(reqs, pays).distinct().count()
    assert {r.closed for r in written.select("closed").distinct().collect()} == {True, False}
