"""The stored order history of the small shop: values, bucketing and replacement."""

from __future__ import annotations

import pytest

from shopfloor.plans import checkout_queries as kq
from shopfloor.plans import jobs
from tests.fixtures import write_tables


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder, out = write_tables(spark, str(tmp_path_factory.mktemp("shop"))), str(tmp_path_factory.mktemp("store"))
    for _ in range(2):
        table = jobs.run_event_store(spark, folder, out, "order_events_test", buckets=4)
    yield folder, spark.table(table)
    spark.sql(f"DROP TABLE {table}")


def test_history_agrees_with_bills_and_outcomes(spark, store):
    folder, history = store
    rows = {(r.order_id, r.seq, r.kind): r for r in history.collect()}
    assert len(rows) == history.count() == 14 + 12
    for due in kq.amount_due(spark, folder).collect():
        assert rows[due.order_id, due.seq, "payment"].cart_before == due.amount_due
    for order in kq.order_outcomes(spark, folder).where("outcome = 'paid'").collect():
        assert rows[order.order_id, order.paid_seq, "payment"].cart_before == order.total_amount
    assert [k for k, r in sorted(rows.items()) if r.after_close] == [(2, 5, "request"), (2, 6, "payment")]


def test_totals_need_no_shuffle_and_a_lookup_reads_one_bucket(store):
    _, history = store
    plan = history.groupBy("order_id").sum("line_total")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    session = history.sparkSession
    mode = session._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    session.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")  # else the plan does not name buckets
    lookup = history.where("order_id = 2")._jdf.queryExecution().explainString(mode)
    session.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "SelectedBucketsCount: 1 out of 4" in lookup, lookup
