"""Physical plans stay on the JVM, prune columns and never cross-join."""

from __future__ import annotations

import re

import pytest

from shopfloor.operators.events import order_history
from shopfloor.plans import catalog_queries as cq
from shopfloor.plans import checkout_queries as kq
from shopfloor.plans import inputs
from shopfloor.plans import sales_queries as sq


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [kq.order_outcomes, kq.request_checks, kq.render_bills, kq.stock_commit_allocated,
           sq.daily_sales_summary, sq.basket_pair_counts, sq.revenue_by_item_daily, cq.item_offers,
           cq.name_list, sq.heavy_hitter_items]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_and_no_cartesian_product(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(kq.order_outcomes(spark, sf0001))
    # The catalog's item id is needed only to test completeness; the request text is all read,
    # but nothing reads columns the query never uses.
    assert "ReadSchema: struct<order_id:bigint,seq:bigint,ts:timestamp,method:string" in plan


def test_checkout_shuffles_events_once_by_order(spark, sf0001):
    plan = _plan(kq.order_outcomes(spark, sf0001))
    # One exchange on the order key alone.
    assert len(re.findall(r"hashpartitioning\(order_id#\d+L, \d+\)", plan)) == 1


def test_dropping_copies_takes_no_shuffle_of_its_own(spark, sf0001):
    history = order_history(inputs.activity(spark, sf0001, partitions=5))
    by_order = re.findall(r"hashpartitioning\(order_id#\d+L[^)]*\)", _plan(history))
    assert len(by_order) == 1 and by_order[0].endswith(", 5)")


def test_planning_the_checkout_starts_no_job(spark, sf0001):
    spark.sparkContext.setJobGroup("planning", "plans only")
    kq.order_outcomes(spark, sf0001)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
