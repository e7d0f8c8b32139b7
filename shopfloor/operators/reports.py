"""Sales, payment and demand reports built on the checkout outputs.

Inputs are the per-event ``activity`` and per-order ``summary`` frames of
``shopfloor.operators.checkout`` and the request ``checks``. Every report is a
grouping over columns those frames already carry, so none re-runs the
checkout logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.calendar import utc_date, utc_hour
from shopfloor.operators.checkout import billed_attempts, paid_lines

ITEM_KEYS = ["group_key", "name_key"]


def _outcome_counts():
    return [F.count(F.lit(1)).alias("n_orders"),
            F.count_if(F.col("outcome") == "paid").alias("n_paid"),
            F.count_if(F.col("outcome") == "abandoned").alias("n_abandoned"),
            F.count_if(F.col("outcome") == "empty").alias("n_empty")]


def daily_sales_summary(summary: DataFrame) -> DataFrame:
    """Orders started per UTC day, how they ended, paid revenue and units."""
    paid = F.col("outcome") == "paid"
    return (summary.groupBy(utc_date("first_ts").alias("start_date"))
            .agg(*_outcome_counts(),
                 F.coalesce(F.sum(F.when(paid, F.col("total_amount"))), F.lit(0)).alias("revenue"),
                 F.coalesce(F.sum(F.when(paid, F.col("units"))), F.lit(0)).alias("units")))


def hourly_order_volume(summary: DataFrame) -> DataFrame:
    """Orders started per UTC hour of day and their outcomes."""
    return summary.groupBy(utc_hour("first_ts").alias("hour")).agg(*_outcome_counts())


def abandoned_cart_value_daily(summary: DataFrame) -> DataFrame:
    """Abandoned orders per UTC day of their last event, with the value left."""
    return (summary.where(F.col("outcome") == "abandoned")
            .groupBy(utc_date("last_ts").alias("last_date"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("total_amount").alias("total_amount"),
                 F.sum("n_lines").alias("n_lines")))


def basket_size_distribution(summary: DataFrame) -> DataFrame:
    """Paid orders and their value per number of counted lines."""
    return (summary.where(F.col("outcome") == "paid")
            .groupBy("n_lines")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("total_amount").alias("total_amount")))


def payment_retry_stats(summary: DataFrame) -> DataFrame:
    """Paid orders by how many billed attempts they needed up to the first success."""
    return (summary.where(F.col("outcome") == "paid")
            .groupBy(F.col("n_attempts_to_pay").alias("n_attempts"))
            .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("total_amount").alias("amount")))


def payment_method_mix(activity: DataFrame) -> DataFrame:
    """Billed attempts per typed method and status, with amounts billed."""
    return (billed_attempts(activity).groupBy("method", "status")
            .agg(F.count(F.lit(1)).alias("n_attempts"),
                 F.sum("amount_due").alias("amount"),
                 F.count_if("paid").alias("n_paid")))


def cash_change_daily(activity: DataFrame) -> DataFrame:
    """Cash payments that closed orders, and change handed back, per UTC day."""
    closing = activity.where(F.col("billed") & (F.col("seq") == F.col("paid_seq"))
                             & F.col("status").isin("paid_exact", "paid_change"))
    return (closing.groupBy(utc_date("ts").alias("pay_date"))
            .agg(F.count(F.lit(1)).alias("n_cash_paid"),
                 F.sum("amount_due").alias("amount"),
                 F.sum("change").alias("total_change")))


def revenue_by_group(activity: DataFrame) -> DataFrame:
    """Paid revenue, units and distinct paid orders per product group."""
    return (paid_lines(activity).groupBy("group_key")
            .agg(F.count_distinct("order_id").alias("n_orders"),
                 F.sum("quantity").alias("units"),
                 F.sum("line_total").alias("revenue")))


def revenue_by_item_daily(activity: DataFrame) -> DataFrame:
    """Paid units and revenue per item per UTC day of the paying attempt."""
    return (paid_lines(activity)
            .groupBy(utc_date("paid_ts").alias("pay_date"), *ITEM_KEYS)
            .agg(F.sum("quantity").alias("units"),
                 F.sum("line_total").alias("revenue"),
                 F.count_distinct("order_id").alias("n_orders")))


def item_sales(activity: DataFrame) -> DataFrame:
    """Units, revenue, lines and distinct orders per item from paid counted lines."""
    return (paid_lines(activity).groupBy(*ITEM_KEYS)
            .agg(F.sum("quantity").alias("quantity"),
                 F.sum("line_total").alias("revenue"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("order_id").alias("n_orders")))


def top_selling_items(sales: DataFrame, k: int = 20) -> DataFrame:
    """The k items with most units sold (ties: revenue, then keys).

    The limit is a distributed top-k: each partition keeps its best k rows
    before the final merge, so only k rows ever meet in one task.
    """
    order = [F.col("quantity").desc(), F.col("revenue").desc(),
             F.col("group_key").asc(), F.col("name_key").asc()]
    top = sales.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      *ITEM_KEYS, F.col("quantity").alias("units"), "revenue")


def group_request_funnel(activity: DataFrame) -> DataFrame:
    """Per typed group: requests, unknown items, stock-outs, accepted and sold units."""
    status = F.col("status")
    sold = F.col("counted") & F.col("paid_seq").isNotNull()

    def total(condition, column):
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    return (activity.where((F.col("kind") == "request") & (status != "unknown_group")).groupBy("group_key")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_if(status == "unknown_item").alias("n_unknown_item"),
                 F.count_if(status == "out_of_stock").alias("n_out_of_stock"),
                 F.count_if(status == "accepted").alias("n_accepted"),
                 total(status == "accepted", "quantity").alias("units_accepted"),
                 total(sold, "quantity").alias("units_sold"),
                 total(sold, "line_total").alias("revenue")))


def request_status_mix_by_group(checks: DataFrame) -> DataFrame:
    """Request outcomes per typed group (a missing group is its own row)."""
    return (checks.groupBy("group_key", "status")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))


def unknown_item_searches(checks: DataFrame) -> DataFrame:
    """Names asked for within a known group that the catalog lacks."""
    return (checks.where(F.col("status") == "unknown_item").groupBy(*ITEM_KEYS)
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_distinct("order_id").alias("n_orders")))


def unmatched_requests(checks: DataFrame) -> DataFrame:
    """Requests naming a group or item the catalog lacks, text as typed."""
    return (checks.where(F.col("status").isin("unknown_group", "unknown_item"))
            .select("order_id", "seq", "item_group", "item_name", "status"))
