"""Sales, payment, demand and sketch queries.

Each takes (spark, folder of input tables) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import checkout as co
from shopfloor.operators import item_sets, reports, sketches
from shopfloor.operators.baskets import pair_counts
from shopfloor.operators import inventory as inv
from shopfloor.operators.forecast import forecast_item_demand, restock_suggestions as suggest_restock
from shopfloor.plans import inputs
from shopfloor.session import materialize
from shopfloor.sources import tables
from shopfloor.plans.sql_views import (CHECK_CTES, CHECKOUT_CTES, OUTCOME_CTES, PAID_LINES, statement,
                                       utc_date_sql, utc_hour_sql)


def daily_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders started per UTC day, outcomes, paid revenue and units."""
    return reports.daily_sales_summary(inputs.summary(spark, folder))


def hourly_order_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Orders started per UTC hour of day, with outcomes."""
    return reports.hourly_order_volume(inputs.summary(spark, folder))


def abandoned_cart_value_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Unpaid carts and their value per UTC day of the order's last event."""
    return reports.abandoned_cart_value_daily(inputs.summary(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Paid orders by number of counted lines."""
    return reports.basket_size_distribution(inputs.summary(spark, folder))


def payment_retry_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Paid orders by billed attempts needed up to the first success."""
    return reports.payment_retry_stats(inputs.summary(spark, folder))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Billed attempts by typed method and status."""
    return reports.payment_method_mix(inputs.activity(spark, folder))


def cash_change_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Cash payments closing orders and change given, per UTC day."""
    return reports.cash_change_daily(inputs.activity(spark, folder))


def revenue_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Paid revenue, units and orders per product group."""
    return reports.revenue_by_group(inputs.activity(spark, folder))


def revenue_by_item_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Paid units and revenue per item per UTC payment day."""
    return reports.revenue_by_item_daily(inputs.activity(spark, folder))


def top_selling_items(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k best-selling items by units."""
    return reports.top_selling_items(reports.item_sales(inputs.activity(spark, folder)), k)


def group_request_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Demand per group from request to accepted line to paid sale."""
    return reports.group_request_funnel(inputs.activity(spark, folder))


def request_status_mix_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Request outcomes per typed group."""
    return reports.request_status_mix_by_group(inputs.checks(spark, folder))


def unknown_item_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Names asked for in known groups that the catalog lacks."""
    return reports.unknown_item_searches(inputs.checks(spark, folder))


def approx_distinct_orders_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct orders per requested item."""
    return sketches.approx_distinct_orders_per_item(inputs.checks(spark, folder))


def order_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and upper percentiles of paid order totals."""
    return sketches.order_total_quantiles(inputs.summary(spark, folder))


def heavy_hitter_items(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Typed items taking at least ``min_share`` of distinct requests."""
    keyed = inputs.distinct_requests(spark, folder).select(
        F.lower("item_group").alias("group_key"), F.lower("item_name").alias("name_key"))
    return sketches.heavy_hitters(keyed, ["group_key", "name_key"], min_share)


def basket_pair_counts(spark: SparkSession, folder: str, min_orders: int = 3) -> DataFrame:
    """Item pairs bought together in at least ``min_orders`` paid orders."""
    return pair_counts(co.paid_lines(inputs.activity(spark, folder)), min_orders)


def frequent_item_sets(spark: SparkSession, folder: str, min_orders: int = 3) -> DataFrame:
    """Sets of three and more items bought together in at least ``min_orders`` paid orders."""
    return item_sets.frequent_item_sets(co.paid_lines(inputs.activity(spark, folder)), min_orders)


def item_demand_forecast(spark: SparkSession, folder: str, horizon_days: int = 7) -> DataFrame:
    """Forecast daily requested units per item for the days after the history."""
    return forecast_item_demand(inputs.checks(spark, folder), horizon_days,
                                request_log=tables.read_requests(spark, folder))


def restock_suggestions(spark: SparkSession, folder: str, horizon_days: int = 7) -> DataFrame:
    """Items to reorder: next week's forecast demand beyond the stock left after paid sales."""
    requests = materialize(inputs.activity(spark, folder).where(F.col("kind") == "request")
                           .select("order_id", "group_key", "name_key", "ts", "status", "quantity", "line_total", "counted", "paid_seq"),
                           "checked_requests", "zstd")
    stock = inv.allocate_stock(inputs.clean_catalog(spark, folder), inv.sold_quantities(co.paid_lines(requests)))
    return suggest_restock(forecast_item_demand(requests, horizon_days, request_log=requests), stock)


# Plain-SQL statements of the sales queries (DuckDB), used by the tests.
_D = utc_date_sql
SALES_CTES = OUTCOME_CTES + [PAID_LINES]

DAILY_SALES_SUMMARY_SQL = statement(SALES_CTES, f"""
SELECT {_D('first_ts')} AS start_date, COUNT(*) AS n_orders,
       COUNT(*) FILTER (WHERE outcome = 'paid') AS n_paid,
       COUNT(*) FILTER (WHERE outcome = 'abandoned') AS n_abandoned,
       COUNT(*) FILTER (WHERE outcome = 'empty') AS n_empty,
       COALESCE(SUM(total_amount) FILTER (WHERE outcome = 'paid'), 0) AS revenue,
       COALESCE(SUM((SELECT SUM(quantity) FROM paid_lines p WHERE p.order_id = o.order_id)), 0) AS units
FROM outcomes o GROUP BY 1""")
HOURLY_ORDER_VOLUME_SQL = statement(SALES_CTES, f"""
SELECT {utc_hour_sql('first_ts')} AS hour, COUNT(*) AS n_orders,
       COUNT(*) FILTER (WHERE outcome = 'paid') AS n_paid,
       COUNT(*) FILTER (WHERE outcome = 'abandoned') AS n_abandoned,
       COUNT(*) FILTER (WHERE outcome = 'empty') AS n_empty
FROM outcomes GROUP BY 1""")
ABANDONED_CART_VALUE_DAILY_SQL = statement(SALES_CTES, f"""
SELECT {_D('last_ts')} AS last_date, COUNT(*) AS n_orders, SUM(total_amount) AS total_amount,
       SUM(n_lines) AS n_lines
FROM outcomes WHERE outcome = 'abandoned' GROUP BY 1""")
BASKET_SIZE_DISTRIBUTION_SQL = statement(SALES_CTES, """
SELECT n_lines, COUNT(*) AS n_orders, SUM(total_amount) AS total_amount
FROM outcomes WHERE outcome = 'paid' GROUP BY 1""")
PAYMENT_RETRY_STATS_SQL = statement(SALES_CTES, """
SELECT n_attempts, COUNT(*) AS n_orders, SUM(total_amount) AS amount FROM (
  SELECT o.order_id, o.total_amount,
         (SELECT COUNT(*) FROM settled s WHERE s.order_id = o.order_id AND s.seq <= o.paid_seq) AS n_attempts
  FROM outcomes o WHERE outcome = 'paid') t
GROUP BY 1""")
PAYMENT_METHOD_MIX_SQL = statement(CHECKOUT_CTES, """
SELECT method, status, COUNT(*) AS n_attempts, SUM(amount_due) AS amount,
       COUNT(*) FILTER (WHERE paid) AS n_paid
FROM settled GROUP BY 1, 2""")
CASH_CHANGE_DAILY_SQL = statement(CHECKOUT_CTES, f"""
SELECT {_D('s.ts')} AS pay_date, COUNT(*) AS n_cash_paid, SUM(s.amount_due) AS amount,
       SUM(s.change) AS total_change
FROM settled s JOIN paid_at p ON p.order_id = s.order_id AND p.paid_seq = s.seq
WHERE s.status IN ('paid_exact', 'paid_change') GROUP BY 1""")
REVENUE_BY_GROUP_SQL = statement(SALES_CTES, """
SELECT group_key, COUNT(DISTINCT order_id) AS n_orders, SUM(quantity) AS units, SUM(line_total) AS revenue
FROM paid_lines GROUP BY 1""")
REVENUE_BY_ITEM_DAILY_SQL = statement(SALES_CTES, f"""
SELECT {_D('s.ts')} AS pay_date, l.group_key, l.name_key, SUM(l.quantity) AS units,
       SUM(l.line_total) AS revenue, COUNT(DISTINCT l.order_id) AS n_orders
FROM paid_lines l JOIN settled s ON s.order_id = l.order_id AND s.seq = l.paid_seq
GROUP BY 1, 2, 3""")
TOP_SELLING_ITEMS_SQL = statement(SALES_CTES, """
SELECT CAST(row_number() OVER (ORDER BY units DESC, revenue DESC, group_key, name_key) AS INTEGER) AS rank,
       group_key, name_key, units, revenue
FROM (SELECT group_key, name_key, SUM(quantity) AS units, SUM(line_total) AS revenue
      FROM paid_lines GROUP BY 1, 2) s
ORDER BY rank LIMIT 20""")
GROUP_REQUEST_FUNNEL_SQL = statement(SALES_CTES, """
SELECT c.group_key, COUNT(*) AS n_requests,
       COUNT(*) FILTER (WHERE status = 'unknown_item') AS n_unknown_item,
       COUNT(*) FILTER (WHERE status = 'out_of_stock') AS n_out_of_stock,
       COUNT(*) FILTER (WHERE status = 'accepted') AS n_accepted,
       COALESCE(SUM(quantity) FILTER (WHERE status = 'accepted'), 0) AS units_accepted,
       COALESCE(ANY_VALUE(s.units_sold), 0) AS units_sold,
       COALESCE(ANY_VALUE(s.revenue), 0) AS revenue
FROM checks c
LEFT JOIN (SELECT group_key, SUM(quantity) AS units_sold, SUM(line_total) AS revenue
           FROM paid_lines GROUP BY 1) s ON s.group_key = c.group_key
WHERE status <> 'unknown_group' GROUP BY c.group_key""")
REQUEST_STATUS_MIX_BY_GROUP_SQL = statement(CHECK_CTES, """
SELECT group_key, status, COUNT(*) AS n_requests, COALESCE(SUM(quantity), 0) AS units
FROM checks GROUP BY 1, 2""")
UNKNOWN_ITEM_SEARCHES_SQL = statement(CHECK_CTES, """
SELECT group_key, name_key, COUNT(*) AS n_requests, COUNT(DISTINCT order_id) AS n_orders
FROM checks WHERE status = 'unknown_item' GROUP BY 1, 2""")
BASKET_PAIR_COUNTS_SQL = statement(SALES_CTES, """
, baskets AS (SELECT DISTINCT order_id, group_key, name_key FROM paid_lines)
SELECT a.group_key AS item_a_group, a.name_key AS item_a_name,
       b.group_key AS item_b_group, b.name_key AS item_b_name, COUNT(*) AS n_orders
FROM baskets a JOIN baskets b ON a.order_id = b.order_id
 AND (a.group_key < b.group_key OR (a.group_key = b.group_key AND a.name_key < b.name_key))
GROUP BY 1, 2, 3, 4 HAVING COUNT(*) >= 3""")
HEAVY_HITTER_ITEMS_SQL = """
WITH r AS (SELECT DISTINCT * FROM basket_requests),
k AS (SELECT lower(item_group) AS group_key, lower(item_name) AS name_key, COUNT(*) AS n FROM r GROUP BY 1, 2)
SELECT group_key, name_key, n / (SELECT COUNT(*) FROM r) AS share_estimate
FROM k WHERE n >= 0.01 * (SELECT COUNT(*) FROM r)"""
