"""Checkout and inventory queries over all orders at once.

Each takes (spark, folder of input tables) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import checkout as co
from shopfloor.operators import inventory as inv
from shopfloor.operators import reports
from shopfloor.plans import inputs
from shopfloor.plans.sql_views import CHECK_CTES, CHECKOUT_CTES, LINES, OUTCOME_CTES, PAID_LINES, statement


def request_checks(spark: SparkSession, folder: str) -> DataFrame:
    """One status per distinct item request."""
    return inputs.checks(spark, folder).select(*co.REQUEST_CHECK_COLUMNS)


def unmatched_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests naming an unknown group or item, text as typed."""
    return reports.unmatched_requests(inputs.checks(spark, folder))


def cart_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Priced cart lines of accepted requests."""
    return co.cart_lines(inputs.checks(spark, folder)).select(*co.CART_LINE_COLUMNS)


def amount_due(spark: SparkSession, folder: str) -> DataFrame:
    """Each billed attempt with the running total of the cart built before it."""
    return (co.billed_attempts(inputs.activity(spark, folder))
            .select("order_id", "seq", "method", "confirmation", "cash_raw", "amount_due"))


def payment_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Status, paid flag and change of every billed attempt."""
    return (co.billed_attempts(inputs.activity(spark, folder))
            .select("order_id", "seq", "amount_due", "status", "paid", "change"))


def order_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every order closed as paid, abandoned or empty, with its bill total."""
    return inputs.summary(spark, folder).select(*co.ORDER_OUTCOME_COLUMNS)


def render_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-width bill text per order with counted lines."""
    return co.render_bills(inputs.activity(spark, folder))


def sold_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Units leaving stock per item, from paid orders only."""
    return inv.sold_quantities(co.paid_lines(inputs.activity(spark, folder)))


def stock_commit_parity(spark: SparkSession, folder: str) -> DataFrame:
    """New stock under the legacy name-matching rule."""
    return inv.parity_stock(inputs.clean_catalog(spark, folder),
                            co.paid_lines(inputs.activity(spark, folder)))


def stock_commit_allocated(spark: SparkSession, folder: str) -> DataFrame:
    """New stock with each item losing exactly the units sold, lines in file order."""
    sold = inv.sold_quantities(co.paid_lines(inputs.activity(spark, folder)))
    return inv.allocate_stock(inputs.clean_catalog(spark, folder), sold)


def oversold_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items sold beyond their positive stock on hand."""
    sold = inv.sold_quantities(co.paid_lines(inputs.activity(spark, folder)))
    return inv.oversold_items(inputs.clean_catalog(spark, folder), sold)


def unmet_demand_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-stock requests per item."""
    return inv.unmet_demand(inputs.checks(spark, folder))


# Plain-SQL statements of the checkout queries (DuckDB), used by the tests.
REQUEST_CHECKS_SQL = statement(CHECK_CTES, """
SELECT order_id, seq, group_key, name_key, quantity,
       CASE WHEN status IN ('unknown_group', 'unknown_item') THEN NULL ELSE available END AS available,
       CASE WHEN status IN ('unknown_group', 'unknown_item') THEN NULL ELSE unit_price END AS unit_price,
       status
FROM checks""")
UNMATCHED_REQUESTS_SQL = statement(CHECK_CTES, """
SELECT order_id, seq, item_group, item_name, status FROM checks
WHERE status IN ('unknown_group', 'unknown_item')""")
CART_LINES_SQL = statement(CHECK_CTES + [LINES], "SELECT * FROM lines")
AMOUNT_DUE_SQL = statement(CHECKOUT_CTES, """
SELECT order_id, seq, method, confirmation, cash_raw, amount_due FROM billed""")
PAYMENT_SETTLEMENT_SQL = statement(CHECKOUT_CTES, """
SELECT order_id, seq, amount_due, status, paid, change FROM settled""")
ORDER_OUTCOMES_SQL = statement(OUTCOME_CTES, """
SELECT order_id, outcome, paid_seq, n_lines, total_amount FROM outcomes""")
CHECKOUT_BATCH_SQL = ORDER_OUTCOMES_SQL
SOLD_QUANTITIES_SQL = statement(CHECKOUT_CTES + [PAID_LINES], """
SELECT group_key, name_key, SUM(quantity) AS quantity, COUNT(*) AS n_lines,
       COUNT(DISTINCT order_id) AS n_orders
FROM paid_lines GROUP BY 1, 2""")
STOCK_COMMIT_PARITY_SQL = statement(CHECKOUT_CTES + [PAID_LINES], """
SELECT c.line_no, c.item_id, c.item_name, c.item_group, c.stock AS stock_before,
       c.stock - COALESCE((SELECT SUM(quantity) FROM paid_lines p WHERE p.name_key = c.item_name), 0)
         AS stock_after
FROM clean_catalog c""")
STOCK_COMMIT_ALLOCATED_SQL = statement(CHECKOUT_CTES + [PAID_LINES], """
, sold AS (SELECT group_key, name_key, SUM(quantity) AS s FROM paid_lines GROUP BY 1, 2),
item_lines AS (
  SELECT c.*, sold.s,
         COALESCE(SUM(GREATEST(c.stock, 0)) OVER (
           PARTITION BY lower(c.item_group), lower(c.item_name) ORDER BY c.line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
         c.line_no = MAX(c.line_no) OVER (PARTITION BY lower(c.item_group), lower(c.item_name)) AS is_last
  FROM clean_catalog c
  LEFT JOIN sold ON sold.group_key = lower(c.item_group) AND sold.name_key = lower(c.item_name)
  WHERE c.item_group IS NOT NULL)
SELECT line_no, item_id, item_name, item_group, stock AS stock_before,
       stock - CASE WHEN s IS NULL THEN 0
                    WHEN is_last THEN s - LEAST(before, GREATEST(s, 0))
                    ELSE LEAST(before + GREATEST(stock, 0), GREATEST(s, 0)) - LEAST(before, GREATEST(s, 0))
               END AS stock_after
FROM item_lines
UNION ALL
SELECT line_no, item_id, item_name, item_group, stock, stock FROM clean_catalog WHERE item_group IS NULL""")
OVERSOLD_ITEMS_SQL = statement(CHECKOUT_CTES + [PAID_LINES], """
, sold AS (SELECT group_key, name_key, SUM(quantity) AS s FROM paid_lines GROUP BY 1, 2),
on_hand AS (SELECT lower(item_group) AS group_key, lower(item_name) AS name_key,
                   SUM(GREATEST(stock, 0)) AS on_hand
            FROM clean_catalog WHERE item_group IS NOT NULL GROUP BY 1, 2)
SELECT s.group_key, s.name_key, s.s AS sold, COALESCE(h.on_hand, 0) AS on_hand,
       s.s - COALESCE(h.on_hand, 0) AS shortfall
FROM sold s LEFT JOIN on_hand h USING (group_key, name_key)
WHERE s.s > COALESCE(h.on_hand, 0)""")
UNMET_DEMAND_BY_ITEM_SQL = statement(CHECK_CTES, """
SELECT group_key, name_key, COUNT(*) AS n_requests, SUM(quantity) AS units,
       COUNT(DISTINCT order_id) AS n_orders, MAX(available) AS available
FROM checks WHERE status = 'out_of_stock' GROUP BY 1, 2""")
RENDER_BILLS_SQL = statement(CHECKOUT_CTES, r"""
, bill_lines AS (
  SELECT order_id, seq, line_total,
         (upper(substring(name_key, 1, 1)) || substring(name_key, 2)) || repeat(' ', GREATEST(0, 15 - length(name_key)))
         || CAST(quantity AS VARCHAR) || repeat(' ', GREATEST(0, 10 - length(CAST(quantity AS VARCHAR))))
         || printf('%.2f', CAST(line_total AS DOUBLE))
            || repeat(' ', GREATEST(0, 10 - length(printf('%.2f', CAST(line_total AS DOUBLE))))) AS txt
  FROM counted)
SELECT order_id,
       '----- Bill -----' || chr(10) || 'Item           Quantity  Total Price' || chr(10)
       || repeat('-', 35) || chr(10)
       || string_agg(txt, chr(10) ORDER BY seq) || chr(10) || repeat('-', 35) || chr(10)
       || 'Total Amount             ' || printf('%.2f', CAST(SUM(line_total) AS DOUBLE)) AS bill
FROM bill_lines GROUP BY order_id""")
