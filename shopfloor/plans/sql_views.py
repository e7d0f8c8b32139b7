"""Plain-SQL statements of what the queries compute, for cross-checking.

These are written for DuckDB over the input tables registered as views under
their table names, independently of the Spark code: joins and correlated
aggregates state each rule directly (for example, an attempt's bill is the sum
of the lines of its order with a smaller ``seq``). The test suite runs them
and compares the results with the Spark queries.

The building blocks below are common table expressions; ``statement`` puts
the ones a query needs in front of its final SELECT.
"""

from __future__ import annotations

# ASCII white space, written for RE2.
_WS = r"[ \t\n\x0B\f\r]"

MISSING_SQL_LIST = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', "
                    "'1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")


def _missing(col: str) -> str:
    return f"({col} IS NULL OR {col} IN ({MISSING_SQL_LIST}))"


def _whole(col: str) -> str:
    t = f"regexp_replace({col}, '^[ \\t]+|[ \\t]+$', '', 'g')"
    plain = f"regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')"
    sci = f"regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    int_text = (f"regexp_extract({t}, '^([+-]?)', 1) || "
                f"COALESCE(NULLIF(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0')")
    return (f"(CASE WHEN {plain} THEN TRY_CAST({int_text} AS BIGINT) "
            f"WHEN {sci} THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS BIGINT) END)")


def _utc_date(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({col}) / 86400000000) AS INTEGER))"


def _utc_hour(col: str) -> str:
    return f"CAST(floor(((epoch_us({col}) % 86400000000) + 86400000000) % 86400000000 / 3600000000) AS INTEGER)"


TAGGED_LINES = f"""tagged_lines AS (
  SELECT line_no, item_id, item_name, item_group, stock, price,
         NOT {_missing('item_id')} AND NOT {_missing('item_name')}
           AND NOT {_missing('stock')} AND NOT {_missing('price')} AS complete,
         {_whole('stock')} AS stock_value,
         {_whole('price')} AS price_value
  FROM stock_list)"""

CLEAN_CATALOG = """clean_catalog AS (
  SELECT line_no, item_id, item_name,
         CASE WHEN item_group IS NULL OR item_group IN (""" + MISSING_SQL_LIST + """) THEN NULL
              ELSE item_group END AS item_group,
         stock_value AS stock, price_value AS price
  FROM tagged_lines
  WHERE complete AND stock_value IS NOT NULL AND price_value IS NOT NULL)"""

OFFERS = """offers AS (
  SELECT lower(item_group) AS group_key, lower(item_name) AS name_key,
         SUM(stock) AS available, arg_min(price, line_no) AS unit_price,
         COUNT(*) AS n_lines, MIN(line_no) AS first_line_no
  FROM clean_catalog WHERE item_group IS NOT NULL
  GROUP BY 1, 2)"""

DISTINCT_REQUESTS = "distinct_requests AS (SELECT DISTINCT * FROM basket_requests)"
DISTINCT_PAYMENTS = "distinct_payments AS (SELECT DISTINCT * FROM payment_attempts)"

CHECKS = f"""checks AS (
  SELECT r.order_id, r.seq, r.ts, r.item_group, r.item_name,
         lower(r.item_group) AS group_key, lower(r.item_name) AS name_key,
         TRY_CAST(NULLIF(regexp_extract(r.quantity_raw, '^{_WS}*([+-]?[0-9]+){_WS}*$', 1), '') AS BIGINT)
           AS quantity,
         o.available, o.unit_price,
         CASE WHEN NOT EXISTS (SELECT 1 FROM offers g WHERE g.group_key = lower(r.item_group))
                THEN 'unknown_group'
              WHEN o.group_key IS NULL THEN 'unknown_item'
              WHEN TRY_CAST(NULLIF(regexp_extract(r.quantity_raw, '^{_WS}*([+-]?[0-9]+){_WS}*$', 1), '')
                            AS BIGINT) IS NULL THEN 'invalid_quantity'
              WHEN TRY_CAST(NULLIF(regexp_extract(r.quantity_raw, '^{_WS}*([+-]?[0-9]+){_WS}*$', 1), '')
                            AS BIGINT) > o.available THEN 'out_of_stock'
              ELSE 'accepted' END AS status
  FROM distinct_requests r
  LEFT JOIN offers o ON o.group_key = lower(r.item_group) AND o.name_key = lower(r.item_name))"""

LINES = """lines AS (
  SELECT order_id, seq, group_key, name_key, quantity, unit_price, quantity * unit_price AS line_total
  FROM checks WHERE status = 'accepted')"""

BILLED = """billed AS (
  SELECT p.order_id, p.seq, p.ts, p.method, p.confirmation, p.cash_raw,
         SUM(l.line_total) AS amount_due
  FROM distinct_payments p JOIN lines l ON l.order_id = p.order_id AND l.seq < p.seq
  GROUP BY p.order_id, p.seq, p.ts, p.method, p.confirmation, p.cash_raw)"""

_CASH = (f"TRY_CAST(NULLIF(regexp_extract(cash_raw, "
         f"'^{_WS}*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_WS}*$', 1), '') AS DOUBLE)")

SETTLED = f"""settled AS (
  SELECT *,
         status IN ('paid_cashless', 'paid_exact', 'paid_change') AS paid,
         CASE WHEN status = 'paid_exact' THEN 0.0
              WHEN status = 'paid_change' THEN cash - amount_due END AS change
  FROM (
    SELECT b.*, {_CASH} AS cash,
           CASE WHEN method = '1' THEN
                  CASE WHEN lower(confirmation) = 'yes' THEN 'paid_cashless'
                       WHEN lower(confirmation) = 'cancelled' THEN 'cancelled'
                       ELSE 'invalid_confirmation' END
                WHEN method = '2' THEN
                  CASE WHEN {_CASH} IS NULL THEN 'invalid_amount'
                       WHEN {_CASH} < amount_due THEN 'insufficient_cash'
                       WHEN {_CASH} = amount_due THEN 'paid_exact'
                       ELSE 'paid_change' END
                ELSE 'invalid_method' END AS status
    FROM billed b) s)"""

ORDER_IDS = """order_ids AS (
  SELECT order_id, MIN(ts) AS first_ts, MAX(ts) AS last_ts FROM (
    SELECT order_id, ts FROM distinct_requests UNION ALL SELECT order_id, ts FROM distinct_payments) e
  GROUP BY order_id)"""

PAID = """paid_at AS (
  SELECT order_id, MIN(seq) AS paid_seq FROM settled WHERE paid GROUP BY order_id)"""

COUNTED = """counted AS (
  SELECT l.*, p.paid_seq
  FROM lines l LEFT JOIN paid_at p ON p.order_id = l.order_id
  WHERE p.paid_seq IS NULL OR l.seq < p.paid_seq)"""

OUTCOMES = """outcomes AS (
  SELECT o.order_id,
         CASE WHEN p.paid_seq IS NOT NULL THEN 'paid'
              WHEN EXISTS (SELECT 1 FROM lines l WHERE l.order_id = o.order_id) THEN 'abandoned'
              ELSE 'empty' END AS outcome,
         p.paid_seq,
         (SELECT COUNT(*) FROM counted c WHERE c.order_id = o.order_id) AS n_lines,
         COALESCE((SELECT SUM(line_total) FROM counted c WHERE c.order_id = o.order_id), 0) AS total_amount,
         o.first_ts, o.last_ts
  FROM order_ids o LEFT JOIN paid_at p ON p.order_id = o.order_id)"""

PAID_LINES = """paid_lines AS (SELECT * FROM counted WHERE paid_seq IS NOT NULL)"""

CATALOG_CTES = [TAGGED_LINES, CLEAN_CATALOG]
CHECK_CTES = CATALOG_CTES + [OFFERS, DISTINCT_REQUESTS, CHECKS]
CHECKOUT_CTES = CHECK_CTES + [LINES, DISTINCT_PAYMENTS, BILLED, SETTLED, PAID, COUNTED]
OUTCOME_CTES = CHECKOUT_CTES + [ORDER_IDS, OUTCOMES]


def statement(ctes: list[str], final_select: str) -> str:
    """``WITH <ctes> <final_select>``."""
    return "WITH " + ",\n".join(ctes) + "\n" + final_select


utc_date_sql = _utc_date
utc_hour_sql = _utc_hour
