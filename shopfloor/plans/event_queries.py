"""Order event log queries: sessions, validation, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import events as ev
from shopfloor.plans import inputs
from shopfloor.sources import tables


def order_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Each order's actions split into sessions at pauses longer than the gap."""
    log = ev.event_log(inputs.distinct_requests(spark, folder), inputs.distinct_payments(spark, folder))
    return ev.order_sessions(log, gap_minutes)


def event_log_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated deliveries, conflicting and shared keys, missing fields per table."""
    return ev.validate_event_tables(tables.read_requests(spark, folder), tables.read_payments(spark, folder))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """How late rows arrive, per table and UTC day."""
    return ev.late_event_report({
        "basket_requests": tables.read_with_arrival(spark, folder, "basket_requests"),
        "payment_attempts": tables.read_with_arrival(spark, folder, "payment_attempts"),
    })


def late_rows_dropped(spark: SparkSession, folder: str, allowance_days: int = 3) -> DataFrame:
    """Rows that came too late for the streaming jobs, per stream and UTC day."""
    return ev.late_rows(tables.read_table(spark, folder, "event_arrivals"), allowance_days)


# Plain-SQL statements of the event queries (DuckDB), used by the tests.
ORDER_SESSIONS_SQL = """
WITH events AS (
  SELECT DISTINCT order_id, seq, ts, 'request' AS kind FROM basket_requests
  UNION ALL
  SELECT DISTINCT order_id, seq, ts, 'payment' AS kind FROM payment_attempts),
flagged AS (
  SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY order_id ORDER BY ts, seq))
                      > 1800000000 THEN 1 ELSE 0 END AS new_session
  FROM events),
numbered AS (
  SELECT *, CAST(1 + SUM(new_session) OVER (PARTITION BY order_id ORDER BY ts, seq
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER)
              AS session_no
  FROM flagged)
SELECT order_id, session_no, MIN(ts) AS session_start, MAX(ts) AS session_end,
       COUNT(*) FILTER (WHERE kind = 'request') AS n_requests,
       COUNT(*) FILTER (WHERE kind = 'payment') AS n_payments
FROM numbered GROUP BY 1, 2"""
EVENT_LOG_VALIDATION_SQL = """
WITH shared AS (
  SELECT COUNT(*) AS n FROM (SELECT DISTINCT order_id, seq FROM basket_requests) a
  JOIN (SELECT DISTINCT order_id, seq FROM payment_attempts) b USING (order_id, seq)),
stats AS (
  SELECT 'basket_requests' AS table_name, (SELECT COUNT(*) FROM basket_requests) AS n_rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM basket_requests)) AS n_distinct,
         (SELECT COUNT(*) FROM (SELECT order_id, seq FROM (SELECT DISTINCT * FROM basket_requests)
                                GROUP BY 1, 2 HAVING COUNT(*) >= 2)) AS n_key_conflicts,
         (SELECT COUNT(*) FROM basket_requests WHERE order_id IS NULL OR seq IS NULL OR ts IS NULL)
           AS n_null_required
  UNION ALL
  SELECT 'payment_attempts', (SELECT COUNT(*) FROM payment_attempts),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payment_attempts)),
         (SELECT COUNT(*) FROM (SELECT order_id, seq FROM (SELECT DISTINCT * FROM payment_attempts)
                                GROUP BY 1, 2 HAVING COUNT(*) >= 2)),
         (SELECT COUNT(*) FROM payment_attempts WHERE order_id IS NULL OR seq IS NULL OR ts IS NULL))
SELECT table_name, n_rows, n_distinct, n_rows - n_distinct AS n_repeat_copies, n_key_conflicts,
       (SELECT n FROM shared) AS n_shared_keys, n_null_required
FROM stats"""
LATE_ROWS_DROPPED_SQL = """
WITH lagging AS (
  SELECT *, epoch_us(ts) // 86400000000 AS day,
         GREATEST(0, COALESCE(MAX(epoch_us(ts)) OVER (PARTITION BY stream ORDER BY epoch_us(arrived_at)
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(ts), 0)) AS lag_us
  FROM event_arrivals),
kept AS (SELECT DISTINCT stream, order_id, seq FROM lagging WHERE lag_us <= 259200000000)
SELECT l.stream, DATE '1970-01-01' + CAST(day AS INTEGER) AS event_date, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE lag_us > 259200000000) AS n_dropped,
       COUNT(DISTINCT (l.order_id, l.seq)) FILTER (WHERE lag_us > 259200000000 AND k.stream IS NULL) AS n_lost,
       MAX(lag_us) AS max_lag_us
FROM lagging l LEFT JOIN kept k ON k.stream = l.stream AND k.order_id = l.order_id AND k.seq = l.seq
GROUP BY 1, 2"""
