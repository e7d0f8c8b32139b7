"""Order event log operators: sessions, validation and arrival lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.calendar import utc_date
from shopfloor.operators.ordering import prefix_aggregate

EVENT_LOG_COLUMNS = ["order_id", "seq", "kind", "ts", "item_group", "item_name", "quantity_raw",
                     "method", "confirmation", "cash_raw"]
MICROS_PER_MINUTE = 60_000_000


def event_log(requests: DataFrame, payments: DataFrame) -> DataFrame:
    """Requests and payments as one event log, columns of the other table null."""
    req = requests.select("order_id", "seq", F.lit("request").alias("kind"), "ts",
                          "item_group", "item_name", "quantity_raw",
                          *[F.lit(None).cast("string").alias(c) for c in ("method", "confirmation", "cash_raw")])
    pay = payments.select("order_id", "seq", F.lit("payment").alias("kind"), "ts",
                          *[F.lit(None).cast("string").alias(c) for c in ("item_group", "item_name", "quantity_raw")],
                          "method", "confirmation", "cash_raw")
    return req.unionByName(pay)


def order_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each order's events into sessions at pauses longer than the gap.

    ``events`` are distinct events with ``order_id``, ``seq``, ``ts`` and
    ``kind``. One window per order numbers the sessions, and the summary
    aggregates on the same partitioning.
    """
    by_time = Window.partitionBy("order_id").orderBy("ts", "seq")
    timed = events.withColumn("_t", F.unix_micros("ts"))
    paused = F.col("_t") - F.lag("_t").over(by_time) > gap_minutes * MICROS_PER_MINUTE
    flagged = timed.withColumn("_new", F.when(paused, 1).otherwise(0))
    numbered = flagged.withColumn(
        "session_no", (F.sum("_new").over(by_time.rowsBetween(Window.unboundedPreceding, 0)) + 1).cast("int"))
    return (numbered.groupBy("order_id", "session_no")
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.count_if(F.col("kind") == "request").alias("n_requests"),
                 F.count_if(F.col("kind") == "payment").alias("n_payments")))


def key_conflicts(table: DataFrame, keys=("order_id", "seq")) -> DataFrame:
    """Distinct rows whose key is shared with a different distinct row."""
    keys = list(keys)
    distinct_rows = table.distinct()
    clashing = (distinct_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= 2).drop("_n"))
    return distinct_rows.join(clashing, keys, "left_semi")


def validate_event_tables(requests: DataFrame, payments: DataFrame) -> DataFrame:
    """Repeated deliveries, conflicting keys, shared keys and missing fields.

    One row per table, also for an empty one. Copies collapse map-side; then a
    single aggregate per key gives every figure of both tables.
    """
    sides = {"basket_requests": requests, "payment_attempts": payments}
    missing = F.col("order_id").isNull() | F.col("seq").isNull() | F.col("ts").isNull()
    rows = [table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("n"))
            .select("order_id", "seq", F.lit(name).alias("name"), "n", F.when(missing, F.col("n")).alias("n_null"))
            for name, table in sides.items()]

    def of(name, column):
        return F.when(F.col("name") == name, F.col(column))

    keys = rows[0].unionByName(rows[1]).groupBy("order_id", "seq").agg(*[
        F.struct(F.count(of(name, "n")).alias("distinct"), F.sum(of(name, "n")).alias("rows"),
                 F.sum(of(name, "n_null")).alias("nulls")).alias(name) for name in sides])
    shared = F.col("order_id").isNotNull() & F.col("seq").isNotNull()
    for name in sides:
        shared = shared & (F.col(f"{name}.distinct") > 0)

    def total(column):
        return F.coalesce(F.sum(column), F.lit(0))

    figures = keys.agg(F.array(*[
        F.struct(F.lit(name).alias("table_name"), total(f"{name}.rows").alias("n_rows"),
                 total(f"{name}.distinct").alias("n_distinct"),
                 (total(f"{name}.rows") - total(f"{name}.distinct")).alias("n_repeat_copies"),
                 F.count_if(F.col(f"{name}.distinct") >= 2).alias("n_key_conflicts"),
                 F.count_if(shared).alias("n_shared_keys"), total(f"{name}.nulls").alias("n_null_required"))
        for name in sides]).alias("figures"))
    return figures.select(F.inline("figures"))


def arrival_lateness(table: DataFrame) -> DataFrame:
    """Each row's lateness in microseconds behind the latest earlier row of its file.

    ``table`` carries ``file_path`` and ``row_index`` (arrival position). The
    running maximum is a blocked prefix maximum, so one huge file is still
    processed by many tasks.
    """
    with_micros = table.withColumn("_t", F.unix_micros("ts"))
    prior = prefix_aggregate(with_micros, ["file_path"], "row_index", "_t", "_prior_max", "max")
    return prior.withColumn(
        "lateness_us", F.greatest(F.lit(0), F.coalesce(F.col("_prior_max") - F.col("_t"), F.lit(0))))


def late_event_report(tables: dict[str, DataFrame], late_minutes: int = 10) -> DataFrame:
    """Rows, late rows and maximum lateness per table and UTC day of ``ts``."""
    parts = []
    for name, table in tables.items():
        lat = arrival_lateness(table)
        parts.append(lat.groupBy(F.lit(name).alias("table_name"), utc_date("ts").alias("event_date"))
                     .agg(F.count(F.lit(1)).alias("n_rows"),
                          F.count_if(F.col("lateness_us") > late_minutes * MICROS_PER_MINUTE).alias("n_late"),
                          F.max("lateness_us").alias("max_lateness_us")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_rows(arrivals: DataFrame, allowance_days: int = 3, block_hours: int = 1) -> DataFrame:
    """Rows per stream and UTC day that arrived too far behind the newest event before them.

    ``n_dropped`` counts rows more than ``allowance_days`` behind, ``n_lost`` the
    events among them of which no copy came in time. Only ``arrived_at`` orders
    rows. The newest event so far is found in blocks of arrival time, since there
    are few streams.
    """
    timed = arrivals.select("stream", "order_id", "seq", utc_date("ts").alias("event_date"),
                            F.unix_micros("ts").alias("at"), F.unix_micros("arrived_at").alias("arrived"))
    moments = timed.groupBy("stream", "arrived").agg(F.max("at").alias("newest"))
    earlier = (prefix_aggregate(moments, ["stream"], "arrived", "newest", "before", "max", block_hours * 60 * MICROS_PER_MINUTE)
               .select("stream", "arrived", "before"))
    lag = F.greatest(F.coalesce(F.col("before") - F.col("at"), F.lit(0)), F.lit(0))
    late = F.col("lag") > allowance_days * 24 * 60 * MICROS_PER_MINUTE
    events = (timed.join(earlier, ["stream", "arrived"]).withColumn("lag", lag)
              .groupBy("stream", "order_id", "seq", "event_date")
              .agg(F.count("*").alias("rows"), F.count_if(late).alias("dropped"), F.max("lag").alias("lag")))
    in_time = F.max(F.col("rows") > F.col("dropped")).over(Window.partitionBy("stream", "order_id", "seq"))
    return (events.withColumn("lost", (F.col("dropped") > 0) & ~in_time).groupBy("stream", "event_date")
            .agg(F.sum("rows").alias("n_rows"), F.sum("dropped").alias("n_dropped"), F.count_if("lost").alias("n_lost"),
                 F.max("lag").alias("max_lag_us")))


def order_history(activity: DataFrame) -> DataFrame:
    """Every request and payment attempt with its status, the cart before it and whether it came too late.

    ``cart_before`` is the value of all accepted lines with a smaller ``seq``.
    ``after_close`` marks rows after the attempt that paid the order.
    """
    before = Window.partitionBy("order_id").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    paying = (F.col("kind") == "payment") & (F.col("seq") == F.col("paid_seq"))
    after_close = F.col("paid_seq").isNotNull() & (F.col("seq") >= F.col("paid_seq")) & ~paying
    return activity.select("order_id", "seq", "kind", "ts", "group_key", "name_key", "quantity", "status", "line_total",
                           F.coalesce(F.sum("line_total").over(before), F.lit(0)).alias("cart_before"),
                           F.coalesce(after_close, F.lit(False)).alias("after_close"))
