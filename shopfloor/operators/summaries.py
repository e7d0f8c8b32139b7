"""Stored summaries of trading days, merged for any range of days.

A day is one row: its paid orders counted, a sketch of the members who bought
and a sketch of the order totals. Sketches have a fixed size and merge without
the events they came from, so a report over weeks reads a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.calendar import utc_date

#: About 0.8 % error for members, 0.1 % in rank for totals.
MEMBER_SKETCH, TOTAL_SKETCH = 14, 4000


def summarise_days(orders: DataFrame, links: DataFrame) -> DataFrame:
    """One row per UTC date of payment: sale_date, n_orders, members and totals (sketches).

    ``orders`` are order summaries and ``links`` pairs of paid orders and members.
    """
    paid = orders.where("outcome = 'paid'").select("order_id", utc_date("paid_ts").alias("sale_date"), "total_amount")
    members = (links.select("order_id", "signup_id").join(paid, "order_id").groupBy("sale_date")
               .agg(F.hll_sketch_agg("signup_id", MEMBER_SKETCH).alias("members")))
    return (paid.groupBy("sale_date")
            .agg(F.count("*").alias("n_orders"), F.kll_sketch_agg_bigint("total_amount", TOTAL_SKETCH).alias("totals"))
            .join(members, "sale_date", "left"))


def rolling_summary(days: DataFrame, windows: Sequence[int] = (7, 28)) -> DataFrame:
    """Orders, members and typical totals over the last ``windows`` days, for every date from the first to the last."""
    span = days.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last")).where("first is not null")
    length = F.explode(F.array(*[F.lit(n) for n in windows])).alias("days")
    dates = span.select(F.explode(F.sequence("first", "last")).alias("end_date")).select("end_date", length)
    reports = (days.select("*", length)
               .select("*", F.explode(F.sequence("sale_date", F.date_add("sale_date", F.col("days") - 1))).alias("end_date"))
               .groupBy("end_date", "days")
               .agg(F.sum("n_orders").alias("n_orders"), F.hll_union_agg("members").alias("members"),
                    F.kll_merge_agg_bigint("totals", TOTAL_SKETCH).alias("totals")))
    return (dates.join(reports, ["end_date", "days"], "left")
            .select("end_date", "days", F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
                    F.coalesce(F.hll_sketch_estimate("members"), F.lit(0)).cast("double").alias("members_estimate"),
                    F.kll_sketch_get_quantile_bigint("totals", F.lit(0.5)).alias("median_total"),
                    F.kll_sketch_get_quantile_bigint("totals", F.lit(0.9)).alias("p90_total")))
