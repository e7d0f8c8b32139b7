"""Daily demand forecast per item, for restocking.

For every item with requests, the forecast for each of the next
``horizon_days`` days blends two averages of requested units per calendar day
(days without requests count as zero):

* the level: the mean over the last ``level_days`` days of history;
* the weekday mean: the mean over the same weekday in the last
  ``season_weeks`` weeks, which carries the weekly shopping rhythm.

``forecast_units = (1 - weekday_weight) * level + weekday_weight * weekday mean``

Requested units are the quantities of accepted requests. A request turned away
for lack of stock is demand too, but what was typed is often a slip, so it
counts as the item's typical accepted quantity (its mean). Everything is one grouping per item plus a
``sequence`` of horizon dates; zero days are never materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.calendar import utc_date

ITEM_KEYS = ["group_key", "name_key"]


def daily_item_demand(checks: DataFrame) -> DataFrame:
    """Requested units per item per UTC day (days with requests only).

    Requests turned away for lack of stock count as the item's mean accepted
    quantity, or as one unit where none was ever accepted.
    """
    accepted = F.col("status") == "accepted"
    daily = (checks.where(F.col("status").isin("accepted", "out_of_stock"))
             .groupBy(*ITEM_KEYS, utc_date("ts").alias("day"))
             .agg(F.coalesce(F.sum(F.when(accepted, F.greatest(F.col("quantity"), F.lit(0)))), F.lit(0)).alias("taken"),
                  F.count_if(accepted).alias("n_taken"), F.count_if(~accepted).alias("n_refused")))
    item = Window.partitionBy(*ITEM_KEYS)
    typical = F.coalesce(F.try_divide(F.sum("taken").over(item), F.sum("n_taken").over(item)), F.lit(1.0))
    return (daily.withColumn("typical", typical)
            .select(*ITEM_KEYS, "day", (F.col("taken") + F.col("n_refused") * F.col("typical")).alias("units")))


def forecast_from_daily(daily: DataFrame, horizon_days: int = 7, level_days: int = 28,
                        season_weeks: int = 8, weekday_weight: float = 0.5,
                        history: DataFrame | None = None) -> DataFrame:
    """Forecast rows (item, forecast_date) from a daily demand table.

    The history runs from the first to the last ``day`` of ``history`` (by
    default ``daily`` itself); both ends are scalar subqueries. Passing the
    request log's days lets the span come from a one-column scan, and counts
    trailing days without any demand as zero days.
    """
    span = daily if history is None else history
    first_day = span.select(F.min("day")).scalar()
    last_day = span.select(F.max("day")).scalar()
    level_start = F.greatest(first_day, F.date_sub(last_day, level_days - 1))
    season_start = F.greatest(first_day, F.date_sub(last_day, 7 * season_weeks - 1))
    level_len = F.datediff(last_day, level_start) + 1
    season_len = F.datediff(last_day, season_start) + 1
    weekday = F.dayofweek("day") - 1  # 0 = Sunday

    in_season = F.col("day") >= season_start
    per_item = daily.groupBy(*ITEM_KEYS).agg(
        (F.coalesce(F.sum(F.when(F.col("day") >= level_start, F.col("units"))), F.lit(0)) / level_len)
        .alias("level"),
        F.array(*[F.coalesce(F.sum(F.when(in_season & (weekday == w), F.col("units"))), F.lit(0))
                  for w in range(7)]).alias("_season_units"),
        F.min("day").alias("first_demand_day"),
    )
    horizon = per_item.withColumn(
        "forecast_date", F.explode(F.sequence(F.date_add(last_day, 1), F.date_add(last_day, horizon_days))))
    w = F.dayofweek("forecast_date") - 1
    offset = F.pmod(w - (F.dayofweek(season_start) - 1), F.lit(7))
    n_same_weekday = F.floor((season_len + 6 - offset) / 7)
    weekday_mean = F.when(n_same_weekday > 0,
                          F.element_at("_season_units", (w + 1).cast("int")) / n_same_weekday)
    weekday_mean = F.coalesce(weekday_mean, F.col("level"))
    return horizon.select(
        *ITEM_KEYS, "forecast_date",
        ((1 - weekday_weight) * F.col("level") + weekday_weight * weekday_mean).alias("forecast_units"),
        F.col("level").alias("level_units"),
        weekday_mean.alias("weekday_units"),
        (F.datediff(last_day, F.col("first_demand_day")) + 1).alias("history_days"),
    )


def forecast_item_demand(checks: DataFrame, horizon_days: int = 7, request_log: DataFrame | None = None,
                         **kwargs) -> DataFrame:
    """Forecast daily requested units per item for the days after the history.

    ``request_log`` (any frame with ``ts``, such as the raw requests) sets the
    history span; by default it is the span of the demand itself.
    """
    history = None if request_log is None else request_log.select(utc_date("ts").alias("day"))
    return forecast_from_daily(daily_item_demand(checks), horizon_days, history=history, **kwargs)


def restock_suggestions(forecast: DataFrame, stock: DataFrame) -> DataFrame:
    """Items whose forecast demand over the horizon exceeds the stock left.

    ``stock`` is a committed stock table (``stock_after`` per clean line);
    stock left is the sum of its positive ``stock_after`` per item. Returns
    one row per short item with ``reorder_units``, the shortfall rounded up.
    """
    left = (stock.where(F.col("item_group").isNotNull())
            .groupBy(F.lower("item_group").alias("group_key"), F.lower("item_name").alias("name_key"))
            .agg(F.sum(F.greatest(F.col("stock_after"), F.lit(0))).alias("stock_left")))
    demand = forecast.groupBy(*ITEM_KEYS).agg(F.sum("forecast_units").alias("forecast_units"))
    joined = demand.join(left, ITEM_KEYS, "left").withColumn(
        "stock_left", F.coalesce(F.col("stock_left"), F.lit(0)))
    return (joined.where(F.col("forecast_units") > F.col("stock_left"))
            .select(*ITEM_KEYS, "stock_left", "forecast_units",
                    F.ceil(F.col("forecast_units") - F.col("stock_left")).cast("bigint").alias("reorder_units")))
