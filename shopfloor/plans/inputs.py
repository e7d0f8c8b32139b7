"""Shared stages of the query plans, each built from the table folder.

Every query starts from the raw tables and composes these lazily; Catalyst
sees the whole plan, prunes columns at the Parquet scan and pushes filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import catalog as cat
from shopfloor.operators import checkout as co
from shopfloor.sources import tables


def clean_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return cat.clean_catalog(tables.read_stock_list(spark, folder))


def offers(spark: SparkSession, folder: str) -> DataFrame:
    return cat.item_offers(clean_catalog(spark, folder))


def distinct_requests(spark: SparkSession, folder: str) -> DataFrame:
    return co.distinct_events(tables.read_requests(spark, folder))


def distinct_payments(spark: SparkSession, folder: str) -> DataFrame:
    return co.distinct_events(tables.read_payments(spark, folder))


def checks(spark: SparkSession, folder: str) -> DataFrame:
    """Checked distinct requests (all request columns plus the check columns)."""
    return co.request_checks(distinct_requests(spark, folder), offers(spark, folder))


def activity(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Checkout state of every event; copies are dropped once the events lie by order."""
    checked = co.request_checks(tables.read_requests(spark, folder), offers(spark, folder))
    return co.order_activity(checked, tables.read_payments(spark, folder), partitions=partitions)


def summary(spark: SparkSession, folder: str) -> DataFrame:
    return co.order_summary(activity(spark, folder))
