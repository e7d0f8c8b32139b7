"""Approximate answers that stay cheap at large scale.

* ``approx_distinct_orders_per_item`` merges one HyperLogLog sketch per item
  (Apache DataSketches, built into Spark). Sketches are combined map-side, so
  only fixed-size sketches cross the network, however hot an item is. At
  small counts the sketch keeps a list of hashes and its estimate is exact.
* ``order_total_quantiles`` uses ``percentile_approx`` (a Greenwald-Khanna
  summary merged across partitions); it returns values that occur in the data.
* ``heavy_hitters`` counts every key with partial aggregation and keeps those
  above a share of the total, which comes from a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEM_KEYS = ["group_key", "name_key"]


def approx_distinct_orders_per_item(checks: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct orders per item among requests for known items.

    ``lg_config_k`` = 14 gives a relative standard error of about 0.8%.
    """
    known = checks.where(~F.col("status").isin("unknown_group", "unknown_item"))
    return (known.groupBy(*ITEM_KEYS)
            .agg(F.hll_sketch_agg("order_id", lg_config_k).alias("_sketch"))
            .select(*ITEM_KEYS, F.hll_sketch_estimate("_sketch").cast("double").alias("orders_estimate")))


def order_total_quantiles(summary: DataFrame, probabilities=(0.5, 0.9, 0.99),
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of paid order totals (rank error about 1/accuracy)."""
    probs = list(probabilities)
    paid = summary.where(F.col("outcome") == "paid")
    values = paid.agg(F.percentile_approx("total_amount", probs, accuracy).alias("_v"))
    return values.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
        F.col("_v").alias("total_amount"))))


def heavy_hitters(keys: DataFrame, key_cols: list[str], min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their share.

    Counts are exact (combined map-side before the shuffle), so every key at
    or above the share is reported and none below it.
    """
    counts = keys.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n").cast("double")).scalar()
    return (counts.where(F.col("_n") >= F.lit(min_share) * total)
            .select(*key_cols, (F.col("_n") / total).alias("share_estimate")))
