"""Items bought together.

Items found in fewer paid orders than a pair must have cannot be in any such
pair, so they go first. The others of an order are gathered into one sorted
array, and each item is paired with those after it, row by row: a very large
order never holds all its pairs in memory. Pair counts combine map-side before
their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import materialize

ITEM_KEYS = ["group_key", "name_key"]


def pair_counts(paid: DataFrame, min_orders: int = 3) -> DataFrame:
    """Unordered item pairs with the number of paid orders holding both."""
    bought = materialize(paid.select("order_id", *ITEM_KEYS).distinct(), "bought_items")
    frequent = (bought.groupBy(*ITEM_KEYS).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= min_orders).select(*ITEM_KEYS))
    baskets = (bought.join(frequent, ITEM_KEYS).groupBy("order_id")
               .agg(F.array_sort(F.collect_list(F.struct(*ITEM_KEYS))).alias("_items"))
               .where(F.size("_items") >= 2))
    firsts = baskets.select("_items", F.posexplode("_items").alias("_place", "_a"))
    pairs = firsts.select("_a", F.explode(F.slice("_items", F.col("_place") + 2, F.size("_items"))).alias("_b"))
    return (pairs.groupBy(F.col("_a.group_key").alias("item_a_group"), F.col("_a.name_key").alias("item_a_name"),
                          F.col("_b.group_key").alias("item_b_group"), F.col("_b.name_key").alias("item_b_name"))
            .agg(F.count(F.lit(1)).alias("n_orders"))
            .where(F.col("n_orders") >= min_orders))
