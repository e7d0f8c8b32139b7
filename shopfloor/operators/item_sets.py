"""Sets of three and more items that are often bought together.

Sets grow by one item at a time, and only from sets already known to be
frequent: two frequent sets of an order that differ in their last item give a
candidate. Each size is written before the next one starts from it. All work is
per order, so no item, however popular, gathers its orders in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.inventory import ITEM_KEYS
from shopfloor.operators.ordering import with_global_position
from shopfloor.session import materialize


def _frequent(held: DataFrame, min_orders: int) -> tuple[DataFrame, DataFrame]:
    """Frequent sets with their orders counted, and the orders that hold them."""
    held = materialize(held, "item_sets", "zstd")
    counts = materialize(held.groupBy("items").agg(F.count("*").alias("n_orders")).where(F.col("n_orders") >= min_orders), "frequent_sets")
    return counts, held.join(counts.select("items"), "items")


def frequent_item_sets(paid: DataFrame, min_orders: int = 3) -> DataFrame:
    """Every set of three or more items that at least ``min_orders`` paid orders contain whole."""
    # Written first: what is popular and who bought it both start from here, and the orders are checked only once.
    bought = materialize(paid.select("order_id", *ITEM_KEYS).distinct(), "bought_items", "zstd")
    popular = bought.groupBy(*ITEM_KEYS).count().where(F.col("count") >= min_orders).select(*ITEM_KEYS)
    # Numbers in the order of the keys keep the sets short and sorted.
    numbered = materialize(with_global_position(popular, [F.col(c) for c in ITEM_KEYS], "item"), "popular_items")
    held = bought.join(numbered, ITEM_KEYS).select("order_id", F.array("item").alias("items"))
    held, found, size = materialize(held, "item_sets", "zstd"), [], 1
    while not held.isEmpty():
        start, last = F.slice("items", 1, size - 1) if size > 1 else F.array().cast("array<bigint>"), F.element_at("items", -1)
        sets = held.select("order_id", start.alias("start"), last.alias("last"))
        grown = (sets.join(sets.withColumnRenamed("last", "next"), ["order_id", "start"]).where("last < next")
                 .select("order_id", F.concat("start", F.array("last", "next")).alias("items")))
        counts, held = _frequent(grown, min_orders)
        size += 1
        if size > 2:
            found.append(counts)
    sets = found[0] if found else paid.sparkSession.createDataFrame([], "items array<bigint>, n_orders bigint")
    for counts in found[1:]:
        sets = sets.unionByName(counts)
    keys = F.array_sort(F.collect_list(F.struct("item", *ITEM_KEYS)))
    return (sets.select("items", "n_orders", F.explode("items").alias("item")).join(numbered, "item")
            .groupBy("items", "n_orders").agg(keys.alias("keys"))
            .select(F.col("keys.group_key").alias("group_keys"), F.col("keys.name_key").alias("name_keys"),
                    F.size("items").cast("long").alias("n_items"), "n_orders"))
