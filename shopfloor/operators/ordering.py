"""Order-dependent operators that scale past one task.

A global ``row_number()`` window moves every row into a single partition.
These helpers keep the work spread out instead:

* ``with_global_position`` numbers rows in a total order with a range
  partitioned sort, written once, plus one small table of per-partition row
  counts.
* ``prefix_aggregate`` computes running sums or maxima per key in two levels:
  inside fixed-size blocks of the ordering column, and across block totals. A
  key holding a third of the table is then spread over many blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_global_position(df: DataFrame, order_by: list[Column], name: str = "position",
                         num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position following ``order_by`` (ties broken arbitrarily).

    Rows are range-partitioned and sorted within partitions, tagged with
    their partition and their index inside it, and written once to the shared
    folder: a re-run of the sort could sample other range bounds or order
    ties differently, so every consumer must read the same numbering. The
    per-partition row counts (one row per partition) then give each
    partition's offset.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_rid", F.monotonically_increasing_id()))
    ranged = materialize(ranged.withColumns({
        "_part": F.shiftright("_rid", _LOCAL_BITS),
        "_local": F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    }).drop("_rid"), "positions")
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    # At most one row per shuffle partition, so the broadcast is bounded.
    return (ranged.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local") + 1)
            .drop("_part", "_local", "_offset"))


def prefix_aggregate(df: DataFrame, keys: list[str], order_by: str | list[str],
                     values: str | dict[str, str], out_col: str | None = None, how: str = "sum",
                     block_size: int = 1 << 20) -> DataFrame:
    """Running sums or maxima over the earlier rows of each key.

    ``values`` maps value columns to output columns (a single column name plus
    ``out_col`` also works). Rows are ordered by ``order_by``, whose first
    column must be integral; the first row of a key gets null. Work is split
    into blocks of ``block_size`` consecutive values of that first column, so
    no task holds more than one block of one key: a window inside each block,
    a small table of block totals carried across blocks, and a join back on
    (key, block).
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    pairs = {values: out_col} if isinstance(values, str) else dict(values)
    agg = {"sum": F.sum, "max": F.max}[how]
    earlier = Window.unboundedPreceding
    keyed = df.withColumn("_blk", F.floor(F.col(order[0]) / F.lit(block_size)))
    in_block = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(earlier, -1)
    rows = keyed.withColumns({f"_w_{out}": agg(v).over(in_block) for v, out in pairs.items()})
    # Block totals come from the rows after the window, so both branches share
    # one shuffle and the input is computed once.
    totals = rows.groupBy(*keys, "_blk").agg(*[agg(v).alias(f"_t_{out}") for v, out in pairs.items()])
    across = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(earlier, -1)
    # The carried side is derived from ``rows``; its keys get fresh names so
    # the join condition cannot resolve both sides to the same column.
    join_keys = keys + ["_blk"]
    carried = totals.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(join_keys)],
                            *[agg(f"_t_{out}").over(across).alias(f"_c_{out}") for out in pairs.values()])
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(join_keys)]
    joined = rows.join(carried, cond, "left").drop(*[f"_k{i}" for i in range(len(join_keys))])
    for out in pairs.values():
        w, c = F.col(f"_w_{out}"), F.col(f"_c_{out}")
        if how == "sum":
            combined = F.when(w.isNull() & c.isNull(), F.lit(None)).otherwise(
                F.coalesce(c, F.lit(0)) + F.coalesce(w, F.lit(0)))
        else:
            combined = F.greatest(c, w)
        joined = joined.withColumn(out, combined).drop(f"_w_{out}", f"_c_{out}")
    return joined.drop("_blk")
