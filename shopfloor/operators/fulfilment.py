"""Stock handed out to paid orders first come, first served.

A claim that asks for more than is left is refused whole, and the stock stays
for later, smaller ones. What a claim finds therefore depends on every claim on
the item before it, and no running sum can state it.

Claims are numbered by item and time and dealt into blocks of equal size. An
item within one block is served there. For an item over several blocks, each
block works out, without knowing its opening stock, what it would leave of any:
a function of the stock in few steps, constant apart from a shift in each. These
functions, one small row per block, are applied one after another, and then all
blocks serve their claims at once. A hot item is so served by many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.inventory import ITEM_KEYS
from shopfloor.operators.ordering import with_global_position
from shopfloor.session import materialize

BLOCK_CLAIMS = 4096
_LEAST = -(1 << 62)
FULFILMENT_COLUMNS = ["order_id", "seq", *ITEM_KEYS, "quantity", "stock_before", "stock_after", "delivered"]


def stock_function(quantities: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """What claims leave of any opening stock: steps (first stock, shift) in ascending order."""
    if sum(map(abs, quantities)) >= 1 << 61:
        raise OverflowError("claimed units outside signed 64 bits")
    starts, shifts = np.array([_LEAST]), np.array([0])
    for quantity in quantities:
        left = starts + shifts
        ends = np.append(starts[1:] + shifts[:-1], 1 << 62)
        # A step holding both stocks that satisfy the claim and stocks that do not is cut in two.
        cut = np.flatnonzero((left < quantity) & (quantity < ends))
        starts = np.insert(starts, cut + 1, quantity - shifts[cut])
        shifts = np.insert(shifts, cut + 1, shifts[cut])
        shifts = np.where(starts + shifts >= quantity, shifts - quantity, shifts)
        same = np.flatnonzero(shifts[1:] == shifts[:-1]) + 1
        starts, shifts = np.delete(starts, same), np.delete(shifts, same)
    return starts, shifts


def fulfil_claims(lines: DataFrame, block_claims: int = BLOCK_CLAIMS) -> DataFrame:
    """Every paid line with the stock it found, the stock it left and whether it was delivered.

    ``lines`` are counted lines of paid orders with their item's ``available``
    stock. Claims follow the time of payment (``paid_ts``), then order_id and seq.
    ``claim`` numbers them in that order within an item.
    """
    order = [*ITEM_KEYS, "paid_ts", "order_id", "seq"]
    # Numbering reads its input twice, first to find even ranges.
    paid = materialize(lines.select(*order, "quantity", "available"), "paid_lines", "zstd")
    numbered = with_global_position(paid, [F.col(c) for c in order], "claim")
    claims = numbered.withColumn("block", F.floor(F.col("claim") / block_claims))
    several = (claims.groupBy(*ITEM_KEYS).agg(F.min("block").alias("first"), F.max("block").alias("last"))
               .where("first != last").select(*ITEM_KEYS))
    keys = "group_key string, name_key string, block long"

    def summarise(table: pa.Table) -> pa.Table:
        table = table.sort_by("claim")
        starts, shifts = stock_function(table["quantity"].to_pylist())
        return pa.table({**{c: table[c][:1] for c in [*ITEM_KEYS, "block", "available"]}, "starts": [starts.tolist()], "shifts": [shifts.tolist()]})

    def open_blocks(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        stock, opening = table["available"][0].as_py(), []
        for starts, shifts in zip(table["starts"], table["shifts"]):
            opening.append(stock)
            stock += shifts[int(np.searchsorted(starts.values.to_numpy(), stock, "right")) - 1].as_py()
        return table.select([*ITEM_KEYS, "block"]).append_column("opening", pa.array(opening, pa.int64()))

    def serve(table: pa.Table) -> pa.Table:
        table = table.sort_by("claim")
        item, stock, before, after = None, 0, [], []
        for group, name, opening, quantity in zip(*[table[c].to_pylist() for c in [*ITEM_KEYS, "opening", "quantity"]]):
            if item != (group, name):
                item, stock = (group, name), opening
            before.append(stock)
            stock -= quantity if quantity <= stock else 0
            after.append(stock)
        served = table.select(["order_id", "seq", *ITEM_KEYS, "quantity"])
        for name, column in (("stock_before", before), ("stock_after", after)):
            served = served.append_column(name, pa.array(column, pa.int64()))
        delivered = [q <= b for q, b in zip(table["quantity"].to_pylist(), before)]
        return served.append_column("delivered", pa.array(delivered, pa.bool_())).append_column("claim", table["claim"])

    opened = (claims.join(several, ITEM_KEYS).select(*ITEM_KEYS, "block", "claim", "quantity", "available")
              .groupBy(*ITEM_KEYS, "block")
              .applyInArrow(summarise, f"{keys}, available long, starts array<long>, shifts array<long>")
              .groupBy(*ITEM_KEYS).applyInArrow(open_blocks, f"{keys}, opening long"))
    return (claims.join(materialize(opened, "opened_blocks"), [*ITEM_KEYS, "block"], "left")
            .withColumn("opening", F.coalesce("opening", "available"))
            .select("order_id", "seq", *ITEM_KEYS, "quantity", "opening", "claim", "block").groupBy("block")
            .applyInArrow(serve, "order_id long, seq long, group_key string, name_key string, quantity long, "
                                 "stock_before long, stock_after long, delivered boolean, claim long"))


def stock_left(offers: DataFrame, fulfilled: DataFrame) -> DataFrame:
    """Units of every item after its last claim; all of them where nobody claimed any."""
    last = fulfilled.groupBy(*ITEM_KEYS).agg(F.max_by("stock_after", "claim").alias("left"))
    return (offers.select(*ITEM_KEYS, "available").join(last, ITEM_KEYS, "left")
            .select(*ITEM_KEYS, F.coalesce("left", "available").alias("stock_left")))
