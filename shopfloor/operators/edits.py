"""Catalog record maintenance: apply submitted create, update and delete edits.

Edits take effect one by one in ``edit_id`` order. ``create`` adds a line that
the catalog does not hold at that point, ``update`` changes the fields it gives
and ``delete`` removes a line; both need the line to exist. The resulting line
must meet the rules of the clean catalog, so an edit with text that is not a
number is rejected whole and no number is guessed.

Whether a line exists before an edit depends only on the latest valid create or
delete before it, accepted or not: after a create the line is there, after a
delete it is gone. So a running maximum per line judges all edits at once, and
one aggregate per line applies them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.text import blank_to_null, is_missing, whole_number
from shopfloor.operators.catalog import REQUIRED_COLUMNS, TEXT_COLUMNS
from shopfloor.operators.ordering import prefix_aggregate
from shopfloor.schemas import CATALOG

ACTIONS = ["create", "update", "delete"]


def judge_edits(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """The submitted edits with ``reason``: why an edit is rejected, null when it is accepted.

    Reasons: ``unknown_action``, ``no_line_no``, ``bad_value``, ``line_exists``
    and ``no_such_line``.
    """
    action = F.lower("action")
    bad_value = F.lit(False)
    for name in REQUIRED_COLUMNS:
        wrong = is_missing(name)
        if name in ("stock", "price"):
            wrong = wrong | whole_number(name).isNull()
        bad_value = bad_value | (wrong & ((action == "create") | F.col(name).isNotNull()))
    checked = edits.withColumn(
        "reason", F.when(action.isNull() | ~action.isin(ACTIONS), "unknown_action")
        .when(F.col("line_no").isNull() | F.col("edit_id").isNull(), "no_line_no")
        .when((action != "delete") & bad_value, "bad_value"))
    resets = checked.withColumn("_reset", F.when(
        F.col("reason").isNull() & (action != "update"), F.struct("edit_id", (action == "create").alias("there"))))
    placed = prefix_aggregate(resets, ["line_no"], "edit_id", "_reset", "_before", "max")
    listed = catalog.select("line_no", F.lit(True).alias("_listed"))
    there = F.coalesce("_before.there", "_listed", F.lit(False))
    return (placed.join(listed, "line_no", "left")
            .withColumn("reason", F.when(F.col("reason").isNotNull(), F.col("reason"))
                        .when((action == "create") & there, "line_exists")
                        .when((action != "create") & ~there, "no_such_line"))
            .select(*edits.columns, "reason"))


def apply_edits(catalog: DataFrame, judged: DataFrame) -> DataFrame:
    """The catalog after the accepted edits of ``judge_edits``; other lines stay as they were."""
    action = F.lower("action")
    values = {"stock": whole_number("stock"), "price": whole_number("price"), "item_group": blank_to_null("item_group")}

    def latest(name):
        given = (action == "create") | ((action == "update") & F.col(name).isNotNull())
        return F.max_by(F.struct(values.get(name, F.col(name)).alias("value")), F.when(given, F.col("edit_id")))

    per_line = (judged.where(F.col("reason").isNull()).groupBy("line_no")
                .agg(F.max_by(action == "create", F.when(action != "update", F.col("edit_id"))).alias("_there"),
                     *[latest(c).alias(f"_new_{c}") for c in TEXT_COLUMNS]))
    held = catalog.select(*CATALOG.fieldNames(), F.lit(True).alias("_listed"))
    return (held.join(per_line, "line_no", "full_outer")
            .where(F.coalesce("_there", "_listed", F.lit(False)))
            .select("line_no", *[F.when(F.col(f"_new_{c}").isNotNull(), F.col(f"_new_{c}.value"))
                                 .otherwise(F.col(c)).alias(c) for c in TEXT_COLUMNS]))
