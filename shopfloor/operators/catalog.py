"""Catalog operators: cleaning, profiling, browsing and per-item offers.

The clean catalog has one row per usable stock-sheet line. Lookups ignore case
by comparing lower-cased keys (``group_key``, ``name_key``) but never trim, so
``'dairy '`` and ``'dairy'`` stay different groups, as on the shop floor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.text import (blank_to_null, is_missing, strip_spaces,
                                      whole_number)

CATALOG_COLUMNS = ["line_no", "item_id", "item_name", "item_group", "stock", "price"]
TEXT_COLUMNS = ["item_id", "item_name", "item_group", "stock", "price"]
REQUIRED_COLUMNS = ["item_id", "item_name", "stock", "price"]


def is_complete(required=REQUIRED_COLUMNS):
    """True when every required field is present (not null, not a missing token)."""
    complete = None
    for name in required:
        present = ~is_missing(name)
        complete = present if complete is None else complete & present
    return complete


def drop_incomplete(raw: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Lines with every required field present; the group is not required."""
    return raw.where(is_complete(required))


def cast_integers(df: DataFrame, cols=("stock", "price")) -> DataFrame:
    """Replace text columns by whole numbers truncated toward zero (null when not numeric)."""
    return df.withColumns({c: whole_number(c) for c in cols})


def classify_lines(raw: DataFrame) -> DataFrame:
    """Tag every stock-sheet line with what cleaning will do to it.

    Adds ``complete`` (all required fields present), ``stock_value`` and
    ``price_value`` (whole numbers, null when the text is not a number).
    """
    return raw.select(
        *CATALOG_COLUMNS,
        is_complete().alias("complete"),
        whole_number("stock").alias("stock_value"),
        whole_number("price").alias("price_value"),
    )


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Drop incomplete lines, keep numeric ones, truncate stock and price.

    ``item_group`` is not required: a line without a group stays in the
    catalog (it counts as stock) but no request can reach it. Missing-value
    tokens in the group become null.
    """
    numeric = cast_integers(drop_incomplete(raw.select(*CATALOG_COLUMNS)))
    return (numeric.where(F.col("stock").isNotNull() & F.col("price").isNotNull())
            .withColumn("item_group", blank_to_null("item_group")))


def list_products(catalog: DataFrame) -> DataFrame:
    """Every saleable line with its five catalog fields, zero stock included."""
    return catalog.select(*CATALOG_COLUMNS)


def catalog_rejects(raw: DataFrame) -> DataFrame:
    """Complete lines whose stock or price is not a number: the quarantine."""
    tagged = classify_lines(raw)
    bad_stock = F.col("stock_value").isNull()
    bad_price = F.col("price_value").isNull()
    return (tagged
            .where(F.col("complete") & (bad_stock | bad_price))
            .select("line_no", "stock", "price",
                    bad_stock.alias("bad_stock"), bad_price.alias("bad_price")))


def null_counts(raw: DataFrame) -> DataFrame:
    """Missing values per text column of the raw sheet, in one scan."""
    counts = raw.agg(*[F.count_if(is_missing(c)).alias(c) for c in TEXT_COLUMNS])
    return counts.unpivot([], TEXT_COLUMNS, "column_name", "missing")


def schema_profile(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Column position, name, type and present-value count of both stages."""

    def stage(df: DataFrame, name: str, present) -> DataFrame:
        fields = df.schema.fields
        counts = df.agg(F.count(F.lit(1)).alias("row_count"),
                        *[F.count_if(present(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
        rows = F.array(*[
            F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"c{i}").alias("non_null"))
            for i, f in enumerate(fields)])
        return (counts.select(F.lit(name).alias("stage"), "row_count", F.inline(rows))
                .select("stage", "position", "column_name", "data_type", "non_null", "row_count"))

    def raw_present(name):
        return F.lit(True) if name == "line_no" else ~is_missing(name)

    def clean_present(name):
        return F.col(name).isNotNull()

    return stage(raw.select(*CATALOG_COLUMNS), "raw", raw_present).unionByName(
        stage(clean.select(*CATALOG_COLUMNS), "clean", clean_present))


def preview(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines in file order (a distributed top-n, no full sort)."""
    return raw.orderBy("line_no").limit(n)


def with_keys(catalog: DataFrame) -> DataFrame:
    """Add lower-cased lookup keys; text is not trimmed."""
    return catalog.withColumns({"group_key": F.lower("item_group"),
                                "name_key": F.lower("item_name")})


def normalize_groups(catalog: DataFrame) -> DataFrame:
    """The catalog with every group in lower case (idempotent)."""
    return catalog.withColumn("item_group", F.lower("item_group"))


def group_item_counts(catalog: DataFrame) -> DataFrame:
    """Lines per group spelling exactly as written, sorted by group."""
    return (catalog.where(F.col("item_group").isNotNull())
            .groupBy("item_group").agg(F.count(F.lit(1)).alias("item_count"))
            .orderBy("item_group"))


def sku_count(catalog: DataFrame, group: str | None = None) -> DataFrame:
    """Lines per lower-cased group, for one group or all of them."""
    keyed = with_keys(catalog).where(F.col("group_key").isNotNull())
    if group is not None:
        keyed = keyed.where(F.col("group_key") == F.lower(F.lit(group)))
    return keyed.groupBy("group_key").agg(F.count(F.lit(1)).alias("sku_count"))


def distinct_names(catalog: DataFrame) -> DataFrame:
    """Distinct exact names per lower-cased group with their first line."""
    return (with_keys(catalog).where(F.col("group_key").isNotNull())
            .groupBy("group_key", "item_name")
            .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("n_lines")))


def name_list(names: DataFrame) -> DataFrame:
    """Per group, its distinct names joined by ', ' in order of first appearance.

    One string per group is the product shown to shoppers; for very large
    groups use ``distinct_names`` directly.
    """
    return (names.groupBy("group_key")
            .agg(F.expr("listagg(item_name, ', ') WITHIN GROUP (ORDER BY first_line_no)").alias("names"),
                 F.count(F.lit(1)).alias("n_names")))


def group_browse(catalog: DataFrame, group: str = "dairy") -> DataFrame:
    """Clean lines of one group, compared lower-cased and untrimmed."""
    return catalog.where(F.lower("item_group") == F.lower(F.lit(group))).select(*CATALOG_COLUMNS)


def item_lookup(catalog: DataFrame, group: str, name: str) -> DataFrame:
    """Lines of one item with its pooled stock and charged price.

    The pooled figures come from one aggregate over the matching lines, joined
    back on the item keys; the aggregate has at most one row.
    """
    matching = with_keys(catalog).where(
        (F.col("group_key") == F.lower(F.lit(group))) & (F.col("name_key") == F.lower(F.lit(name))))
    pooled = matching.groupBy("group_key", "name_key").agg(
        F.sum("stock").alias("available"), F.min_by("price", "line_no").alias("unit_price"))
    return (matching.join(F.broadcast(pooled), ["group_key", "name_key"])
            .select(*CATALOG_COLUMNS, "available", "unit_price"))


def item_offers(catalog: DataFrame) -> DataFrame:
    """One offer per item: pooled stock and the first line's price.

    Partial aggregation collapses repeated lines before the shuffle, so a hot
    item costs no more than any other.
    """
    return (with_keys(catalog).where(F.col("group_key").isNotNull())
            .groupBy("group_key", "name_key")
            .agg(F.sum("stock").alias("available"),
                 F.min_by("price", "line_no").alias("unit_price"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.min("line_no").alias("first_line_no")))


def keyword_search(catalog: DataFrame, keyword: str = "milk") -> DataFrame:
    """Lines whose lower-cased name contains the lower-cased keyword."""
    return (catalog.where(F.lower("item_name").contains(F.lower(F.lit(keyword))))
            .select(*CATALOG_COLUMNS))


def duplicate_catalog_items(catalog: DataFrame) -> DataFrame:
    """Items on two or more lines, with how their ids and prices disagree."""
    return (with_keys(catalog).where(F.col("group_key").isNotNull())
            .groupBy("group_key", "name_key")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("item_id").alias("n_ids"),
                 F.count_distinct("price").alias("n_prices"),
                 F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"),
                 F.count_distinct("item_group", "item_name").alias("spellings"))
            .where(F.col("n_lines") >= 2))


def group_spelling_variants(catalog: DataFrame) -> DataFrame:
    """Groups written in several ways once case and outer spaces are ignored."""
    return (catalog.where(F.col("item_group").isNotNull())
            .withColumn("group_key", F.lower(strip_spaces("item_group")))
            .groupBy("group_key")
            .agg(F.array_sort(F.collect_set("item_group")).alias("spellings"),
                 F.count(F.lit(1)).alias("n_lines"))
            .withColumn("n_spellings", F.size("spellings").cast("bigint"))
            .where(F.col("n_spellings") >= 2)
            .select("group_key", "spellings", "n_spellings", "n_lines"))


def unorderable_lines(catalog: DataFrame) -> DataFrame:
    """Clean lines without a group: counted as stock, never orderable."""
    return (catalog.where(F.col("item_group").isNull())
            .select("line_no", "item_id", "item_name", "stock", "price"))


def stock_value_by_group(catalog: DataFrame) -> DataFrame:
    """Opening inventory value per lower-cased group."""
    return (catalog.where(F.col("item_group").isNotNull())
            .groupBy(F.lower("item_group").alias("group_key"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("stock").alias("units"),
                 F.sum(F.col("stock") * F.col("price")).alias("value"),
                 F.count_if(F.col("stock") == 0).alias("zero_lines"),
                 F.count_if(F.col("stock") < 0).alias("negative_lines")))


def sort_by_group(catalog: DataFrame) -> DataFrame:
    """The catalog by group descending (missing last), then line, numbered.

    Positions come from ``with_global_position``: a range-partitioned sort
    plus per-partition offsets, so no single task holds the whole table.
    """
    from shopfloor.operators.ordering import with_global_position

    ordered = with_global_position(
        catalog.select(*CATALOG_COLUMNS),
        [F.col("item_group").desc_nulls_last(), F.col("line_no").asc()],
        "position")
    return ordered.select("position", *CATALOG_COLUMNS)


def item_lookup_keys(catalog: DataFrame, keys: DataFrame) -> DataFrame:
    """``item_lookup`` for the item named by a one-row frame of (group_key, name_key)."""
    matching = with_keys(catalog).join(F.broadcast(keys.limit(1)), ["group_key", "name_key"])
    pooled = matching.groupBy("group_key", "name_key").agg(
        F.sum("stock").alias("available"), F.min_by("price", "line_no").alias("unit_price"))
    return (matching.join(F.broadcast(pooled), ["group_key", "name_key"])
            .select(*CATALOG_COLUMNS, "available", "unit_price"))


def price_conflicts(catalog: DataFrame) -> DataFrame:
    """Items whose lines disagree on price, with the price that will be charged.

    The charged price is the first line's (smallest ``line_no``); the report
    shows how far the other lines' prices stray from it, so the sheet can be
    fixed before shoppers are billed. One aggregate per item.
    """
    return (with_keys(catalog).where(F.col("group_key").isNotNull())
            .groupBy("group_key", "name_key")
            .agg(F.min("line_no").alias("charging_line_no"),
                 F.min_by("price", "line_no").alias("charged_price"),
                 F.count_distinct("price").alias("n_prices"),
                 F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"),
                 F.count(F.lit(1)).alias("n_lines"))
            .where(F.col("n_prices") >= 2)
            .withColumn("max_gap", F.greatest(F.col("max_price") - F.col("charged_price"),
                                              F.col("charged_price") - F.col("min_price"))))
