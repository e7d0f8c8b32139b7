"""Catalog queries: each takes (spark, folder of input tables) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import catalog as cat
from shopfloor.operators.components import connected_components, star_edges
from shopfloor.operators.edits import apply_edits, judge_edits
from shopfloor.plans.inputs import clean_catalog
from shopfloor.plans.sql_views import CATALOG_CTES, MISSING_SQL_LIST, OFFERS, statement
from shopfloor.schemas import CATALOG
from shopfloor.session import fresh_location
from shopfloor.sources import snapshots, tables


def catalog_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The clean catalog: complete, numeric lines with whole stock and price."""
    return clean_catalog(spark, folder)


def catalog_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Complete lines whose stock or price is not a number."""
    return cat.catalog_rejects(tables.read_stock_list(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the raw stock sheet."""
    return cat.null_counts(tables.read_stock_list(spark, folder))


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and present values of the raw and clean catalog."""
    raw = tables.read_stock_list(spark, folder)
    return cat.schema_profile(raw, cat.clean_catalog(raw))


def catalog_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five stock-sheet lines, exactly as stored."""
    return cat.preview(tables.read_stock_list(spark, folder), 5)


def normalize_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The clean catalog with lower-cased groups."""
    return cat.normalize_groups(clean_catalog(spark, folder))


def group_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines per group spelling, sorted by group."""
    return cat.group_item_counts(clean_catalog(spark, folder))


def sku_count(spark: SparkSession, folder: str, group: str | None = None) -> DataFrame:
    """Clean lines per lower-cased group (all groups unless one is named)."""
    return cat.sku_count(clean_catalog(spark, folder), group)


def distinct_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct exact item names per group with their first line."""
    return cat.distinct_names(clean_catalog(spark, folder))


def name_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per group, the shopper-facing list of names in order of first appearance."""
    return cat.name_list(cat.distinct_names(clean_catalog(spark, folder)))


def group_browse(spark: SparkSession, folder: str, group: str = "dairy") -> DataFrame:
    """All clean lines of one group, ignoring case."""
    return cat.group_browse(clean_catalog(spark, folder), group)


def item_lookup(spark: SparkSession, folder: str, group: str | None = None,
                name: str | None = None) -> DataFrame:
    """Lines of one item with pooled stock and charged price.

    Without a group and name, looks up the item of the first clean line that
    has a group (found by a top-1 over the catalog, no driver round trip).
    """
    catalog = clean_catalog(spark, folder)
    if group is not None and name is not None:
        return cat.item_lookup(catalog, group, name)
    first = (cat.with_keys(catalog).where(F.col("group_key").isNotNull())
             .orderBy("line_no").limit(1).select("group_key", "name_key"))
    return cat.item_lookup_keys(catalog, first)


def sort_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """The clean catalog numbered by group descending, missing groups last."""
    return cat.sort_by_group(clean_catalog(spark, folder))


def item_offers(spark: SparkSession, folder: str) -> DataFrame:
    """One offer per item: pooled stock and first line's price."""
    return cat.item_offers(clean_catalog(spark, folder))


def keyword_search(spark: SparkSession, folder: str, keyword: str = "milk") -> DataFrame:
    """Clean lines whose name contains a keyword, ignoring case."""
    return cat.keyword_search(clean_catalog(spark, folder), keyword)


def duplicate_catalog_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items on several lines with how their ids and prices disagree."""
    return cat.duplicate_catalog_items(clean_catalog(spark, folder))


def group_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Groups written in more than one way."""
    return cat.group_spelling_variants(clean_catalog(spark, folder))


def unorderable_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines without a group."""
    return cat.unorderable_lines(clean_catalog(spark, folder))


def stock_value_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Opening inventory units and value per group."""
    return cat.stock_value_by_group(clean_catalog(spark, folder))


def price_conflicts_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose lines carry different prices, with the charged price and the largest gap."""
    return cat.price_conflicts(clean_catalog(spark, folder))


def snapshot_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the clean catalog as CSV (and Parquet) snapshots and read the CSV back.

    The CSV uses a header, commas and double-quote quoting with doubled quotes
    inside values; outer spaces are kept. It is read back with the declared
    catalog schema and ``multiLine`` so quoted line breaks survive.
    """
    out = out or fresh_location(spark, "catalog_snapshot")
    catalog = clean_catalog(spark, folder)
    csv_table = f"{out}/csv"
    snapshots.write_snapshot(catalog, csv_table, "csv")
    snapshots.write_snapshot(catalog, f"{out}/parquet", "parquet")
    return snapshots.read_snapshot(spark, csv_table, CATALOG, "csv", {"multiLine": "true"})


def item_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines grouped into products by shared id or group-and-name, transitively."""
    catalog = cat.with_keys(clean_catalog(spark, folder))
    by_id = catalog.select("line_no", F.concat(F.lit("i:"), F.col("item_id")).alias("key"))
    by_name = (catalog.where(F.col("group_key").isNotNull())
               .select("line_no", F.to_json(F.array("group_key", "name_key")).alias("_k"))
               .select("line_no", F.concat(F.lit("n:"), F.col("_k")).alias("key")))
    links = by_id.unionByName(by_name)
    labels = connected_components(catalog.select("line_no"), "line_no",
                                  star_edges(links, "line_no", "key"))
    lines = catalog.select("line_no", "item_id").join(labels, "line_no")
    sizes = lines.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"),
                                           F.count_distinct("item_id").alias("n_ids"))
    return (lines.join(sizes, "component")
            .select("line_no", F.col("component").alias("cluster_id"), "cluster_size", "n_ids"))


# Plain-SQL statements of the catalog queries (DuckDB), used by the tests.

CATALOG_INGEST_SQL = statement(CATALOG_CTES, "SELECT * FROM clean_catalog")
CATALOG_REJECTS_SQL = statement(CATALOG_CTES, """
SELECT line_no, stock, price, stock_value IS NULL AS bad_stock, price_value IS NULL AS bad_price
FROM tagged_lines WHERE complete AND (stock_value IS NULL OR price_value IS NULL)""")
NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL OR {c} IN ({MISSING_SQL_LIST})) AS missing"
    f" FROM stock_list"
    for c in ("item_id", "item_name", "item_group", "stock", "price"))
CATALOG_PREVIEW_SQL = "SELECT * FROM stock_list ORDER BY line_no LIMIT 5"
NORMALIZE_GROUPS_SQL = statement(CATALOG_CTES, """
SELECT line_no, item_id, item_name, lower(item_group) AS item_group, stock, price FROM clean_catalog""")
GROUP_ITEM_COUNTS_SQL = statement(CATALOG_CTES, """
SELECT item_group, COUNT(*) AS item_count FROM clean_catalog WHERE item_group IS NOT NULL
GROUP BY item_group ORDER BY item_group""")
SKU_COUNT_SQL = statement(CATALOG_CTES, """
SELECT lower(item_group) AS group_key, COUNT(*) AS sku_count FROM clean_catalog
WHERE item_group IS NOT NULL GROUP BY 1""")
DISTINCT_NAMES_SQL = statement(CATALOG_CTES, """
SELECT lower(item_group) AS group_key, item_name, MIN(line_no) AS first_line_no, COUNT(*) AS n_lines
FROM clean_catalog WHERE item_group IS NOT NULL GROUP BY 1, 2""")
NAME_LIST_SQL = statement(CATALOG_CTES, """
SELECT group_key, string_agg(item_name, ', ' ORDER BY first_line_no) AS names, COUNT(*) AS n_names
FROM (SELECT lower(item_group) AS group_key, item_name, MIN(line_no) AS first_line_no
      FROM clean_catalog WHERE item_group IS NOT NULL GROUP BY 1, 2) d
GROUP BY group_key""")
GROUP_BROWSE_SQL = statement(CATALOG_CTES, "SELECT * FROM clean_catalog WHERE lower(item_group) = 'dairy'")
ITEM_OFFERS_SQL = statement(CATALOG_CTES + [OFFERS], "SELECT * FROM offers")
KEYWORD_SEARCH_SQL = statement(CATALOG_CTES, "SELECT * FROM clean_catalog WHERE contains(lower(item_name), 'milk')")
DUPLICATE_CATALOG_ITEMS_SQL = statement(CATALOG_CTES, """
SELECT lower(item_group) AS group_key, lower(item_name) AS name_key, COUNT(*) AS n_lines,
       COUNT(DISTINCT item_id) AS n_ids, COUNT(DISTINCT price) AS n_prices,
       MIN(price) AS min_price, MAX(price) AS max_price,
       COUNT(DISTINCT (item_group, item_name)) AS spellings
FROM clean_catalog WHERE item_group IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) >= 2""")
UNORDERABLE_LINES_SQL = statement(CATALOG_CTES, """
SELECT line_no, item_id, item_name, stock, price FROM clean_catalog WHERE item_group IS NULL""")
STOCK_VALUE_BY_GROUP_SQL = statement(CATALOG_CTES, """
SELECT lower(item_group) AS group_key, COUNT(*) AS n_lines, SUM(stock) AS units,
       SUM(stock * price) AS value, COUNT(*) FILTER (WHERE stock = 0) AS zero_lines,
       COUNT(*) FILTER (WHERE stock < 0) AS negative_lines
FROM clean_catalog WHERE item_group IS NOT NULL GROUP BY 1""")
SORT_BY_GROUP_SQL = statement(CATALOG_CTES, """
SELECT row_number() OVER (ORDER BY item_group DESC NULLS LAST, line_no) AS position, *
FROM clean_catalog""")
SNAPSHOT_ROUNDTRIP_SQL = CATALOG_INGEST_SQL

_PRESENT = "NOT ({c} IS NULL OR {c} IN (" + MISSING_SQL_LIST + "))"
SCHEMA_PROFILE_SQL = statement(CATALOG_CTES, "\nUNION ALL\n".join(
    [f"SELECT 'raw' AS stage, {i} AS position, '{c}' AS column_name, '{t}' AS data_type, "
     f"COUNT(*) FILTER (WHERE {'TRUE' if c == 'line_no' else _PRESENT.format(c=c)}) AS non_null, "
     f"COUNT(*) AS row_count FROM stock_list"
     for i, (c, t) in enumerate([("line_no", "bigint"), ("item_id", "string"), ("item_name", "string"),
                                 ("item_group", "string"), ("stock", "string"), ("price", "string")])]
    + [f"SELECT 'clean', {i}, '{c}', '{t}', COUNT({c}), COUNT(*) FROM clean_catalog"
       for i, (c, t) in enumerate([("line_no", "bigint"), ("item_id", "string"), ("item_name", "string"),
                                   ("item_group", "string"), ("stock", "bigint"), ("price", "bigint")])]))
_STRIP = r"regexp_replace(item_group, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')"
GROUP_SPELLING_VARIANTS_SQL = statement(CATALOG_CTES, f"""
SELECT lower({_STRIP}) AS group_key, list_sort(list(DISTINCT item_group)) AS spellings,
       COUNT(DISTINCT item_group) AS n_spellings, COUNT(*) AS n_lines
FROM clean_catalog WHERE item_group IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT item_group) >= 2""")
ITEM_LOOKUP_SQL = statement(CATALOG_CTES, """
, first_item AS (SELECT lower(item_group) AS g, lower(item_name) AS n FROM clean_catalog
                 WHERE item_group IS NOT NULL ORDER BY line_no LIMIT 1),
matching AS (SELECT c.* FROM clean_catalog c JOIN first_item f
             ON lower(c.item_group) = f.g AND lower(c.item_name) = f.n)
SELECT m.*, (SELECT SUM(stock) FROM matching) AS available,
       (SELECT arg_min(price, line_no) FROM matching) AS unit_price
FROM matching m""")
PRICE_CONFLICTS_BY_ITEM_SQL = statement(CATALOG_CTES, """
SELECT lower(item_group) AS group_key, lower(item_name) AS name_key, MIN(line_no) AS charging_line_no,
       arg_min(price, line_no) AS charged_price, COUNT(DISTINCT price) AS n_prices,
       MIN(price) AS min_price, MAX(price) AS max_price, COUNT(*) AS n_lines,
       GREATEST(MAX(price) - arg_min(price, line_no), arg_min(price, line_no) - MIN(price)) AS max_gap
FROM clean_catalog WHERE item_group IS NOT NULL GROUP BY 1, 2 HAVING COUNT(DISTINCT price) >= 2""")


def catalog_record_edits(spark: SparkSession, folder: str) -> DataFrame:
    """The clean catalog after the submitted edits of ``catalog_edits``."""
    clean = clean_catalog(spark, folder)
    return apply_edits(clean, judge_edits(clean, tables.read_edits(spark, folder)))
