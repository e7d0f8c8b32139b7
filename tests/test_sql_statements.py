"""Every query with a plain-SQL statement must give the same rows in DuckDB.

The SQL is an independent statement of each rule (joins and correlated
aggregates instead of window passes), run over the same tables.
"""

from __future__ import annotations

import pytest

from shopfloor.plans import catalog_queries as cq
from shopfloor.plans import checkout_queries as kq
from shopfloor.plans import event_queries as eq
from shopfloor.plans import jobs
from shopfloor.plans import member_queries as mq
from shopfloor.plans import sales_queries as sq
from tests.compare import diff, duck_rows, normalise

CASES = {
    "catalog_ingest": (cq.catalog_ingest, cq.CATALOG_INGEST_SQL),
    "catalog_rejects": (cq.catalog_rejects, cq.CATALOG_REJECTS_SQL),
    "null_counts": (cq.null_counts, cq.NULL_COUNTS_SQL),
    "catalog_preview": (cq.catalog_preview, cq.CATALOG_PREVIEW_SQL),
    "normalize_groups": (cq.normalize_groups, cq.NORMALIZE_GROUPS_SQL),
    "group_item_counts": (cq.group_item_counts, cq.GROUP_ITEM_COUNTS_SQL),
    "sku_count": (cq.sku_count, cq.SKU_COUNT_SQL),
    "distinct_names": (cq.distinct_names, cq.DISTINCT_NAMES_SQL),
    "name_list": (cq.name_list, cq.NAME_LIST_SQL),
    "group_browse": (cq.group_browse, cq.GROUP_BROWSE_SQL),
    "item_offers": (cq.item_offers, cq.ITEM_OFFERS_SQL),
    "keyword_search": (cq.keyword_search, cq.KEYWORD_SEARCH_SQL),
    "duplicate_catalog_items": (cq.duplicate_catalog_items, cq.DUPLICATE_CATALOG_ITEMS_SQL),
    "unorderable_lines": (cq.unorderable_lines, cq.UNORDERABLE_LINES_SQL),
    "stock_value_by_group": (cq.stock_value_by_group, cq.STOCK_VALUE_BY_GROUP_SQL),
    "sort_by_group": (cq.sort_by_group, cq.SORT_BY_GROUP_SQL),
    "snapshot_roundtrip": (cq.snapshot_roundtrip, cq.SNAPSHOT_ROUNDTRIP_SQL),
    "request_checks": (kq.request_checks, kq.REQUEST_CHECKS_SQL),
    "unmatched_requests": (kq.unmatched_requests, kq.UNMATCHED_REQUESTS_SQL),
    "cart_lines": (kq.cart_lines, kq.CART_LINES_SQL),
    "amount_due": (kq.amount_due, kq.AMOUNT_DUE_SQL),
    "payment_settlement": (kq.payment_settlement, kq.PAYMENT_SETTLEMENT_SQL),
    "order_outcomes": (kq.order_outcomes, kq.ORDER_OUTCOMES_SQL),
    "checkout_batch": (jobs.checkout_job, kq.CHECKOUT_BATCH_SQL),
    "catalog_ingest_job": (jobs.catalog_ingest_job, cq.CATALOG_INGEST_SQL),
    "group_item_counts_job": (jobs.catalog_summary_job, cq.GROUP_ITEM_COUNTS_SQL),
    "stock_commit_parity_job": (jobs.parity_stock_job, kq.STOCK_COMMIT_PARITY_SQL),
    "stock_commit_allocated_job": (jobs.allocated_stock_job, kq.STOCK_COMMIT_ALLOCATED_SQL),
    "membership_enrolment_job": (jobs.enrolment_job, mq.MEMBERSHIP_ENROLMENT_SQL),
    "event_log_validation_job": (jobs.event_validation_job, eq.EVENT_LOG_VALIDATION_SQL),
    "render_bills": (kq.render_bills, kq.RENDER_BILLS_SQL),
    "sold_quantities": (kq.sold_quantities, kq.SOLD_QUANTITIES_SQL),
    "stock_commit_parity": (kq.stock_commit_parity, kq.STOCK_COMMIT_PARITY_SQL),
    "stock_commit_allocated": (kq.stock_commit_allocated, kq.STOCK_COMMIT_ALLOCATED_SQL),
    "oversold_items": (kq.oversold_items, kq.OVERSOLD_ITEMS_SQL),
    "unmet_demand_by_item": (kq.unmet_demand_by_item, kq.UNMET_DEMAND_BY_ITEM_SQL),
    "daily_sales_summary": (sq.daily_sales_summary, sq.DAILY_SALES_SUMMARY_SQL),
    "hourly_order_volume": (sq.hourly_order_volume, sq.HOURLY_ORDER_VOLUME_SQL),
    "abandoned_cart_value_daily": (sq.abandoned_cart_value_daily, sq.ABANDONED_CART_VALUE_DAILY_SQL),
    "basket_size_distribution": (sq.basket_size_distribution, sq.BASKET_SIZE_DISTRIBUTION_SQL),
    "payment_retry_stats": (sq.payment_retry_stats, sq.PAYMENT_RETRY_STATS_SQL),
    "payment_method_mix": (sq.payment_method_mix, sq.PAYMENT_METHOD_MIX_SQL),
    "cash_change_daily": (sq.cash_change_daily, sq.CASH_CHANGE_DAILY_SQL),
    "revenue_by_group": (sq.revenue_by_group, sq.REVENUE_BY_GROUP_SQL),
    "revenue_by_item_daily": (sq.revenue_by_item_daily, sq.REVENUE_BY_ITEM_DAILY_SQL),
    "top_selling_items": (sq.top_selling_items, sq.TOP_SELLING_ITEMS_SQL),
    "group_request_funnel": (sq.group_request_funnel, sq.GROUP_REQUEST_FUNNEL_SQL),
    "request_status_mix_by_group": (sq.request_status_mix_by_group, sq.REQUEST_STATUS_MIX_BY_GROUP_SQL),
    "unknown_item_searches": (sq.unknown_item_searches, sq.UNKNOWN_ITEM_SEARCHES_SQL),
    "basket_pair_counts": (sq.basket_pair_counts, sq.BASKET_PAIR_COUNTS_SQL),
    "membership_enrolment": (mq.membership_enrolment, mq.MEMBERSHIP_ENROLMENT_SQL),
    "member_purchase_link": (mq.member_purchase_link, mq.MEMBER_PURCHASE_LINK_SQL),
    "late_rows_dropped": (eq.late_rows_dropped, eq.LATE_ROWS_DROPPED_SQL),
    "member_duplicates": (mq.member_duplicates, mq.MEMBER_DUPLICATES_SQL),
    "signup_conversion_daily": (mq.signup_conversion_daily, mq.SIGNUP_CONVERSION_DAILY_SQL),
    "order_sessions": (eq.order_sessions, eq.ORDER_SESSIONS_SQL),
    "event_log_validation": (eq.event_log_validation, eq.EVENT_LOG_VALIDATION_SQL),
    "schema_profile": (cq.schema_profile, cq.SCHEMA_PROFILE_SQL),
    "price_conflicts_by_item": (cq.price_conflicts_by_item, cq.PRICE_CONFLICTS_BY_ITEM_SQL),
    "group_spelling_variants": (cq.group_spelling_variants, cq.GROUP_SPELLING_VARIANTS_SQL),
    "item_lookup": (cq.item_lookup, cq.ITEM_LOOKUP_SQL),
    "heavy_hitter_items": (sq.heavy_hitter_items, sq.HEAVY_HITTER_ITEMS_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_root, name, folder_name):
    folder = f"{data_root}/{folder_name}"
    query, sql = CASES[name]
    df = query(spark, folder)
    spark_rows = df.collect()
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols
    assert normalise(spark_rows) == normalise(expected), diff(spark_rows, expected)
