"""Hand-worked expectations for the checkout, stock and membership queries."""

from __future__ import annotations

import pytest

from shopfloor.plans import catalog_queries as cq
from shopfloor.plans import checkout_queries as kq
from shopfloor.plans import member_queries as mq
from tests.fixtures import write_tables


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("shop")))


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_clean_catalog_and_rejects(spark, shop):
    assert _rows(cq.catalog_ingest(spark, shop), "line_no", "stock", "price") == [
        (1, 10, 3), (2, 5, 7), (3, 8, 2), (4, 4, 6), (5, 2, 9), (6, 0, 1), (7, 20, 5), (12, 1, 8)]
    assert _rows(cq.catalog_rejects(spark, shop), "line_no", "bad_stock", "bad_price") == [(13, True, False)]
    assert dict(_rows(cq.null_counts(spark, shop), "column_name", "missing")) == {
        "item_id": 1, "item_name": 2, "item_group": 2, "stock": 1, "price": 1}


def test_group_counts_are_case_sensitive_and_ordered(spark, shop):
    rows = [tuple(r) for r in cq.group_item_counts(spark, shop).collect()]
    assert rows == [("FRUIT", 1), ("Fruit", 2), ("Pantry", 2), ("Snacks", 1), ("fruit", 1)]


def test_name_list_keeps_first_appearance_order(spark, shop):
    names = dict(_rows(cq.name_list(spark, shop), "group_key", "names"))
    assert names["fruit"] == "apple, Banana, APPLE"
    assert names["pantry"] == 'extra virgin olive oil, salt, 5" tin'


def test_item_lookup_pools_stock_and_charges_first_price(spark, shop):
    rows = _rows(cq.item_lookup(spark, shop, "fRuit", "APPLE"), "line_no", "available", "unit_price")
    assert rows == [(1, 16, 3), (2, 16, 3), (12, 16, 3)]


def test_sort_by_group_positions(spark, shop):
    rows = sorted((r.position, r.line_no) for r in cq.sort_by_group(spark, shop).collect())
    assert rows == [(1, 12), (2, 4), (3, 5), (4, 6), (5, 1), (6, 3), (7, 2), (8, 7)]


def test_request_statuses(spark, shop):
    rows = _rows(kq.request_checks(spark, shop), "order_id", "seq", "status")
    assert rows == [
        (1, 1, "accepted"), (1, 2, "accepted"), (1, 3, "out_of_stock"),
        (2, 1, "accepted"), (2, 3, "accepted"), (2, 5, "accepted"),
        (3, 1, "unknown_group"), (3, 2, "unknown_group"), (3, 3, "unknown_item"), (3, 4, "invalid_quantity"),
        (4, 1, "accepted"), (5, 1, "accepted"), (5, 2, "accepted"), (5, 3, "accepted")]


def test_payment_settlement(spark, shop):
    rows = _rows(kq.payment_settlement(spark, shop), "order_id", "seq", "amount_due", "status", "paid", "change")
    assert rows == [
        (1, 4, 52, "paid_change", True, 8.0),
        (2, 2, 18, "insufficient_cash", False, None),
        (2, 4, 27, "paid_cashless", True, None),
        (2, 6, 30, "paid_cashless", True, None),
        (4, 2, 6, "cancelled", False, None),
        (4, 3, 6, "invalid_confirmation", False, None),
        (4, 4, 6, "invalid_amount", False, None),
        (4, 5, 6, "invalid_method", False, None),
        (4, 6, 6, "invalid_amount", False, None),
        (5, 4, 0, "paid_exact", True, 0.0)]


def test_order_outcomes(spark, shop):
    rows = _rows(kq.order_outcomes(spark, shop), "order_id", "outcome", "paid_seq", "n_lines", "total_amount")
    assert rows == [(1, "paid", 4, 2, 52), (2, "paid", 4, 2, 27), (3, "empty", None, 0, 0),
                    (4, "abandoned", None, 1, 6), (5, "paid", 4, 3, 0), (6, "empty", None, 0, 0)]


def test_both_stock_rules(spark, shop):
    allocated = dict(_rows(kq.stock_commit_allocated(spark, shop), "line_no", "stock_after"))
    parity = dict(_rows(kq.stock_commit_parity(spark, shop), "line_no", "stock_after"))
    assert allocated == {1: 0, 2: 0, 3: 3, 4: 5, 5: -1, 6: 0, 7: 20, 12: 0}
    assert parity == {1: -5, 2: -10, 3: 8, 4: -11, 5: -1, 6: 0, 7: 5, 12: 1}


def test_bill_layout(spark, shop):
    bills = dict(_rows(kq.render_bills(spark, shop), "order_id", "bill"))
    assert bills[2] == "\n".join([
        "----- Bill -----",
        "Item           Quantity  Total Price",
        "-" * 35,
        "Extra virgin olive oil2         18.00     ",
        "Extra virgin olive oil1         9.00      ",
        "-" * 35,
        "Total Amount             27.00"])
    assert set(bills) == {1, 2, 4, 5}


def test_enrolment_strips_and_keeps_duplicates(spark, shop):
    rows = _rows(mq.membership_enrolment(spark, shop), "signup_id", "name", "phone_number")
    assert rows == [(1, "Shopper E", "0800"), (2, "shopper a", "0900"), (101, "Shopper A", "0800"),
                    (102, "Shopper A", "0800"), (104, "", "")]
    dupes = _rows(mq.member_duplicates(spark, shop), "phone_key", "n_members", "signup_ids", "n_names")
    assert dupes == [("0800", 3, [1, 101, 102], 2)]
    clusters = dict(_rows(mq.member_identity_clusters(spark, shop), "signup_id", "cluster_id"))
    assert clusters == {1: 1, 2: 1, 101: 1, 102: 1, 104: 104}
