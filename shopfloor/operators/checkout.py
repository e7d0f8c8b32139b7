"""Checkout operators: check requests, price cart lines, bill, settle, close.

All orders are processed at once. Requests (joined to the item offers) and
payment attempts are unioned and shuffled once by order; redelivered copies are
dropped there, next to each other, rather than in a shuffle of their own, and only
the text as typed is moved, not the keys made from it. A running sum over
``seq`` gives every attempt its bill (the cart built before it); the attempt
is settled, the order's first successful payment is found and the counted
cart lines are marked on that same partitioning, and per-order summaries
aggregate on it too. An order is one shopper's actions; Spark's windows spill
to disk, so even an odd, very long one only takes its task longer.

``order_keys`` defaults to ``["order_id"]``; the streaming checkout passes
``["order_id", "session_start"]`` so that each shopping session is billed as an
order of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.text import pad_right, parse_cash, parse_quantity, upper_first

EVENT_KEYS = ["order_id", "seq"]

REQUEST_STATUSES = ["unknown_group", "unknown_item", "invalid_quantity", "out_of_stock", "accepted"]
PAYMENT_STATUSES = ["paid_cashless", "cancelled", "invalid_confirmation", "invalid_amount",
                    "insufficient_cash", "paid_exact", "paid_change", "invalid_method"]
PAID_STATUSES = ["paid_cashless", "paid_exact", "paid_change"]

BILL_RULE = "-" * 35


def distinct_events(events: DataFrame) -> DataFrame:
    """Drop redelivered copies: rows equal in (order_id, seq) are exact copies.

    A whole-row ``distinct`` is a hash aggregate with no aggregate functions,
    so copies collapse in the map-side partial aggregation before anything is
    shuffled, however many copies one event has. (Deduplicating on the key
    alone would keep ``first()`` of every other column, which Spark plans as
    a slower sort-based aggregate.)
    """
    return events.distinct()


def checked_product(a: Column, b: Column) -> Column:
    """a * b, failing the job instead of wrapping when it leaves 64 bits."""
    product = F.try_multiply(a, b)
    overflow = product.isNull() & a.isNotNull() & b.isNotNull()
    return F.when(overflow, F.raise_error(F.lit("cart line total outside signed 64 bits"))).otherwise(product)


def request_checks(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Give every distinct request exactly one status.

    Statuses in order of precedence: ``unknown_group``, ``unknown_item``,
    ``invalid_quantity``, ``out_of_stock``, ``accepted``. Every request is
    checked against opening stock, so other requests never reduce it.

    Two left joins: to the offers on both keys (available stock, unit price)
    and to the distinct offer groups. Both sides are catalog aggregates, far
    smaller than the requests; adaptive execution broadcasts them once their
    real size is known, and otherwise splits the hot item's partition.
    """
    return judge_requests(match_requests(requests, offers))


def judge_requests(matched: DataFrame) -> DataFrame:
    """Turn ``match_requests`` rows into checks; ``available`` is the stock that counts."""
    q = F.col("quantity")
    status = (F.when(F.col("_group_known").isNull(), "unknown_group")
              .when(F.col("_item_known").isNull(), "unknown_item")
              .when(q.isNull(), "invalid_quantity")
              .when(q > F.col("available"), "out_of_stock")
              .otherwise("accepted"))
    return matched.withColumn("status", status).drop("_item_known", "_group_known")


def match_requests(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Requests with lower-cased keys, parsed quantity and their item's offer.

    Adds ``available`` and ``unit_price`` (null when no offer matches),
    ``_item_known`` and ``_group_known`` flags.
    """
    group, name = F.lower("item_group"), F.lower("item_name")
    items = offers.select(F.col("group_key").alias("_group"), F.col("name_key").alias("_name"), "available", "unit_price",
                          F.lit(True).alias("_item_known"))
    groups = offers.select(F.col("group_key").alias("_known_group")).distinct().withColumn("_group_known", F.lit(True))
    return (requests.drop("group_key", "name_key", "quantity")
            .join(items, (group == F.col("_group")) & (name == F.col("_name")), "left")
            .join(groups, group == F.col("_known_group"), "left")
            .withColumns({"group_key": group, "name_key": name, "quantity": parse_quantity("quantity_raw")})
            .drop("_group", "_name", "_known_group"))


REQUEST_CHECK_COLUMNS = ["order_id", "seq", "group_key", "name_key", "quantity",
                         "available", "unit_price", "status"]


def cart_lines(checks: DataFrame) -> DataFrame:
    """One priced cart line per accepted request."""
    return (checks.where(F.col("status") == "accepted")
            .withColumn("line_total", checked_product(F.col("quantity"), F.col("unit_price"))))


CART_LINE_COLUMNS = ["order_id", "seq", "group_key", "name_key", "quantity", "unit_price", "line_total"]


def settle(attempts: DataFrame) -> DataFrame:
    """Decide billed attempts: cashless confirmation, cash with change, or rejection.

    The method must be exactly ``1`` (cashless) or ``2`` (cash). A cashless
    confirmation is lower-cased but not trimmed. Cash must be a plain decimal
    number; it is compared with the bill as a double.
    """
    method = F.col("method")
    confirmation = F.lower("confirmation")
    cash = parse_cash("cash_raw")
    due = F.col("amount_due")
    status = (F.when(method == "1",
                     F.when(confirmation == "yes", "paid_cashless")
                     .when(confirmation == "cancelled", "cancelled")
                     .otherwise("invalid_confirmation"))
              .when(method == "2",
                    F.when(cash.isNull(), "invalid_amount")
                    .when(cash < due, "insufficient_cash")
                    .when(cash == due, "paid_exact")
                    .otherwise("paid_change"))
              .otherwise("invalid_method"))
    settled = attempts.withColumns({"status": status, "_cash": cash})
    return (settled.withColumns({
        "paid": F.col("status").isin(PAID_STATUSES),
        "change": F.when(F.col("status") == "paid_exact", F.lit(0.0))
                   .when(F.col("status") == "paid_change", F.col("_cash") - due)
                   .otherwise(F.lit(None).cast("double")),
    }).drop("_cash"))


def order_activity(checks: DataFrame, payments: DataFrame, order_keys: Sequence[str] = ("order_id",),
                   partitions: int | None = None) -> DataFrame:
    """Every request and payment attempt of every order once, with checkout state.

    ``checks`` are checked requests and ``payments`` payment attempts, both with
    ``ts``; redelivered copies may be among them. The result is partitioned by
    the order keys, into ``partitions`` when given. Output columns: the order keys, ``seq``,
    ``kind`` (``request`` or ``payment``), ``ts``, item and payment fields, and

    * ``is_line``: an accepted request, i.e. a cart line, with ``line_total``;
    * ``billed`` and ``amount_due``: for attempts made with a non-empty cart;
    * ``status``, ``paid``, ``change``: the settlement of billed attempts
      (``status`` is the request status on request rows);
    * ``paid_seq``, ``paid_ts``: the order's first successful payment;
    * ``counted``: a cart line that the order's bill includes.

    The running cart of each order is a window sum over ``seq``.
    """
    keys = list(order_keys)
    events = order_events(checks, payments, keys)
    events = events.repartition(partitions, *keys) if partitions else events.repartition(*keys)
    return close_orders(_drop_copies(events, keys), keys)


def close_orders(events: DataFrame, order_keys: Sequence[str]) -> DataFrame:
    """The checkout state that ``order_activity`` adds to distinct ``order_events``."""
    settled = _settle_orders(_price_lines(events), list(order_keys))
    counted = F.col("is_line") & (F.col("paid_seq").isNull() | (F.col("seq") < F.col("paid_seq")))
    return (settled.withColumn("counted", counted)
            .drop("_cart_before", "_lines_before", "_one_line", "_first_paid", "request_status"))


def order_events(checks: DataFrame, payments: DataFrame, keys: list[str]) -> DataFrame:
    """Checked requests and payment attempts as one frame."""
    requested = {"item_group": "string", "item_name": "string", "quantity_raw": "string", "quantity": "bigint",
                 "available": "bigint", "unit_price": "bigint", "request_status": "string"}
    paid_with = ["method", "confirmation", "cash_raw"]
    req = checks.withColumnRenamed("status", "request_status").select(
        *keys, "seq", "ts", F.lit("request").alias("kind"), *requested,
        *[F.lit(None).cast("string").alias(c) for c in paid_with])
    pay = payments.select(*keys, "seq", "ts", F.lit("payment").alias("kind"),
                          *[F.lit(None).cast(t).alias(c) for c, t in requested.items()], *paid_with)
    return req.unionByName(pay)


def _drop_copies(events: DataFrame, keys: list[str]) -> DataFrame:
    """One of each group of equal events. Sorted by ``seq`` first, as the running cart needs them."""
    fields = ["seq", "kind", "ts", "item_group", "item_name", "quantity", "method", "confirmation", "cash_raw"]
    event = F.struct(*fields)
    before = F.lag(event).over(Window.partitionBy(*keys).orderBy(*fields))
    return events.withColumn("_copy", event.eqNullSafe(before)).where(~F.col("_copy")).drop("_copy")


def _price_lines(events: DataFrame) -> DataFrame:
    """Adds the item keys and, to accepted requests, the line total."""
    total = F.when(F.col("request_status") == "accepted", checked_product(F.col("quantity"), F.col("unit_price")))
    return (events.withColumns({"group_key": F.lower("item_group"), "name_key": F.lower("item_name"), "line_total": total})
            .withColumns({"is_line": F.col("line_total").isNotNull(),
                          "_one_line": F.when(F.col("line_total").isNotNull(), F.lit(1))}))


def _bill_and_settle(running: DataFrame) -> DataFrame:
    """Bill attempts from ``_cart_before``/``_lines_before`` and settle them."""
    billed = running.withColumn(
        "billed", (F.col("kind") == "payment") & (F.coalesce(F.col("_lines_before"), F.lit(0)) > 0))
    billed = billed.withColumn("amount_due", F.when(F.col("billed"), F.coalesce(F.col("_cart_before"), F.lit(0))))
    settled = settle(billed)
    return settled.withColumns({
        "status": F.when(F.col("billed"), F.col("status")).otherwise(F.col("request_status")),
        "paid": F.when(F.col("billed"), F.col("paid")),
        "change": F.when(F.col("billed"), F.col("change")),
    })


def _settle_orders(events: DataFrame, keys: list[str]) -> DataFrame:
    """All window passes on one shuffle by order."""
    before = Window.partitionBy(*keys).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    running = events.withColumns({
        "_cart_before": F.sum("line_total").over(before),
        "_lines_before": F.sum("_one_line").over(before),
    })
    settled = _bill_and_settle(running)
    first_paid = F.min(F.when(F.col("paid"), F.struct("seq", "ts"))).over(Window.partitionBy(*keys))
    return settled.withColumn("_first_paid", first_paid).withColumns({
        "paid_seq": F.col("_first_paid.seq"),
        "paid_ts": F.col("_first_paid.ts"),
    })


def billed_attempts(activity: DataFrame) -> DataFrame:
    """Attempts made with a non-empty cart, with their settlement."""
    return activity.where(F.col("billed"))


def counted_lines(activity: DataFrame) -> DataFrame:
    """Cart lines included in their order's bill (all lines of unpaid orders)."""
    return activity.where(F.col("counted"))


def paid_lines(activity: DataFrame) -> DataFrame:
    """Counted lines of paid orders: the units that leave stock."""
    return activity.where(F.col("counted") & F.col("paid_seq").isNotNull())


def order_summary(activity: DataFrame, order_keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """One row per order: outcome, first successful payment, counted lines and total.

    Also carries the order's first and last event time, the paying attempt's
    time and the counted units, used by the daily reports. The aggregate reuses
    the order partitioning.
    """
    keys = list(order_keys)
    summary = activity.groupBy(*keys).agg(
        F.min("paid_seq").alias("paid_seq"),
        F.min("paid_ts").alias("paid_ts"),
        F.max(F.col("is_line").cast("int")).alias("_has_line"),
        F.count_if("counted").alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col("counted"), F.col("line_total"))), F.lit(0)).alias("total_amount"),
        F.coalesce(F.sum(F.when(F.col("counted"), F.col("quantity"))), F.lit(0)).alias("units"),
        F.count_if("billed").alias("n_billed"),
        F.count_if(F.col("billed") & (F.col("paid_seq").isNull() | (F.col("seq") <= F.col("paid_seq"))))
        .alias("n_attempts_to_pay"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    outcome = (F.when(F.col("paid_seq").isNotNull(), "paid")
               .when(F.col("_has_line") == 1, "abandoned")
               .otherwise("empty"))
    return summary.withColumn("outcome", outcome).drop("_has_line")


ORDER_OUTCOME_COLUMNS = ["order_id", "outcome", "paid_seq", "n_lines", "total_amount"]


def render_bills(activity: DataFrame, order_keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """Fixed-width bill text per order with at least one counted line.

    Layout: title, header (15/10 columns), a rule of 35 dashes, one line per
    counted cart line in ``seq`` order (name with a capital first letter,
    quantity, line total with two decimals), the rule again and the total.
    Padding never cuts a longer value. Lines and total come from one
    aggregate over the activity's order partitioning.
    """
    keys = list(order_keys)
    line_text = F.concat(pad_right(upper_first(F.col("name_key")), 15),
                         pad_right(F.col("quantity").cast("string"), 10),
                         pad_right(two_decimals(F.col("line_total")), 10))
    body = (counted_lines(activity).withColumn("_line", line_text)
            .groupBy(*keys)
            .agg(F.expr("listagg(_line, '\\n') WITHIN GROUP (ORDER BY seq)").alias("_body"),
                 F.sum("line_total").alias("_total")))
    header = "\n".join(["----- Bill -----", "Item".ljust(15) + "Quantity".ljust(10) + "Total Price",
                        BILL_RULE])
    bill = F.concat(F.lit(header + "\n"), F.col("_body"), F.lit("\n" + BILL_RULE + "\n"),
                    F.lit("Total Amount".ljust(25)), two_decimals(F.col("_total")))
    return body.select(*keys, bill.alias("bill"))


def two_decimals(amount: Column) -> Column:
    """A whole amount written with two decimals, e.g. 27 -> '27.00'."""
    return F.concat(amount.cast("decimal(38,0)").cast("string"), F.lit(".00"))
