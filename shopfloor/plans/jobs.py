"""Batch jobs that read the input tables and write snapshot outputs.

Each job takes the folder of input tables and an output folder. Every output
is a snapshot table (see ``shopfloor.sources.snapshots``): running a job again
adds a newer version that readers pick up, never duplicated rows, and inputs
are never written over.

Run from the command line::

    python -m shopfloor.plans.jobs catalog    --tables IN --out OUT
    python -m shopfloor.plans.jobs catalog    --csv SHEET --out OUT
    python -m shopfloor.plans.jobs edits      --tables IN --out OUT
    python -m shopfloor.plans.jobs checkout   --tables IN --out OUT
    python -m shopfloor.plans.jobs fulfilment --tables IN --out OUT
    python -m shopfloor.plans.jobs ledger     --tables IN --out OUT
    python -m shopfloor.plans.jobs membership --tables IN --out OUT
"""

from __future__ import annotations

import argparse
import time
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.calendar import utc_date
from shopfloor.operators import catalog as cat
from shopfloor.operators import checkout as co
from shopfloor.operators import fulfilment as ff
from shopfloor.operators import inventory as inv
from shopfloor.operators import events, ledger, members
from shopfloor.operators.edits import apply_edits, judge_edits
from shopfloor.operators.summaries import rolling_summary, summarise_days
from shopfloor.plans import inputs
from shopfloor.schemas import CATALOG
from shopfloor.session import fresh_location, materialize
from shopfloor.sources import snapshots, tables


def run_catalog(spark: SparkSession, tables_dir: str | None, out: str, csv: str | None = None,
                multi_line: bool = False) -> dict[str, str]:
    """Clean the stock sheet: publish the clean catalog, the quarantine and profiles.

    The sheet is the ``stock_list`` table, or the exported file at ``csv``.
    ``multi_line`` is for files with quoted line breaks, each of which is then
    read by one task.
    """
    if csv:
        raw = materialize(tables.read_stock_sheet_csv(spark, csv, multi_line), "stock_sheet")
    else:
        raw = tables.read_stock_list(spark, tables_dir)
    clean_path = snapshots.write_snapshot(cat.clean_catalog(raw), f"{out}/catalog")
    clean = spark.read.schema(CATALOG).parquet(clean_path)
    return {
        "catalog": clean_path,
        "catalog_rejects": snapshots.write_snapshot(cat.catalog_rejects(raw), f"{out}/catalog_rejects"),
        "null_counts": snapshots.write_snapshot(cat.null_counts(raw), f"{out}/null_counts"),
        "schema_profile": snapshots.write_snapshot(cat.schema_profile(raw, clean), f"{out}/schema_profile"),
        "group_item_counts": snapshots.write_snapshot(
            cat.group_item_counts(clean), f"{out}/group_item_counts"),
    }


def run_edits(spark: SparkSession, tables_dir: str, out: str, catalog_table: str | None = None) -> dict[str, str]:
    """Apply the submitted ``catalog_edits``: publish the new catalog and the rejected edits.

    The edits change the newest snapshot of ``catalog_table`` when given, else
    the clean lines of the ``stock_list`` table.
    """
    if catalog_table:
        current = snapshots.read_snapshot(spark, catalog_table, CATALOG)
    else:
        current = inputs.clean_catalog(spark, tables_dir)
    judged = materialize(judge_edits(current, tables.read_edits(spark, tables_dir)), "judged_edits")
    return {
        "catalog": snapshots.write_snapshot(apply_edits(current, judged), f"{out}/catalog"),
        "rejected_edits": snapshots.write_snapshot(
            judged.where(F.col("reason").isNotNull()), f"{out}/rejected_edits"),
    }


def run_checkout(spark: SparkSession, tables_dir: str, out: str) -> dict[str, str]:
    """Check, price, bill, settle and close every order, then commit sold stock.

    The per-event checkout state is written once (``order_events``) and every
    other output is derived from that written table, which cuts the lineage
    and avoids recomputing the checkout for each output.
    """
    raw = tables.read_stock_list(spark, tables_dir)
    written = {"catalog_rejects": snapshots.write_snapshot(cat.catalog_rejects(raw), f"{out}/catalog_rejects")}
    clean_path = snapshots.write_snapshot(cat.clean_catalog(raw), f"{out}/catalog")
    written["catalog"] = clean_path
    clean = spark.read.schema(CATALOG).parquet(clean_path)

    checks = co.request_checks(tables.read_requests(spark, tables_dir), cat.item_offers(clean))
    activity = co.order_activity(checks, tables.read_payments(spark, tables_dir))
    events_path = snapshots.write_snapshot(activity, f"{out}/order_events")
    written["order_events"] = events_path
    events = spark.read.parquet(events_path)

    requests_out = events.where(F.col("kind") == "request").select(*co.REQUEST_CHECK_COLUMNS)
    settled = (events.where(F.col("billed") & (F.col("paid_seq").isNull() | (F.col("seq") <= F.col("paid_seq"))))
               .select("order_id", "seq", "method", "confirmation", "cash_raw",
                       "amount_due", "status", "paid", "change"))
    sold = inv.sold_quantities(co.paid_lines(events))
    written.update({
        "request_statuses": snapshots.write_snapshot(requests_out, f"{out}/request_statuses"),
        "counted_lines": snapshots.write_snapshot(
            co.counted_lines(events).select(*co.CART_LINE_COLUMNS), f"{out}/counted_lines"),
        "settled_attempts": snapshots.write_snapshot(settled, f"{out}/settled_attempts"),
        "order_outcomes": snapshots.write_snapshot(
            co.order_summary(events).select(*co.ORDER_OUTCOME_COLUMNS), f"{out}/order_outcomes"),
    })
    sold_path = snapshots.write_snapshot(sold, f"{out}/sold_quantities")
    written["sold_quantities"] = sold_path
    written["stock"] = snapshots.write_snapshot(
        inv.allocate_stock(clean, spark.read.parquet(sold_path)), f"{out}/stock")
    return written


def run_stock_ledger(spark: SparkSession, tables_dir: str, out: str, pass_orders: int = ledger.PASS_ORDERS) -> dict[str, str]:
    """Check every day's orders against the stock that earlier days left.

    Publishes the ledger, the outcome of every order and the stock of every item
    after the last day. A pass covers one day, or all days left once they have at most
    ``pass_orders`` orders, and adds their sales to ``out``; a run starts from the newest
    it finds there.
    """
    requests, payments = tables.read_requests(spark, tables_dir), tables.read_payments(spark, tables_dir)
    offers = materialize(inputs.offers(spark, tables_dir), "offers")
    dates = materialize(ledger.date_orders(requests, payments), "order_dates")
    by_day = ["sale_date", "order_id"]  # a pass then reads the files of its days only
    matched = materialize(co.match_requests(requests.join(dates, "order_id"), offers).repartitionByRange(*by_day), "matched_requests")
    dated_payments = materialize(payments.join(dates, "order_id").repartitionByRange(*by_day), "dated_payments")
    item_days = materialize(matched.where("_item_known").select("sale_date", *inv.ITEM_KEYS).distinct()
                            .repartitionByRange("sale_date", "name_key"), "item_days")
    stored = snapshots.list_folders(spark, f"{out}/sold")
    sold = spark.createDataFrame([], ledger.SOLD_SCHEMA)
    if stored:
        sold = ledger.newest_sales(spark.read.schema(ledger.SOLD_SCHEMA).parquet(f"{out}/sold/*"))
    left = sorted(tuple(r) for r in dates.groupBy("sale_date").count().collect())
    before, written, right = None, [], []
    while left:
        # Sales found by an earlier run are mostly right, so all days are checked at once.
        days = [day for day, _ in left] if stored and not written else ledger.next_days(left, pass_orders)
        within = F.col("sale_date").between(F.lit(days[0]), F.lit(days[-1]))
        assumed, asked = sold.where(within), item_days.where(within)
        if before is not None:
            carried = before.withColumn("sale_date", F.lit(days[0] - timedelta(days=1)))
            asked = asked.unionByName(carried.select(*asked.columns))
            carried = assumed.unionByName(carried, allowMissingColumns=True)
        activity = ledger.check_days(matched.where(within), dated_payments.where(within), asked, assumed if before is None else carried)
        number = time.time_ns()
        written.append(snapshots.write_snapshot(ledger.daily_sales(activity).withColumn("pass", F.lit(number)), f"{out}/sold"))
        found = spark.read.schema(ledger.SOLD_SCHEMA).parquet(written[-1])
        # A single day is right at once, more days up to the first one that changed.
        right_to = (ledger.first_change(found, assumed) if len(days) > 1 else None) or days[-1]
        right += [(day, number) for day in days if day <= right_to]
        left = [(day, orders) for day, orders in left if day > right_to]
        if left:
            before = materialize(ledger.add_units(before, found.where(F.col("sale_date") <= F.lit(right_to))), "units_before")
            sold = found
    passes = spark.createDataFrame(right, "sale_date date, pass bigint")
    sold = spark.read.schema(ledger.SOLD_SCHEMA).parquet(*written) if written else sold
    sold = materialize(sold.join(F.broadcast(passes), ["sale_date", "pass"]).drop("pass"), "sales")
    activity = ledger.check_days(matched, dated_payments, item_days, sold)
    outcomes = co.order_summary(activity, ledger.ORDER_KEYS).select("sale_date", *co.ORDER_OUTCOME_COLUMNS)
    return {
        "ledger": snapshots.write_snapshot(ledger.stock_ledger(item_days, sold, offers), f"{out}/ledger"),
        "order_outcomes": snapshots.write_snapshot(outcomes, f"{out}/order_outcomes"),
        "closing_stock": snapshots.write_snapshot(ledger.closing_stock(sold, offers), f"{out}/closing_stock"),
    }


def run_event_store(spark: SparkSession, tables_dir: str, out: str, table: str = "order_events", buckets: int = 64) -> str:
    """Publish the checked history of every order as ``table``, bucketed and sorted by order.

    Totals per order need no shuffle, and looking up an order reads one bucket. A
    new run writes its files beside the old ones and points the table to them.
    """
    history = events.order_history(inputs.activity(spark, tables_dir, partitions=buckets))
    (history.write.bucketBy(buckets, "order_id").sortBy("order_id", "seq")
     .mode("overwrite").option("path", f"{out}/{uuid.uuid4().hex}").saveAsTable(table))
    return table


def run_daily_summaries(spark: SparkSession, tables_dir: str, out: str) -> str:
    """Store a summary of every day after the last one stored in ``out``; earlier days stay as they are."""
    store = f"{out}/daily_summaries"
    stored = snapshots.list_folders(spark, store)
    last = spark.read.parquet(f"{store}/*").agg(F.max("sale_date")).first()[0] if stored else None
    orders = inputs.summary(spark, tables_dir)
    if last:
        orders = orders.where(utc_date("paid_ts") > F.lit(last))
    orders = materialize(orders.where("outcome = 'paid'"), "paid_orders")
    cards = tables.read_table(spark, tables_dir, "card_scans")
    enrolled = members.enrol(tables.read_signups(spark, tables_dir), tables.read_roster(spark, tables_dir))
    snapshots.write_snapshot(summarise_days(orders, members.purchase_links(cards, enrolled, orders)), store)
    return store


def run_fulfilment(spark: SparkSession, tables_dir: str, out: str) -> dict[str, str]:
    """Hand out the stock to paid orders in the order of their payments: all claims and the stock left."""
    offers = inputs.offers(spark, tables_dir)
    claims = snapshots.write_snapshot(ff.fulfil_claims(co.paid_lines(inputs.activity(spark, tables_dir))), f"{out}/claims")
    return {
        "claims": claims,
        "stock_left": snapshots.write_snapshot(ff.stock_left(offers, spark.read.parquet(claims)), f"{out}/stock_left"),
    }


def run_membership(spark: SparkSession, tables_dir: str, out: str,
                   roster_table: str | None = None) -> dict[str, str]:
    """Append accepted sign-ups to the roster as a new roster snapshot.

    The starting roster is the newest snapshot of ``roster_table`` when given,
    else the input ``member_roster`` table. Ids already enrolled are skipped,
    so re-running with the same sign-ups adds nobody twice.
    """
    if roster_table:
        roster = snapshots.read_snapshot(spark, roster_table)
    else:
        roster = tables.read_roster(spark, tables_dir)
    enrolled = members.enrol(tables.read_signups(spark, tables_dir), roster)
    return {"member_roster": snapshots.write_snapshot(enrolled, f"{out}/member_roster")}


# Jobs as queries: each runs a job into a fresh folder below the shared
# checkpoint folder (or ``out``) and returns the main output read back.

def catalog_ingest_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Publish the clean catalog snapshot and the quarantine; return the catalog."""
    out = out or fresh_location(spark, "catalog_ingest")
    raw = tables.read_stock_list(spark, tables_dir)
    snapshots.write_snapshot(cat.catalog_rejects(raw), f"{out}/catalog_rejects")
    snapshots.write_snapshot(cat.clean_catalog(raw), f"{out}/catalog")
    return snapshots.read_snapshot(spark, f"{out}/catalog", CATALOG)


def catalog_edits_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Apply the submitted edits to the clean catalog; return the catalog it published."""
    written = run_edits(spark, tables_dir, out or fresh_location(spark, "catalog_edits"))
    return spark.read.schema(CATALOG).parquet(written["catalog"])


def catalog_summary_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The whole catalog job; returns the lines per group spelling in group order."""
    written = run_catalog(spark, tables_dir, out or fresh_location(spark, "catalog_job"))
    return spark.read.parquet(written["group_item_counts"]).orderBy("item_group")


def checkout_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The whole checkout job; returns the order outcomes it wrote."""
    written = run_checkout(spark, tables_dir, out or fresh_location(spark, "checkout_job"))
    return spark.read.parquet(written["order_outcomes"])


def stock_ledger_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Keep the stock through all days; return the ledger of every item and day with sales."""
    written = run_stock_ledger(spark, tables_dir, out or fresh_location(spark, "stock_ledger"))
    return spark.read.parquet(written["ledger"])


def event_store_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store the history of every order by order; return the stored table."""
    return spark.table(run_event_store(spark, tables_dir, out or fresh_location(spark, "order_events")))


def rolling_sales_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Bring the daily summaries up to date; report the last 7 and 28 days from them alone."""
    store = run_daily_summaries(spark, tables_dir, out or fresh_location(spark, "rolling_sales"))
    return rolling_summary(spark.read.parquet(f"{store}/*"))


def fulfilment_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Serve paid orders first come, first served; return every line with the stock it found and left."""
    written = run_fulfilment(spark, tables_dir, out or fresh_location(spark, "fulfilment"))
    return spark.read.parquet(written["claims"]).select(ff.FULFILMENT_COLUMNS)


def allocated_stock_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Commit sold stock with the allocation rule as a new catalog snapshot."""
    out = out or fresh_location(spark, "stock_allocated")
    clean = inputs.clean_catalog(spark, tables_dir)
    activity = inputs.activity(spark, tables_dir)
    sold = inv.sold_quantities(co.paid_lines(activity))
    snapshots.write_snapshot(inv.allocate_stock(clean, sold), f"{out}/stock")
    return snapshots.read_snapshot(spark, f"{out}/stock")


def parity_stock_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Commit sold stock with the legacy name-matching rule as a new snapshot."""
    out = out or fresh_location(spark, "stock_parity")
    clean = inputs.clean_catalog(spark, tables_dir)
    activity = inputs.activity(spark, tables_dir)
    snapshots.write_snapshot(inv.parity_stock(clean, co.paid_lines(activity)), f"{out}/stock")
    return snapshots.read_snapshot(spark, f"{out}/stock")


def enrolment_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Append accepted sign-ups as a new roster snapshot; return the roster."""
    written = run_membership(spark, tables_dir, out or fresh_location(spark, "membership"))
    return spark.read.parquet(written["member_roster"])


def event_validation_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Validate the event tables, quarantining rows of conflicting keys."""
    out = out or fresh_location(spark, "event_validation")
    requests = tables.read_requests(spark, tables_dir)
    payments = tables.read_payments(spark, tables_dir)
    snapshots.write_snapshot(events.key_conflicts(requests), f"{out}/basket_requests_conflicts")
    snapshots.write_snapshot(events.key_conflicts(payments), f"{out}/payment_attempts_conflicts")
    return events.validate_event_tables(requests, payments)


def main(argv: list[str] | None = None) -> None:
    from shopfloor.session import build_session

    parser = argparse.ArgumentParser(description="shopfloor batch jobs")
    parser.add_argument("job", choices=["catalog", "edits", "checkout", "fulfilment", "ledger", "membership"])
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--csv", help="stock sheet in CSV for the catalog job, in place of --tables")
    parser.add_argument("--multi-line", action="store_true", help="the CSV file has line breaks inside quotes")
    parser.add_argument("--catalog", help="catalog snapshot table that the edits change")
    parser.add_argument("--out", required=True, help="folder for snapshot outputs")
    parser.add_argument("--roster", default=None, help="roster snapshot table to append to")
    args = parser.parse_args(argv)
    if not args.tables and not (args.job == "catalog" and args.csv):
        parser.error("--tables is required")
    spark = build_session()
    if args.job == "catalog":
        written = run_catalog(spark, args.tables, args.out, args.csv, args.multi_line)
    elif args.job == "edits":
        written = run_edits(spark, args.tables, args.out, args.catalog)
    elif args.job == "checkout":
        written = run_checkout(spark, args.tables, args.out)
    elif args.job == "ledger":
        written = run_stock_ledger(spark, args.tables, args.out)
    elif args.job == "fulfilment":
        written = run_fulfilment(spark, args.tables, args.out)
    else:
        written = run_membership(spark, args.tables, args.out, args.roster)
    for name, path in written.items():
        print(f"{name}\t{path}")


if __name__ == "__main__":
    main()
