"""Structured Streaming versions of checkout, request checks, demand and enrolment.

Sources are Parquet file streams (a folder or a glob of files), read in file
arrival order. Redelivered copies carry the same event time, so jobs that gather
events by session or hour drop them there; the others drop them by key in the
state store.
Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off.

Event-time rules:

* rows more than ``delay`` (3 days) of event time behind the latest event may
  be dropped (the watermark);
* an order's actions split into sessions at pauses longer than ``gap``
  (30 minutes): an event exactly 30 minutes after the previous one stays in the
  same session.

Sinks written from ``foreachBatch`` use ``write_batch_once``: a replayed batch
finds its committed output and writes nothing, so nothing is applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopfloor.functions.text import parse_quantity
from shopfloor.operators import checkout as co
from shopfloor.operators import inventory as inv
from shopfloor.operators import members
from shopfloor.operators.catalog import item_offers
from shopfloor.operators.events import EVENT_LOG_COLUMNS, MICROS_PER_MINUTE, event_log
from shopfloor.schemas import BASKET_REQUESTS, CATALOG, MEMBERSHIP_SIGNUPS, PAYMENT_ATTEMPTS
from shopfloor.session import materialize, state_on_disk
from shopfloor.sources import snapshots

DEFAULT_DELAY = "3 days"
DEFAULT_GAP_MINUTES = 30


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_appending(df: DataFrame, checkpoint: str, available_now: bool, sink: Callable | str) -> StreamingQuery:
    """Start appending to a ``foreachBatch`` function or to a folder of Parquet files."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    writer = writer.format("parquet").option("path", sink) if isinstance(sink, str) else writer.foreachBatch(sink)
    with state_on_disk(df.sparkSession):
        return writer.start()


def order_event_stream(spark: SparkSession, requests_path: str, payments_path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests and payments as one event stream, redelivered copies included."""
    return event_log(read_stream(spark, requests_path, BASKET_REQUESTS, max_files_per_trigger),
                     read_stream(spark, payments_path, PAYMENT_ATTEMPTS, max_files_per_trigger))


# --- checkout -------------------------------------------------------------------------------

SESSION_KEYS = ["order_id", "session_start"]
SESSION_COLUMNS = ["order_id", "session_start", "outcome", "paid_seq", "n_lines", "total_amount"]


def checkout_sessions(events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Each event once, with the first event time of its session; one shuffle and one sort by order."""
    copies_meet = Window.partitionBy("order_id").orderBy("ts", "seq", *[c for c in EVENT_LOG_COLUMNS if c not in ("order_id", "ts", "seq")])
    event = F.struct(*EVENT_LOG_COLUMNS)
    pause = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(copies_meet))
    starts = F.when(pause.isNull() | (pause > gap_minutes * MICROS_PER_MINUTE), F.col("ts"))
    return (events.repartition("order_id")
            .withColumns({"_starts": starts, "_copy": event.eqNullSafe(F.lag(event).over(copies_meet))})
            .withColumn("session_start", F.last("_starts", ignorenulls=True).over(copies_meet))
            .where(~F.col("_copy")).drop("_starts", "_copy"))


def settle_sessions(sessions: DataFrame, offers: DataFrame) -> DataFrame:
    """Checkout state of every event of ``checkout_sessions``, all sessions taken as closed.

    Each session is checked, billed, settled and closed as an order of its
    own, keyed by (order_id, session_start).
    """
    checks = co.request_checks(sessions.where(F.col("kind") == "request"), offers)
    return (co.order_activity(checks, sessions.where(F.col("kind") == "payment"), SESSION_KEYS)
            .withColumn("closed", F.lit(True)))


class CheckoutSink:
    """foreachBatch sink of the streaming checkout.

    Open carts are kept in a table, not in a state store: each batch
    joins its events to the carts left open before it, splits them into sessions
    and closes those that no event within the allowance can still extend. So
    the carts take neither executor memory nor a look-up each, but the events of the
    last days are written again with every batch.

    Per batch it writes the event state once, from a single shuffle by order: every request
    and attempt with its status, bill, settlement and ``counted`` flag, and whether its session
    is ``closed``. Then come the session outcomes and the units sold per item up to this batch, and
    finally new stock as a new stock snapshot. A batch reads only its
    own rows, the open carts and totals of the batch before it and the opening stock. Counted lines
    and settled attempts are read from the event state (``read_counted_lines``, ``read_settled_attempts``).
    """

    def __init__(self, catalog: DataFrame, out: str, gap_minutes: int = DEFAULT_GAP_MINUTES, delay: str = DEFAULT_DELAY):
        self.catalog = catalog
        self.offers = materialize(item_offers(catalog), "item_offers")
        self.out = out.rstrip("/")
        self.gap_minutes, self.delay = gap_minutes, delay
        self._prepared = None

    def watermark(self, events: DataFrame) -> int | None:
        """Microseconds up to which events may be dropped; None until both tables have sent some.

        The newest events always belong to open carts, so these alone tell it.
        """
        newest = [F.max(F.when(F.col("kind") == kind, F.col("ts"))) for kind in ("request", "payment")]
        both = F.when(newest[0].isNotNull() & newest[1].isNotNull(), F.least(*newest))
        return events.agg(F.unix_micros(both - F.expr(f"interval {self.delay}"))).first()[0]

    def new_events(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame | None]:
        """The batch without rows that come too late, and the events of carts open before it, if any."""
        earlier = snapshots.last_batch_before(self.catalog.sparkSession, f"{self.out}/events", batch_id)
        if earlier is None:
            return batch, None
        carts = self.catalog.sparkSession.read.parquet(earlier).where("not closed").select(*EVENT_LOG_COLUMNS)
        passed = self.watermark(carts)
        return batch if passed is None else batch.where(F.unix_micros("ts") >= passed), carts

    def write_events(self, batch: DataFrame, batch_id: int) -> str:
        """Write the state of the batch's events and of the carts open before it."""
        events, carts = self.new_events(batch, batch_id)
        events = events.select(*EVENT_LOG_COLUMNS)
        events = events if carts is None else events.unionByName(carts)
        passed = self.watermark(events)
        # Requests meet the offers first, so that all the rest stays where the shuffle by order puts it.
        checks = co.request_checks(events.where(F.col("kind") == "request"), self.offers)
        checked = co.order_events(checks, events.where(F.col("kind") == "payment"), ["order_id"])
        settled = co.close_orders(checkout_sessions(checked, self.gap_minutes), SESSION_KEYS)
        last = F.unix_micros(F.max("ts").over(Window.partitionBy(*SESSION_KEYS)))
        closed = F.lit(False) if passed is None else last + self.gap_minutes * MICROS_PER_MINUTE < passed
        return snapshots.write_batch_once(settled.withColumn("closed", closed), f"{self.out}/events", batch_id)

    def prepared_stock(self) -> DataFrame:
        """Opening stock with its allocation prefix sums, written once per stream."""
        if self._prepared is None:
            table = f"{self.out}/opening_allocation"
            spark = self.catalog.sparkSession
            try:
                self._prepared = snapshots.read_snapshot(spark, table)
            except FileNotFoundError:
                snapshots.write_snapshot(inv.prepare_allocation(self.catalog), table)
                self._prepared = snapshots.read_snapshot(spark, table)
        return self._prepared

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.catalog.sparkSession
        # A replayed batch reuses its committed event state and writes only
        # the outputs a stopped run did not commit.
        written = snapshots.committed_batch(spark, f"{self.out}/events", batch_id) or self.write_events(batch, batch_id)
        events = spark.read.parquet(written).where("closed")
        summary = co.order_summary(events, SESSION_KEYS)
        snapshots.write_batch_once(summary.select(*SESSION_COLUMNS), f"{self.out}/sessions", batch_id)
        self.commit_stock(co.paid_lines(events), batch_id)

    def commit_stock(self, paid: DataFrame, batch_id: int) -> str:
        """Add the batch's paid lines to the units sold so far, once, and publish the stock left."""
        spark, root = self.catalog.sparkSession, f"{self.out}/sold"
        written = snapshots.committed_batch(spark, root, batch_id)
        if written is None:
            sold = paid.select(*inv.ITEM_KEYS, "quantity")
            earlier = snapshots.last_batch_before(spark, root, batch_id)
            if earlier:
                sold = sold.unionByName(spark.read.parquet(earlier))
            written = snapshots.write_batch_once(
                sold.groupBy(*inv.ITEM_KEYS).agg(F.sum("quantity").alias("quantity")), root, batch_id)
        return snapshots.write_snapshot(
            inv.apply_allocation(self.prepared_stock(), spark.read.parquet(written)), f"{self.out}/stock")


def read_closed_events(spark: SparkSession, out: str) -> DataFrame:
    """Event state of every closed session."""
    return spark.read.parquet(*snapshots.committed_batches(spark, f"{out.rstrip('/')}/events")).where("closed")


def read_counted_lines(spark: SparkSession, out: str) -> DataFrame:
    """Counted cart lines of every closed session."""
    return co.counted_lines(read_closed_events(spark, out)).select(*SESSION_KEYS, *co.CART_LINE_COLUMNS[1:])


def read_settled_attempts(spark: SparkSession, out: str) -> DataFrame:
    """Settled attempts of every closed session, up to its first success."""
    events = read_closed_events(spark, out)
    return (events.where(F.col("billed") & (F.col("paid_seq").isNull() | (F.col("seq") <= F.col("paid_seq"))))
            .select(*SESSION_KEYS, "seq", "method", "confirmation", "cash_raw",
                    "amount_due", "status", "paid", "change"))


def opening_catalog(catalog: DataFrame, out: str) -> DataFrame:
    """The opening stock, written once as a snapshot and read back.

    Every micro-batch checks requests against it and allocates sold stock
    from it; reading the written snapshot avoids re-cleaning the stock sheet
    in every batch. A restarted stream reuses the snapshot already written.
    """
    spark = catalog.sparkSession
    table = f"{out.rstrip('/')}/opening_catalog"
    try:
        return snapshots.read_snapshot(spark, table, CATALOG)
    except FileNotFoundError:
        snapshots.write_snapshot(catalog, table)
        return snapshots.read_snapshot(spark, table, CATALOG)


def start_checkout_stream(spark: SparkSession, requests_path: str, payments_path: str,
                          catalog: DataFrame, out: str, checkpoint: str,
                          gap_minutes: int = DEFAULT_GAP_MINUTES, delay: str = DEFAULT_DELAY,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = False) -> StreamingQuery:
    """Start the streaming checkout; ``catalog`` is the clean catalog (opening stock)."""
    events = order_event_stream(spark, requests_path, payments_path, max_files_per_trigger)
    sink = CheckoutSink(opening_catalog(catalog, out), out, gap_minutes, delay)
    return start_appending(events, checkpoint, available_now, sink)


def read_closed_sessions(spark: SparkSession, out: str) -> DataFrame:
    return snapshots.read_batches(
        spark, f"{out.rstrip('/')}/sessions",
        "order_id bigint, session_start timestamp, outcome string, paid_seq bigint, "
        "n_lines bigint, total_amount bigint")


def read_current_stock(spark: SparkSession, out: str) -> DataFrame:
    return snapshots.read_snapshot(spark, f"{out.rstrip('/')}/stock")


# --- request statuses -----------------------------------------------------------------------

def start_request_status_stream(spark: SparkSession, requests_path: str, catalog: DataFrame,
                                out: str, checkpoint: str, max_files_per_trigger: int | None = None,
                                available_now: bool = False) -> StreamingQuery:
    """Check requests as they arrive; append each request's status once.

    Copies are dropped by (order_id, seq) in the state store, so a copy in a
    later batch adds nothing. The offers are written once and joined to every
    batch.
    """
    offers = materialize(item_offers(catalog), "item_offers")
    requests = read_stream(spark, requests_path, BASKET_REQUESTS, max_files_per_trigger)
    checks = co.request_checks(requests.dropDuplicates(["order_id", "seq"]), offers)
    return start_appending(checks.select(*co.REQUEST_CHECK_COLUMNS), checkpoint, available_now, out)


# --- event log ------------------------------------------------------------------------------

def start_event_dedup_stream(spark: SparkSession, requests_path: str, payments_path: str,
                             out: str, checkpoint: str, max_files_per_trigger: int | None = None,
                             available_now: bool = False) -> StreamingQuery:
    """Append every distinct request and payment to one event log.

    (order_id, seq) identifies an event across both tables; the state store
    remembers every key, so redelivered copies never reach the log, however
    late they come.
    """
    req = read_stream(spark, requests_path, BASKET_REQUESTS, max_files_per_trigger)
    pay = read_stream(spark, payments_path, PAYMENT_ATTEMPTS, max_files_per_trigger)
    log = event_log(req, pay).dropDuplicates(["order_id", "seq"])
    return start_appending(log.select(*EVENT_LOG_COLUMNS), checkpoint, available_now, out)


# --- hourly demand --------------------------------------------------------------------------

def start_demand_stream(spark: SparkSession, requests_path: str, out: str, checkpoint: str,
                        delay: str = DEFAULT_DELAY, max_files_per_trigger: int | None = None,
                        available_now: bool = False) -> StreamingQuery:
    """Requests, units and distinct orders per group and UTC hour, each window written once final.

    Two chained aggregations: one row per hour and order gathers the order's
    distinct requests, which also drops redelivered copies; then these are
    counted per hour and group. Both run in the state store and emit a window
    once the watermark passes its end.
    """
    requests = read_stream(spark, requests_path, BASKET_REQUESTS, max_files_per_trigger).withWatermark("ts", delay)
    request = F.struct(F.lower("item_group").alias("group_key"), "seq", parse_quantity("quantity_raw").alias("units"))
    per_order = (requests.groupBy(F.window("ts", "1 hour").alias("hour"), "order_id")
                 .agg(F.array_sort(F.collect_set(request)).alias("requests")))
    # In the sorted requests of an order, each group's first one counts the order.
    opens_group = F.transform("requests", lambda r, i: F.struct(
        r["group_key"].alias("group_key"), r["units"].alias("units"),
        ((i == 0) | ~r["group_key"].eqNullSafe(F.get("requests", i - 1)["group_key"])).alias("first")))
    per_group = (per_order.select("hour", F.inline(opens_group))
                 .groupBy(F.window(F.window_time("hour"), "1 hour").alias("w"), "group_key")
                 .agg(F.count(F.lit(1)).alias("n_requests"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
                      F.count_if("first").alias("n_orders"))
                 .select(F.col("w.start").alias("window_start"), "group_key", "n_requests", "units", "n_orders"))
    return start_appending(per_group, checkpoint, available_now, out)


# --- membership -----------------------------------------------------------------------------

ROSTER_SCHEMA = "signup_id bigint, joined_at timestamp, name string, phone_number string"


class RosterSink:
    """foreachBatch sink appending new members to a roster table.

    The roster table is the starting roster plus one folder per batch. Ids of
    the starting roster are skipped here and those of earlier batches in the
    stream's state, so no past batch is read again. A replayed batch writes
    nothing, so no sign-up is lost or repeated across restarts.
    """

    def __init__(self, roster: DataFrame, out: str):
        self.roster = roster
        self.out = out.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = batch.join(self.roster.select("signup_id"), "signup_id", "left_anti")
        snapshots.write_batch_once(new.select(*members.ROSTER_COLUMNS), f"{self.out}/appended", batch_id)


def read_roster(spark: SparkSession, starting_roster: DataFrame, out: str) -> DataFrame:
    appended = snapshots.read_batches(spark, f"{out.rstrip('/')}/appended", ROSTER_SCHEMA)
    return starting_roster.select(*members.ROSTER_COLUMNS).unionByName(appended)


def start_membership_stream(spark: SparkSession, signups_path: str, roster: DataFrame, out: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            available_now: bool = False) -> StreamingQuery:
    """Enrol members continuously from the sign-up stream."""
    signups = read_stream(spark, signups_path, MEMBERSHIP_SIGNUPS, max_files_per_trigger)
    accepted = members.accept_signups(signups).dropDuplicates(["signup_id"])
    return start_appending(accepted, checkpoint, available_now, RosterSink(roster, out))



def main(argv: list[str] | None = None) -> None:
    """Run one streaming job until stopped (or over the files present with --once)."""
    import argparse

    from shopfloor.operators.catalog import clean_catalog
    from shopfloor.session import build_session
    from shopfloor.sources import tables

    parser = argparse.ArgumentParser(description="shopfloor streaming jobs")
    parser.add_argument("job", choices=["checkout", "request-status", "demand", "event-log", "membership"])
    parser.add_argument("--tables", required=True, help="folder with stock_list and member_roster")
    parser.add_argument("--requests", help="basket_requests files (folder or glob)")
    parser.add_argument("--payments", help="payment_attempts files (folder or glob)")
    parser.add_argument("--signups", help="membership_signups files (folder or glob)")
    parser.add_argument("--out", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--once", action="store_true", help="process the files present, then stop")
    args = parser.parse_args(argv)
    spark = build_session()
    opts = dict(max_files_per_trigger=args.max_files_per_trigger, available_now=args.once)
    if args.job == "checkout":
        catalog = clean_catalog(tables.read_stock_list(spark, args.tables))
        q = start_checkout_stream(spark, args.requests, args.payments, catalog, args.out, args.checkpoint, **opts)
    elif args.job == "request-status":
        catalog = opening_catalog(clean_catalog(tables.read_stock_list(spark, args.tables)), f"{args.out}-catalog")
        q = start_request_status_stream(spark, args.requests, catalog, args.out, args.checkpoint, **opts)
    elif args.job == "demand":
        q = start_demand_stream(spark, args.requests, args.out, args.checkpoint, **opts)
    elif args.job == "event-log":
        q = start_event_dedup_stream(spark, args.requests, args.payments, args.out, args.checkpoint, **opts)
    else:
        q = start_membership_stream(spark, args.signups, tables.read_roster(spark, args.tables), args.out,
                                    args.checkpoint, **opts)
    q.awaitTermination()


if __name__ == "__main__":
    main()
