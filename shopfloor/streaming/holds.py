"""Units reserved in open carts, kept while requests and payments stream in.

The streaming checkout does the work. Before it settles a batch, every hold is
written as soon as its request arrives. Holds of closed sessions are final. In
between, a cart is open until it is paid or its last action is longer ago than
the gap, so the units held right now follow from the checkout's open carts, and a
silent cart frees its units without another event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopfloor.operators import checkout as co
from shopfloor.operators.inventory import ITEM_KEYS
from shopfloor.sources import snapshots
from shopfloor.streaming import jobs as sj

HOLD_COLUMNS = ["order_id", "seq", *ITEM_KEYS, "quantity", "held_from", "held_until", "result"]


def session_holds(events: DataFrame, gap_minutes: int = sj.DEFAULT_GAP_MINUTES) -> DataFrame:
    """Holds of settled sessions: from the request until the payment, or until the gap after the last action."""
    last = F.max("ts").over(Window.partitionBy(*sj.SESSION_KEYS))
    paid = F.col("paid_seq").isNotNull()
    released = last + F.make_dt_interval(mins=F.lit(gap_minutes))
    return (events.withColumn("held_until", F.when(paid, F.col("paid_ts")).otherwise(released))
            .where(F.col("counted") & (F.col("quantity") > 0))
            .withColumns({"held_from": F.col("ts"), "result": F.when(paid, "sold").otherwise("released")})
            .select(HOLD_COLUMNS))


class HoldSink(sj.CheckoutSink):
    """foreachBatch sink: a hold for each new request that finds stock, then the checkout of the batch."""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        events, carts = self.new_events(batch, batch_id)
        if carts is not None:  # a copy of an event already held opens nothing
            events = events.join(carts.select(*co.EVENT_KEYS), co.EVENT_KEYS, "left_anti")
        requests = co.distinct_events(events.where("kind = 'request'"))
        opened = co.request_checks(requests, self.offers).where("status = 'accepted' and quantity > 0")
        snapshots.write_batch_once(opened.select("order_id", "seq", *ITEM_KEYS, "quantity", F.col("ts").alias("held_from")),
                                   f"{self.out}/opened_holds", batch_id)
        super().__call__(batch, batch_id)


def start_hold_streams(spark: SparkSession, requests_path: str, payments_path: str, catalog: DataFrame, out: str,
                       checkpoint: str, gap_minutes: int = sj.DEFAULT_GAP_MINUTES, delay: str = sj.DEFAULT_DELAY,
                       max_files_per_trigger: int | None = None, available_now: bool = False) -> list[StreamingQuery]:
    """Start the stream that writes holds as they arrive and settles their carts."""
    events = sj.order_event_stream(spark, requests_path, payments_path, max_files_per_trigger)
    sink = HoldSink(sj.opening_catalog(catalog, out), out, gap_minutes, delay)
    return [sj.start_appending(events, checkpoint, available_now, sink)]


def read_holds(spark: SparkSession, out: str, gap_minutes: int = sj.DEFAULT_GAP_MINUTES) -> DataFrame:
    """Final holds: those of all closed sessions."""
    return session_holds(sj.read_closed_events(spark, out), gap_minutes)


def read_units_held(spark: SparkSession, out: str, gap_minutes: int = sj.DEFAULT_GAP_MINUTES) -> DataFrame:
    """Units per item that open carts hold at the newest event time seen."""
    carts = spark.read.parquet(snapshots.committed_batches(spark, f"{out}/events")[-1]).where("not closed")
    now = F.lit(carts.agg(F.max("ts")).first()[0])
    return (session_holds(carts, gap_minutes)
            .where((F.col("result") == "released") & (F.col("held_until") >= now))
            .groupBy(*ITEM_KEYS).agg(F.sum("quantity").alias("units_held")))
