"""Membership operators: accept sign-ups, enrol them, find shared identities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.calendar import utc_date
from shopfloor.functions.text import remove_spaces, strip_spaces

ROSTER_COLUMNS = ["signup_id", "joined_at", "name", "phone_number"]


def accepted(response_col: str = "response"):
    """True when the stripped, lower-cased answer is exactly 'yes'."""
    return F.coalesce(F.lower(strip_spaces(response_col)) == "yes", F.lit(False))


def accept_signups(signups: DataFrame) -> DataFrame:
    """Sign-ups answered yes, as roster rows with stripped name and phone.

    No validation and no de-duplication of people: empty names and repeated
    people are kept, leading zeros and inner spaces too.
    """
    return (signups.where(accepted())
            .select("signup_id", F.col("ts").alias("joined_at"),
                    strip_spaces("name").alias("name"),
                    strip_spaces("phone_number").alias("phone_number")))


def enrol(signups: DataFrame, roster: DataFrame) -> DataFrame:
    """The roster plus every accepted sign-up whose id it does not hold yet.

    The anti join makes enrolment idempotent: running it again over its own
    output with the same sign-ups adds nothing.
    """
    new = accept_signups(signups).join(roster.select("signup_id"), "signup_id", "left_anti")
    return roster.select(*ROSTER_COLUMNS).unionByName(new.select(*ROSTER_COLUMNS))


def purchase_links(scans: DataFrame, members: DataFrame, orders: DataFrame) -> DataFrame:
    """Paid orders with each member whose card was shown, once however often it was.

    ``orders`` are order summaries. A card names its member by ``signup_id`` or,
    for older members, by ``roster_id``.
    """
    shown = scans.select("order_id", F.explode(F.array("signup_id", "roster_id")).alias("signup_id")).distinct()
    joined = members.groupBy("signup_id").agg(F.min("joined_at").alias("joined_at"))
    return (shown.join(joined, "signup_id")
            .join(orders.where("outcome = 'paid'").select("order_id", "n_lines", "total_amount"), "order_id")
            .select("order_id", "signup_id", "joined_at", "n_lines", "total_amount"))


def phone_key(col: str = "phone_number"):
    return remove_spaces(col)


def member_duplicates(members: DataFrame) -> DataFrame:
    """Phone numbers (white space removed) held by two or more roster rows."""
    keyed = members.withColumn("phone_key", phone_key()).where(
        F.col("phone_key").isNotNull() & (F.col("phone_key") != ""))
    return (keyed.groupBy("phone_key")
            .agg(F.count(F.lit(1)).alias("n_members"),
                 F.sort_array(F.collect_list("signup_id")).alias("signup_ids"),
                 F.count_distinct("name").alias("n_names"))
            .where(F.col("n_members") >= 2))


def identity_links(members: DataFrame) -> DataFrame:
    """Key rows (signup_id, key) linking entries that share a phone or a name."""
    phones = members.select("signup_id", F.concat(F.lit("p:"), phone_key()).alias("key"),
                            phone_key().alias("_raw"))
    names = members.select("signup_id", F.concat(F.lit("n:"), F.lower(strip_spaces("name"))).alias("key"),
                           F.lower(strip_spaces("name")).alias("_raw"))
    return (phones.unionByName(names)
            .where(F.col("_raw").isNotNull() & (F.col("_raw") != ""))
            .drop("_raw"))


def signup_conversion_daily(signups: DataFrame) -> DataFrame:
    """Offers answered and accepted per UTC day."""
    return (signups.groupBy(utc_date("ts").alias("offer_date"))
            .agg(F.count(F.lit(1)).alias("n_offers"), F.count_if(accepted()).alias("n_accepted"))
            .withColumn("accept_rate", F.col("n_accepted") / F.col("n_offers")))
