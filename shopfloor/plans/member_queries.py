"""Membership queries: each takes (spark, folder of input tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import members
from shopfloor.operators.components import connected_components, star_edges
from shopfloor.plans import inputs
from shopfloor.plans.sql_views import OUTCOME_CTES, statement, utc_date_sql
from shopfloor.sources import tables


def membership_enrolment(spark: SparkSession, folder: str) -> DataFrame:
    """The roster with accepted sign-ups appended."""
    return members.enrol(tables.read_signups(spark, folder), tables.read_roster(spark, folder))


def member_purchase_link(spark: SparkSession, folder: str) -> DataFrame:
    """Paid orders per member whose card was shown at checkout."""
    return members.purchase_links(tables.read_table(spark, folder, "card_scans"), membership_enrolment(spark, folder),
                                  inputs.summary(spark, folder))


def member_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Phone numbers shared by several roster entries after enrolment."""
    return members.member_duplicates(membership_enrolment(spark, folder))


def member_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Roster entries grouped into likely people by shared phone or name, transitively."""
    roster = membership_enrolment(spark, folder)
    links = members.identity_links(roster)
    labels = connected_components(roster.select("signup_id"), "signup_id",
                                  star_edges(links, "signup_id", "key"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "component")
            .select("signup_id", F.col("component").alias("cluster_id"), "cluster_size"))


def signup_conversion_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Membership offers answered and accepted per UTC day."""
    return members.signup_conversion_daily(tables.read_signups(spark, folder))


# Plain-SQL statements of the membership queries (DuckDB), used by the tests.
_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


ENROLMENT_CTE = f"""enrolled AS (
  SELECT signup_id, joined_at, name, phone_number FROM member_roster
  UNION ALL
  SELECT signup_id, ts, {_strip_sql('name')}, {_strip_sql('phone_number')} FROM membership_signups
  WHERE lower({_strip_sql('response')}) = 'yes'
    AND signup_id NOT IN (SELECT signup_id FROM member_roster))"""
MEMBERSHIP_ENROLMENT_SQL = f"WITH {ENROLMENT_CTE} SELECT * FROM enrolled"
MEMBER_DUPLICATES_SQL = f"""WITH {ENROLMENT_CTE}
SELECT phone_key, COUNT(*) AS n_members, list_sort(list(signup_id)) AS signup_ids,
       COUNT(DISTINCT name) AS n_names
FROM (SELECT *, regexp_replace(phone_number, '{_SPACE}', '', 'g') AS phone_key FROM enrolled) e
WHERE phone_key IS NOT NULL AND phone_key <> '' GROUP BY phone_key HAVING COUNT(*) >= 2"""
MEMBER_PURCHASE_LINK_SQL = statement(OUTCOME_CTES + [ENROLMENT_CTE], """
SELECT DISTINCT o.order_id, m.signup_id, m.joined_at, o.n_lines, o.total_amount
FROM card_scans s
JOIN enrolled m ON m.signup_id = s.signup_id OR m.signup_id = s.roster_id
JOIN outcomes o ON o.order_id = s.order_id AND o.outcome = 'paid'""")
SIGNUP_CONVERSION_DAILY_SQL = f"""
SELECT {utc_date_sql('ts')} AS offer_date, COUNT(*) AS n_offers,
       COUNT(*) FILTER (WHERE lower({_strip_sql('response')}) = 'yes') AS n_accepted,
       COUNT(*) FILTER (WHERE lower({_strip_sql('response')}) = 'yes') / COUNT(*) AS accept_rate
FROM membership_signups GROUP BY 1"""
