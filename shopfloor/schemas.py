"""Declared schemas of the input tables and of the clean catalog.

Inputs are always read with these schemas, never inferred, so a file with an
unexpected type fails loudly instead of silently changing a column's meaning.
"""

from pyspark.sql.types import (BooleanType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _fields(*pairs):
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


# The raw stock sheet: every field is text exactly as exported.
STOCK_LIST = _fields(
    ("line_no", LongType()),
    ("item_id", StringType()),
    ("item_name", StringType()),
    ("item_group", StringType()),
    ("stock", StringType()),
    ("price", StringType()),
)

# The clean catalog: stock and price truncated to whole numbers.
CATALOG = _fields(
    ("line_no", LongType()),
    ("item_id", StringType()),
    ("item_name", StringType()),
    ("item_group", StringType()),
    ("stock", LongType()),
    ("price", LongType()),
)

BASKET_REQUESTS = _fields(
    ("order_id", LongType()),
    ("seq", LongType()),
    ("ts", TimestampType()),
    ("item_group", StringType()),
    ("item_name", StringType()),
    ("quantity_raw", StringType()),
)

PAYMENT_ATTEMPTS = _fields(
    ("order_id", LongType()),
    ("seq", LongType()),
    ("ts", TimestampType()),
    ("method", StringType()),
    ("confirmation", StringType()),
    ("cash_raw", StringType()),
)

MEMBERSHIP_SIGNUPS = _fields(
    ("signup_id", LongType()),
    ("ts", TimestampType()),
    ("response", StringType()),
    ("name", StringType()),
    ("phone_number", StringType()),
)

MEMBER_ROSTER = _fields(
    ("signup_id", LongType()),
    ("joined_at", TimestampType()),
    ("name", StringType()),
    ("phone_number", StringType()),
)

CATALOG_EDITS = _fields(
    ("edit_id", LongType()),
    ("action", StringType()),
    ("line_no", LongType()),
    ("item_id", StringType()),
    ("item_name", StringType()),
    ("item_group", StringType()),
    ("stock", StringType()),
    ("price", StringType()),
)

CARD_SCANS = _fields(
    ("scan_id", LongType()),
    ("order_id", LongType()),
    ("signup_id", LongType()),
    ("roster_id", LongType()),
)

EVENT_ARRIVALS = _fields(
    ("arrival_id", LongType()),
    ("stream", StringType()),
    ("order_id", LongType()),
    ("seq", LongType()),
    ("ts", TimestampType()),
    ("arrived_at", TimestampType()),
)

# Lines quarantined by catalog cleaning.
CATALOG_REJECTS = _fields(
    ("line_no", LongType()),
    ("stock", StringType()),
    ("price", StringType()),
    ("bad_stock", BooleanType()),
    ("bad_price", BooleanType()),
)

TABLE_SCHEMAS = {
    "stock_list": STOCK_LIST,
    "basket_requests": BASKET_REQUESTS,
    "payment_attempts": PAYMENT_ATTEMPTS,
    "membership_signups": MEMBERSHIP_SIGNUPS,
    "member_roster": MEMBER_ROSTER,
    "catalog_edits": CATALOG_EDITS,
    "card_scans": CARD_SCANS,
    "event_arrivals": EVENT_ARRIVALS,
}
