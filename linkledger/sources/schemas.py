"""Declared schemas of every table the jobs read.

Money is ``DECIMAL(18,9)``: a single click's platform share at the lowest rate
is a few millionths, so two decimals would round every posting to zero.
Timestamps are ``TIMESTAMP_NTZ`` read as UTC wall-clock time.
"""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 9)
CENTS = DecimalType(10, 2)
RATE = DecimalType(10, 4)
TS = TimestampNTZType()


def _struct(*cols):
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


PUBLISHERS = _struct(
    ("id", LongType()), ("username", StringType()), ("email", StringType()),
    ("referral_code", StringType()), ("referred_by", LongType()),
    ("balance", MONEY), ("total_withdrawn", MONEY), ("created_at", TS),
    ("is_active", BooleanType()), ("last_active", TS), ("is_oauth", BooleanType()),
    ("is_premium", BooleanType()), ("premium_expires_at", TS),
)

SHORT_LINKS = _struct(
    ("id", LongType()), ("user_id", LongType()), ("original_url", StringType()),
    ("short_code", StringType()), ("alias", StringType()), ("title", StringType()),
    ("description", StringType()), ("clicks", LongType()), ("unique_clicks", LongType()),
    ("earnings", MONEY), ("is_hidden", BooleanType()), ("password", StringType()),
    ("expires_at", TS), ("created_at", TS), ("last_clicked_at", TS),
)

LINK_VIEWS = _struct(
    ("id", LongType()), ("link_id", LongType()), ("user_id", LongType()),
    ("ip_address", StringType()), ("user_agent", StringType()), ("country", StringType()),
    ("city", StringType()), ("device_type", StringType()), ("browser", StringType()),
    ("os", StringType()), ("referrer", StringType()), ("earnings", MONEY),
    ("clicked_at", TS), ("telegram_share", BooleanType()),
)

REDIRECT_LOG = _struct(
    ("request_id", LongType()), ("ts", TS), ("host", StringType()),
    ("short_code", StringType()), ("ip", StringType()), ("user_agent", StringType()),
    ("referrer", StringType()), ("visitor_id", StringType()),
)

RATE_CARD = _struct(
    ("id", LongType()), ("country_code", StringType()), ("country_name", StringType()),
    ("rate", RATE), ("is_active", BooleanType()), ("created_at", TS), ("updated_at", TS),
)

GEO_RANGES = _struct(("ip_from", LongType()), ("ip_to", LongType()), ("country", StringType()))

REFERRAL_LEDGER = _struct(
    ("id", LongType()), ("referrer_id", LongType()), ("referred_id", LongType()),
    ("amount", MONEY), ("created_at", TS),
)

PLATFORM_LEDGER = _struct(
    ("id", LongType()), ("source", StringType()), ("amount", MONEY),
    ("details", StringType()), ("earned_at", TS),
)

PAYOUTS = _struct(
    ("id", LongType()), ("user_id", LongType()), ("amount", CENTS),
    ("publisher_earnings", CENTS), ("referral_earnings", CENTS), ("method", StringType()),
    ("account_details", StringType()), ("status", StringType()), ("created_at", TS),
    ("processed_at", TS),
)

OWNED_DOMAINS = _struct(
    ("id", LongType()), ("user_id", LongType()), ("domain", StringType()),
    ("verification_code", StringType()), ("is_verified", BooleanType()), ("created_at", TS),
)

API_CALLS = _struct(
    ("call_id", LongType()), ("ts", TS), ("ip", StringType()), ("method", StringType()),
    ("path", StringType()), ("user_id", LongType()), ("is_admin", BooleanType()),
    ("visitor_id", StringType()), ("body", StringType()),
)

CHAT_UPDATES = _struct(
    ("update_id", LongType()), ("received_at", TS), ("chat_id", LongType()),
    ("message_id", LongType()), ("text", StringType()),
)

APP_LOG = _struct(("line_id", LongType()), ("line", StringType()))

TABLES = {
    "publishers": PUBLISHERS,
    "short_links": SHORT_LINKS,
    "link_views": LINK_VIEWS,
    "redirect_log": REDIRECT_LOG,
    "rate_card": RATE_CARD,
    "geo_ranges": GEO_RANGES,
    "referral_ledger": REFERRAL_LEDGER,
    "platform_ledger": PLATFORM_LEDGER,
    "payouts": PAYOUTS,
    "owned_domains": OWNED_DOMAINS,
    "api_calls": API_CALLS,
    "chat_updates": CHAT_UPDATES,
    "app_log": APP_LOG,
}
