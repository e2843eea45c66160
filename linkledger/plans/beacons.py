"""Beacon calls turned into typed rows: ad views and chat shares."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.functions import json_body as J
from linkledger.functions.requests import calls
from linkledger.operators.clicks import links_by_code
from linkledger.session import run_folder
from linkledger.sources.sinks import write_parquet
from linkledger.sources.tables import load_tables


def whole_integer(v: Column, field: str) -> Column:
    """A JSON integer, or a string of decimal digits (optional sign), as bigint; else NULL."""
    t = J.field_type(v, field)
    as_text = J.text(v, field)
    is_int = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    is_digits = (t == "STRING") & F.coalesce(as_text.rlike(r"^[+-]?[0-9]+\z"), F.lit(False))
    return F.when(is_int | is_digits, as_text.try_cast("bigint"))


def iso_timestamp(text: Column) -> Column:
    """ISO 8601 date or date-time as UTC wall time; a trailing Z or offset is converted to UTC."""
    zoned = text.rlike(r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)\z")
    iso = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?")
    instant = F.try_to_timestamp(text)
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(instant),
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    local = text.try_cast("timestamp_ntz")
    return F.when(F.coalesce(iso, F.lit(False)), F.when(zoned, utc).otherwise(local))


def ad_views(api_calls: DataFrame) -> DataFrame:
    """One typed ad view per beacon call whose body is a JSON object."""
    beacons = calls(api_calls, "POST", r"^/api/track-ad-view\z").filter(J.is_object(F.col("v")))
    v = F.col("v")
    return beacons.select(
        "call_id", whole_integer(v, "linkId").alias("link_id"), J.text(v, "shortCode").alias("short_code"),
        iso_timestamp(J.string_field(v, "timestamp")).alias("viewed_at"), F.col("ts").alias("received_at"))


def ad_view_extract_job(spark: SparkSession, location: str) -> DataFrame:
    """Typed ad-view rows (link id, code, view time) from the ad-view beacon calls."""
    return ad_views(load_tables(spark, location).api_calls)


AD_VIEW_EXTRACT_SQL = r"""
WITH c AS (SELECT * FROM api_calls WHERE method = 'POST' AND path = '/api/track-ad-view'
           AND json_valid(body) AND json_type(body) = 'OBJECT')
SELECT call_id,
       CASE WHEN json_type(body, '$.linkId') IN ('BIGINT', 'UBIGINT', 'INTEGER')
              OR (json_type(body, '$.linkId') = 'VARCHAR' AND regexp_matches(json_extract_string(body, '$.linkId'), '^[+-]?[0-9]+$'))
            THEN TRY_CAST(json_extract_string(body, '$.linkId') AS BIGINT) END AS link_id,
       json_extract_string(body, '$.shortCode') AS short_code,
       CASE WHEN json_type(body, '$.timestamp') = 'VARCHAR'
            THEN CAST(TRY_CAST(json_extract_string(body, '$.timestamp') AS TIMESTAMPTZ) AS TIMESTAMP) END AS viewed_at,
       ts AS received_at
FROM c
"""


def _nonempty_text(v: Column, field: str) -> Column:
    t = J.text(v, field)
    return F.when(t.isNotNull() & (t != ""), t)


def shares(api_calls: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted share rows, rejected calls with reason) from chat-share beacons."""
    beacons = calls(api_calls, "POST", r"^/api/track-telegram\z").filter(J.is_object(F.col("v")))
    v = F.col("v")
    typed = beacons.select("call_id", "ts", J.text(v, "shortCode").alias("short_code"),
                           _nonempty_text(v, "messageId").alias("message_id"),
                           _nonempty_text(v, "chatId").alias("chat_id"))
    ok = F.col("message_id").isNotNull() & F.col("chat_id").isNotNull()
    rejected = typed.filter(~ok).select("call_id", F.lit("missing_message_or_chat").alias("reason"))
    codes = links_by_code(links).select("short_code", "link_id")
    accepted = typed.filter(ok).join(codes, "short_code", "left").select(
        "call_id", "link_id", "message_id", "chat_id", F.col("ts").alias("shared_at"))
    return accepted, rejected


def share_attribution_job(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Append accepted shares to the shares table and write rejected calls; returns the shares."""
    t = load_tables(spark, location)
    accepted, rejected = shares(t.api_calls, t.short_links)
    target = out or run_folder(spark, "share_attribution")
    write_parquet(accepted, os.path.join(target, "shares"))
    write_parquet(rejected, os.path.join(target, "rejected"))
    return spark.read.parquet(os.path.join(target, "shares"))


SHARE_ATTRIBUTION_SQL = """
WITH c AS (SELECT call_id, ts, json_extract_string(body, '$.shortCode') AS code,
                  nullif(json_extract_string(body, '$.messageId'), '') AS message_id,
                  nullif(json_extract_string(body, '$.chatId'), '') AS chat_id
           FROM api_calls WHERE method = 'POST' AND path = '/api/track-telegram'
             AND json_valid(body) AND json_type(body) = 'OBJECT'),
codes AS (SELECT short_code, min(id) AS link_id FROM short_links GROUP BY 1)
SELECT c.call_id, codes.link_id, c.message_id, c.chat_id, c.ts AS shared_at
FROM c LEFT JOIN codes ON codes.short_code = c.code
WHERE c.message_id IS NOT NULL AND c.chat_id IS NOT NULL
"""
