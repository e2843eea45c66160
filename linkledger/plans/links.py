"""Link statistics for every link at once: daily series, countries, referrers,
devices, recent clicks, detail rows and the combined statistics document.

The per-link top lists use ``row_number`` with an upper bound, planned as a
``WindowGroupLimit``; on the hot link each map partition forwards at most ``k``
rows, so the shuffle stays small even when one link holds much of the traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.functions.frames import top_k_per
from linkledger.functions.periods import DEFAULT_AS_OF, LINK_DEFAULT, LINK_PERIODS, midnight, period_start, ts_lit
from linkledger.operators.clicks import distinct_hits, links_by_code
from linkledger.sources.schemas import MONEY
from linkledger.sources.tables import Tables, load_tables

BASE_URL = "https://lnk.example"


def _views(t: Tables, owner: int | None) -> DataFrame:
    """All clicks, or with ``owner`` those on links of that publisher."""
    if owner is None:
        return t.link_views
    owned = t.short_links.filter(F.col("user_id") == owner).select(F.col("id").alias("link_id"))
    return t.link_views.join(owned, "link_id", "left_semi")


def _in_period(views: DataFrame, period: str | None, as_of: str) -> DataFrame:
    start = period_start(as_of, period, LINK_PERIODS, LINK_DEFAULT)
    return views.filter((F.col("clicked_at") > ts_lit(start)) & F.col("link_id").isNotNull())


def _count_sum(df: DataFrame, keys: list, count_name: str = "clicks") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name),
                                 F.sum("earnings").cast(MONEY).alias("earnings"))


def link_daily(views: DataFrame, period: str | None = LINK_DEFAULT, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clicks and earnings per link and day (date as a midnight timestamp)."""
    return _count_sum(_in_period(views, period, as_of), ["link_id", midnight("clicked_at").alias("date")])


LINK_DAILY_SQL = """
SELECT link_id, CAST(CAST(clicked_at AS DATE) AS TIMESTAMP) AS date, count(*) AS clicks,
       CAST(sum(earnings) AS DECIMAL(18,9)) AS earnings
FROM link_views
WHERE clicked_at > TIMESTAMP '2025-01-31 23:59:59' - INTERVAL 7 DAY AND link_id IS NOT NULL
GROUP BY 1, 2
"""


def link_daily_job(spark: SparkSession, location: str, period: str = LINK_DEFAULT,
                   as_of: str = DEFAULT_AS_OF, owner: int | None = None) -> DataFrame:
    return link_daily(_views(load_tables(spark, location), owner), period, as_of)


def link_countries(views: DataFrame, period: str | None = LINK_DEFAULT, as_of: str = DEFAULT_AS_OF,
                   k: int = 10) -> DataFrame:
    """Top ``k`` countries by clicks per link, ties by country."""
    grouped = _count_sum(_in_period(views, period, as_of).filter(F.col("country").isNotNull()),
                         ["link_id", "country"])
    ranked = top_k_per(grouped, ["link_id"], [F.col("clicks").desc(), F.col("country").asc()], k)
    return ranked.select("link_id", "rank", "country", "clicks", "earnings")


LINK_COUNTRIES_SQL = """
WITH g AS (
  SELECT link_id, country, count(*) AS clicks, CAST(sum(earnings) AS DECIMAL(18,9)) AS earnings
  FROM link_views
  WHERE clicked_at > TIMESTAMP '2025-01-31 23:59:59' - INTERVAL 7 DAY AND link_id IS NOT NULL
    AND country IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY link_id ORDER BY clicks DESC, country) AS INTEGER) AS rank FROM g)
SELECT link_id, rank, country, clicks, earnings FROM r WHERE rank <= 10
"""


def link_countries_job(spark: SparkSession, location: str, period: str = LINK_DEFAULT,
                       as_of: str = DEFAULT_AS_OF, owner: int | None = None) -> DataFrame:
    return link_countries(_views(load_tables(spark, location), owner), period, as_of)


def referrer_label(col: Column) -> Column:
    """The stored referrer, with NULL and '' counted as ``Direct``."""
    return F.when(col.isNull() | (col == ""), F.lit("Direct")).otherwise(col)


def link_referrers(views: DataFrame, period: str | None = LINK_DEFAULT, as_of: str = DEFAULT_AS_OF,
                   k: int = 10) -> DataFrame:
    """Top ``k`` whole referrer strings by clicks per link, ties by referrer."""
    labelled = _in_period(views, period, as_of).withColumn("referrer", referrer_label(F.col("referrer")))
    grouped = _count_sum(labelled, ["link_id", "referrer"])
    ranked = top_k_per(grouped, ["link_id"], [F.col("clicks").desc(), F.col("referrer").asc()], k)
    return ranked.select("link_id", "rank", "referrer", "clicks", "earnings")


LINK_REFERRERS_SQL = """
WITH g AS (
  SELECT link_id, CASE WHEN referrer IS NULL OR referrer = '' THEN 'Direct' ELSE referrer END AS referrer,
         count(*) AS clicks, CAST(sum(earnings) AS DECIMAL(18,9)) AS earnings
  FROM link_views
  WHERE clicked_at > TIMESTAMP '2025-01-31 23:59:59' - INTERVAL 7 DAY AND link_id IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY link_id ORDER BY clicks DESC, referrer) AS INTEGER) AS rank FROM g)
SELECT link_id, rank, referrer, clicks, earnings FROM r WHERE rank <= 10
"""


def link_referrers_job(spark: SparkSession, location: str, period: str = LINK_DEFAULT,
                       as_of: str = DEFAULT_AS_OF, owner: int | None = None) -> DataFrame:
    return link_referrers(_views(load_tables(spark, location), owner), period, as_of)


def link_devices(views: DataFrame, period: str | None = LINK_DEFAULT, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clicks and earnings per link and device type."""
    return _count_sum(_in_period(views, period, as_of).filter(F.col("device_type").isNotNull()),
                      ["link_id", "device_type"])


LINK_DEVICES_SQL = """
SELECT link_id, device_type, count(*) AS clicks, CAST(sum(earnings) AS DECIMAL(18,9)) AS earnings
FROM link_views
WHERE clicked_at > TIMESTAMP '2025-01-31 23:59:59' - INTERVAL 7 DAY AND link_id IS NOT NULL
  AND device_type IS NOT NULL
GROUP BY 1, 2
"""


def link_devices_job(spark: SparkSession, location: str, period: str = LINK_DEFAULT,
                     as_of: str = DEFAULT_AS_OF, owner: int | None = None) -> DataFrame:
    return link_devices(_views(load_tables(spark, location), owner), period, as_of)


RECENT_COLUMNS = ["id", "clicked_at", "country", "city", "device_type", "browser", "os", "referrer", "earnings"]


def link_recent_views(views: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest clicks of every link over all time, ties by view id."""
    ranked = top_k_per(views.filter(F.col("link_id").isNotNull()), ["link_id"],
                       [F.col("clicked_at").desc_nulls_last(), F.col("id").desc()], k)
    return ranked.select("link_id", "rank", *RECENT_COLUMNS)


LINK_RECENT_VIEWS_SQL = """
WITH r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY link_id ORDER BY clicked_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank
  FROM link_views WHERE link_id IS NOT NULL)
SELECT link_id, rank, id, clicked_at, country, city, device_type, browser, os, referrer, earnings
FROM r WHERE rank <= 10
"""


def link_recent_views_job(spark: SparkSession, location: str, owner: int | None = None) -> DataFrame:
    return link_recent_views(_views(load_tables(spark, location), owner))


def short_url(base_url: str, code: Column) -> Column:
    return F.concat(F.lit(base_url.rstrip("/") + "/"), code)


def link_details(links: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Detail row per link: stored fields, password flag (set even if empty) and short URL."""
    return links.select(
        "id", "original_url", "short_code", "alias", "title", "description", "clicks", "earnings",
        "is_hidden", "created_at", "expires_at",
        F.col("password").isNotNull().alias("has_password"),
        short_url(base_url, F.col("short_code")).alias("short_url"),
    )


LINK_DETAILS_SQL = """
SELECT id, original_url, short_code, alias, title, description, clicks, earnings, is_hidden, created_at,
       expires_at, password IS NOT NULL AS has_password, 'https://lnk.example/' || short_code AS short_url
FROM short_links
"""


def link_details_job(spark: SparkSession, location: str, base_url: str = BASE_URL) -> DataFrame:
    return link_details(load_tables(spark, location).short_links, base_url)


def link_stats_bundle(links: DataFrame, views: DataFrame, period: str | None = LINK_DEFAULT,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One statistics document per link: daily series (oldest first), ten countries,
    ten referrers, every device type and the ten most recent clicks.

    The five reports are unioned into one frame, one struct column each, and
    gathered by a single grouped ``collect_list`` per link, then joined once to
    the links.  Every list is bounded (days of the period, ten entries, a few
    device types), so the hot link's document stays small.
    """
    parts = {
        "daily": link_daily(views, period, as_of).select(
            "link_id", F.struct("date", "clicks", "earnings").alias("s")),
        "countries": link_countries(views, period, as_of).select(
            "link_id", F.struct("rank", "country", "clicks", "earnings").alias("s")),
        "referrers": link_referrers(views, period, as_of).select(
            "link_id", F.struct("rank", "referrer", "clicks", "earnings").alias("s")),
        "devices": link_devices(views, period, as_of).select(
            "link_id", F.struct("device_type", "clicks", "earnings").alias("s")),
        "recent_clicks": link_recent_views(views).select("link_id", F.struct("rank", *RECENT_COLUMNS).alias("s")),
    }
    empty = {name: F.lit(None).cast(df.schema["s"].dataType) for name, df in parts.items()}
    tagged = None
    for name, df in parts.items():
        one = df.select("link_id", *[F.col("s").alias(n) if n == name else empty[n].alias(n) for n in parts])
        tagged = one if tagged is None else tagged.unionByName(one)
    nested = tagged.groupBy("link_id").agg(*[F.array_sort(F.collect_list(n)).alias(n) for n in parts])
    out = links.select(F.col("id").alias("link_id"), "short_code", "user_id").join(nested, "link_id", "left")
    return out.select("link_id", "short_code", "user_id",
                      *[F.coalesce(F.col(n), F.array().cast(out.schema[n].dataType)).alias(n) for n in parts])


def link_stats_bundle_job(spark: SparkSession, location: str, period: str = LINK_DEFAULT,
                          as_of: str = DEFAULT_AS_OF, owner: int | None = None) -> DataFrame:
    t = load_tables(spark, location)
    links = t.short_links if owner is None else t.short_links.filter(F.col("user_id") == owner)
    return link_stats_bundle(links, _views(t, owner), period, as_of)


SWEEP_AS_OF = "2025-02-08 00:00:00"


def link_expiry_sweep(links: DataFrame, requests: DataFrame, as_of: str = SWEEP_AS_OF) -> DataFrame:
    """Links expired before ``as_of``, with the distinct hits they were refused from then until ``as_of``.

    A hit asks for the link with exactly its code, the lowest id if several share it.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    expired = links.filter(F.col("expires_at") < now).select("id", "user_id", "short_code", "expires_at")
    asked = links_by_code(links).filter(F.col("expires_at") < now).select(
        "short_code", F.col("link_id").alias("id"), F.col("expires_at").alias("_expired"))
    hits = requests.filter(F.col("ts") <= now).select("request_id", "short_code", "ts")
    refused = (distinct_hits(hits).join(asked, "short_code").filter(F.col("ts") > F.col("_expired"))
               .groupBy("id").agg(F.count(F.lit(1)).alias("refused_clicks"), F.max("ts").alias("last_refused_at")))
    return expired.join(refused, "id", "left").withColumn("refused_clicks", F.coalesce("refused_clicks", F.lit(0)))


def link_expiry_sweep_job(spark: SparkSession, location: str, as_of: str = SWEEP_AS_OF) -> DataFrame:
    t = load_tables(spark, location)
    return link_expiry_sweep(t.short_links, t.redirect_log, as_of)


# Reference SQL: hits after expiry, by exact code, each request once.
LINK_EXPIRY_SWEEP_SQL = """
WITH h AS (SELECT DISTINCT request_id, short_code, ts FROM redirect_log WHERE ts <= TIMESTAMP '2025-02-08 00:00:00'),
o AS (SELECT short_code, min(id) AS id FROM short_links GROUP BY short_code),
r AS (SELECT l.id, count(*) AS n, max(h.ts) AS last
      FROM h JOIN o USING (short_code) JOIN short_links l ON l.id = o.id WHERE h.ts > l.expires_at GROUP BY l.id)
SELECT l.id, l.user_id, l.short_code, l.expires_at, coalesce(r.n, 0) AS refused_clicks, r.last AS last_refused_at
FROM short_links l LEFT JOIN r ON r.id = l.id WHERE l.expires_at < TIMESTAMP '2025-02-08 00:00:00'
"""
