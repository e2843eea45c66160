"""Platform (admin) reports: overview, daily series, sign-ups, top lists, rate
card, revenue and the activity feed.

One-row summaries combine independent aggregates as scalar subqueries, so each
table is scanned once and no one-row frames are cross-joined.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.functions.frames import top_k
from linkledger.functions.periods import (
    DEFAULT_AS_OF,
    PLATFORM_DEFAULT,
    PLATFORM_PERIODS,
    epoch_millis,
    midnight,
    parse_ts,
    period_start,
    ts_lit,
)
from linkledger.sources.schemas import MONEY
from linkledger.sources.tables import load_tables


def _since(df: DataFrame, col: str, period: str | None, as_of: str) -> DataFrame:
    start = period_start(as_of, period, PLATFORM_PERIODS, PLATFORM_DEFAULT)
    return df.filter(F.col(col) > ts_lit(start))


def _money0(col) -> F.Column:
    return F.coalesce(col, F.lit(0)).cast(MONEY)


def platform_overview(publishers: DataFrame, links: DataFrame, views: DataFrame, payouts: DataFrame,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Exactly one row of platform totals."""
    active_from = ts_lit(parse_ts(as_of) - timedelta(days=30))
    users = publishers.agg(F.count(F.lit(1)).alias("users"),
                           F.count_if(F.col("last_active") > active_from).alias("active_users"))
    return users.select(
        "users", "active_users",
        links.select(F.count(F.lit(1))).scalar().alias("links"),
        views.select(F.count(F.lit(1))).scalar().alias("clicks"),
        payouts.select(F.count_if(F.col("status") == "pending")).scalar().alias("pending_withdrawals"),
        views.select(_money0(F.sum("earnings"))).scalar().alias("total_earnings"),
    )


PLATFORM_OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM publishers) AS users,
       (SELECT count(*) FROM publishers
         WHERE last_active > TIMESTAMP '2025-01-31 23:59:59' - INTERVAL 30 DAY) AS active_users,
       (SELECT count(*) FROM short_links) AS links,
       (SELECT count(*) FROM link_views) AS clicks,
       (SELECT count(*) FROM payouts WHERE status = 'pending') AS pending_withdrawals,
       (SELECT CAST(coalesce(sum(earnings), 0) AS DECIMAL(18,9)) FROM link_views) AS total_earnings
"""


def platform_overview_job(spark: SparkSession, location: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, location)
    return platform_overview(t.publishers, t.short_links, t.link_views, t.payouts, as_of)


def platform_daily(views: DataFrame, period: str | None = PLATFORM_DEFAULT, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Platform clicks and earnings per day (midnight timestamp)."""
    return _since(views, "clicked_at", period, as_of).groupBy(midnight("clicked_at").alias("date")).agg(
        F.count(F.lit(1)).alias("clicks"), F.sum("earnings").cast(MONEY).alias("earnings"))


PLATFORM_DAILY_SQL = """
SELECT CAST(CAST(clicked_at AS DATE) AS TIMESTAMP) AS date, count(*) AS clicks,
       CAST(sum(earnings) AS DECIMAL(18,9)) AS earnings
FROM link_views WHERE clicked_at > TIMESTAMP '2025-01-31 23:59:59' - INTERVAL 30 DAY
GROUP BY 1
"""


def platform_daily_job(spark: SparkSession, location: str, period: str = PLATFORM_DEFAULT,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return platform_daily(load_tables(spark, location).link_views, period, as_of)


def daily_signups(publishers: DataFrame, period: str | None = PLATFORM_DEFAULT,
                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """New publishers per sign-up day."""
    return _since(publishers, "created_at", period, as_of).groupBy(midnight("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("users"))


DAILY_SIGNUPS_SQL = """
SELECT CAST(CAST(created_at AS DATE) AS TIMESTAMP) AS date, count(*) AS users
FROM publishers WHERE created_at > TIMESTAMP '2025-01-31 23:59:59' - INTERVAL 30 DAY
GROUP BY 1
"""


def daily_signups_job(spark: SparkSession, location: str, period: str = PLATFORM_DEFAULT,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return daily_signups(load_tables(spark, location).publishers, period, as_of)


def platform_top_links(publishers: DataFrame, links: DataFrame, views: DataFrame,
                       period: str | None = PLATFORM_DEFAULT, as_of: str = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The ``k`` most clicked links in the period whose owner exists, ties by link id."""
    per_link = _since(views, "clicked_at", period, as_of).groupBy(F.col("link_id").alias("id")).agg(
        F.count(F.lit(1)).alias("clicks"), F.sum("earnings").cast(MONEY).alias("earnings"))
    owners = publishers.select(F.col("id").alias("user_id"), "username")
    joined = (per_link.join(links.select("id", "user_id", "short_code", "original_url"), "id")
              .join(owners, "user_id"))
    ranked = top_k(joined, [F.col("clicks").desc(), F.col("id").asc()], k)
    return ranked.select("rank", "id", "short_code", "original_url", "username", "clicks", "earnings")


PLATFORM_TOP_LINKS_SQL = """
WITH v AS (
  SELECT link_id, count(*) AS clicks, CAST(sum(earnings) AS DECIMAL(18,9)) AS earnings
  FROM link_views WHERE clicked_at > TIMESTAMP '2025-01-31 23:59:59' - INTERVAL 30 DAY GROUP BY 1),
j AS (
  SELECT l.id, l.short_code, l.original_url, p.username, v.clicks, v.earnings
  FROM v JOIN short_links l ON l.id = v.link_id JOIN publishers p ON p.id = l.user_id)
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, id) AS INTEGER) AS rank, *
FROM j ORDER BY clicks DESC, id LIMIT 10
"""


def platform_top_links_job(spark: SparkSession, location: str, period: str = PLATFORM_DEFAULT,
                           as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, location)
    return platform_top_links(t.publishers, t.short_links, t.link_views, period, as_of)


def platform_countries(views: DataFrame, period: str | None = PLATFORM_DEFAULT, as_of: str = DEFAULT_AS_OF,
                       k: int = 10) -> DataFrame:
    """The ``k`` countries with most clicks in the period, ties by country."""
    grouped = (_since(views, "clicked_at", period, as_of).filter(F.col("country").isNotNull())
               .groupBy("country").agg(F.count(F.lit(1)).alias("clicks"),
                                       F.sum("earnings").cast(MONEY).alias("earnings")))
    ranked = top_k(grouped, [F.col("clicks").desc(), F.col("country").asc()], k)
    return ranked.select("rank", "country", "clicks", "earnings")


PLATFORM_COUNTRIES_SQL = """
WITH g AS (
  SELECT country, count(*) AS clicks, CAST(sum(earnings) AS DECIMAL(18,9)) AS earnings
  FROM link_views
  WHERE clicked_at > TIMESTAMP '2025-01-31 23:59:59' - INTERVAL 30 DAY AND country IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, country) AS INTEGER) AS rank, *
FROM g ORDER BY clicks DESC, country LIMIT 10
"""


def platform_countries_job(spark: SparkSession, location: str, period: str = PLATFORM_DEFAULT,
                           as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return platform_countries(load_tables(spark, location).link_views, period, as_of)


def rate_card_summary(rates: DataFrame) -> DataFrame:
    """The rate card in country-code order with total and active counts on every row.

    The rate card holds one row per country, a few hundred at most, so it is
    numbered with one ordered window.
    """
    from pyspark.sql import Window

    w = Window.orderBy(F.col("country_code").asc(), F.col("id").asc())
    return rates.select(
        F.row_number().over(w).alias("position"), "id", "country_code", "country_name", "rate", "is_active",
        rates.select(F.count(F.lit(1))).scalar().alias("total_rates"),
        rates.select(F.count_if(F.col("is_active"))).scalar().alias("active_rates"),
    )


RATE_CARD_SUMMARY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY country_code, id) AS INTEGER) AS position,
       id, country_code, country_name, rate, is_active,
       (SELECT count(*) FROM rate_card) AS total_rates,
       (SELECT count(*) FROM rate_card WHERE is_active) AS active_rates
FROM rate_card
"""


def rate_card_summary_job(spark: SparkSession, location: str) -> DataFrame:
    return rate_card_summary(load_tables(spark, location).rate_card)


def country_yield(views: DataFrame, as_of: str = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Top ``k`` countries by clicks over 30 days with total and mean earning per click."""
    grouped = (_since(views, "clicked_at", "30d", as_of).filter(F.col("country").isNotNull())
               .groupBy("country").agg(F.count(F.lit(1)).alias("clicks"), F.sum("earnings").alias("e")))
    ranked = top_k(grouped, [F.col("clicks").desc(), F.col("country").asc()], k)
    return ranked.select("rank", "country", "clicks", F.col("e").cast(MONEY).alias("total_earnings"),
                         (F.col("e").cast("double") / F.col("clicks")).alias("avg_cpm"))


COUNTRY_YIELD_SQL = """
WITH g AS (
  SELECT country, count(*) AS clicks, sum(earnings) AS e FROM link_views
  WHERE clicked_at > TIMESTAMP '2025-01-31 23:59:59' - INTERVAL 30 DAY AND country IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, country) AS INTEGER) AS rank, country, clicks,
       CAST(e AS DECIMAL(18,9)) AS total_earnings, CAST(e AS DOUBLE) / clicks AS avg_cpm
FROM g ORDER BY clicks DESC, country LIMIT 10
"""


def country_yield_job(spark: SparkSession, location: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return country_yield(load_tables(spark, location).link_views, as_of)


def last_week(views: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clicks and earnings per calendar date over the last seven days (up to eight dates)."""
    return _since(views, "clicked_at", "7d", as_of).groupBy(F.to_date("clicked_at").alias("date")).agg(
        F.count(F.lit(1)).alias("clicks"), F.sum("earnings").cast(MONEY).alias("earnings"))


LAST_WEEK_SQL = """
SELECT CAST(clicked_at AS DATE) AS date, count(*) AS clicks, CAST(sum(earnings) AS DECIMAL(18,9)) AS earnings
FROM link_views WHERE clicked_at > TIMESTAMP '2025-01-31 23:59:59' - INTERVAL 7 DAY GROUP BY 1
"""


def last_week_job(spark: SparkSession, location: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return last_week(load_tables(spark, location).link_views, as_of)


def platform_revenue(ledger: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ledger total, total since midnight of ``as_of`` and withdrawal-fee total, in one pass."""
    midnight_ts = ts_lit(parse_ts(as_of).replace(hour=0, minute=0, second=0, microsecond=0))
    return ledger.agg(
        _money0(F.sum("amount")).alias("total_earnings"),
        _money0(F.sum(F.when(F.col("earned_at") >= midnight_ts, F.col("amount")))).alias("today_earnings"),
        _money0(F.sum(F.when(F.col("source") == "withdrawal_fee", F.col("amount")))).alias("fee_earnings"),
    )


PLATFORM_REVENUE_SQL = """
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(18,9)) AS total_earnings,
       CAST(coalesce(sum(amount) FILTER (WHERE earned_at >= TIMESTAMP '2025-01-31 00:00:00'), 0) AS DECIMAL(18,9))
         AS today_earnings,
       CAST(coalesce(sum(amount) FILTER (WHERE source = 'withdrawal_fee'), 0) AS DECIMAL(18,9)) AS fee_earnings
FROM platform_ledger
"""


def platform_revenue_job(spark: SparkSession, location: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return platform_revenue(load_tables(spark, location).platform_ledger, as_of)


def top_earning_links(publishers: DataFrame, links: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` links with the highest stored earnings (NULL first), with owner name."""
    joined = links.select("id", "user_id", "short_code", "clicks", "earnings").join(
        publishers.select(F.col("id").alias("user_id"), "username"), "user_id")
    ranked = top_k(joined, [F.col("earnings").desc_nulls_first(), F.col("id").asc()], k)
    return ranked.select("rank", "id", "short_code", "clicks", "earnings", "username")


TOP_EARNING_LINKS_SQL = """
WITH j AS (SELECT l.id, l.short_code, l.clicks, l.earnings, p.username
           FROM short_links l JOIN publishers p ON p.id = l.user_id)
SELECT CAST(row_number() OVER (ORDER BY earnings DESC NULLS FIRST, id) AS INTEGER) AS rank, *
FROM j ORDER BY earnings DESC NULLS FIRST, id LIMIT 10
"""


def top_earning_links_job(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return top_earning_links(t.publishers, t.short_links)


def activity_feed(publishers: DataFrame, links: DataFrame, views: DataFrame, payouts: DataFrame,
                  limit: int | None = 20) -> DataFrame:
    """Newest events across five sources; each branch is top-k'd before the union."""
    n = max(1, min(100, int(limit if limit is not None else 20)))
    amount = F.col("amount").cast("decimal(18,2)").cast("string")
    branches = [
        publishers.select(F.lit("user_registered").alias("type"), F.col("id").alias("source_id"),
                          F.concat_ws("", F.lit("New user registered: "),
                                      F.coalesce(F.col("username"), F.lit("Unknown"))).alias("description"),
                          F.col("created_at").alias("t")),
        links.select(F.lit("link_created").alias("type"), F.col("id").alias("source_id"),
                     F.concat_ws("", F.lit("Link created (id "), F.col("id").cast("string"), F.lit("): "),
                                 F.coalesce(F.col("title"), F.col("short_code"))).alias("description"),
                     F.col("created_at").alias("t")),
        views.select(F.lit("click").alias("type"), F.col("id").alias("source_id"),
                     F.concat_ws("", F.lit("Click from "), F.coalesce(F.col("country"), F.lit("Unknown")),
                                 F.lit(" on link "), F.col("link_id").cast("string")).alias("description"),
                     F.col("clicked_at").alias("t")),
        payouts.select(F.lit("withdrawal_request").alias("type"), F.col("id").alias("source_id"),
                       F.concat_ws("", F.lit("Withdrawal requested: $"), amount, F.lit(" ("), F.col("status"),
                                   F.lit(") by user "), F.col("user_id").cast("string")).alias("description"),
                       F.col("created_at").alias("t")),
        payouts.filter(F.col("status").isin("approved", "paid")).select(
            F.lit("withdrawal_processed").alias("type"), F.col("id").alias("source_id"),
            F.concat_ws("", F.lit("Withdrawal "), F.col("status"), F.lit(": $"), amount, F.lit(" for user "),
                        F.col("user_id").cast("string")).alias("description"),
            F.col("processed_at").alias("t")),
    ]
    order = [F.col("t").desc_nulls_first(), F.col("type").asc(), F.col("source_id").asc()]
    feed = branches[0]
    for b in branches[1:]:
        feed = feed.unionByName(b)
    ranked = top_k(feed, order, n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "type", "source_id", "description",
                         epoch_millis("t").alias("time_ms"))


ACTIVITY_FEED_SQL = """
WITH feed AS (
  SELECT 'user_registered' AS type, id AS source_id,
         concat('New user registered: ', coalesce(username, 'Unknown')) AS description, created_at AS t
  FROM publishers
  UNION ALL
  SELECT 'link_created', id, concat('Link created (id ', id, '): ', coalesce(title, short_code)), created_at
  FROM short_links
  UNION ALL
  SELECT 'click', id, concat('Click from ', coalesce(country, 'Unknown'), ' on link ', link_id), clicked_at
  FROM link_views
  UNION ALL
  SELECT 'withdrawal_request', id,
         concat('Withdrawal requested: $', CAST(amount AS VARCHAR), ' (', status, ') by user ', user_id), created_at
  FROM payouts
  UNION ALL
  SELECT 'withdrawal_processed', id,
         concat('Withdrawal ', status, ': $', CAST(amount AS VARCHAR), ' for user ', user_id), processed_at
  FROM payouts WHERE status IN ('approved', 'paid'))
SELECT CAST(row_number() OVER (ORDER BY t DESC NULLS FIRST, type, source_id) AS INTEGER) AS rank,
       type, source_id, description, CAST(epoch_us(t) AS DOUBLE) / 1000.0 AS time_ms
FROM feed ORDER BY t DESC NULLS FIRST, type, source_id LIMIT 20
"""


def activity_feed_job(spark: SparkSession, location: str, limit: int = 20) -> DataFrame:
    t = load_tables(spark, location)
    return activity_feed(t.publishers, t.short_links, t.link_views, t.payouts, limit)


def platform_stats_bundle(publishers: DataFrame, links: DataFrame, views: DataFrame,
                          period: str | None = PLATFORM_DEFAULT, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The admin statistics page as one row: daily series, sign-ups, top links and countries.

    Each list is bounded by the period's days or by ten entries, so it is safe
    to gather into one row; the four parts are combined as scalar subqueries.
    """
    def listed(df: DataFrame, order: str) -> DataFrame:
        return df.select(F.array_sort(F.collect_list(F.struct(order, *[c for c in df.columns if c != order]))))

    daily = listed(platform_daily(views, period, as_of), "date")
    return daily.toDF("daily").select(
        F.lit(period if period in PLATFORM_PERIODS else PLATFORM_DEFAULT).alias("period"),
        "daily",
        listed(daily_signups(publishers, period, as_of), "date").scalar().alias("signups"),
        listed(platform_top_links(publishers, links, views, period, as_of), "rank").scalar().alias("top_links"),
        listed(platform_countries(views, period, as_of), "rank").scalar().alias("countries"),
    )


def platform_stats_bundle_job(spark: SparkSession, location: str, period: str = PLATFORM_DEFAULT,
                              as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, location)
    return platform_stats_bundle(t.publishers, t.short_links, t.link_views, period, as_of)
