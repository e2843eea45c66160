"""Publisher reports: the dashboard and statistics pages, for every publisher at once.

Views are attributed to the link's owner (``short_links.user_id``), not to the
``user_id`` stored on the view.  Every report aggregates views per link (and
day, country or device) before joining ``short_links``: the partial aggregate
runs map-side, so a hot link contributes one row per partition to the shuffle,
and the join to links sees one row per key instead of one per view.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkledger.functions.frames import page_per, top_k_per, with_group_total
from linkledger.functions.periods import (
    DEFAULT_AS_OF,
    PUBLISHER_DEFAULT,
    PUBLISHER_PERIODS,
    parse_ts,
    period_start,
    ts_lit,
)
from linkledger.sources.schemas import MONEY
from linkledger.sources.sinks import write_json, write_parquet
from linkledger.sources.tables import load_tables
from linkledger.session import run_folder



def _money(col) -> F.Column:
    return F.coalesce(col, F.lit(0)).cast(MONEY)


def _owners(links: DataFrame) -> DataFrame:
    """Link id to owner, for links that have one."""
    return links.filter(F.col("user_id").isNotNull()).select(F.col("id").alias("link_id"), "user_id")


def _since(views: DataFrame, period: str | None, as_of: str) -> DataFrame:
    start = period_start(as_of, period, PUBLISHER_PERIODS, PUBLISHER_DEFAULT)
    return views.filter(F.col("clicked_at") > ts_lit(start))


# --------------------------------------------------------------------------- daily

def publisher_daily(links: DataFrame, views: DataFrame, referrals: DataFrame,
                    period: str | None = PUBLISHER_DEFAULT, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per publisher and date: views, link earnings, mean earning per view, commission.

    Commission covers the whole calendar date, including the partial first one,
    and only dates with views get a row.
    """
    start = period_start(as_of, period, PUBLISHER_PERIODS, PUBLISHER_DEFAULT)
    per_link_day = (
        views.filter(F.col("clicked_at") > ts_lit(start))
        .groupBy("link_id", F.to_date("clicked_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("earnings").alias("e"))
    )
    daily = (
        per_link_day.join(_owners(links), "link_id")
        .groupBy("user_id", "date")
        .agg(F.sum("n").alias("views"), F.sum("e").alias("link_earnings"))
    )
    day_start = ts_lit(start.replace(hour=0, minute=0, second=0, microsecond=0))
    commission = (
        referrals.filter(F.col("created_at") >= day_start)
        .groupBy(F.col("referrer_id").alias("user_id"), F.to_date("created_at").alias("date"))
        .agg(F.sum("amount").alias("referral_earnings"))
    )
    return (
        daily.join(commission, ["user_id", "date"], "left")
        .select(
            "user_id", "date", "views",
            F.col("link_earnings").cast(MONEY).alias("link_earnings"),
            (F.col("link_earnings").cast("double") / F.col("views")).alias("daily_cpm"),
            _money(F.col("referral_earnings")).alias("referral_earnings"),
        )
    )


PUBLISHER_DAILY_SQL = """
WITH v AS (
  SELECT l.user_id, CAST(c.clicked_at AS DATE) AS date, count(*) AS views, sum(c.earnings) AS e
  FROM link_views c JOIN short_links l ON l.id = c.link_id
  WHERE c.clicked_at > TIMESTAMP '2025-01-31 23:59:59' - INTERVAL 30 DAY AND l.user_id IS NOT NULL
  GROUP BY 1, 2),
r AS (
  SELECT referrer_id, CAST(created_at AS DATE) AS date, sum(amount) AS amt
  FROM referral_ledger
  WHERE CAST(created_at AS DATE) >= CAST(TIMESTAMP '2025-01-31 23:59:59' - INTERVAL 30 DAY AS DATE)
  GROUP BY 1, 2)
SELECT v.user_id, v.date, v.views, CAST(v.e AS DECIMAL(18,9)) AS link_earnings,
       CAST(v.e AS DOUBLE) / v.views AS daily_cpm,
       CAST(coalesce(r.amt, 0) AS DECIMAL(18,9)) AS referral_earnings
FROM v LEFT JOIN r ON r.referrer_id = v.user_id AND r.date = v.date
"""


def publisher_daily_job(spark: SparkSession, location: str, period: str = PUBLISHER_DEFAULT,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, location)
    return publisher_daily(t.short_links, t.link_views, t.referral_ledger, period, as_of)


# --------------------------------------------------------------------------- countries / devices

def publisher_countries(links: DataFrame, views: DataFrame, period: str | None = PUBLISHER_DEFAULT,
                        as_of: str = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Top ``k`` visitor countries by views for every publisher."""
    per_link = (
        _since(views, period, as_of).filter(F.col("country").isNotNull())
        .groupBy("link_id", "country").agg(F.count(F.lit(1)).alias("n"), F.sum("earnings").alias("e"))
    )
    per_user = (
        per_link.join(_owners(links), "link_id").groupBy("user_id", "country")
        .agg(F.sum("n").alias("views"), F.sum("e").cast(MONEY).alias("earnings"))
    )
    ranked = top_k_per(per_user, ["user_id"], [F.col("views").desc(), F.col("country").asc()], k)
    return ranked.select("user_id", "rank", "country", "views", "earnings")


PUBLISHER_COUNTRIES_SQL = """
WITH g AS (
  SELECT l.user_id, c.country, count(*) AS views, CAST(sum(c.earnings) AS DECIMAL(18,9)) AS earnings
  FROM link_views c JOIN short_links l ON l.id = c.link_id
  WHERE c.clicked_at > TIMESTAMP '2025-01-31 23:59:59' - INTERVAL 30 DAY
    AND c.country IS NOT NULL AND l.user_id IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY views DESC, country ASC) AS INTEGER) AS rank FROM g)
SELECT user_id, rank, country, views, earnings FROM r WHERE rank <= 10
"""


def publisher_countries_job(spark: SparkSession, location: str, period: str = PUBLISHER_DEFAULT,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, location)
    return publisher_countries(t.short_links, t.link_views, period, as_of)


def publisher_devices(links: DataFrame, views: DataFrame, period: str | None = PUBLISHER_DEFAULT,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Views and earnings per publisher and device type (exact label)."""
    per_link = (
        _since(views, period, as_of).filter(F.col("device_type").isNotNull())
        .groupBy("link_id", "device_type").agg(F.count(F.lit(1)).alias("n"), F.sum("earnings").alias("e"))
    )
    return (
        per_link.join(_owners(links), "link_id").groupBy("user_id", "device_type")
        .agg(F.sum("n").alias("views"), F.sum("e").cast(MONEY).alias("earnings"))
    )


PUBLISHER_DEVICES_SQL = """
SELECT l.user_id, c.device_type, count(*) AS views, CAST(sum(c.earnings) AS DECIMAL(18,9)) AS earnings
FROM link_views c JOIN short_links l ON l.id = c.link_id
WHERE c.clicked_at > TIMESTAMP '2025-01-31 23:59:59' - INTERVAL 30 DAY
  AND c.device_type IS NOT NULL AND l.user_id IS NOT NULL
GROUP BY 1, 2
"""


def publisher_devices_job(spark: SparkSession, location: str, period: str = PUBLISHER_DEFAULT,
                          as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, location)
    return publisher_devices(t.short_links, t.link_views, period, as_of)


# --------------------------------------------------------------------------- top links

def publisher_top_links(links: DataFrame, views: DataFrame, period: str | None = PUBLISHER_DEFAULT,
                        as_of: str = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Each publisher's ``k`` most viewed links in the period.

    Candidates are links viewed in the period and links never viewed at all;
    links viewed only before the period are left out.  One aggregate over all
    views yields both the in-period counts and the "ever viewed" flag.
    """
    start = ts_lit(period_start(as_of, period, PUBLISHER_PERIODS, PUBLISHER_DEFAULT))
    in_period = F.col("clicked_at") > start
    per_link = views.groupBy("link_id").agg(
        F.count_if(in_period).alias("views"),
        F.sum(F.when(in_period, F.col("earnings"))).alias("e"),
    )
    cands = (
        links.filter(F.col("user_id").isNotNull())
        .select("id", "user_id", "short_code", "alias", "title")
        .join(per_link, F.col("id") == F.col("link_id"), "left")
        .filter(F.col("link_id").isNull() | (F.col("views") > 0))
        .select("user_id", "id", "short_code", "alias", "title",
                F.coalesce(F.col("views"), F.lit(0)).alias("views"), _money(F.col("e")).alias("earnings"))
    )
    ranked = top_k_per(cands, ["user_id"], [F.col("views").desc(), F.col("id").asc()], k)
    return ranked.select("user_id", "rank", "id", "short_code", "alias", "title", "views", "earnings")


PUBLISHER_TOP_LINKS_SQL = """
WITH v AS (
  SELECT link_id,
         count(*) FILTER (WHERE clicked_at > TIMESTAMP '2025-01-31 23:59:59' - INTERVAL 30 DAY) AS views,
         sum(earnings) FILTER (WHERE clicked_at > TIMESTAMP '2025-01-31 23:59:59' - INTERVAL 30 DAY) AS e
  FROM link_views GROUP BY link_id),
c AS (
  SELECT l.user_id, l.id, l.short_code, l.alias, l.title, coalesce(v.views, 0) AS views,
         CAST(coalesce(v.e, 0) AS DECIMAL(18,9)) AS earnings
  FROM short_links l LEFT JOIN v ON v.link_id = l.id
  WHERE l.user_id IS NOT NULL AND (v.link_id IS NULL OR v.views > 0)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY views DESC, id ASC) AS INTEGER) AS rank FROM c)
SELECT user_id, rank, id, short_code, alias, title, views, earnings FROM r WHERE rank <= 5
"""


def publisher_top_links_job(spark: SparkSession, location: str, period: str = PUBLISHER_DEFAULT,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, location)
    return publisher_top_links(t.short_links, t.link_views, period, as_of)


# --------------------------------------------------------------------------- dashboard pieces

def _link_totals(links: DataFrame) -> DataFrame:
    return links.filter(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("id")).agg(
        F.sum(F.coalesce(F.col("clicks"), F.lit(0))).alias("total_views"),
        F.sum(F.coalesce(F.col("earnings"), F.lit(0))).alias("total_earnings"),
        F.count_distinct("id").alias("total_links"),
    )


def _referral_totals(referrals: DataFrame) -> DataFrame:
    return referrals.filter(F.col("referrer_id").isNotNull()).groupBy(F.col("referrer_id").alias("id")).agg(
        F.count(F.lit(1)).alias("referral_count"), F.sum("amount").alias("referral_earnings"))


def publisher_summary(publishers: DataFrame, links: DataFrame, referrals: DataFrame) -> DataFrame:
    """Lifetime totals per publisher from stored link counters and the referral ledger."""
    return (
        publishers.select("id", "balance", "total_withdrawn", "referral_code", "is_premium")
        .join(_link_totals(links), "id", "left")
        .join(_referral_totals(referrals), "id", "left")
        .select(
            "id", "balance", "total_withdrawn", "referral_code", "is_premium",
            F.coalesce(F.col("total_views"), F.lit(0)).cast("bigint").alias("total_views"),
            _money(F.col("total_earnings")).alias("total_earnings"),
            _money(F.col("referral_earnings")).alias("referral_earnings"),
            F.coalesce(F.col("total_links"), F.lit(0)).cast("bigint").alias("total_links"),
        )
    )


PUBLISHER_SUMMARY_SQL = """
WITH l AS (
  SELECT user_id, sum(coalesce(clicks, 0)) AS v, sum(coalesce(earnings, 0)) AS e, count(DISTINCT id) AS n
  FROM short_links WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT referrer_id, sum(amount) AS amt FROM referral_ledger GROUP BY referrer_id)
SELECT p.id, p.balance, p.total_withdrawn, p.referral_code, p.is_premium,
       CAST(coalesce(l.v, 0) AS BIGINT) AS total_views,
       CAST(coalesce(l.e, 0) AS DECIMAL(18,9)) AS total_earnings,
       CAST(coalesce(r.amt, 0) AS DECIMAL(18,9)) AS referral_earnings,
       CAST(coalesce(l.n, 0) AS BIGINT) AS total_links
FROM publishers p LEFT JOIN l ON l.user_id = p.id LEFT JOIN r ON r.referrer_id = p.id
"""


def publisher_summary_job(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return publisher_summary(t.publishers, t.short_links, t.referral_ledger)


def _window_totals(publishers: DataFrame, links: DataFrame, views: DataFrame, start, end,
                   views_col: str, earn_col: str) -> DataFrame:
    """Views and earnings per publisher for ``start <= clicked_at < end``; zeros if idle."""
    per_link = (
        views.filter((F.col("clicked_at") >= ts_lit(start)) & (F.col("clicked_at") < ts_lit(end)))
        .groupBy("link_id").agg(F.count(F.lit(1)).alias("n"), F.sum("earnings").alias("e"))
    )
    per_user = per_link.join(_owners(links), "link_id").groupBy(F.col("user_id").alias("id")).agg(
        F.sum("n").alias("n"), F.sum("e").alias("e"))
    return publishers.select("id").join(per_user, "id", "left").select(
        "id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias(views_col),
        _money(F.col("e")).alias(earn_col))


def _day_bounds(as_of: str):
    day = parse_ts(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    return day, day + timedelta(days=1)


def _month_bounds(as_of: str):
    first = parse_ts(as_of).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    nxt = first.replace(year=first.year + 1, month=1) if first.month == 12 else first.replace(month=first.month + 1)
    return first, nxt


def publisher_today(publishers: DataFrame, links: DataFrame, views: DataFrame,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Views and earnings on the calendar date of ``as_of`` (the whole day)."""
    start, end = _day_bounds(as_of)
    return _window_totals(publishers, links, views, start, end, "today_views", "today_earnings")


PUBLISHER_TODAY_SQL = """
WITH v AS (
  SELECT l.user_id, count(*) AS n, sum(c.earnings) AS e
  FROM link_views c JOIN short_links l ON l.id = c.link_id
  WHERE CAST(c.clicked_at AS DATE) = DATE '2025-01-31' GROUP BY 1)
SELECT p.id, CAST(coalesce(v.n, 0) AS BIGINT) AS today_views,
       CAST(coalesce(v.e, 0) AS DECIMAL(18,9)) AS today_earnings
FROM publishers p LEFT JOIN v ON v.user_id = p.id
"""


def publisher_today_job(spark: SparkSession, location: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, location)
    return publisher_today(t.publishers, t.short_links, t.link_views, as_of)


def publisher_month(publishers: DataFrame, links: DataFrame, views: DataFrame,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Views and earnings in the calendar month of ``as_of``."""
    start, end = _month_bounds(as_of)
    return _window_totals(publishers, links, views, start, end, "monthly_views", "monthly_earnings")


PUBLISHER_MONTH_SQL = """
WITH v AS (
  SELECT l.user_id, count(*) AS n, sum(c.earnings) AS e
  FROM link_views c JOIN short_links l ON l.id = c.link_id
  WHERE date_trunc('month', c.clicked_at) = TIMESTAMP '2025-01-01' GROUP BY 1)
SELECT p.id, CAST(coalesce(v.n, 0) AS BIGINT) AS monthly_views,
       CAST(coalesce(v.e, 0) AS DECIMAL(18,9)) AS monthly_earnings
FROM publishers p LEFT JOIN v ON v.user_id = p.id
"""


def publisher_month_job(spark: SparkSession, location: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, location)
    return publisher_month(t.publishers, t.short_links, t.link_views, as_of)


def referral_totals(publishers: DataFrame, referrals: DataFrame) -> DataFrame:
    """Commission postings (not people) and their total per publisher as referrer."""
    return publishers.select("id").join(_referral_totals(referrals), "id", "left").select(
        "id", F.coalesce(F.col("referral_count"), F.lit(0)).cast("bigint").alias("referral_count"),
        _money(F.col("referral_earnings")).alias("referral_earnings"))


REFERRAL_TOTALS_SQL = """
SELECT p.id, CAST(coalesce(r.n, 0) AS BIGINT) AS referral_count,
       CAST(coalesce(r.amt, 0) AS DECIMAL(18,9)) AS referral_earnings
FROM publishers p LEFT JOIN (
  SELECT referrer_id, count(*) AS n, sum(amount) AS amt FROM referral_ledger GROUP BY referrer_id
) r ON r.referrer_id = p.id
"""


def referral_totals_job(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return referral_totals(t.publishers, t.referral_ledger)


def publisher_dashboard(publishers: DataFrame, links: DataFrame, views: DataFrame, referrals: DataFrame,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One flat row per publisher: lifetime, today, this month and referral totals.

    Today lies inside this month, so one scan of the month's views computes
    both with conditional aggregates.
    """
    m_start, m_end = _month_bounds(as_of)
    d_start, d_end = _day_bounds(as_of)
    is_today = (F.col("clicked_at") >= ts_lit(d_start)) & (F.col("clicked_at") < ts_lit(d_end))
    per_link = (
        views.filter((F.col("clicked_at") >= ts_lit(m_start)) & (F.col("clicked_at") < ts_lit(m_end)))
        .groupBy("link_id").agg(
            F.count(F.lit(1)).alias("mn"), F.sum("earnings").alias("me"),
            F.count_if(is_today).alias("dn"), F.sum(F.when(is_today, F.col("earnings"))).alias("de"))
    )
    recent = per_link.join(_owners(links), "link_id").groupBy(F.col("user_id").alias("id")).agg(
        F.sum("mn").alias("mn"), F.sum("me").alias("me"), F.sum("dn").alias("dn"), F.sum("de").alias("de"))
    return (
        publishers.select("id", "balance", "total_withdrawn", "referral_code", "is_premium")
        .join(_link_totals(links), "id", "left")
        .join(_referral_totals(referrals), "id", "left")
        .join(recent, "id", "left")
        .select(
            "id", "balance", "total_withdrawn", "referral_code", "is_premium",
            F.coalesce(F.col("total_views"), F.lit(0)).cast("bigint").alias("total_views"),
            _money(F.col("total_earnings")).alias("total_earnings"),
            F.coalesce(F.col("total_links"), F.lit(0)).cast("bigint").alias("total_links"),
            F.coalesce(F.col("dn"), F.lit(0)).cast("bigint").alias("today_views"),
            _money(F.col("de")).alias("today_earnings"),
            F.coalesce(F.col("mn"), F.lit(0)).cast("bigint").alias("monthly_views"),
            _money(F.col("me")).alias("monthly_earnings"),
            F.coalesce(F.col("referral_count"), F.lit(0)).cast("bigint").alias("referral_count"),
            _money(F.col("referral_earnings")).alias("referral_earnings"),
        )
    )


PUBLISHER_DASHBOARD_SQL = """
WITH s AS (""" + PUBLISHER_SUMMARY_SQL + """),
d AS (""" + PUBLISHER_TODAY_SQL + """),
m AS (""" + PUBLISHER_MONTH_SQL + """),
r AS (""" + REFERRAL_TOTALS_SQL + """)
SELECT s.id, s.balance, s.total_withdrawn, s.referral_code, s.is_premium, s.total_views, s.total_earnings,
       s.total_links, d.today_views, d.today_earnings, m.monthly_views, m.monthly_earnings,
       r.referral_count, r.referral_earnings
FROM s JOIN d ON d.id = s.id JOIN m ON m.id = s.id JOIN r ON r.id = s.id
"""


def dashboard_documents(flat: DataFrame) -> DataFrame:
    """Nest a flat dashboard row into the sections the dashboard page shows."""
    return flat.select(
        "id",
        F.struct("balance", "total_withdrawn", "referral_code", "is_premium", "total_views",
                 "total_earnings", "referral_earnings", "total_links").alias("stats"),
        F.struct("today_views", "today_earnings").alias("today"),
        F.struct("monthly_views", "monthly_earnings").alias("month"),
        F.struct("referral_count", "referral_earnings").alias("referrals"),
    )


def publisher_dashboard_job(spark: SparkSession, location: str, as_of: str = DEFAULT_AS_OF,
                            out: str | None = None) -> DataFrame:
    """Compute the dashboard, export it as JSON documents (nulls kept) and return the flat rows."""
    t = load_tables(spark, location)
    rows = run_folder(spark, "publisher_dashboard_rows")
    write_parquet(publisher_dashboard(t.publishers, t.short_links, t.link_views, t.referral_ledger, as_of), rows)
    flat = spark.read.parquet(rows)
    target = out or run_folder(spark, "publisher_dashboard")
    write_json(dashboard_documents(flat), target)
    return flat


# --------------------------------------------------------------------------- referrals, profiles, settings

def referral_report(publishers: DataFrame, links: DataFrame, referrals: DataFrame,
                    strict: bool = False) -> DataFrame:
    """Every referred publisher with the commission it earned its referrer and its link totals.

    Each measure is aggregated on its own before the join.  ``strict`` instead
    reproduces the source query, which joined both one-to-many tables before
    summing and so multiplied each measure by the other side's row count.
    """
    referred = publishers.filter(F.col("referred_by").isNotNull()).select(
        F.col("referred_by").alias("referrer_id"), F.col("id").alias("referred_id"),
        "username", "email", "created_at")
    posted = referrals.groupBy("referrer_id", "referred_id").agg(
        F.sum("amount").alias("e"), F.count(F.lit(1)).alias("postings"))
    owned = links.filter(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("referred_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(F.col("clicks"), F.lit(0))).alias("c"))
    joined = referred.join(posted, ["referrer_id", "referred_id"], "left").join(owned, "referred_id", "left")
    earnings = F.coalesce(F.col("e"), F.lit(0))
    links_created = F.coalesce(F.col("n"), F.lit(0))
    clicks = F.coalesce(F.col("c"), F.lit(0))
    if strict:
        postings = F.greatest(F.coalesce(F.col("postings"), F.lit(0)), F.lit(1))
        # keep products within 38 digits so the nine money decimals survive
        earnings = earnings.cast(MONEY) * F.greatest(links_created, F.lit(1)).cast("decimal(10,0)")
        links_created = links_created * postings
        clicks = clicks * postings
    return joined.select(
        "referrer_id", "referred_id", "username", "email", "created_at",
        earnings.cast(MONEY).alias("earnings"), links_created.cast("bigint").alias("links_created"),
        clicks.cast("bigint").alias("total_clicks"))


REFERRAL_REPORT_SQL = """
WITH r AS (SELECT referrer_id, referred_id, sum(amount) AS e FROM referral_ledger GROUP BY 1, 2),
l AS (SELECT user_id, count(*) AS n, sum(coalesce(clicks, 0)) AS c FROM short_links GROUP BY 1)
SELECT p.referred_by AS referrer_id, p.id AS referred_id, p.username, p.email, p.created_at,
       CAST(coalesce(r.e, 0) AS DECIMAL(18,9)) AS earnings,
       CAST(coalesce(l.n, 0) AS BIGINT) AS links_created, CAST(coalesce(l.c, 0) AS BIGINT) AS total_clicks
FROM publishers p
LEFT JOIN r ON r.referrer_id = p.referred_by AND r.referred_id = p.id
LEFT JOIN l ON l.user_id = p.id
WHERE p.referred_by IS NOT NULL
"""


def referral_report_job(spark: SparkSession, location: str, strict: bool = False, page: int | None = None,
                        limit: int | None = None) -> DataFrame:
    """The whole report, or with ``page`` that page of it for every referrer."""
    t = load_tables(spark, location)
    report = referral_report(t.publishers, t.short_links, t.referral_ledger, strict)
    return report if page is None else referral_pages(report, page, limit)


def referral_pages(report: DataFrame, page: int | None = 1, limit: int | None = 10) -> DataFrame:
    """One page of every referrer's part of the report, newest sign-up first, with the ``total`` of its rows."""
    order = [F.col("created_at").desc_nulls_last(), F.col("referred_id").desc()]
    return with_group_total(page_per(report, ["referrer_id"], order, page, limit, 10), report.select("referrer_id"), ["referrer_id"])


def user_profiles(publishers: DataFrame, links: DataFrame, referrals: DataFrame) -> DataFrame:
    """Admin profile per publisher; link sums stay NULL for publishers without links."""
    owned = links.filter(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("id")).agg(
        F.count(F.lit(1)).alias("link_count"), F.sum("clicks").alias("total_clicks"),
        F.sum("earnings").alias("total_earnings"))
    return (
        publishers.select("id", "username", "email", "balance", "is_active", "is_premium", "created_at",
                          "last_active", "referred_by")
        .join(_referral_totals(referrals), "id", "left")
        .join(owned, "id", "left")
        .select(
            "id", "username", "email", "balance", "is_active", "is_premium", "created_at", "last_active",
            "referred_by",
            F.coalesce(F.col("referral_count"), F.lit(0)).cast("bigint").alias("referral_count"),
            _money(F.col("referral_earnings")).alias("referral_earnings"),
            F.coalesce(F.col("link_count"), F.lit(0)).cast("bigint").alias("link_count"),
            F.col("total_clicks").cast("bigint").alias("total_clicks"),
            F.col("total_earnings").cast(MONEY).alias("total_earnings"),
        )
    )


USER_PROFILES_SQL = """
WITH r AS (SELECT referrer_id, count(*) AS n, sum(amount) AS amt FROM referral_ledger GROUP BY 1),
l AS (SELECT user_id, count(*) AS n, sum(clicks) AS c, sum(earnings) AS e FROM short_links GROUP BY 1)
SELECT p.id, p.username, p.email, p.balance, p.is_active, p.is_premium, p.created_at, p.last_active,
       p.referred_by, CAST(coalesce(r.n, 0) AS BIGINT) AS referral_count,
       CAST(coalesce(r.amt, 0) AS DECIMAL(18,9)) AS referral_earnings,
       CAST(coalesce(l.n, 0) AS BIGINT) AS link_count, CAST(l.c AS BIGINT) AS total_clicks,
       CAST(l.e AS DECIMAL(18,9)) AS total_earnings
FROM publishers p LEFT JOIN r ON r.referrer_id = p.id LEFT JOIN l ON l.user_id = p.id
"""


def user_profiles_job(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return user_profiles(t.publishers, t.short_links, t.referral_ledger)


DOMAIN_ENTRY = "array<struct<domain:string,is_verified:boolean>>"


def account_settings(publishers: DataFrame, domains: DataFrame) -> DataFrame:
    """Settings view per publisher with its custom domains sorted by name."""
    per_user = domains.filter(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("domain", "is_verified"))).alias("domains"))
    return publishers.select("id", "username", "email", "is_premium", "referral_code").join(
        per_user, "id", "left").withColumn(
        "domains", F.coalesce(F.col("domains"), F.array().cast(DOMAIN_ENTRY)))


ACCOUNT_SETTINGS_SQL = """
SELECT p.id, p.username, p.email, p.is_premium, p.referral_code,
       coalesce(d.domains, []) AS domains
FROM publishers p LEFT JOIN (
  SELECT user_id, list({'domain': domain, 'is_verified': is_verified} ORDER BY domain, is_verified) AS domains
  FROM owned_domains GROUP BY user_id
) d ON d.user_id = p.id
"""


def account_settings_job(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return account_settings(t.publishers, t.owned_domains)


# --------------------------------------------------------------------------- statistics page

def publisher_statistics_bundle(publishers: DataFrame, links: DataFrame, views: DataFrame, referrals: DataFrame,
                                period: str | None = PUBLISHER_DEFAULT, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One statistics document per publisher for one period: the daily series
    (newest first), the top ten countries, every device type and the top five links.

    The four reports are unioned into one frame with one struct column each and
    gathered with a single grouped ``collect_list`` per publisher; every list is
    bounded (days of the period, ten countries, a few device types, five
    links), so no publisher's document grows with its traffic.
    """
    daily = publisher_daily(links, views, referrals, period, as_of).select(
        "user_id", F.struct("date", "views", "link_earnings", "daily_cpm", "referral_earnings").alias("s"))
    countries = publisher_countries(links, views, period, as_of).select(
        "user_id", F.struct("rank", "country", "views", "earnings").alias("s"))
    by_views = Window.partitionBy("user_id").orderBy(F.col("views").desc(), F.col("device_type").asc())
    devices = publisher_devices(links, views, period, as_of).withColumn("rank", F.row_number().over(by_views)).select(
        "user_id", F.struct("rank", "device_type", "views", "earnings").alias("s"))
    top = publisher_top_links(links, views, period, as_of).select(
        "user_id", F.struct("rank", "id", "short_code", "alias", "title", "views", "earnings").alias("s"))
    parts = {"daily": daily, "countries": countries, "devices": devices, "top_links": top}
    empty = {name: F.lit(None).cast(df.schema["s"].dataType) for name, df in parts.items()}
    tagged = None
    for name, df in parts.items():
        cols = [F.col("s").alias(n) if n == name else empty[n].alias(n) for n in parts]
        one = df.select("user_id", *cols)
        tagged = one if tagged is None else tagged.unionByName(one)
    nested = tagged.groupBy("user_id").agg(
        F.sort_array(F.collect_list("daily"), asc=False).alias("daily"),
        *[F.array_sort(F.collect_list(n)).alias(n) for n in ["countries", "devices", "top_links"]])
    out = publishers.select(F.col("id").alias("user_id")).join(nested, "user_id", "left")
    return out.select("user_id", *[F.coalesce(F.col(n), F.array().cast(out.schema[n].dataType)).alias(n)
                                   for n in parts])


def publisher_statistics_bundle_job(spark: SparkSession, location: str, period: str = PUBLISHER_DEFAULT,
                                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, location)
    return publisher_statistics_bundle(t.publishers, t.short_links, t.link_views, t.referral_ledger, period, as_of)
