"""What admins look at: where links lead, how sign-ups develop, and which chat shares bring paid clicks."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkledger.plans import beacons, traffic
from linkledger.session import ensure_checkpoint_dir, run_folder
from linkledger.sources.schemas import MONEY
from linkledger.sources.sinks import write_parquet
from linkledger.sources.tables import load_tables


def _money(c: Column | str) -> Column:
    return F.coalesce(c, F.lit(0)).cast(MONEY)


def site_of(url: Column | str) -> Column:
    """Host of a URL in lower case, without login and port; NULL if it has no scheme or no host."""
    trimmed = F.regexp_replace(url, r"^\s+|\s+\z", "")
    place = F.regexp_extract(trimmed, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(place, r"(?s)^.*@", ""), r":[0-9]*\z", "")
    return F.nullif(F.lower(host), F.lit(""))


def destination_sites(links: DataFrame, views: DataFrame) -> DataFrame:
    """Per site that links lead to: links, hidden links, owners, clicks and what these cost.

    Clicks are counted per link before they meet the links.  Both sides are then
    summed per site and put together by a union, in which sites without a name
    stay one group.
    """
    placed = links.select("id", "user_id", "is_hidden", site_of("original_url").alias("site"))
    owned = placed.groupBy("site").agg(
        F.count(F.lit(1)).alias("links"), F.count_if("is_hidden").alias("hidden_links"),
        F.count_distinct("user_id").alias("publishers"))
    per_link = views.groupBy(F.col("link_id").alias("id")).agg(F.count(F.lit(1)).alias("n"), F.sum("earnings").alias("e"))
    clicked = placed.select("id", "site").distinct().join(per_link, "id").groupBy("site").agg(
        F.sum("n").alias("clicks"), F.sum("e").alias("earnings"))
    counts = ["links", "hidden_links", "publishers", "clicks"]
    return owned.unionByName(clicked, allowMissingColumns=True).groupBy("site").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts], _money(F.sum("earnings")).alias("earnings"))


def destination_sites_job(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return destination_sites(t.short_links, t.link_views)


# Reference SQL: the site is cut out step by step, then links and clicks are joined to it.
DESTINATION_SITES_SQL = r"""
WITH s AS (SELECT id, user_id, is_hidden,
                  nullif(lower(regexp_replace(regexp_replace(trim(regexp_extract(trim(original_url, E' \t\n\r'),
                    '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1)), '^.*@', ''), ':[0-9]*$', '')), '') AS site
           FROM short_links),
v AS (SELECT d.site, count(*) AS n, sum(w.earnings) AS e
      FROM (SELECT DISTINCT id, site FROM s) d JOIN link_views w ON w.link_id = d.id GROUP BY 1),
o AS (SELECT site, count(*) AS links, count(*) FILTER (WHERE is_hidden) AS hidden_links,
             count(DISTINCT user_id) AS publishers FROM s GROUP BY 1)
SELECT o.*, coalesce(v.n, 0) AS clicks, CAST(coalesce(v.e, 0) AS DECIMAL(18,9)) AS earnings
FROM o LEFT JOIN v ON v.site IS NOT DISTINCT FROM o.site
"""


LAST_MONTH = "2025-02-01"


def signup_cohorts(publishers: DataFrame, links: DataFrame, views: DataFrame, payouts: DataFrame,
                   last_month: str = LAST_MONTH) -> DataFrame:
    """Per month of sign-up and month since: how many still create links, earn and withdraw.

    Each table is reduced to publishers and months before anything is joined, so
    busy links and publishers weigh no more than others.
    """
    def month(time: str) -> Column:
        return F.trunc(F.to_date(time), "month").alias("month")

    last = F.trunc(F.lit(last_month).cast("date"), "month")
    joined = publishers.select("id", month("created_at").alias("cohort")).filter(F.col("cohort") <= last).distinct()
    owners = links.select(F.col("id").alias("link_id"), F.col("user_id").alias("id")).distinct()
    earned = views.groupBy("link_id", month("clicked_at")).agg(F.sum("earnings").alias("earnings")).join(owners, "link_id")
    seen = {
        "linking": links.select(F.col("user_id").alias("id"), month("created_at")).distinct(),
        "earning": earned.groupBy("id", "month").agg(F.sum("earnings").alias("earnings")),
        "withdrawing": payouts.select(F.col("user_id").alias("id"), month("created_at")).distinct(),
    }
    active = None
    for name, rows in seen.items():
        rows = rows.withColumn(name, F.lit(1))
        active = rows if active is None else active.unionByName(rows, allowMissingColumns=True)
    monthly = (active.join(joined, "id").filter(F.col("month").between(F.col("cohort"), last)).groupBy("cohort", "month").agg(
        *[F.count(name).alias(name) for name in seen], F.sum("earnings").alias("earnings")))
    grid = joined.groupBy("cohort").agg(F.count(F.lit(1)).alias("publishers")).withColumn(
        "month", F.explode(F.sequence("cohort", last, F.expr("interval 1 month"))))
    return grid.join(monthly, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "publishers",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in seen], _money("earnings").alias("earnings"))


def signup_cohorts_job(spark: SparkSession, location: str, last_month: str = LAST_MONTH) -> DataFrame:
    t = load_tables(spark, location)
    return signup_cohorts(t.publishers, t.short_links, t.link_views, t.payouts, last_month)


# Reference SQL: every cohort and month, with the members active in it looked up per measure.
SIGNUP_COHORTS_SQL = """
WITH p AS (SELECT DISTINCT id, CAST(date_trunc('month', created_at) AS DATE) AS cohort FROM publishers
           WHERE date_trunc('month', created_at) <= DATE '2025-02-01'),
g AS (SELECT cohort, count(*) AS publishers FROM p GROUP BY 1),
m AS (SELECT cohort, publishers, CAST(unnest(generate_series(cohort, DATE '2025-02-01', INTERVAL 1 MONTH)) AS DATE) AS month
      FROM g),
l AS (SELECT p.cohort, date_trunc('month', s.created_at) AS month, count(DISTINCT p.id) AS n
      FROM p JOIN short_links s ON s.user_id = p.id GROUP BY 1, 2),
e AS (SELECT p.cohort, date_trunc('month', v.clicked_at) AS month, count(DISTINCT p.id) AS n, sum(v.earnings) AS e
      FROM p JOIN (SELECT DISTINCT id, user_id FROM short_links) s ON s.user_id = p.id JOIN link_views v ON v.link_id = s.id
      GROUP BY 1, 2),
w AS (SELECT p.cohort, date_trunc('month', o.created_at) AS month, count(DISTINCT p.id) AS n
      FROM p JOIN payouts o ON o.user_id = p.id GROUP BY 1, 2)
SELECT m.cohort, CAST(datediff('month', m.cohort, m.month) AS INTEGER) AS months_since, m.publishers,
       coalesce(l.n, 0) AS linking, coalesce(e.n, 0) AS earning, coalesce(w.n, 0) AS withdrawing,
       CAST(coalesce(e.e, 0) AS DECIMAL(18,9)) AS earnings
FROM m LEFT JOIN l USING (cohort, month) LEFT JOIN e USING (cohort, month) LEFT JOIN w USING (cohort, month)
"""


def credit_shares(clicks: DataFrame, shares: DataFrame, window: timedelta = timedelta(hours=24)) -> DataFrame:
    """The clicks with the ``share`` (time and call) that brought them: the latest of their link within ``window``.

    The latest share is looked up among those of the same link and hour, and else
    taken from the last hour before that had one.  Only hours are ordered per
    link, so the clicks of a busy link are spread over its hours.
    """
    hour = F.date_trunc("hour", F.col("_at").cast("timestamp")).alias("_hour")
    share = F.struct("shared_at", "call_id")
    shared = shares.filter(F.col("link_id").isNotNull()).select(
        "link_id", F.col("shared_at").alias("_at"), share.alias("_share"))
    events = clicks.withColumn("_at", F.col("clicked_at")).unionByName(shared, allowMissingColumns=True).select("*", hour)
    before = Window.partitionBy("link_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("link_id", "_hour").agg(F.max("_share").alias("_last")).select(
        "link_id", "_hour", F.max("_last").over(before).alias("_earlier"))
    # shares come before the clicks of the same moment
    within = Window.partitionBy("link_id", "_hour").orderBy("_at", F.col("_share").isNull()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    latest = events.withColumn("_latest", F.max("_share").over(within)).filter(F.col("_share").isNull())
    found = F.coalesce("_latest", "_earlier")
    in_time = F.col("clicked_at") < found["shared_at"] + F.lit(window)
    return latest.join(hours, ["link_id", "_hour"], "left").select(*clicks.columns, F.when(in_time, found).alias("share"))


def share_clicks_job(spark: SparkSession, location: str, out: str | None = None,
                     window: timedelta = timedelta(hours=24)) -> DataFrame:
    """Per chat share the new clicks it brought; writes the clicks with ``telegram_share`` set where one did."""
    ensure_checkpoint_dir(spark)
    t = load_tables(spark, location)
    target = os.path.join(out or run_folder(spark, "share_clicks"), "clicks")
    accepted, _ = beacons.shares(t.api_calls, t.short_links)
    clicks = t.posted(traffic.new_views(t)).checkpoint()
    credited = credit_shares(clicks, accepted, window)
    write_parquet(credited.withColumn("telegram_share", F.col("share").isNotNull())
                  .withColumn("share_call_id", F.col("share.call_id")).drop("share"), target)
    brought = spark.read.parquet(target).filter("telegram_share").groupBy(F.col("share_call_id").alias("call_id")).agg(
        F.count(F.lit(1)).alias("clicks"), F.sum("earnings").alias("earnings"), F.min("clicked_at").alias("first_click_at"))
    return accepted.filter(F.col("link_id").isNotNull()).join(brought, "call_id", "left").select(
        "call_id", "link_id", "chat_id", "shared_at", F.coalesce("clicks", F.lit(0)).alias("clicks"),
        _money("earnings").alias("earnings"), "first_click_at")


# Reference SQL: each click next to the latest share of its link at that moment.
SHARE_CLICKS_SQL = traffic.ALL_CTES + ", s AS (SELECT * FROM (" + beacons.SHARE_ATTRIBUTION_SQL + """)
  WHERE link_id IS NOT NULL),
c AS (SELECT v.earnings, v.clicked_at, (SELECT max({'at': s.shared_at, 'call': s.call_id}) FROM s
                                        WHERE s.link_id = v.link_id AND s.shared_at <= v.clicked_at) AS share FROM views v),
k AS (SELECT share.call AS call_id, count(*) AS n, sum(earnings) AS e, min(clicked_at) AS first
      FROM c WHERE clicked_at < share.at + INTERVAL 24 HOUR GROUP BY 1)
SELECT s.call_id, s.link_id, s.chat_id, s.shared_at, coalesce(k.n, 0) AS clicks,
       CAST(coalesce(k.e, 0) AS DECIMAL(18,9)) AS earnings, k.first AS first_click_at
FROM s LEFT JOIN k USING (call_id)
"""
