"""Audits of the stored money against the ledgers it should follow from.

The source application bumps balances and counters in place, one statement at
a time and without a transaction, so the stored figures drift from the
ledgers.  These jobs recompute each figure from the ledgers and report the gap
next to the stored value, for every publisher and every calendar day at once.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkledger.plans import traffic
from linkledger.session import ensure_checkpoint_dir
from linkledger.sources.schemas import MONEY
from linkledger.sources.tables import load_tables

PAID_STATUSES = ["approved", "paid"]
# the platform's share is 30/70 of the publisher's share of the same click
PLATFORM_TO_PUBLISHER = (Decimal(3), Decimal(7))


def _money(c) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast(MONEY)


def publisher_balance_audit(publishers: DataFrame, links: DataFrame, views: DataFrame, referrals: DataFrame,
                            payouts: DataFrame) -> DataFrame:
    """Per publisher: stored balance and total withdrawn against the ledgers.

    The ledger balance is every click's publisher share on links the publisher
    owns, plus commission earned as referrer, minus every withdrawal request
    (requests debit at once and rejected ones are not refunded).  ``paid_out``
    is the approved and paid withdrawals, which is what ``total_withdrawn``
    would hold if anything wrote it.  Each sum is a partial aggregate per key
    before a join on the publisher id.
    """
    per_link = views.filter(F.col("link_id").isNotNull()).groupBy("link_id").agg(F.sum("earnings").alias("_e"))
    earned = (per_link.join(links.select(F.col("id").alias("link_id"), F.col("user_id").alias("id")), "link_id")
              .filter(F.col("id").isNotNull()).groupBy("id").agg(F.sum("_e").alias("earned")))
    commission = referrals.groupBy(F.col("referrer_id").alias("id")).agg(F.sum("amount").alias("commission"))
    status = F.lower(F.trim(F.col("status")))
    withdrawn = payouts.groupBy(F.col("user_id").alias("id")).agg(
        F.sum("amount").alias("withdrawn"), F.sum(F.when(status.isin(*PAID_STATUSES), F.col("amount"))).alias("paid"))
    joined = (publishers.select("id", "balance", "total_withdrawn").join(earned, "id", "left")
              .join(commission, "id", "left").join(withdrawn, "id", "left"))
    ledger = (_money(F.col("earned")) + _money(F.col("commission")) - _money(F.col("withdrawn"))).cast(MONEY)
    out = joined.select(
        F.col("id").alias("user_id"), _money(F.col("balance")).alias("stored_balance"),
        _money(F.col("earned")).alias("earned"), _money(F.col("commission")).alias("commission"),
        _money(F.col("withdrawn")).alias("withdrawn"), ledger.alias("ledger_balance"),
        _money(F.col("total_withdrawn")).alias("stored_total_withdrawn"), _money(F.col("paid")).alias("paid_out"))
    return out.withColumns({
        "balance_gap": (F.col("stored_balance") - F.col("ledger_balance")).cast(MONEY),
        "withdrawn_gap": (F.col("stored_total_withdrawn") - F.col("paid_out")).cast(MONEY),
    }).withColumn("consistent", (F.col("balance_gap") == 0) & (F.col("withdrawn_gap") == 0))


def publisher_balance_audit_job(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return publisher_balance_audit(t.publishers, t.short_links, t.link_views, t.referral_ledger, t.payouts)


# Reference SQL: the same figures from plain grouped subqueries.
PUBLISHER_BALANCE_AUDIT_SQL = """
WITH e AS (SELECT l.user_id AS id, sum(v.earnings) AS earned FROM link_views v JOIN short_links l ON l.id = v.link_id
           WHERE l.user_id IS NOT NULL GROUP BY 1),
c AS (SELECT referrer_id AS id, sum(amount) AS commission FROM referral_ledger GROUP BY 1),
w AS (SELECT user_id AS id, sum(amount) AS withdrawn,
             sum(amount) FILTER (WHERE lower(trim(status)) IN ('approved', 'paid')) AS paid FROM payouts GROUP BY 1),
a AS (
  SELECT p.id AS user_id, CAST(coalesce(p.balance, 0) AS DECIMAL(18,9)) AS stored_balance,
         CAST(coalesce(e.earned, 0) AS DECIMAL(18,9)) AS earned,
         CAST(coalesce(c.commission, 0) AS DECIMAL(18,9)) AS commission,
         CAST(coalesce(w.withdrawn, 0) AS DECIMAL(18,9)) AS withdrawn,
         CAST(coalesce(e.earned, 0) + coalesce(c.commission, 0) - coalesce(w.withdrawn, 0) AS DECIMAL(18,9))
           AS ledger_balance,
         CAST(coalesce(p.total_withdrawn, 0) AS DECIMAL(18,9)) AS stored_total_withdrawn,
         CAST(coalesce(w.paid, 0) AS DECIMAL(18,9)) AS paid_out
  FROM publishers p LEFT JOIN e ON e.id = p.id LEFT JOIN c ON c.id = p.id LEFT JOIN w ON w.id = p.id)
SELECT *, CAST(stored_balance - ledger_balance AS DECIMAL(18,9)) AS balance_gap,
       CAST(stored_total_withdrawn - paid_out AS DECIMAL(18,9)) AS withdrawn_gap,
       stored_balance = ledger_balance AND stored_total_withdrawn = paid_out AS consistent
FROM a
"""


def daily_ledger_close(views: DataFrame, platform: DataFrame, referrals: DataFrame) -> DataFrame:
    """Per calendar day: clicks and publisher share, platform click share and commission.

    ``balanced`` tells whether the platform's share is exactly 3/7 of the
    publishers' share that day, as it is for every click priced by the rules.
    The three ledgers are aggregated per day separately and joined on the date.
    """
    day_views = views.groupBy(F.to_date("clicked_at").alias("date")).agg(
        F.count(F.lit(1)).alias("clicks"), F.sum("earnings").alias("_pub"))
    day_platform = (platform.filter(F.lower(F.col("source")) == "click")
                    .groupBy(F.to_date("earned_at").alias("date")).agg(F.sum("amount").alias("_plat"),
                                                                         F.count(F.lit(1)).alias("platform_rows")))
    day_commission = referrals.groupBy(F.to_date("created_at").alias("date")).agg(F.sum("amount").alias("_ref"))
    joined = day_views.join(day_platform, "date", "full").join(day_commission, "date", "full")
    three, seven = PLATFORM_TO_PUBLISHER
    out = joined.filter(F.col("date").isNotNull()).select(
        "date", F.coalesce(F.col("clicks"), F.lit(0)).alias("clicks"),
        F.coalesce(F.col("platform_rows"), F.lit(0)).alias("platform_rows"),
        _money(F.col("_pub")).alias("publisher_share"), _money(F.col("_plat")).alias("platform_share"),
        _money(F.col("_ref")).alias("commission"))
    return out.withColumn("balanced", F.col("platform_share") * F.lit(seven) == F.col("publisher_share") * F.lit(three))


def daily_ledger_close_job(spark: SparkSession, location: str) -> DataFrame:
    t = load_tables(spark, location)
    return daily_ledger_close(t.link_views, t.platform_ledger, t.referral_ledger)


# Reference SQL: one grouped subquery per ledger, joined on the date.
DAILY_LEDGER_CLOSE_SQL = """
WITH v AS (SELECT CAST(clicked_at AS DATE) AS date, count(*) AS clicks, sum(earnings) AS pub FROM link_views GROUP BY 1),
p AS (SELECT CAST(earned_at AS DATE) AS date, sum(amount) AS plat, count(*) AS n FROM platform_ledger
      WHERE lower(source) = 'click' GROUP BY 1),
r AS (SELECT CAST(created_at AS DATE) AS date, sum(amount) AS ref FROM referral_ledger GROUP BY 1),
d AS (SELECT date FROM v UNION SELECT date FROM p UNION SELECT date FROM r)
SELECT d.date, coalesce(v.clicks, 0) AS clicks, coalesce(p.n, 0) AS platform_rows,
       CAST(coalesce(v.pub, 0) AS DECIMAL(18,9)) AS publisher_share,
       CAST(coalesce(p.plat, 0) AS DECIMAL(18,9)) AS platform_share,
       CAST(coalesce(r.ref, 0) AS DECIMAL(18,9)) AS commission,
       CAST(coalesce(p.plat, 0) AS DECIMAL(18,9)) * 7 = CAST(coalesce(v.pub, 0) AS DECIMAL(18,9)) * 3 AS balanced
FROM d LEFT JOIN v ON v.date = d.date LEFT JOIN p ON p.date = d.date LEFT JOIN r ON r.date = d.date
WHERE d.date IS NOT NULL
"""


def repeat_clicks(clicks: DataFrame, window: timedelta = timedelta(hours=24)) -> DataFrame:
    """Per link: all clicks, and those that follow another by the same visitor within ``window``.

    Time is cut into slots of one window.  The click before is then in the same
    slot or is the last one of the slot before, so a visitor who clicks without
    end is spread over slots.  ``clicks`` is read twice.
    """
    size = window // timedelta(microseconds=1)
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("clicked_at"))
    placed = clicks.select(
        "link_id", "request_id", "earnings", "platform_share", F.nullif("visitor_id", F.lit("")).alias("visitor"),
        at.alias("at")).withColumn("slot", F.floor(F.col("at") / F.lit(size)))
    last = placed.filter(F.col("visitor").isNotNull()).groupBy("link_id", "visitor", "slot").agg(
        F.max("at").alias("_last")).withColumn("slot", F.col("slot") + 1)
    # clicks without a visitor have no click before them; each is a group of its own
    alone = F.when(F.col("visitor").isNull(), F.col("request_id"))
    in_slot = Window.partitionBy("link_id", "visitor", "slot", alone).orderBy("at", "request_id")
    before = F.coalesce(F.lag("at").over(in_slot), F.col("_last"))
    judged = placed.join(last, ["link_id", "visitor", "slot"], "left").withColumn(
        "again", F.coalesce(F.col("at") - before <= size, F.lit(False)))

    def repeated(column: str) -> F.Column:
        return _money(F.sum(F.when(F.col("again"), F.col(column))))

    return judged.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if("again").alias("repeat_clicks"),
        _money(F.sum("earnings")).alias("earnings"), repeated("earnings").alias("repeat_earnings"),
        repeated("platform_share").alias("repeat_platform_share"))


def repeat_click_audit_job(spark: SparkSession, location: str, window: timedelta = timedelta(hours=24)) -> DataFrame:
    """What each link's new clicks cost, and how much of it went to repeated clicks of one visitor."""
    ensure_checkpoint_dir(spark)
    t = load_tables(spark, location)
    clicks = t.posted(traffic.new_views(t, "visitor_id")).select(
        "link_id", "request_id", "visitor_id", "clicked_at", "earnings", "platform_share")
    return repeat_clicks(clicks.checkpoint(), window)


# Reference SQL: each click next to the same visitor's click before it.
REPEAT_CLICK_AUDIT_SQL = traffic.ALL_CTES + """
, c AS (SELECT v.*, nullif(h.visitor_id, '') AS visitor
        FROM views v JOIN (SELECT request_id, visitor_id FROM hits) h USING (request_id)),
b AS (SELECT *, lag(clicked_at) OVER (PARTITION BY link_id, visitor ORDER BY clicked_at, request_id) AS before FROM c),
r AS (SELECT *, coalesce(visitor IS NOT NULL AND before >= clicked_at - INTERVAL 24 HOUR, false) AS again FROM b)
SELECT link_id, count(*) AS clicks, count(*) FILTER (WHERE again) AS repeat_clicks,
       CAST(sum(earnings) AS DECIMAL(18,9)) AS earnings,
       CAST(coalesce(sum(earnings) FILTER (WHERE again), 0) AS DECIMAL(18,9)) AS repeat_earnings,
       CAST(coalesce(sum(platform_share) FILTER (WHERE again), 0) AS DECIMAL(18,9)) AS repeat_platform_share
FROM r GROUP BY link_id
"""
