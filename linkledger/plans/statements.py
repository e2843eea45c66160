"""Account statements, and what money kept in whole cents would make of the same traffic."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkledger.operators import ledgers as G
from linkledger.plans import ingest, traffic
from linkledger.session import ensure_checkpoint_dir, run_folder
from linkledger.sources.schemas import MONEY
from linkledger.sources.tables import Tables, load_tables


def _money(c) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast(MONEY)


def publisher_statements(publishers: DataFrame, links: DataFrame, views: DataFrame, referrals: DataFrame,
                         payouts: DataFrame) -> DataFrame:
    """Per publisher and month with any entry: what came in, what went out, and the total so far.

    Each ledger is summed per month before it is joined or combined, so the
    running total orders only a publisher's months.
    """
    def month(time: str) -> F.Column:
        return F.trunc(F.to_date(time), "month").alias("month")

    def entries(rows: DataFrame, **sums: F.Column) -> DataFrame:
        names = ["views", "link_earnings", "commission", "withdrawn", "rejected"]
        return rows.groupBy("user_id", "month").agg(*[
            F.coalesce(F.sum(sums[n]), F.lit(0)).cast("long" if n == "views" else MONEY).alias(n) if n in sums
            else F.lit(0).cast("long" if n == "views" else MONEY).alias(n) for n in names])

    per_link = views.filter("link_id is not null and clicked_at is not null").groupBy(
        "link_id", month("clicked_at")).agg(F.count(F.lit(1)).alias("n"), F.sum("earnings").alias("e"))
    clicked = per_link.join(links.select(F.col("id").alias("link_id"), "user_id"), "link_id")
    earned = referrals.select(F.col("referrer_id").alias("user_id"), month("created_at"), "amount")
    asked = payouts.select("user_id", month("created_at"), "amount", "status")
    all_entries = (
        entries(clicked, views=F.col("n"), link_earnings=F.col("e"))
        .unionByName(entries(earned, commission=F.col("amount")))
        .unionByName(entries(asked, withdrawn=F.col("amount"),
                             rejected=F.when(F.col("status") == "rejected", F.col("amount")))))
    monthly = all_entries.filter(F.col("month").isNotNull()).join(
        publishers.select(F.col("id").alias("user_id")), "user_id", "left_semi").groupBy("user_id", "month").agg(
        F.sum("views").alias("views"),
        *[_money(F.sum(n)).alias(n) for n in ["link_earnings", "commission", "withdrawn", "rejected"]])
    net = (F.col("link_earnings") + F.col("commission") - F.col("withdrawn")).cast(MONEY)
    so_far = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("net", net).withColumn("running_total", F.sum("net").over(so_far).cast(MONEY))


def publisher_statements_job(spark: SparkSession, location: str) -> DataFrame:
    """Monthly statement of every publisher, with the running total."""
    t = load_tables(spark, location)
    return publisher_statements(t.publishers, t.short_links, t.link_views, t.referral_ledger, t.payouts)


# Reference SQL: all entries one by one, then summed per month.
PUBLISHER_STATEMENTS_SQL = """
WITH e AS (
  SELECT l.user_id, v.clicked_at AS t, 1 AS n, v.earnings AS e, 0 AS c, 0 AS w, 0 AS r
  FROM link_views v JOIN short_links l ON l.id = v.link_id
  UNION ALL SELECT referrer_id, created_at, 0, 0, amount, 0, 0 FROM referral_ledger
  UNION ALL SELECT user_id, created_at, 0, 0, 0, amount, CASE WHEN status = 'rejected' THEN amount ELSE 0 END FROM payouts),
m AS (
  SELECT user_id, CAST(date_trunc('month', t) AS DATE) AS month, CAST(sum(n) AS BIGINT) AS views,
         CAST(coalesce(sum(e), 0) AS DECIMAL(18,9)) AS link_earnings, CAST(coalesce(sum(c), 0) AS DECIMAL(18,9)) AS commission,
         CAST(coalesce(sum(w), 0) AS DECIMAL(18,9)) AS withdrawn, CAST(coalesce(sum(r), 0) AS DECIMAL(18,9)) AS rejected
  FROM e WHERE t IS NOT NULL AND user_id IN (SELECT id FROM publishers) GROUP BY 1, 2)
SELECT *, CAST(link_earnings + commission - withdrawn AS DECIMAL(18,9)) AS net,
       CAST(sum(link_earnings + commission - withdrawn) OVER (PARTITION BY user_id ORDER BY month) AS DECIMAL(18,9))
         AS running_total
FROM m
"""


def _totals(t: Tables, out: str, prefix: str) -> DataFrame:
    """Per publisher: clicks, earnings, commission and balance after the batch posted to ``out``."""
    stored = G.link_deltas(t.link_views.filter(F.col("link_id").isNotNull()))
    new = ingest.posted(t.spark, out, "link_deltas").select(*stored.columns)
    owners = t.short_links.filter(F.col("user_id").isNotNull()).select(F.col("id").alias("link_id"), F.col("user_id").alias("id"))
    clicked = stored.unionByName(new).join(owners, "link_id").groupBy("id").agg(
        F.sum("n").alias("n"), F.sum("earnings").alias("e"))
    before = t.referral_ledger.groupBy(F.col("referrer_id").alias("id")).agg(F.sum("amount").alias("c"))
    balances = ingest.posted(t.spark, out, "publisher_balances").select("id", "commission", "balance")
    return balances.join(clicked, "id", "left").join(before, "id", "left").select(
        "id", F.coalesce("n", F.lit(0)).cast("long").alias(f"{prefix}clicks"), _money(F.col("e")).alias(f"{prefix}earnings"),
        (_money(F.col("c")) + F.col("commission")).cast(MONEY).alias(f"{prefix}commission"),
        F.col("balance").alias(f"{prefix}balance"))


def cents_comparison_job(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Each publisher's clicks and money, exact and as an application that keeps whole cents would have them.

    Such an application rounds every posting, and loses clicks without a country.
    Clicks, ledgers and counters are written below ``out`` in both ways, from one
    pass over the traffic.  ``unrefunded`` is what rejected withdrawals took.
    """
    ensure_checkpoint_dir(spark)
    target = out or run_folder(spark, "cents_comparison")
    exact, cents = load_tables(spark, location, cents=False), load_tables(spark, location, cents=True)
    decided = ingest.decided_hits(exact).checkpoint()
    for t, name in ((exact, "exact"), (cents, "cents")):
        ingest.post_decided(t, decided, os.path.join(target, name), ingest.DEFAULT_BATCH)
        ingest.write_snapshots(t, os.path.join(target, name), ingest.DEFAULT_BATCH)
    rejected = exact.payouts.filter(F.col("status") == "rejected").groupBy(F.col("user_id").alias("id")).agg(
        F.sum("amount").alias("_r"))
    both = _totals(exact, os.path.join(target, "exact"), "").join(
        _totals(cents, os.path.join(target, "cents"), "strict_"), "id").join(rejected, "id", "left")
    figures = [f"{prefix}{name}" for name in ["clicks", "earnings", "commission", "balance"] for prefix in ("", "strict_")]
    return both.select("id", *figures, _money(F.col("_r")).alias("unrefunded"))


# Reference SQL: stored and new postings in one list each, summed as they are and in cents.
CENTS_COMPARISON_SQL = traffic.ALL_CTES + """
, k AS (
  SELECT l.user_id AS id, v.earnings AS e, true AS kept FROM link_views v JOIN short_links l ON l.id = v.link_id
  UNION ALL SELECT user_id, earnings, country IS NOT NULL FROM views),
ks AS (SELECT id, count(*) AS n, count(*) FILTER (WHERE kept) AS sn, sum(e) AS e, sum(round(e, 2)) FILTER (WHERE kept) AS se
       FROM k GROUP BY id),
ne AS (SELECT user_id AS id, sum(earnings) AS e, sum(round(earnings, 2)) FILTER (WHERE country IS NOT NULL) AS se
       FROM views GROUP BY 1),
nc AS (SELECT p.referred_by AS id, CAST(v.earnings * 0.1 AS DECIMAL(18,9)) AS a, v.country IS NOT NULL AS kept
       FROM views v JOIN publishers p ON p.id = v.user_id),
ns AS (SELECT id, sum(a) AS a, sum(round(a, 2)) FILTER (WHERE kept) AS sa FROM nc GROUP BY id),
rl AS (SELECT referrer_id AS id, sum(amount) AS a, sum(round(amount, 2)) AS sa FROM referral_ledger GROUP BY 1),
po AS (SELECT user_id AS id, sum(amount) AS a FROM payouts WHERE status = 'rejected' GROUP BY 1)
SELECT p.id, coalesce(ks.n, 0) AS clicks, coalesce(ks.sn, 0) AS strict_clicks,
       CAST(coalesce(ks.e, 0) AS DECIMAL(18,9)) AS earnings, CAST(coalesce(ks.se, 0) AS DECIMAL(18,9)) AS strict_earnings,
       CAST(coalesce(rl.a, 0) + coalesce(ns.a, 0) AS DECIMAL(18,9)) AS commission,
       CAST(coalesce(rl.sa, 0) + coalesce(ns.sa, 0) AS DECIMAL(18,9)) AS strict_commission,
       CAST(coalesce(p.balance, 0) + coalesce(ne.e, 0) + coalesce(ns.a, 0) AS DECIMAL(18,9)) AS balance,
       CAST(round(coalesce(p.balance, 0), 2) + coalesce(ne.se, 0) + coalesce(ns.sa, 0) AS DECIMAL(18,9)) AS strict_balance,
       CAST(coalesce(po.a, 0) AS DECIMAL(18,9)) AS unrefunded
FROM publishers p LEFT JOIN ks ON ks.id = p.id LEFT JOIN ne ON ne.id = p.id LEFT JOIN ns ON ns.id = p.id
LEFT JOIN rl ON rl.id = p.id LEFT JOIN po ON po.id = p.id
"""
