"""Ledgers and running totals derived from priced clicks.

Nothing is incremented in place: counters and balances are recomputed from the
stored snapshot plus the new ledger rows, so replaying a batch cannot pay twice.
Per-link and per-publisher sums are partial aggregates (map-side combine), which
keeps a hot link or publisher to one row per partition in the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.sources.schemas import MONEY

REFERRAL_RATE = Decimal("0.1")  # the referrer's cut of the publisher share, paid on top


def link_deltas(clicks: DataFrame) -> DataFrame:
    """Per link: new clicks, their earnings and the latest click time (``link_id, n, earnings, last``).

    Deltas of several batches combine exactly by summing ``n`` and ``earnings``
    and taking the latest ``last``.
    """
    return clicks.groupBy("link_id").agg(F.count(F.lit(1)).alias("n"), F.sum("earnings").cast(MONEY).alias("earnings"),
                                         F.max("clicked_at").alias("last"))


def combine_link_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("link_id").agg(F.sum("n").alias("n"), F.sum("earnings").cast(MONEY).alias("earnings"),
                                         F.max("last").alias("last"))


def apply_link_deltas(links: DataFrame, deltas: DataFrame) -> DataFrame:
    """Stored lifetime counters plus one combined delta per link."""
    new = deltas.select("link_id", F.col("n").alias("_n"), F.col("earnings").alias("_e"), F.col("last").alias("_last"))
    joined = links.select("id", "clicks", "unique_clicks", "earnings", "last_clicked_at").join(
        new, F.col("id") == F.col("link_id"), "left")
    has_new = F.col("link_id").isNotNull()
    return joined.select(
        "id",
        F.when(has_new, F.coalesce(F.col("clicks"), F.lit(0)) + F.col("_n")).otherwise(F.col("clicks"))
        .cast("bigint").alias("clicks"),
        "unique_clicks",
        F.when(has_new, F.coalesce(F.col("earnings"), F.lit(0)) + F.col("_e")).otherwise(F.col("earnings"))
        .cast(MONEY).alias("earnings"),
        F.greatest(F.col("last_clicked_at"), F.col("_last")).alias("last_clicked_at"),
    )


def link_counters(links: DataFrame, clicks: DataFrame) -> DataFrame:
    """Stored lifetime counters plus the new clicks of each link."""
    return apply_link_deltas(links, link_deltas(clicks))


def platform_shares(clicks: DataFrame) -> DataFrame:
    """The platform's ledger row per click; ``clicks`` must carry the link's ``short_code``."""
    owner = F.coalesce(F.col("user_id").cast("string"), F.lit("null"))
    return clicks.select(
        "request_id", F.lit("click").alias("source"), F.col("platform_share").alias("amount"),
        F.concat(F.lit("Link: "), F.coalesce(F.col("short_code"), F.lit("")), F.lit(", User: "), owner)
        .alias("details"),
        F.col("clicked_at").alias("earned_at"))


def referral_commissions(clicks: DataFrame, publishers: DataFrame) -> DataFrame:
    """10% of the publisher share to the owner's referrer, one hop only, on top of the share."""
    existing = publishers.select(F.col("id").alias("referred_by"))
    referred = (publishers.filter(F.col("referred_by").isNotNull())
                .select(F.col("id").alias("user_id"), "referred_by")
                .join(existing, "referred_by", "left_semi"))
    return clicks.join(referred, "user_id").select(
        "request_id", F.col("referred_by").alias("referrer_id"), F.col("user_id").alias("referred_id"),
        (F.col("earnings") * F.lit(REFERRAL_RATE)).cast(MONEY).alias("amount"),
        F.col("clicked_at").alias("created_at"))


def balance_deltas(clicks: DataFrame, commissions: DataFrame) -> DataFrame:
    """Per publisher: new click earnings as owner and new commission as referrer (``id, earned, commission``)."""
    earned = clicks.filter(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("id")).agg(
        F.sum("earnings").cast(MONEY).alias("earned"), F.lit(0).cast(MONEY).alias("commission"))
    paid = commissions.groupBy(F.col("referrer_id").alias("id")).agg(
        F.lit(0).cast(MONEY).alias("earned"), F.sum("amount").cast(MONEY).alias("commission"))
    return combine_balance_deltas(earned.unionByName(paid))


def combine_balance_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("id").agg(F.sum("earned").cast(MONEY).alias("earned"),
                                    F.sum("commission").cast(MONEY).alias("commission"))


def apply_balance_deltas(publishers: DataFrame, deltas: DataFrame) -> DataFrame:
    """Opening balance plus one combined delta per publisher."""
    joined = publishers.select("id", "balance").join(
        deltas.select("id", F.col("earned").alias("_earned"), F.col("commission").alias("_commission")), "id", "left")
    earned_c = F.coalesce(F.col("_earned"), F.lit(0)).cast(MONEY)
    comm_c = F.coalesce(F.col("_commission"), F.lit(0)).cast(MONEY)
    return joined.select(
        "id", earned_c.alias("earned"), comm_c.alias("commission"),
        (F.coalesce(F.col("balance"), F.lit(0)) + earned_c + comm_c).cast(MONEY).alias("balance"))


def publisher_balances(publishers: DataFrame, clicks: DataFrame, commissions: DataFrame) -> DataFrame:
    """Opening balance plus new click earnings (as owner) and new commissions (as referrer)."""
    return apply_balance_deltas(publishers, balance_deltas(clicks, commissions))


DETAILS_CODE = r"^Link: (.*), User: "


def ledger_reconciliation(links: DataFrame, views: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per link: stored counters against the click history and the platform ledger."""
    seen = views.filter(F.col("link_id").isNotNull()).groupBy(F.col("link_id").alias("id")).agg(
        F.count(F.lit(1)).alias("view_count"), F.sum("earnings").alias("_ve"))
    posted = (ledger.filter((F.col("source") == "click") & F.col("details").rlike(DETAILS_CODE))
              .groupBy(F.regexp_extract("details", r"(?s)" + DETAILS_CODE, 1).alias("short_code"))
              .agg(F.sum("amount").alias("_pa")))
    joined = (links.select("id", "short_code", "clicks", "earnings")
              .join(seen, "id", "left").join(posted, "short_code", "left"))
    stored_clicks = F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint")
    view_count = F.coalesce(F.col("view_count"), F.lit(0)).cast("bigint")
    stored_e = F.coalesce(F.col("earnings"), F.lit(0)).cast(MONEY)
    view_e = F.coalesce(F.col("_ve"), F.lit(0)).cast(MONEY)
    out = joined.select(
        "id", stored_clicks.alias("stored_clicks"), view_count.alias("view_count"),
        (stored_clicks - view_count).alias("clicks_gap"), stored_e.alias("stored_earnings"),
        view_e.alias("view_earnings"), (stored_e - view_e).cast(MONEY).alias("earnings_gap"),
        F.coalesce(F.col("_pa"), F.lit(0)).cast(MONEY).alias("platform_amount"))
    return out.withColumn("consistent", (F.col("clicks_gap") == 0) & (F.col("earnings_gap") == 0))


def unique_visitors(hits: DataFrame) -> DataFrame:
    """Distinct non-NULL visitors per resolved link.

    Each (link, visitor) pair is reduced to one row first, so a hot link is
    spread over its visitors and no link needs a sketch.
    """
    pairs = hits.filter(F.col("link_id").isNotNull()).select("link_id", "visitor_id").distinct()
    return pairs.groupBy("link_id").agg(F.count("visitor_id").alias("unique_visitors"))
