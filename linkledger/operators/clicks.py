"""The click pipeline: raw redirect hits to priced clicks.

    hits -> resolve (link by exact code, custom-domain flag)
         -> gate (not_found / hidden / expired / password_required / ok)
         -> grants (password unlocks within five minutes)
         -> labels (device, browser, OS) -> country (IPv4 ranges) -> price

Each stage adds columns to the hit rows; the public functions select the
columns a caller asks for.  Shuffles: one on ``request_id`` to drop repeated
hits (after it every stage runs spread over the shuffle partitions), one on
``short_code`` to find the link (a hot code is split by adaptive skew-join
handling), a small one for the owner's domains; the IP ranges, the rate card
and the password grants are broadcast only after a size check.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions import json_body as J
from linkledger.functions.agents import classify_column, normalized
from linkledger.functions.ipv4 import ipv4_number
from linkledger.operators.sizing import at_most, broadcast_if_small
from linkledger.sources.schemas import MONEY, RATE

PUBLISHER_SHARE = Decimal("0.0007")  # 70% of rate / 1000
PLATFORM_SHARE = Decimal("0.0003")   # 30% of rate / 1000
FALLBACK_RATE = Decimal("0.01")      # used when neither the country nor DEFAULT has a usable rate
GRANT_WINDOW = "INTERVAL 5 MINUTES"
# one /16 bucket per 65,536 addresses: at most 65,536 buckets plus one per range
MAX_GEO_BUCKETS = 1_000_000
MAX_RATE_ROWS = 100_000
# successful password unlocks broadcast into the admission check up to this many
MAX_GRANT_ROWS = 2_000_000

CLICK_COLUMNS = ["request_id", "link_id", "user_id", "ip", "country", "device_type", "browser", "os", "referrer",
                 "earnings", "platform_share", "clicked_at"]


def distinct_hits(requests: DataFrame) -> DataFrame:
    """Each request id once (repeats are exact copies).

    The hits are hash-partitioned by request id first: repeats are rare, so a
    map-side partial de-duplication would cost a sort of every hit and save
    almost nothing, while after the exchange every later stage of the pipeline
    runs spread over all shuffle partitions.
    """
    return requests.repartition("request_id").dropDuplicates(["request_id"])


def links_by_code(links: DataFrame) -> DataFrame:
    """One link per exact short code (the lowest id if a code repeats).

    Only repeated codes are aggregated.  Adaptive execution splits a join at a hot
    code only if both sides were shuffled for that join.  The repeated codes are
    therefore taken out by the reversed code, which leaves no partitioning that
    the next join could reuse.
    """
    coded = links.filter(F.col("short_code").isNotNull()).select(
        "short_code", F.struct("id", "user_id", "is_hidden", "expires_at", "password").alias("l"))
    repeated = coded.groupBy("short_code").agg(F.count(F.lit(1)).alias("_n"), F.min("l").alias("l")).filter("_n > 1")
    backwards = repeated.select(F.reverse("short_code").alias("_code"))
    once = coded.withColumn("_code", F.reverse("short_code")).join(backwards, "_code", "left_anti").drop("_code")
    return once.unionByName(repeated.drop("_n")).select(
        "short_code", F.col("l.id").alias("link_id"), F.col("l.user_id").alias("owner_id"),
        F.col("l.is_hidden").alias("is_hidden"), F.col("l.expires_at").alias("expires_at"),
        F.col("l.password").alias("link_password"))


def resolve(hits: DataFrame, links: DataFrame, domains: DataFrame) -> DataFrame:
    """Attach the link found by exact, case-sensitive code and the custom-domain flag.

    The host never changes which link is found; it only tells whether the hit
    came through a verified domain of the link's owner.
    """
    found = hits.join(links_by_code(links), "short_code", "left")
    verified = (domains.filter(F.col("is_verified") == F.lit(True))
                .select(F.col("domain").alias("host"), F.col("user_id").alias("owner_id"))
                .dropDuplicates().withColumn("_domain_match", F.lit(True)))
    flagged = found.join(verified, ["host", "owner_id"], "left")
    return flagged.withColumn("via_custom_domain", F.coalesce(F.col("_domain_match"), F.lit(False))).drop(
        "_domain_match")


def gate(resolved: DataFrame, check_password: bool = True) -> DataFrame:
    """The first verdict that applies; without ``check_password`` protected links are ``ok``."""
    verdict = (
        F.when(F.col("link_id").isNull(), "not_found")
        .when(F.col("is_hidden") == F.lit(True), "hidden")
        .when(F.col("expires_at").isNotNull() & (F.col("expires_at") < F.col("ts")), "expired"))
    if check_password:
        verdict = verdict.when(F.col("link_password").isNotNull() & (F.col("link_password") != ""),
                               "password_required")
    return resolved.withColumn("verdict", verdict.otherwise("ok"))


def unlock_calls(calls: DataFrame) -> DataFrame:
    """Password unlock attempts ``POST /<code>/access`` that carry a visitor cookie."""
    return calls.filter((F.col("method") == "POST") & F.col("path").rlike(r"^/.+/access\z")
                        & F.col("visitor_id").isNotNull())


def access_grants(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Successful password unlocks: (visitor_id, link_id, ts) from ``POST /<code>/access``.

    Each attempt names one code and a code finds at most one link, so there are
    never more grants than ``unlock_calls`` rows.
    """
    unlocks = unlock_calls(calls)
    body = J.parse("body")
    tried = unlocks.select(
        "visitor_id", "ts", F.regexp_extract("path", r"^/(.+)/access\z", 1).alias("short_code"),
        J.string_field(body, "password").alias("given"))
    protected = links_by_code(links).filter(
        F.col("link_password").isNotNull() & (F.col("link_password") != ""))
    ok = tried.join(protected, "short_code").filter(F.col("given") == F.col("link_password"))
    return ok.select("visitor_id", "link_id", F.col("ts").alias("grant_ts"))


def apply_grants(gated: DataFrame, grants: DataFrame, max_broadcast: int = MAX_GRANT_ROWS,
                 bound_by: DataFrame | None = None) -> DataFrame:
    """Add ``admitted``: ok hits, plus protected hits unlocked by the same visitor in the last 5 minutes.

    When the grants are proven small they are broadcast into an existence
    join, which flags each hit in a single pass with no shuffle of the hits.
    Otherwise only the protected hits are joined to the grants, and the
    granted request ids are joined back.  ``bound_by``, a frame with at least
    as many rows as there are grants, makes the size check cheaper.
    """
    g = grants.select(F.col("visitor_id").alias("_gv"), F.col("link_id").alias("_gl"), F.col("grant_ts").alias("_gt"))
    if at_most(grants if bound_by is None else bound_by, max_broadcast):
        # the hit columns the check refers to get names the grants plan cannot resolve on its own side
        hits = gated.withColumns({"_hv": F.col("visitor_id"), "_hl": F.col("link_id"), "_ht": F.col("ts")})
        unlocked = F.broadcast(g).where(
            (F.col("_gv") == F.col("_hv").outer()) & (F.col("_gl") == F.col("_hl").outer())
            & (F.col("_gt") <= F.col("_ht").outer())
            & (F.col("_ht").outer() < F.col("_gt") + F.expr(GRANT_WINDOW))).exists()
        admitted = (F.col("verdict") == "ok") | ((F.col("verdict") == "password_required") & unlocked)
        return hits.withColumn("admitted", F.coalesce(admitted, F.lit(False))).drop("_hv", "_hl", "_ht")
    protected = gated.filter(F.col("verdict") == "password_required")
    cond = ((protected["visitor_id"] == g["_gv"]) & (protected["link_id"] == g["_gl"])
            & (g["_gt"] <= protected["ts"]) & (protected["ts"] < g["_gt"] + F.expr(GRANT_WINDOW)))
    unlocked_ids = protected.join(g, cond, "left_semi").select("request_id").withColumn("_granted", F.lit(True))
    out = gated.join(unlocked_ids, "request_id", "left")
    admitted = (F.col("verdict") == "ok") | ((F.col("verdict") == "password_required")
                                             & F.coalesce(F.col("_granted"), F.lit(False)))
    return out.withColumn("admitted", admitted).drop("_granted")


def label_agents(df: DataFrame, agent_col: str = "user_agent") -> DataFrame:
    device, browser, os_ = classify_column("_agent")
    labelled = df.withColumn("_agent", normalized(F.col(agent_col)))
    return labelled.withColumns({"device_type": device, "browser": browser, "os": os_}).drop("_agent")


def geo_buckets(ranges: DataFrame) -> DataFrame:
    """IP ranges keyed by every /16 bucket they touch, for an equi-join plus a range test."""
    return ranges.select(
        F.explode(F.sequence(F.shiftright("ip_from", 16), F.shiftright("ip_to", 16))).alias("_bucket"),
        F.col("ip_from").alias("_from"), F.col("ip_to").alias("_to"), F.col("country").alias("_geo_country"))


def locate(df: DataFrame, ranges: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Add ``country`` from the range holding the IPv4 number; NULL for anything else."""
    # ranges do not overlap, so together they touch at most one /16 bucket each plus all 65,536
    buckets = broadcast_if_small(geo_buckets(ranges), MAX_GEO_BUCKETS, bound_by=ranges,
                                 bound_rows=MAX_GEO_BUCKETS - 65_536)
    numbered = df.withColumn("_ipnum", ipv4_number(F.col(ip_col))).withColumn(
        "_bucket", F.shiftright("_ipnum", 16))
    cond = ((numbered["_bucket"] == buckets["_bucket"]) & (buckets["_from"] <= numbered["_ipnum"])
            & (numbered["_ipnum"] <= buckets["_to"]))
    joined = numbered.join(buckets, cond, "left")
    return joined.withColumn("country", F.col("_geo_country")).drop(
        "_ipnum", "_bucket", "_from", "_to", "_geo_country")


def usable_rates(rates: DataFrame) -> DataFrame:
    """Active, non-zero rates, one per exact country code (lowest id on a repeat)."""
    live = rates.filter((F.col("is_active") == F.lit(True)) & (F.col("rate") != 0) & F.col("rate").isNotNull())
    return live.groupBy("country_code").agg(F.min_by("rate", "id").alias("_rate"))


def price(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate``, ``earnings`` (70% of rate/1000) and ``platform_share`` (30%).

    Rate: the country's usable rate, else the usable ``DEFAULT`` rate, else 0.01.
    Products of exact decimals, so the two shares always sum to rate / 1000.
    """
    usable = usable_rates(rates)
    default_rate = usable.filter(F.col("country_code") == "DEFAULT").select(F.max("_rate")).scalar()
    by_country = broadcast_if_small(usable.withColumnRenamed("country_code", "_code"), MAX_RATE_ROWS,
                                    bound_by=rates, bound_rows=MAX_RATE_ROWS)
    joined = df.join(by_country, df["country"] == by_country["_code"], "left")
    rate = F.coalesce(F.col("_rate"), default_rate, F.lit(FALLBACK_RATE)).cast(RATE)
    return (joined.withColumn("rate", rate).drop("_rate", "_code")
            .withColumn("earnings", (F.col("rate") * F.lit(PUBLISHER_SHARE)).cast(MONEY))
            .withColumn("platform_share", (F.col("rate") * F.lit(PLATFORM_SHARE)).cast(MONEY)))


def decide_hits(requests: DataFrame, links: DataFrame, domains: DataFrame, calls: DataFrame) -> DataFrame:
    """Distinct hits with their link, verdict and ``admitted`` flag."""
    gated = gate(resolve(distinct_hits(requests), links, domains))
    return apply_grants(gated, access_grants(calls, links), bound_by=unlock_calls(calls))


def build_views(requests: DataFrame, links: DataFrame, domains: DataFrame, calls: DataFrame,
                rates: DataFrame, ranges: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One priced click per admitted hit; the owner earns even when inactive.

    ``keep`` names further columns of the hit to carry along.
    """
    admitted = decide_hits(requests, links, domains, calls).filter(F.col("admitted"))
    priced = price(locate(label_agents(admitted), ranges), rates)
    cols = [
        "request_id", "link_id", F.col("owner_id").alias("user_id"), "ip", "country", "device_type", "browser",
        "os", F.coalesce(F.col("referrer"), F.lit("")).alias("referrer"), "earnings", "platform_share",
        F.col("ts").alias("clicked_at")]
    return priced.select(*cols, *keep)
