"""Jobs over raw redirect traffic: each pipeline stage as its own report, the
priced clicks, their ledgers and totals, and audits of the stored history.

Every job reads the whole redirect log; stage reports expose one row per
distinct request id so a stage can be inspected on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.operators import clicks as C
from linkledger.operators import ledgers as G
from linkledger.sources.tables import load_tables

# Shared CTEs for the reference SQL of the pipeline stages.
HITS_SQL = """
hits AS (SELECT DISTINCT * FROM redirect_log),
codes AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY short_code ORDER BY id) AS rn
                 FROM short_links WHERE short_code IS NOT NULL) WHERE rn = 1),
resolved AS (
  SELECT h.*, c.id AS link_id, c.user_id AS owner_id, c.is_hidden, c.expires_at, c.password AS link_password,
         coalesce(EXISTS (SELECT 1 FROM owned_domains d
                          WHERE d.is_verified AND d.domain = h.host AND d.user_id = c.user_id), false)
           AS via_custom_domain
  FROM hits h LEFT JOIN codes c ON c.short_code = h.short_code),
gated AS (
  SELECT *, CASE WHEN link_id IS NULL THEN 'not_found'
                 WHEN is_hidden THEN 'hidden'
                 WHEN expires_at IS NOT NULL AND expires_at < ts THEN 'expired'
                 WHEN link_password IS NOT NULL AND link_password <> '' THEN 'password_required'
                 ELSE 'ok' END AS verdict
  FROM resolved),
tries AS (
  SELECT visitor_id, ts, regexp_extract(path, '^/(.+)/access$', 1) AS code,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.password') = 'VARCHAR'
              THEN json_extract_string(body, '$.password') END AS given
  FROM api_calls
  WHERE method = 'POST' AND regexp_matches(path, '^/.+/access$') AND visitor_id IS NOT NULL),
grants AS (
  SELECT t.visitor_id, c.id AS link_id, t.ts AS grant_ts
  FROM tries t JOIN codes c ON c.short_code = t.code
  WHERE c.password IS NOT NULL AND c.password <> '' AND t.given = c.password),
decided AS (
  SELECT g.*, g.verdict = 'ok' OR (g.verdict = 'password_required' AND EXISTS (
           SELECT 1 FROM grants x WHERE x.visitor_id = g.visitor_id AND x.link_id = g.link_id
             AND x.grant_ts <= g.ts AND g.ts < x.grant_ts + INTERVAL 5 MINUTE)) AS admitted
  FROM gated g)
"""

LABELS_SQL = """
labelled AS (
  SELECT *, lower(trim(user_agent)) AS ua_l FROM hits),
labels AS (
  SELECT request_id,
    CASE WHEN ua_l IS NULL OR ua_l = '' THEN 'Unknown'
         WHEN ua_l LIKE '%mobile%' OR ua_l LIKE '%android%' OR ua_l LIKE '%iphone%' OR ua_l LIKE '%ipad%'
              OR ua_l LIKE '%ipod%' THEN 'Mobile'
         WHEN ua_l LIKE '%tablet%' THEN 'Tablet' ELSE 'Desktop' END AS device_type,
    CASE WHEN ua_l IS NULL OR ua_l = '' THEN 'Unknown'
         WHEN ua_l LIKE '%chrome%' THEN 'Chrome' WHEN ua_l LIKE '%firefox%' THEN 'Firefox'
         WHEN ua_l LIKE '%safari%' THEN 'Safari' WHEN ua_l LIKE '%edge%' THEN 'Edge'
         WHEN ua_l LIKE '%opera%' OR ua_l LIKE '%opr%' THEN 'Opera' ELSE 'Unknown' END AS browser,
    CASE WHEN ua_l IS NULL OR ua_l = '' THEN 'Unknown'
         WHEN ua_l LIKE '%windows%' THEN 'Windows'
         WHEN ua_l LIKE '%macintosh%' OR ua_l LIKE '%mac os x%' THEN 'MacOS'
         WHEN ua_l LIKE '%linux%' THEN 'Linux' WHEN ua_l LIKE '%android%' THEN 'Android'
         WHEN ua_l LIKE '%iphone%' OR ua_l LIKE '%ipad%' OR ua_l LIKE '%ipod%' THEN 'iOS'
         ELSE 'Unknown' END AS os
  FROM labelled)
"""

GEO_SQL = r"""
ipparts AS (
  SELECT request_id,
    CASE WHEN regexp_matches(ip, '^(?i:::ffff:)?([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z')
         THEN [CAST(regexp_extract(ip, '^(?i:::ffff:)?([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z', 1) AS BIGINT),
               CAST(regexp_extract(ip, '^(?i:::ffff:)?([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z', 2) AS BIGINT),
               CAST(regexp_extract(ip, '^(?i:::ffff:)?([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z', 3) AS BIGINT),
               CAST(regexp_extract(ip, '^(?i:::ffff:)?([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z', 4) AS BIGINT)]
    END AS p
  FROM hits),
ipnum AS (
  SELECT request_id, CASE WHEN p[1] <= 255 AND p[2] <= 255 AND p[3] <= 255 AND p[4] <= 255
                          THEN p[1] * 16777216 + p[2] * 65536 + p[3] * 256 + p[4] END AS n
  FROM ipparts),
located AS (
  SELECT i.request_id, g.country FROM ipnum i LEFT JOIN geo_ranges g ON i.n BETWEEN g.ip_from AND g.ip_to),
rates AS (SELECT country_code, arg_min(rate, id) AS rate FROM rate_card WHERE is_active AND rate <> 0 GROUP BY 1),
priced AS (
  SELECT l.request_id, l.country,
         CAST(coalesce(r.rate, (SELECT max(rate) FROM rates WHERE country_code = 'DEFAULT'), 0.01) AS DECIMAL(10,4)) AS rate
  FROM located l LEFT JOIN rates r ON r.country_code = l.country)
"""

VIEWS_SQL = """
views AS (
  SELECT d.request_id, d.link_id, d.owner_id AS user_id, d.ip, p.country, b.device_type, b.browser, b.os,
         coalesce(d.referrer, '') AS referrer, CAST(p.rate * 0.0007 AS DECIMAL(18,9)) AS earnings,
         CAST(p.rate * 0.0003 AS DECIMAL(18,9)) AS platform_share, d.ts AS clicked_at, d.short_code
  FROM decided d JOIN priced p USING (request_id) JOIN labels b USING (request_id)
  WHERE d.admitted)
"""

ALL_CTES = "WITH " + ",".join([HITS_SQL, LABELS_SQL, GEO_SQL, VIEWS_SQL])


def _t(spark, location):
    return load_tables(spark, location)


def resolve_links_job(spark: SparkSession, location: str) -> DataFrame:
    """Link found for each hit by exact code, and whether the host was the owner's verified domain."""
    t = _t(spark, location)
    return C.resolve(C.distinct_hits(t.redirect_log), t.short_links, t.owned_domains).select(
        "request_id", "link_id", "via_custom_domain")


RESOLVE_LINKS_SQL = "WITH " + HITS_SQL + "SELECT request_id, link_id, via_custom_domain FROM resolved"


def gate_requests_job(spark: SparkSession, location: str, check_password: bool = True) -> DataFrame:
    """Verdict per hit; ``check_password=False`` is the resolve check that skips the password test."""
    t = _t(spark, location)
    resolved = C.resolve(C.distinct_hits(t.redirect_log), t.short_links, t.owned_domains)
    return C.gate(resolved, check_password).select("request_id", "link_id", "verdict")


GATE_REQUESTS_SQL = "WITH " + HITS_SQL + "SELECT request_id, link_id, verdict FROM gated"


def apply_grants_job(spark: SparkSession, location: str) -> DataFrame:
    """Password-protected hits with whether a recent unlock admits them."""
    t = _t(spark, location)
    decided = C.decide_hits(t.redirect_log, t.short_links, t.owned_domains, t.api_calls)
    return decided.filter(F.col("verdict") == "password_required").select("request_id", "link_id", "admitted")


APPLY_GRANTS_SQL = ("WITH " + HITS_SQL
                    + "SELECT request_id, link_id, admitted FROM decided WHERE verdict = 'password_required'")


def classify_user_agents_job(spark: SparkSession, location: str) -> DataFrame:
    """Device type, browser and OS of every hit."""
    return C.label_agents(C.distinct_hits(_t(spark, location).redirect_log)).select(
        "request_id", "device_type", "browser", "os")


CLASSIFY_USER_AGENTS_SQL = ("WITH hits AS (SELECT DISTINCT * FROM redirect_log)," + LABELS_SQL
                            + "SELECT request_id, device_type, browser, os FROM labels")


def locate_ips_job(spark: SparkSession, location: str) -> DataFrame:
    """Country of every hit's IPv4 address (NULL when unknown or not IPv4)."""
    t = _t(spark, location)
    return C.locate(C.distinct_hits(t.redirect_log), t.geo_ranges).select("request_id", "country")


LOCATE_IPS_SQL = ("WITH hits AS (SELECT DISTINCT * FROM redirect_log)," + GEO_SQL
                  + "SELECT request_id, country FROM located")


def price_views_job(spark: SparkSession, location: str) -> DataFrame:
    """Rate and the publisher/platform split for every located hit."""
    t = _t(spark, location)
    priced = C.price(C.locate(C.distinct_hits(t.redirect_log), t.geo_ranges), t.rate_card)
    return priced.select("request_id", "country", "rate", "earnings", "platform_share")


PRICE_VIEWS_SQL = ("WITH hits AS (SELECT DISTINCT * FROM redirect_log)," + GEO_SQL
                   + "SELECT request_id, country, rate, CAST(rate * 0.0007 AS DECIMAL(18,9)) AS earnings, "
                     "CAST(rate * 0.0003 AS DECIMAL(18,9)) AS platform_share FROM priced")


def new_views(t, *keep: str) -> DataFrame:
    """The clicks to be stored, with exact shares; ``keep`` names further columns of the hit."""
    return t.payable(C.build_views(t.redirect_log, t.short_links, t.owned_domains, t.api_calls, t.rate_card,
                                   t.geo_ranges, keep=keep))


def build_views_job(spark: SparkSession, location: str) -> DataFrame:
    """One priced click per admitted hit."""
    t = _t(spark, location)
    return t.posted(new_views(t))


CLICK_COLUMNS_SQL = ("request_id, link_id, user_id, ip, country, device_type, browser, os, referrer, earnings, "
                     "platform_share, clicked_at")
BUILD_VIEWS_SQL = ALL_CTES + "SELECT " + CLICK_COLUMNS_SQL + " FROM views"


def link_counters_job(spark: SparkSession, location: str) -> DataFrame:
    """Stored link counters advanced by the newly built clicks."""
    t = _t(spark, location)
    return G.link_counters(t.short_links, t.posted(new_views(t)))


LINK_COUNTERS_SQL = ALL_CTES + """
, n AS (SELECT link_id, count(*) AS n, sum(earnings) AS e, max(clicked_at) AS last FROM views GROUP BY 1)
SELECT l.id,
       CASE WHEN n.link_id IS NULL THEN l.clicks ELSE coalesce(l.clicks, 0) + n.n END AS clicks,
       l.unique_clicks,
       CAST(CASE WHEN n.link_id IS NULL THEN l.earnings ELSE coalesce(l.earnings, 0) + n.e END AS DECIMAL(18,9))
         AS earnings,
       CASE WHEN l.last_clicked_at IS NULL THEN n.last WHEN n.last IS NULL THEN l.last_clicked_at
            ELSE greatest(l.last_clicked_at, n.last) END AS last_clicked_at
FROM short_links l LEFT JOIN n ON n.link_id = l.id
"""


def platform_shares_job(spark: SparkSession, location: str) -> DataFrame:
    """The platform ledger row of every newly built click."""
    t = _t(spark, location)
    return G.platform_shares(t.posted(new_views(t, "short_code")))


PLATFORM_SHARES_SQL = ALL_CTES + """
SELECT request_id, 'click' AS source, platform_share AS amount,
       'Link: ' || short_code || ', User: ' || coalesce(CAST(user_id AS VARCHAR), 'null') AS details,
       clicked_at AS earned_at
FROM views
"""


def referral_commissions_job(spark: SparkSession, location: str) -> DataFrame:
    """The referrer's commission on every new click of a referred owner."""
    t = _t(spark, location)
    return t.posted(G.referral_commissions(new_views(t), t.publishers))


REFERRAL_COMMISSIONS_SQL = ALL_CTES + """
SELECT v.request_id, p.referred_by AS referrer_id, p.id AS referred_id,
       CAST(v.earnings * 0.1 AS DECIMAL(18,9)) AS amount, v.clicked_at AS created_at
FROM views v JOIN publishers p ON p.id = v.user_id
WHERE p.referred_by IS NOT NULL AND p.referred_by IN (SELECT id FROM publishers)
"""


def publisher_balances_job(spark: SparkSession, location: str) -> DataFrame:
    """New balances: opening balance plus new earnings and commissions."""
    t = _t(spark, location)
    views = new_views(t)
    return G.publisher_balances(t.publishers, t.posted(views), t.posted(G.referral_commissions(views, t.publishers)))


PUBLISHER_BALANCES_SQL = ALL_CTES + """
, c AS (SELECT p.referred_by AS referrer_id, CAST(v.earnings * 0.1 AS DECIMAL(18,9)) AS amount
        FROM views v JOIN publishers p ON p.id = v.user_id
        WHERE p.referred_by IS NOT NULL AND p.referred_by IN (SELECT id FROM publishers)),
e AS (SELECT user_id, sum(earnings) AS s FROM views GROUP BY 1),
k AS (SELECT referrer_id, sum(amount) AS s FROM c GROUP BY 1)
SELECT p.id, CAST(coalesce(e.s, 0) AS DECIMAL(18,9)) AS earned, CAST(coalesce(k.s, 0) AS DECIMAL(18,9)) AS commission,
       CAST(coalesce(p.balance, 0) + coalesce(e.s, 0) + coalesce(k.s, 0) AS DECIMAL(18,9)) AS balance
FROM publishers p LEFT JOIN e ON e.user_id = p.id LEFT JOIN k ON k.referrer_id = p.id
"""


def ledger_reconciliation_job(spark: SparkSession, location: str) -> DataFrame:
    """Stored link counters and platform ledger checked against the click history."""
    t = _t(spark, location)
    return G.ledger_reconciliation(t.short_links, t.link_views, t.platform_ledger)


LEDGER_RECONCILIATION_SQL = """
WITH v AS (SELECT link_id, count(*) AS n, sum(earnings) AS e FROM link_views GROUP BY 1),
pl AS (SELECT regexp_extract(details, '^Link: (.*), User: ', 1) AS code, sum(amount) AS a
       FROM platform_ledger WHERE source = 'click' AND regexp_matches(details, '^Link: (.*), User: ') GROUP BY 1),
j AS (
  SELECT l.id, CAST(coalesce(l.clicks, 0) AS BIGINT) AS stored_clicks, CAST(coalesce(v.n, 0) AS BIGINT) AS view_count,
         CAST(coalesce(l.earnings, 0) AS DECIMAL(18,9)) AS stored_earnings,
         CAST(coalesce(v.e, 0) AS DECIMAL(18,9)) AS view_earnings,
         CAST(coalesce(pl.a, 0) AS DECIMAL(18,9)) AS platform_amount
  FROM short_links l LEFT JOIN v ON v.link_id = l.id LEFT JOIN pl ON pl.code = l.short_code)
SELECT id, stored_clicks, view_count, stored_clicks - view_count AS clicks_gap, stored_earnings, view_earnings,
       CAST(stored_earnings - view_earnings AS DECIMAL(18,9)) AS earnings_gap, platform_amount,
       stored_clicks = view_count AND stored_earnings = view_earnings AS consistent
FROM j
"""


def link_unique_visitors_approx_job(spark: SparkSession, location: str) -> DataFrame:
    """Distinct visitors per link, to fill the never-written unique counter."""
    t = _t(spark, location)
    resolved = C.resolve(C.distinct_hits(t.redirect_log), t.short_links, t.owned_domains)
    return G.unique_visitors(resolved)
