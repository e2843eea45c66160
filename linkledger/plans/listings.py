"""Searches and paged lists.

Global pages are ``orderBy().limit(last)`` (a bounded ``TakeOrderedAndProject``)
numbered afterwards; per-publisher pages use a bounded ``row_number`` so each
group forwards at most one page worth of rows.  Totals come from a separate,
partially aggregated count: a scalar subquery for global lists, a join on the
owner key for per-owner lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.functions.frames import page, page_per, with_group_total
from linkledger.functions.text import contains_ci
from linkledger.plans.links import BASE_URL, short_url
from linkledger.sources.tables import load_tables


def _paged_with_total(matches: DataFrame, order, page_no, limit, default_limit, columns) -> DataFrame:
    rows = page(matches, order, page_no, limit, default_limit)
    total = matches.select(F.count(F.lit(1))).scalar()
    return rows.select(F.col("position").cast("int").alias("position"), *columns, total.alias("total"))


def search_users(publishers: DataFrame, search: str | None = "", page_no: int = 1, limit: int = 20) -> DataFrame:
    """Publishers whose username or email contains ``search`` (wildcards allowed), highest id first."""
    matches = publishers.filter(contains_ci(F.col("username"), search) | contains_ci(F.col("email"), search))
    cols = ["id", "username", "email", "is_active", "is_premium", "balance", "total_withdrawn", "created_at",
            "last_active"]
    return _paged_with_total(matches, [F.col("id").desc()], page_no, limit, 20, cols)


SEARCH_USERS_SQL = """
WITH m AS (SELECT * FROM publishers WHERE username ILIKE '%%' OR email ILIKE '%%')
SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS position, id, username, email, is_active,
       is_premium, balance, total_withdrawn, created_at, last_active, (SELECT count(*) FROM m) AS total
FROM m ORDER BY id DESC LIMIT 20
"""


def search_users_job(spark: SparkSession, location: str, search: str = "", page_no: int = 1,
                     limit: int = 20) -> DataFrame:
    return search_users(load_tables(spark, location).publishers, search, page_no, limit)


def list_payouts(payouts: DataFrame, publishers: DataFrame, status: str | None = "all", page_no: int = 1,
                 limit: int = 20) -> DataFrame:
    """Payouts with requester name and email, newest first; ``all`` means no status filter."""
    chosen = payouts if status in (None, "", "all") else payouts.filter(F.col("status") == status)
    matches = chosen.join(publishers.select(F.col("id").alias("user_id"), "username", "email"), "user_id")
    cols = ["id", "user_id", "amount", "method", "account_details", "status", "created_at", "processed_at",
            "username", "email"]
    return _paged_with_total(matches, [F.col("created_at").desc(), F.col("id").desc()], page_no, limit, 20, cols)


LIST_PAYOUTS_SQL = """
WITH m AS (SELECT w.*, p.username, p.email FROM payouts w JOIN publishers p ON p.id = w.user_id)
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS position, id, user_id, amount,
       method, account_details, status, created_at, processed_at, username, email,
       (SELECT count(*) FROM m) AS total
FROM m ORDER BY created_at DESC, id DESC LIMIT 20
"""


def list_payouts_job(spark: SparkSession, location: str, status: str = "all", page_no: int = 1,
                     limit: int = 20) -> DataFrame:
    t = load_tables(spark, location)
    return list_payouts(t.payouts, t.publishers, status, page_no, limit)


def search_links(links: DataFrame, publishers: DataFrame, search: str | None = "", page_no: int = 1,
                 limit: int = 20) -> DataFrame:
    """Links with their owner matched on URL, code, owner name or email; newest first."""
    joined = links.join(publishers.select(F.col("id").alias("user_id"), "username", "email"), "user_id")
    cond = (contains_ci(F.col("original_url"), search) | contains_ci(F.col("short_code"), search)
            | contains_ci(F.col("username"), search) | contains_ci(F.col("email"), search))
    cols = ["id", "user_id", "original_url", "short_code", "title", "clicks", "earnings", "is_hidden",
            "created_at", "username", "email"]
    return _paged_with_total(joined.filter(cond), [F.col("created_at").desc(), F.col("id").desc()],
                             page_no, limit, 20, cols)


SEARCH_LINKS_SQL = """
WITH m AS (
  SELECT l.*, p.username, p.email FROM short_links l JOIN publishers p ON p.id = l.user_id
  WHERE l.original_url ILIKE '%%' OR l.short_code ILIKE '%%' OR p.username ILIKE '%%' OR p.email ILIKE '%%')
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS position, id, user_id,
       original_url, short_code, title, clicks, earnings, is_hidden, created_at, username, email,
       (SELECT count(*) FROM m) AS total
FROM m ORDER BY created_at DESC, id DESC LIMIT 20
"""


def search_links_job(spark: SparkSession, location: str, search: str = "", page_no: int = 1,
                     limit: int = 20) -> DataFrame:
    t = load_tables(spark, location)
    return search_links(t.short_links, t.publishers, search, page_no, limit)


def list_views(views: DataFrame, links: DataFrame, publishers: DataFrame, link_id: int | None = None,
               page_no: int = 1, limit: int = 20) -> DataFrame:
    """Clicks with link code, URL and owner, newest first.

    The total counts the filtered clicks before the joins, as the source did,
    so it can exceed the number of rows that can be listed.
    """
    chosen = views if link_id is None else views.filter(F.col("link_id") == F.lit(int(link_id)))
    joined = (chosen.select("id", "link_id", "clicked_at", "country", "device_type", "earnings")
              .join(links.select(F.col("id").alias("link_id"), "short_code", "original_url",
                                 F.col("user_id").alias("owner_id")), "link_id")
              .join(publishers.select(F.col("id").alias("owner_id"), "username"), "owner_id"))
    rows = page(joined, [F.col("clicked_at").desc(), F.col("id").desc()], page_no, limit, 20)
    cols = ["id", "link_id", "clicked_at", "country", "device_type", "earnings", "short_code", "original_url",
            "username"]
    return rows.select(F.col("position").cast("int").alias("position"), *cols,
                       chosen.select(F.count(F.lit(1))).scalar().alias("total"))


LIST_VIEWS_SQL = """
WITH m AS (
  SELECT c.id, c.link_id, c.clicked_at, c.country, c.device_type, c.earnings, l.short_code, l.original_url,
         p.username
  FROM link_views c JOIN short_links l ON l.id = c.link_id JOIN publishers p ON p.id = l.user_id)
SELECT CAST(row_number() OVER (ORDER BY clicked_at DESC, id DESC) AS INTEGER) AS position, *,
       (SELECT count(*) FROM link_views) AS total
FROM m ORDER BY clicked_at DESC, id DESC LIMIT 20
"""


def list_views_job(spark: SparkSession, location: str, link_id: int | None = None, page_no: int = 1,
                   limit: int = 20) -> DataFrame:
    t = load_tables(spark, location)
    return list_views(t.link_views, t.short_links, t.publishers, link_id, page_no, limit)


def publisher_links(links: DataFrame, search: str | None = "", hidden: bool | None = None, page_no: int = 1,
                    limit: int = 10, base_url: str = BASE_URL) -> DataFrame:
    """Every publisher's own link list: one page per owner, newest first, with the owner's match total."""
    owned = links.filter(F.col("user_id").isNotNull())
    if hidden is not None:
        owned = owned.filter(F.col("is_hidden") == F.lit(bool(hidden)))
    if search:
        owned = owned.filter(contains_ci(F.col("original_url"), search) | contains_ci(F.col("short_code"), search)
                             | contains_ci(F.col("alias"), search) | contains_ci(F.col("title"), search))
    rows = page_per(owned, ["user_id"], [F.col("created_at").desc(), F.col("id").desc()], page_no, limit, 10)
    rows = with_group_total(rows, owned, ["user_id"])
    return rows.select(
        "user_id", F.col("position").cast("int").alias("position"), "id", "short_code", "original_url", "title",
        "clicks", "earnings", "is_hidden", "created_at", F.col("password").isNotNull().alias("has_password"),
        short_url(base_url, F.col("short_code")).alias("short_url"), "total")


PUBLISHER_LINKS_SQL = """
WITH m AS (SELECT * FROM short_links WHERE user_id IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS INTEGER) AS position,
             count(*) OVER (PARTITION BY user_id) AS total FROM m)
SELECT user_id, position, id, short_code, original_url, title, clicks, earnings, is_hidden, created_at,
       password IS NOT NULL AS has_password, 'https://lnk.example/' || short_code AS short_url, total
FROM r WHERE position <= 10
"""


def publisher_links_job(spark: SparkSession, location: str, search: str = "", hidden: bool | None = None,
                        page_no: int = 1, limit: int = 10) -> DataFrame:
    return publisher_links(load_tables(spark, location).short_links, search, hidden, page_no, limit)


PAYOUT_COLUMNS = ["id", "amount", "method", "account_details", "status", "created_at", "processed_at"]


def payment_history(payouts: DataFrame, page_no: int = 1, limit: int = 10) -> DataFrame:
    """Every publisher's own withdrawals, newest first, one page each, with the publisher's total."""
    own = payouts.filter(F.col("user_id").isNotNull())
    rows = page_per(own, ["user_id"], [F.col("created_at").desc(), F.col("id").desc()], page_no, limit, 10)
    rows = with_group_total(rows, own, ["user_id"])
    return rows.select("user_id", F.col("position").cast("int").alias("position"), *PAYOUT_COLUMNS, "total")


PAYMENT_HISTORY_SQL = """
WITH r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS INTEGER) AS position,
         count(*) OVER (PARTITION BY user_id) AS total
  FROM payouts WHERE user_id IS NOT NULL)
SELECT user_id, position, id, amount, method, account_details, status, created_at, processed_at, total
FROM r WHERE position <= 10
"""


def payment_history_job(spark: SparkSession, location: str, page_no: int = 1, limit: int = 10) -> DataFrame:
    return payment_history(load_tables(spark, location).payouts, page_no, limit)
