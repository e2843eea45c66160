"""Bulk link changes: owner edits, hide/unhide/delete actions, code assignment
and link imports.

Edits and actions are resolved with aggregates instead of replaying requests
one by one: the final value of a field is the value given by the last request
that applies (``max_by`` on request order), and a link is deleted by the first
successful delete that may touch it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkledger.functions import json_body as J
from linkledger.functions.frames import same_rows
from linkledger.functions.requests import calls, new_ids, order_key, path_id
from linkledger.functions.zones import parse_iso_utc
from linkledger.operators.fold import ordered_scan
from linkledger.session import ensure_checkpoint_dir, run_folder
from linkledger.sources.sinks import write_parquet
from linkledger.sources.tables import load_tables

PATCH_FIELDS = ["title", "description", "is_hidden", "password"]


def patches(api_calls: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(final values of edited links, one outcome per edit request)."""
    reqs = calls(api_calls, "PUT", r"^/api/links/[^/]+\z").filter(J.is_object(F.col("v")))
    v = F.col("v")
    typed = reqs.select(
        "call_id", "ts", "user_id", path_id(r"^/api/links/([^/]+)\z").alias("id"),
        J.present(v, "title").alias("has_title"), J.text(v, "title").alias("title"),
        J.present(v, "description").alias("has_description"), J.text(v, "description").alias("description"),
        (J.field_type(v, "is_hidden") == "BOOLEAN").alias("has_is_hidden"), J.boolean(v, "is_hidden").alias("is_hidden"),
        J.present(v, "password").alias("has_password"), J.text(v, "password").alias("password"))
    owners = links.select("id", F.col("user_id").alias("_owner"))
    judged = typed.join(owners, "id", "left").withColumn(
        "applies", F.coalesce(F.col("user_id") == F.col("_owner"), F.lit(False)))
    outcomes = judged.select("call_id", "id", F.when(F.col("_owner").isNull(), "not_found")
                             .when(F.col("applies"), "applied").otherwise("refused").alias("outcome"))
    applying = judged.filter("applies")
    key = order_key()
    aggs = [F.max_by(F.when(F.col(f"has_{f}"), F.struct(F.col(f).alias("x"))), F.when(F.col(f"has_{f}"), key))
            .alias(f"_{f}") for f in PATCH_FIELDS]
    last = applying.groupBy("id").agg(*aggs)
    current = links.select("id", *PATCH_FIELDS).join(last, "id")
    final = current.select(
        "id",
        *[F.when(F.col(f"_{f}").isNotNull(), F.col(f"_{f}.x")).otherwise(F.col(f)).alias(f)
          for f in ["title", "description", "is_hidden"]],
        F.when(F.col("_password").isNotNull(), F.nullif(F.col("_password.x"), F.lit("")))
        .otherwise(F.col("password")).alias("password"))
    return final, outcomes


def link_patches_job(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Apply owner edits; write the new links snapshot and the outcomes; return edited links."""
    t = load_tables(spark, location)
    final, outcomes = patches(t.api_calls, t.short_links)
    target = out or run_folder(spark, "link_patches")
    write_parquet(outcomes, os.path.join(target, "outcomes"))
    edits = final.select("id", *[F.col(f).alias(f"_new_{f}") for f in PATCH_FIELDS], F.lit(True).alias("_hit"))
    snap = t.short_links.join(edits, "id", "left").select(
        *[F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in PATCH_FIELDS else F.col(c)
          for c in t.short_links.columns])
    write_parquet(snap, os.path.join(target, "short_links"))
    return final


LINK_PATCHES_SQL = """
WITH r AS (
  SELECT call_id, ts, user_id, TRY_CAST(regexp_extract(path, '^/api/links/([^/]+)$', 1) AS BIGINT) AS id, body
  FROM api_calls WHERE method = 'PUT' AND regexp_matches(path, '^/api/links/[^/]+$')
    AND json_valid(body) AND json_type(body) = 'OBJECT'),
a AS (SELECT r.* FROM r JOIN short_links l ON l.id = r.id WHERE r.user_id = l.user_id),
f AS (
  SELECT id,
    arg_max(json_extract_string(body, '$.title'), (ts, call_id)) FILTER (WHERE json_type(body, '$.title') NOT IN ('NULL')) AS t,
    count(*) FILTER (WHERE json_type(body, '$.title') NOT IN ('NULL')) AS nt,
    arg_max(json_extract_string(body, '$.description'), (ts, call_id)) FILTER (WHERE json_type(body, '$.description') NOT IN ('NULL')) AS d,
    count(*) FILTER (WHERE json_type(body, '$.description') NOT IN ('NULL')) AS nd,
    arg_max(CAST(json_extract(body, '$.is_hidden') AS BOOLEAN), (ts, call_id)) FILTER (WHERE json_type(body, '$.is_hidden') = 'BOOLEAN') AS h,
    count(*) FILTER (WHERE json_type(body, '$.is_hidden') = 'BOOLEAN') AS nh,
    arg_max(json_extract_string(body, '$.password'), (ts, call_id)) FILTER (WHERE json_type(body, '$.password') NOT IN ('NULL')) AS p,
    count(*) FILTER (WHERE json_type(body, '$.password') NOT IN ('NULL')) AS np
  FROM a GROUP BY id)
SELECT l.id, CASE WHEN nt > 0 THEN f.t ELSE l.title END AS title,
       CASE WHEN nd > 0 THEN f.d ELSE l.description END AS description,
       CASE WHEN nh > 0 THEN f.h ELSE l.is_hidden END AS is_hidden,
       CASE WHEN np > 0 THEN nullif(f.p, '') ELSE l.password END AS password
FROM f JOIN short_links l ON l.id = f.id
"""

ACTIONS = ["hide", "unhide", "delete"]


def _action_requests(api_calls: DataFrame) -> DataFrame:
    """Bulk actions and both single deletes as (call, caller, admin route, action, target ids)."""
    bulk = calls(api_calls, "POST", r"^/api/links/bulk-action\z")
    v = F.col("v")
    ids_ok = (J.field_type(v, "linkIds") == "ARRAY<BIGINT>") & (F.size(J.bigint_array(v, "linkIds")) > 0) & ~(
        F.exists(J.bigint_array(v, "linkIds"), lambda x: x.isNull()))
    bulk_t = bulk.select(
        "call_id", "ts", "user_id", "is_admin", F.lit(False).alias("admin_route"),
        J.string_field(v, "action").alias("action"),
        F.when(F.coalesce(ids_ok, F.lit(False)), J.bigint_array(v, "linkIds")).alias("ids"))
    single = calls(api_calls, "DELETE", r"^/api/links/[^/]+\z").select(
        "call_id", "ts", "user_id", "is_admin", F.lit(False).alias("admin_route"), F.lit("delete").alias("action"),
        F.when(path_id(r"^/api/links/([^/]+)\z").isNotNull(), F.array(path_id(r"^/api/links/([^/]+)\z")))
        .alias("ids"))
    admin = calls(api_calls, "DELETE", r"^/api/admin/links/[^/]+\z").select(
        "call_id", "ts", "user_id", "is_admin", F.lit(True).alias("admin_route"), F.lit("delete").alias("action"),
        F.when(path_id(r"^/api/admin/links/([^/]+)\z").isNotNull(),
               F.array(path_id(r"^/api/admin/links/([^/]+)\z"))).alias("ids"))
    reqs = bulk_t.unionByName(single).unionByName(admin)
    valid = (F.col("action").isin(*ACTIONS) & F.col("ids").isNotNull()
             & (~F.col("admin_route") | F.coalesce(F.col("is_admin"), F.lit(False))))
    return reqs.withColumn("valid", F.coalesce(valid, F.lit(False)))


def bulk_actions(api_calls: DataFrame, links: DataFrame, views: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outcome per request, new links snapshot).

    A link with any view can never be deleted, so it exists at every point and
    a delete touching one fails whatever came before.  Every other link is
    deleted by the first successful delete allowed to touch it; a request sees
    a link as existing when it comes no later than that delete.
    """
    reqs = _action_requests(api_calls)
    targets = (reqs.filter("valid").select("call_id", "ts", "user_id", "admin_route", "action",
                                           F.explode(F.array_distinct("ids")).alias("id")))
    viewed = views.filter(F.col("link_id").isNotNull()).select(F.col("link_id").alias("id")).distinct().withColumn(
        "_viewed", F.lit(True))
    known = links.select("id", F.col("user_id").alias("_owner"), F.lit(True).alias("_exists")).join(
        viewed, "id", "left")
    t = targets.join(known, "id", "left")
    failing = t.filter((F.col("action") == "delete") & F.coalesce(F.col("_viewed"), F.lit(False))).select(
        "call_id").distinct().withColumn("_failed", F.lit(True))
    t = t.join(failing, "call_id", "left").withColumn("_failed", F.coalesce(F.col("_failed"), F.lit(False)))
    allowed = F.col("_exists") & (F.col("admin_route") | F.coalesce(F.col("user_id") == F.col("_owner"), F.lit(False)))
    t = t.withColumn("_allowed", F.coalesce(allowed, F.lit(False))).withColumn("_key", order_key())
    first_delete = (t.filter((F.col("action") == "delete") & ~F.col("_failed") & F.col("_allowed"))
                    .groupBy("id").agg(F.min("_key").alias("_deleted_by")))
    t = t.join(first_delete, "id", "left").withColumn(
        "_present", F.col("_deleted_by").isNull() | (F.col("_key") <= F.col("_deleted_by")))
    affected = t.filter(F.col("_allowed") & F.col("_present")).groupBy("call_id").agg(
        F.count(F.lit(1)).alias("affected"))
    outcome = (reqs.join(failing, "call_id", "left").join(affected, "call_id", "left").select(
        "call_id",
        F.when(~F.col("valid"), "invalid").when(F.coalesce(F.col("_failed"), F.lit(False)), "failed")
        .otherwise("done").alias("outcome"),
        F.when(F.col("valid") & F.col("_failed").isNull(), F.coalesce(F.col("affected"), F.lit(0)))
        .otherwise(F.lit(0)).cast("bigint").alias("affected")))
    hides = (t.filter(F.col("action").isin("hide", "unhide") & F.col("_allowed") & F.col("_present"))
             .groupBy("id").agg(F.max_by(F.col("action") == "hide", F.col("_key")).alias("_hidden")))
    snapshot = (links.join(first_delete, "id", "left_anti").join(hides, "id", "left")
                .withColumn("is_hidden", F.coalesce(F.col("_hidden"), F.col("is_hidden"))).drop("_hidden"))
    return outcome, snapshot


def link_bulk_actions_job(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Apply hide, unhide and delete requests; write the new links snapshot; return links affected per request."""
    t = load_tables(spark, location)
    outcome, snapshot = bulk_actions(t.api_calls, t.short_links, t.link_views)
    target = out or run_folder(spark, "link_bulk_actions")
    write_parquet(snapshot, os.path.join(target, "short_links"))
    return outcome


# --------------------------------------------------------------------------- codes and imports

CODE_LENGTH = 8
URL_PATTERN = r"(?s)^[A-Za-z][A-Za-z0-9+.\-]*:.+\z"
FREE_LINK_QUOTA = 100


def assign_codes(wanted: DataFrame, taken: DataFrame, seed: str = "0",
                 keys: tuple[str, ...] = ("call_id",)) -> DataFrame:
    """Give each distinct ``keys`` row of ``wanted`` an 8-hex-digit code unused by ``taken`` and by each other.

    Candidates come from a seeded hash of (seed, key values, attempt); a
    candidate that is taken, or that several rows drew (the lowest key keeps
    it), is drawn again with the next attempt.  The loop ends when every row has
    a code; with 32-bit codes collisions are rare, so it usually ends at once.
    """
    keys = list(keys)
    ensure_checkpoint_dir(wanted.sparkSession)
    used = taken.select(F.col("short_code").alias("code")).filter(F.col("code").isNotNull()).distinct()
    pending = wanted.select(*keys).distinct().checkpoint()
    assigned = None
    attempt = 0
    while True:
        parts = [F.lit(str(seed))] + [F.col(k).cast("string") for k in keys] + [F.lit(str(attempt))]
        cand = pending.withColumn("code", F.substring(F.sha2(F.concat_ws(":", *parts), 256), 1, CODE_LENGTH))
        blocked = used if assigned is None else used.unionByName(assigned.select("code"))
        free = cand.join(blocked, "code", "left_anti")
        winners = free.groupBy("code").agg(F.min(F.struct(*keys)).alias("_k")).select("_k.*", "code")
        assigned = (winners if assigned is None else assigned.unionByName(winners)).checkpoint()
        pending = pending.join(assigned, keys, "left_anti").checkpoint()
        if pending.limit(1).count() == 0:
            return assigned.select(*keys, F.col("code").alias("short_code"))
        attempt += 1


def _shorten_calls(api_calls: DataFrame) -> DataFrame:
    return calls(api_calls, "POST", r"^/api/shorten\z")


def assign_codes_job(spark: SparkSession, location: str, seed: str = "0") -> DataFrame:
    """Codes for every single-link creation call that asks for no alias."""
    t = load_tables(spark, location)
    reqs = _shorten_calls(t.api_calls)
    alias = J.text(F.col("v"), "alias")
    wanted = reqs.filter(J.is_object(F.col("v")) & (alias.isNull() | (alias == "")))
    return assign_codes(wanted, t.short_links, seed)


def _import_rows(api_calls: DataFrame, links: DataFrame, publishers: DataFrame) -> DataFrame:
    """One row per submitted URL with every check that needs no request history."""
    single = _shorten_calls(api_calls)
    v = F.col("v")
    single_rows = single.select(
        "call_id", "ts", "user_id", F.lit(0).alias("item"), F.lit(False).alias("mass"), F.lit(1).alias("n"),
        J.is_object(v).alias("ok_body"), J.text(v, "url").alias("url"), J.text(v, "url").alias("original_url"),
        J.text(v, "alias").alias("alias"), J.text(v, "expiresAt").alias("expires"))
    mass = calls(api_calls, "POST", r"^/api/mass-shorten\z")
    urls = F.try_variant_get(F.col("v"), "$.urls", "array<string>")
    good = J.is_object(F.col("v")) & J.field_type(F.col("v"), "urls").startswith("ARRAY<") & (F.size(urls) > 0)
    mass_t = mass.select("call_id", "ts", "user_id", F.coalesce(good, F.lit(False)).alias("ok_body"),
                         F.when(good, urls).alias("urls"))
    mass_rows = mass_t.select(
        "call_id", "ts", "user_id", F.lit(True).alias("mass"),
        F.coalesce(F.size("urls"), F.lit(1)).alias("n"), "ok_body",
        F.posexplode_outer("urls").alias("item", "url")).select(
        "call_id", "ts", "user_id", F.coalesce(F.col("item"), F.lit(0)).alias("item"), "mass", "n", "ok_body",
        "url", F.trim(F.col("url")).alias("original_url"), F.lit(None).cast("string").alias("alias"),
        F.lit(None).cast("string").alias("expires"))
    rows = single_rows.unionByName(mass_rows)
    owned = links.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("owned0"))
    premium = publishers.select(F.col("id").alias("user_id"), F.col("is_premium").alias("_premium"))
    existing_codes = links.select(F.col("short_code").alias("alias")).distinct().withColumn("_alias_exists", F.lit(True))
    expires = F.col("expires")
    has_expiry = expires.isNotNull() & (expires != "")
    iso = expires.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z")
    return (rows.join(owned, "user_id", "left").join(premium, "user_id", "left")
            .join(existing_codes, "alias", "left")
            .select("call_id", "ts", "item", "mass", "n", "ok_body", "original_url", "alias",
                    F.coalesce(F.col("user_id"), F.lit(-1)).alias("key"),
                    F.col("user_id").isNotNull().alias("has_user"),
                    F.coalesce(F.col("owned0"), F.lit(0)).alias("owned0"),
                    F.coalesce(F.col("_premium"), F.lit(False)).alias("premium"),
                    F.coalesce(F.trim(F.col("url")).rlike(URL_PATTERN), F.lit(False)).alias("url_ok"),
                    (F.col("alias").isNotNull() & (F.col("alias") != "")).alias("has_alias"),
                    F.coalesce(F.col("_alias_exists"), F.lit(False)).alias("alias_exists"),
                    (has_expiry & ~F.coalesce(iso & parse_iso_utc(expires).isNotNull(), F.lit(False))).alias("bad_expiry")))


def _with_room(rows: DataFrame) -> DataFrame:
    """Add ``roomy``: the publisher stays within its quota even if every submitted URL becomes a link."""
    group = Window.partitionBy("key", F.when(~F.col("has_user"), F.col("call_id")))
    return rows.withColumn("roomy", ~F.col("has_user") | F.col("premium") | (
        F.col("owned0") + F.count_if("ok_body").over(group) <= FREE_LINK_QUOTA))


def _import_outcomes(rows: DataFrame) -> DataFrame:
    """Outcome per row; only publishers that may reach their quota are folded request by request."""
    refused = (F.when(~F.col("url_ok"), "invalid_url")
               .when(F.col("has_alias") & (F.col("alias_exists") | F.col("alias_blocked")), "alias_taken")
               .when(F.col("bad_expiry"), "bad_expiry"))
    judged = rows.withColumn("refused", F.when(~F.col("has_user"), "unauthorized").when(~F.col("ok_body"), "bad_body").otherwise(refused))

    def start(row):
        return {"owned": int(row["owned0"]), "call": None, "quota": False}

    def step(state, row):
        outcome = row["refused"] or "created"
        if outcome != "bad_body":
            if row["call_id"] != state["call"]:
                state["call"] = row["call_id"]
                state["quota"] = state["owned"] + (row["n"] if row["mass"] else 1) > FREE_LINK_QUOTA
            if state["quota"]:
                outcome = "quota"
            elif outcome == "created":
                state["owned"] += 1
        return {"call_id": row["call_id"], "item": row["item"], "outcome": outcome}

    decided = judged.filter("roomy").select("call_id", "item", F.coalesce("refused", F.lit("created")).alias("outcome"))
    near_quota = judged.filter("not roomy").select("key", "ts", "call_id", "item", "owned0", "mass", "n", "refused")
    return decided.unionByName(ordered_scan(
        near_quota, ["key"], ["ts", "call_id", "item"], "call_id long, item int, outcome string", start, step))


def link_imports(api_calls: DataFrame, links: DataFrame, publishers: DataFrame, seed: str = "0") -> DataFrame:
    """One outcome per submitted URL, with the short code of every created link.

    Quotas hold per publisher in request order.  Aliases couple publishers, so the
    requests are judged again with the current winner of each alias (its earliest
    created claim) until the winners stop changing; each pass settles at least the
    earliest request whose outcome was still in doubt.
    """
    ensure_checkpoint_dir(api_calls.sparkSession)
    rows = _with_room(_import_rows(api_calls, links, publishers)).withColumn("_k", order_key()).checkpoint()
    winners = rows.sparkSession.createDataFrame([], "alias string, _win struct<ts:timestamp_ntz,call_id:bigint>")
    while True:
        judged = rows.join(winners, "alias", "left").withColumn(
            "alias_blocked", F.coalesce(F.col("_win") < F.col("_k"), F.lit(False))).drop("_win")
        outcomes = _import_outcomes(judged).checkpoint()
        fresh = (outcomes.filter(F.col("outcome") == "created").join(rows.select("call_id", "item", "alias", "_k"),
                                                                    ["call_id", "item"])
                 .filter(F.col("alias").isNotNull() & (F.col("alias") != ""))
                 .groupBy("alias").agg(F.min("_k").alias("_win"))).checkpoint()
        if same_rows(fresh, winners):
            break
        winners = fresh
    out = outcomes.join(rows, ["call_id", "item"])
    created_plain = out.filter((F.col("outcome") == "created") & ~F.col("has_alias"))
    codes = assign_codes(created_plain.select("call_id", "item"), links.select("short_code").unionByName(
        out.filter((F.col("outcome") == "created") & F.col("has_alias")).select(F.col("alias").alias("short_code"))),
        seed, keys=("call_id", "item"))
    return out.join(codes, ["call_id", "item"], "left").select(
        "call_id", F.col("item").cast("int").alias("item"), F.when(F.col("has_user"), F.col("key")).alias("user_id"),
        "outcome", "original_url",
        F.when(F.col("outcome") == "created", F.when(F.col("has_alias"), F.col("alias")).otherwise(F.col("short_code")))
        .alias("short_code"), "ts")


def link_import_job(spark: SparkSession, location: str, out: str | None = None, seed: str = "0") -> DataFrame:
    """Apply creation requests; write outcomes and the new links snapshot; return the outcomes."""
    t = load_tables(spark, location)
    target = out or run_folder(spark, "link_import")
    write_parquet(link_imports(t.api_calls, t.short_links, t.members(), seed), os.path.join(target, "outcomes"))
    outcomes = spark.read.parquet(os.path.join(target, "outcomes"))
    reqs = _shorten_calls(t.api_calls).select("call_id", J.text(F.col("v"), "title").alias("title"),
                                              J.text(F.col("v"), "description").alias("description"),
                                              J.text(F.col("v"), "password").alias("password"),
                                              J.text(F.col("v"), "alias").alias("_alias"),
                                              J.text(F.col("v"), "expiresAt").alias("_exp"))
    created = outcomes.filter(F.col("outcome") == "created").join(reqs, "call_id", "left")
    created = new_ids(created, t.short_links, [F.col("ts"), F.col("call_id"), F.col("item")])
    rows = created.select(
        "id", "user_id", "original_url", "short_code",
        F.col("_alias").alias("alias"),
        "title", "description", F.lit(0).cast("bigint").alias("clicks"), F.lit(0).cast("bigint").alias("unique_clicks"),
        F.lit(0).cast("decimal(18,9)").alias("earnings"), F.lit(False).alias("is_hidden"),
        "password",
        parse_iso_utc(F.col("_exp")).alias("expires_at"), F.col("ts").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("last_clicked_at"))
    write_parquet(t.short_links.unionByName(rows), os.path.join(target, "short_links"))
    return outcomes.drop("ts")
