"""Link creation checked against a plain replay of the requests, one at a time."""

import json
import os
import re
from datetime import datetime

import pytest

from linkledger.plans import link_changes as LC
from linkledger.sources.schemas import API_CALLS, PUBLISHERS, SHORT_LINKS
from linkledger.sources.tables import load_tables

SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*:.+\Z", re.S)
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
                 r"(Z|[+-][0-9]{2}:?[0-9]{2})?)?\Z")
QUOTA = 100


def _text(x):
    if x is None:
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    return x if isinstance(x, str) else json.dumps(x)


def replay(calls, links, publishers):
    """Apply the creation requests in (ts, call_id) order, exactly as the rules read."""
    owned = {}
    for link in links:
        if link.user_id is not None:
            owned[link.user_id] = owned.get(link.user_id, 0) + 1
    codes = {link.short_code for link in links}
    premium = {p.id: bool(p.is_premium) for p in publishers}
    out = {}
    chosen = [c for c in calls if c.method == "POST" and c.path in ("/api/shorten", "/api/mass-shorten")]
    for c in sorted(chosen, key=lambda c: (c.ts, c.call_id)):
        try:
            body = json.loads(c.body) if c.body is not None else None
        except ValueError:
            body = None
        single = c.path == "/api/shorten"
        if single:
            items = [body.get("url") if isinstance(body, dict) else None]
            ok_body = isinstance(body, dict)
        else:
            urls = body.get("urls") if isinstance(body, dict) else None
            ok_body = isinstance(urls, list) and len(urls) > 0 and all(not isinstance(u, (dict, list)) for u in urls)
            items = [_text(u) for u in urls] if ok_body else [None]
        user = c.user_id
        refuse_all = (user is not None and ok_body and not premium.get(user, False)
                      and owned.get(user, 0) + (1 if single else len(items)) > QUOTA)
        for i, url in enumerate(items):
            stored = _text(url) if single else (None if url is None else url.strip(" "))
            alias = _text(body.get("alias")) if single and ok_body else None
            expires = _text(body.get("expiresAt")) if single and ok_body else None
            if user is None:
                outcome = "unauthorized"
            elif not ok_body:
                outcome = "bad_body"
            elif refuse_all:
                outcome = "quota"
            elif url is None or not SCHEME.match(_text(url).strip(" ")):
                outcome = "invalid_url"
            elif alias and alias in codes:
                outcome = "alias_taken"
            elif expires and not ISO.match(expires):
                outcome = "bad_expiry"
            else:
                outcome = "created"
                owned[user] = owned.get(user, 0) + 1
                if alias:
                    codes.add(alias)
            out[(c.call_id, i)] = (user, outcome, stored, alias if outcome == "created" and alias else None)
    return out


def _check(job_rows, expected, existing_codes):
    got = {(r.call_id, r.item): r for r in job_rows}
    assert set(got) == set(expected)
    generated = []
    for key, (user, outcome, stored, alias) in expected.items():
        r = got[key]
        assert (r.user_id, r.outcome, r.original_url) == (user, outcome, stored), (key, r)
        if outcome != "created":
            assert r.short_code is None
        elif alias:
            assert r.short_code == alias
        else:
            assert re.fullmatch(r"[0-9a-f]{8}", r.short_code)
            generated.append(r.short_code)
    created = [r.short_code for r in job_rows if r.outcome == "created"]
    assert len(created) == len(set(created))
    assert not set(generated) & set(existing_codes)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_import_matches_replay(spark, folder, tmp_path):
    location = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    t = load_tables(spark, location)
    expected = replay(t.api_calls.collect(), t.short_links.collect(), t.publishers.collect())
    rows = LC.link_import_job(spark, location, out=str(tmp_path)).collect()
    _check(rows, expected, [r.short_code for r in t.short_links.select("short_code").collect()])
    snapshot = spark.read.parquet(str(tmp_path / "short_links"))
    assert snapshot.count() == t.short_links.count() + sum(1 for v in expected.values() if v[1] == "created")


def test_quota_alias_and_mass_rules(spark):
    t0 = datetime(2025, 2, 1)
    pubs = spark.createDataFrame(
        [(1, "a", "a@x", None, None, None, None, t0, True, None, False, False, None),
         (2, "b", "b@x", None, None, None, None, t0, True, None, False, True, None)], PUBLISHERS)
    links = spark.createDataFrame(
        [(i, 1, "https://x", f"c{i:07d}", None, None, None, 0, 0, None, False, None, None, t0, None)
         for i in range(1, 99)], SHORT_LINKS)
    b = json.dumps
    rows = [
        ("/api/shorten", 1, b({"url": " https://a ", "alias": "c0000001"})),          # alias taken
        ("/api/shorten", 1, b({"url": "https://a", "alias": "mine", "expiresAt": "soon"})),  # bad expiry
        ("/api/shorten", 1, b({"url": "https://a", "alias": "mine"})),                # 99th link
        ("/api/mass-shorten", 1, b({"urls": ["https://b", "https://c"]})),              # 99 + 2 > 100
        ("/api/shorten", 2, b({"url": "https://a", "alias": "mine"})),                # alias now taken
        ("/api/shorten", 1, b({"url": "nope", "alias": "z"})),                       # invalid url
        ("/api/shorten", 1, b({"url": "mailto:x@y", "expiresAt": "2025-03-01T10:00:00Z"})),  # 100th link
        ("/api/shorten", 1, b({"url": "https://d"})),                                 # quota
        ("/api/mass-shorten", 2, b({"urls": [" https://e ", "bad", "https://f"]})),     # premium: no quota
        ("/api/mass-shorten", 2, b({"urls": []})),                                    # bad body
        ("/api/shorten", None, b({"url": "https://g"})),                              # unauthorized
        ("/api/shorten", 2, "{\"url\": \"https://trunc"),                             # bad body
    ]
    calls = spark.createDataFrame([(i, datetime(2025, 2, 1, 0, i), "1.1.1.1", "POST", p, u, False, None, body)
                                   for i, (p, u, body) in enumerate(rows, start=1)], API_CALLS)
    got = {(r.call_id, r.item): (r.outcome, r.original_url) for r in LC.link_imports(calls, links, pubs).collect()}
    assert got == {
        (1, 0): ("alias_taken", " https://a "), (2, 0): ("bad_expiry", "https://a"), (3, 0): ("created", "https://a"),
        (4, 0): ("quota", "https://b"), (4, 1): ("quota", "https://c"), (5, 0): ("alias_taken", "https://a"),
        (6, 0): ("invalid_url", "nope"), (7, 0): ("created", "mailto:x@y"), (8, 0): ("quota", "https://d"),
        (9, 0): ("created", "https://e"), (9, 1): ("invalid_url", "bad"), (9, 2): ("created", "https://f"),
        (10, 0): ("bad_body", None), (11, 0): ("unauthorized", "https://g"), (12, 0): ("bad_body", None),
    }


def test_assigned_codes_are_fresh_and_repeatable(spark, sf01):
    t = load_tables(spark, sf01)
    first = {r.call_id: r.short_code for r in LC.assign_codes_job(spark, sf01, seed="7").collect()}
    again = {r.call_id: r.short_code for r in LC.assign_codes_job(spark, sf01, seed="7").collect()}
    other = {r.call_id: r.short_code for r in LC.assign_codes_job(spark, sf01, seed="8").collect()}
    assert first == again and first != other
    assert all(re.fullmatch(r"[0-9a-f]{8}", c) for c in first.values())
    assert len(set(first.values())) == len(first)
    existing = {r.short_code for r in t.short_links.select("short_code").collect()}
    assert not set(first.values()) & existing


def test_assign_codes_redraws_collisions(spark):
    wanted = spark.createDataFrame([(i,) for i in range(1, 2001)], "call_id long")
    taken = spark.createDataFrame([], "short_code string")
    first = {r.call_id: r.short_code for r in LC.assign_codes(wanted, taken, "s").collect()}
    # take every code of the first draw: each call must draw again and still get a unique code
    taken = spark.createDataFrame([(c,) for c in first.values()], "short_code string")
    second = {r.call_id: r.short_code for r in LC.assign_codes(wanted, taken, "s").collect()}
    assert len(second) == 2000 and len(set(second.values())) == 2000
    assert not set(second.values()) & set(first.values())


def test_snapshot_rows_of_created_links(spark, sf01, tmp_path):
    from pyspark.sql import functions as F

    t = load_tables(spark, sf01)
    LC.link_import_job(spark, sf01, out=str(tmp_path))
    snap = spark.read.parquet(str(tmp_path / "short_links"))
    new = snap.join(t.short_links.select("id"), "id", "left_anti")
    assert new.count() == new.select("short_code").distinct().count()
    assert new.filter(F.col("alias").isNotNull() & (F.col("alias") != F.col("short_code"))).count() == 0
    dated = new.filter(F.col("expires_at").isNotNull()).count()
    assert dated > 0
    assert snap.select("id").distinct().count() == snap.count()
