"""Requests at the edges: unusual amounts, element types, dates, repeated items and many partitions."""

import json
import os
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from linkledger.functions.requests import new_ids
from linkledger.operators import clicks as C
from linkledger.plans import ingest, link_changes, links, payouts
from linkledger.sources.schemas import API_CALLS, PUBLISHERS, SHORT_LINKS, TABLES
from linkledger.sources.tables import load_tables
from linkledger.streaming import limits
from oracle import assert_same

T0 = datetime(2025, 2, 1, 12)


def _frame(spark, schema, rows):
    """Rows given as dicts; fields left out are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _calls(spark, requests):
    return _frame(spark, API_CALLS, [
        {"call_id": n, "ts": T0 + timedelta(seconds=n), "is_admin": False, "method": "POST", **r,
         "body": json.dumps(r["body"]) if not isinstance(r["body"], str) else r["body"]} for n, r in enumerate(requests, 1)])


def test_new_ids_over_many_partitions_have_no_gaps_or_repeats(spark):
    rows = spark.range(0, 300_000, numPartitions=13).withColumn("k", F.xxhash64("id") % 1_000_000).drop("id").withColumn(
        "pad", F.repeat(F.lit("x"), 200))
    got = new_ids(rows, spark.createDataFrame([(41,)], "id long"), [F.col("k")])
    assert got.agg(F.count("id"), F.countDistinct("id"), F.min("id"), F.max("id")).first() == (300_000, 300_000, 42, 300_041)


def test_any_amount_gets_one_outcome(spark):
    publishers = _frame(spark, PUBLISHERS, [{"id": 1, "balance": Decimal(50)}])
    amounts = [1000000000, "1e30", "1e400", 30, "-1e30", 99999999.999]
    body = {"method": "bank", "accountDetails": "x"}
    reqs = _calls(spark, [{"path": "/api/withdraw", "user_id": 1, "body": {**body, "amount": a}} for a in amounts]
                  + [{"path": "/api/withdraw", "body": {**body, "amount": 12.345}}])
    got = {r.call_id: (r.outcome, r.amount, r.balance_after) for r in payouts.admissions(reqs, publishers).collect()}
    assert len(got) == 7
    assert got[1] == got[2] == got[3] == ("insufficient_balance", None, Decimal(50))
    assert got[4] == ("accepted", Decimal(30), Decimal(20)) and got[5][0] == "below_minimum"
    assert got[6][0] == "insufficient_balance" and got[7] == ("unauthorized", Decimal("12.35"), None)


def test_bulk_actions_need_integers_and_admins_reach_ownerless_links(spark):
    known = _frame(spark, SHORT_LINKS, [{"id": 11, "user_id": 1, "short_code": "a"}, {"id": 12, "short_code": "b"}])
    views = _frame(spark, TABLES["link_views"], [])
    bulk = {"path": "/api/links/bulk-action", "user_id": 1}
    reqs = _calls(spark, [{**bulk, "body": {"action": "hide", "linkIds": ids}} for ids in (["11"], [11.7, True], [11])]
                  + [{"method": "DELETE", "path": "/api/admin/links/12", "is_admin": True, "user_id": 9, "body": "{}"}])
    outcome, snapshot = link_changes.bulk_actions(reqs, known, views)
    assert {r.call_id: (r.outcome, r.affected) for r in outcome.collect()} == {
        1: ("invalid", 0), 2: ("invalid", 0), 3: ("done", 1), 4: ("done", 1)}
    assert [r.id for r in snapshot.collect()] == [11]


def test_impossible_expiry_dates_are_refused(spark):
    dates = ["2025-13-45", "2025-02-30T10:00:00Z", "2025-12-31", "2025-12-31T23:59:59+02:00"]
    reqs = _calls(spark, [{"path": "/api/shorten", "user_id": 1, "body": {"url": "https://a.example", "expiresAt": d}}
                          for d in dates])
    got = link_changes._import_rows(reqs, _frame(spark, SHORT_LINKS, []), _frame(spark, PUBLISHERS, [{"id": 1}]))
    assert [r.bad_expiry for r in got.orderBy("call_id").collect()] == [True, True, False, False]


def test_rerun_with_less_or_nothing_leaves_only_new_rows(spark, sf01, tmp_path):
    t, out = load_tables(spark, sf01), str(tmp_path)
    few = t.redirect_log.filter("ts < '2025-02-02'")
    for hits in (t.redirect_log.filter("ts < '2025-02-04'"), few, few.limit(0)):
        ingest.post_batch(t, hits, out, "5")
        read = lambda name: spark.read.schema("request_id long, batch_id int").parquet(os.path.join(out, name)).count()
        clicks = read("clicks")
        assert clicks == read("platform_ledger")
        assert clicks + read("rejected_hits") == hits.select("request_id").distinct().count()


def test_late_calls_count(spark, tmp_path):
    def call(n, ts):
        return {"call_id": n, "ts": ts, "ip": "7.7.7.7", "method": "GET", "path": "/api/links"}

    folder = str(tmp_path / "in" / "api_calls.parquet")
    for rows in ([call(1, T0 + timedelta(hours=9))], [call(n, T0) for n in range(2, 152)]):
        _frame(spark, API_CALLS, rows).coalesce(1).write.mode("append").parquet(folder)
        got = limits.rate_limit_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert [(r.ip, r.requests) for r in got.collect()] == [("7.7.7.7", 150)]


def test_hot_code_join_is_split(spark):
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        known = _frame(spark, SHORT_LINKS, [{"id": n, "short_code": f"c{n}"} for n in range(2000)])
        hits = spark.range(0, 60_000, numPartitions=8).select(
            F.when(F.col("id") % 2 == 0, "c1").otherwise(F.concat(F.lit("c"), F.col("id") % 2000)).alias("short_code"),
            F.sha2(F.col("id").cast("string"), 256).alias("pad"))
        joined = hits.join(C.links_by_code(known), "short_code", "left")
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_expiry_sweep(spark, sf01):
    assert_same(links.link_expiry_sweep_job(spark, sf01), sf01, links.LINK_EXPIRY_SWEEP_SQL)
    known = _frame(spark, SHORT_LINKS, [{"id": 1, "short_code": "a", "expires_at": T0},
                                        {"id": 2, "short_code": "b", "expires_at": T0 - timedelta(seconds=1)}])
    hits = _frame(spark, TABLES["redirect_log"], [{"request_id": n, "short_code": "b", "ts": T0 + timedelta(seconds=s)}
                                                  for n, s in ((1, -1), (2, 0), (2, 0), (3, 1))])
    got = links.link_expiry_sweep(known, hits, str(T0)).collect()
    assert [(r.id, r.refused_clicks, r.last_refused_at) for r in got] == [(2, 1, T0)]
