import pytest
from pyspark.sql import functions as F

from linkledger.plans import traffic as T
from oracle import assert_same, duck_rows

CASES = [
    (T.resolve_links_job, T.RESOLVE_LINKS_SQL),
    (T.gate_requests_job, T.GATE_REQUESTS_SQL),
    (T.apply_grants_job, T.APPLY_GRANTS_SQL),
    (T.classify_user_agents_job, T.CLASSIFY_USER_AGENTS_SQL),
    (T.locate_ips_job, T.LOCATE_IPS_SQL),
    (T.price_views_job, T.PRICE_VIEWS_SQL),
    (T.build_views_job, T.BUILD_VIEWS_SQL),
    (T.link_counters_job, T.LINK_COUNTERS_SQL),
    (T.platform_shares_job, T.PLATFORM_SHARES_SQL),
    (T.referral_commissions_job, T.REFERRAL_COMMISSIONS_SQL),
    (T.publisher_balances_job, T.PUBLISHER_BALANCES_SQL),
    (T.ledger_reconciliation_job, T.LEDGER_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_unique_visitors_within_five_percent(spark, sf01):
    approx = {r.link_id: r.unique_visitors for r in T.link_unique_visitors_approx_job(spark, sf01).collect()}
    _, exact = duck_rows(sf01, "WITH " + T.HITS_SQL + """
        SELECT link_id, count(DISTINCT visitor_id) FROM resolved WHERE link_id IS NOT NULL GROUP BY 1""")
    assert len(approx) == len(exact)
    for link_id, n in exact:
        assert abs(approx[link_id] - n) <= 0.05 * n


def test_shares_sum_to_gross(spark, sf01):
    priced = T.price_views_job(spark, sf01)
    bad = priced.filter(F.col("earnings") + F.col("platform_share") != F.col("rate") / 1000)
    assert bad.count() == 0


def test_resolve_mode_skips_password(spark, sf01):
    strict = {r.request_id: r.verdict for r in T.gate_requests_job(spark, sf01).collect()}
    loose = {r.request_id: r.verdict for r in T.gate_requests_job(spark, sf01, check_password=False).collect()}
    assert "password_required" not in loose.values()
    assert all(loose[k] == ("ok" if v == "password_required" else v) for k, v in strict.items())


def test_grant_paths_agree(spark, sf01):
    from pyspark.sql import functions as F

    from linkledger.operators import clicks as C
    from linkledger.sources.tables import load_tables

    t = load_tables(spark, sf01)
    gated = C.gate(C.resolve(C.distinct_hits(t.redirect_log), t.short_links, t.owned_domains))
    grants = C.access_grants(t.api_calls, t.short_links)
    broadcast = C.apply_grants(gated, grants).select("request_id", "admitted")
    shuffled = C.apply_grants(gated, grants, max_broadcast=0).select("request_id", "admitted")
    assert sorted(map(tuple, broadcast.collect())) == sorted(map(tuple, shuffled.collect()))
    assert broadcast.filter(F.col("admitted")).count() > 0


def test_grant_window_is_half_open(spark):
    from datetime import datetime, timedelta

    from linkledger.operators import clicks as C

    t0 = datetime(2025, 2, 1, 12)
    hits = spark.createDataFrame(
        [(1, "v", 7, t0, "password_required"), (2, "v", 7, t0 + timedelta(minutes=5), "password_required"),
         (3, "v", 7, t0 - timedelta(seconds=1), "password_required"), (4, "w", 7, t0, "password_required"),
         (5, None, 7, t0, "ok")],
        "request_id long, visitor_id string, link_id long, ts timestamp_ntz, verdict string")
    grants = spark.createDataFrame([("v", 7, t0)], "visitor_id string, link_id long, grant_ts timestamp_ntz")
    for bound in (10, 0):
        got = {r.request_id: r.admitted for r in C.apply_grants(hits, grants, max_broadcast=bound).collect()}
        assert got == {1: True, 2: False, 3: False, 4: False, 5: True}


def test_click_path_plan_has_no_python_or_nested_loops(spark, sf01):
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        T.build_views_job(spark, sf01).explain("formatted")
    plan = buf.getvalue()
    for node in ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"]:
        assert node not in plan
    assert "ExistenceJoin" in plan or "LeftSemi" in plan
