import pytest

from linkledger.plans import publisher as P
from oracle import assert_same

CASES = [
    (P.publisher_daily_job, P.PUBLISHER_DAILY_SQL),
    (P.publisher_countries_job, P.PUBLISHER_COUNTRIES_SQL),
    (P.publisher_devices_job, P.PUBLISHER_DEVICES_SQL),
    (P.publisher_top_links_job, P.PUBLISHER_TOP_LINKS_SQL),
    (P.publisher_summary_job, P.PUBLISHER_SUMMARY_SQL),
    (P.publisher_today_job, P.PUBLISHER_TODAY_SQL),
    (P.publisher_month_job, P.PUBLISHER_MONTH_SQL),
    (P.referral_totals_job, P.REFERRAL_TOTALS_SQL),
    (P.referral_report_job, P.REFERRAL_REPORT_SQL),
    (P.user_profiles_job, P.USER_PROFILES_SQL),
    (P.account_settings_job, P.ACCOUNT_SETTINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_dashboard_matches_sql(spark, sf01, tmp_path):
    df = P.publisher_dashboard_job(spark, sf01, out=str(tmp_path / "dash"))
    assert_same(df, sf01, P.PUBLISHER_DASHBOARD_SQL)
    docs = spark.read.json(str(tmp_path / "dash"))
    assert docs.count() == df.count()
    assert "null" in open(next((tmp_path / "dash").glob("part-*"))).read()


def test_strict_referral_report_multiplies(spark, sf01):
    plain = {r.referred_id: r for r in P.referral_report_job(spark, sf01).collect()}
    strict = P.referral_report_job(spark, sf01, strict=True).collect()
    for r in strict:
        p = plain[r.referred_id]
        assert r.earnings == p.earnings * max(p.links_created, 1)


def test_statistics_bundle_holds_each_report(spark, sf01):
    from pyspark.sql import functions as F

    from linkledger.sources.tables import load_tables

    t = load_tables(spark, sf01)
    bundle = P.publisher_statistics_bundle(t.publishers, t.short_links, t.link_views, t.referral_ledger, "90d")
    assert bundle.count() == t.publishers.count()

    def flat(name):
        return sorted(tuple(r) for r in bundle.select("user_id", F.explode(name).alias("x"))
                      .select("user_id", "x.*").collect())

    daily = P.publisher_daily(t.short_links, t.link_views, t.referral_ledger, "90d")
    assert flat("daily") == sorted(tuple(r) for r in daily.collect())
    countries = P.publisher_countries(t.short_links, t.link_views, "90d")
    assert flat("countries") == sorted(tuple(r) for r in countries.collect())
    top = P.publisher_top_links(t.short_links, t.link_views, "90d")
    assert flat("top_links") == sorted(tuple(r) for r in top.collect())
    devices = P.publisher_devices(t.short_links, t.link_views, "90d")
    assert len(flat("devices")) == devices.count()
    first = bundle.filter(F.size("daily") > 1).select("daily").first().daily
    assert first[0].date > first[1].date
