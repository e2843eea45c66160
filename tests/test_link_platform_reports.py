import pytest

from linkledger.plans import links as L
from linkledger.plans import platform as A
from oracle import assert_same

CASES = [
    (L.link_daily_job, L.LINK_DAILY_SQL),
    (L.link_countries_job, L.LINK_COUNTRIES_SQL),
    (L.link_referrers_job, L.LINK_REFERRERS_SQL),
    (L.link_devices_job, L.LINK_DEVICES_SQL),
    (L.link_recent_views_job, L.LINK_RECENT_VIEWS_SQL),
    (L.link_details_job, L.LINK_DETAILS_SQL),
    (A.platform_overview_job, A.PLATFORM_OVERVIEW_SQL),
    (A.platform_daily_job, A.PLATFORM_DAILY_SQL),
    (A.daily_signups_job, A.DAILY_SIGNUPS_SQL),
    (A.platform_top_links_job, A.PLATFORM_TOP_LINKS_SQL),
    (A.platform_countries_job, A.PLATFORM_COUNTRIES_SQL),
    (A.rate_card_summary_job, A.RATE_CARD_SUMMARY_SQL),
    (A.country_yield_job, A.COUNTRY_YIELD_SQL),
    (A.last_week_job, A.LAST_WEEK_SQL),
    (A.platform_revenue_job, A.PLATFORM_REVENUE_SQL),
    (A.top_earning_links_job, A.TOP_EARNING_LINKS_SQL),
    (A.activity_feed_job, A.ACTIVITY_FEED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_link_bundle_agrees_with_parts(spark, sf01):
    bundle = L.link_stats_bundle_job(spark, sf01)
    assert bundle.count() == L.load_tables(spark, sf01).short_links.count()
    hot = bundle.filter("link_id = 1").first()
    countries = L.link_countries_job(spark, sf01).filter("link_id = 1").orderBy("rank").collect()
    assert [c.country for c in hot.countries] == [c.country for c in countries]
    assert len(hot.recent_clicks) == 10


def test_platform_bundle_agrees_with_parts(spark, sf01):
    row = A.platform_stats_bundle_job(spark, sf01).first()
    assert len(row.daily) == A.platform_daily_job(spark, sf01).count()
    assert [r.id for r in row.top_links] == [r.id for r in A.platform_top_links_job(spark, sf01).orderBy("rank").collect()]


def test_activity_feed_clamps_limit(spark, sf01):
    assert A.activity_feed_job(spark, sf01, limit=1000).count() == 100
    assert A.activity_feed_job(spark, sf01, limit=0).count() == 1
