"""Sites, cohorts, chat shares, starting rates and the cost of rate changes; pages and owners of reports."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from linkledger.plans import links, oversight, publisher
from linkledger.sources.schemas import TABLES
from linkledger.sources.tables import load_tables


def test_sites_of_odd_urls(spark):
    urls = {" HTTPS://me:pw@x@WWW.Shop.example:8080/a?b\n": "www.shop.example", "http://a.example#f": "a.example",
            "ftp+x://b.example:?q": "b.example", "//c.example/": None, "http:///path": None, "1a://d": None, "": None, None: None}
    rows = spark.createDataFrame([(u, s) for u, s in urls.items()], "url string, site string")
    assert rows.filter(~oversight.site_of("url").eqNullSafe(F.col("site"))).collect() == []


def test_clicks_go_to_the_latest_share_in_time(spark):
    t, day = datetime(2025, 2, 1, 10, 30), timedelta(days=1)
    shares = spark.createDataFrame([(1, 1, t), (2, 1, t), (3, 1, t + timedelta(minutes=5)), (4, 2, t), (5, None, t)],
                                   "call_id long, link_id long, shared_at timestamp_ntz")
    want = {1: (1, t - timedelta(seconds=1), None), 2: (1, t, 2), 3: (1, t + timedelta(minutes=5), 3),
            4: (1, t + timedelta(hours=7), 3), 5: (2, t + day - timedelta(microseconds=1), 4), 6: (2, t + day, None), 7: (3, t, None)}
    clicks = spark.createDataFrame([(k, link, at) for k, (link, at, _) in want.items()],
                                   "request_id long, link_id long, clicked_at timestamp_ntz")
    got = oversight.credit_shares(clicks, shares).collect()
    assert {r.request_id: r.share and r.share.call_id for r in got} == {k: call for k, (_, _, call) in want.items()}


def test_referral_report_in_pages(spark, sf01):
    whole = publisher.referral_report_job(spark, sf01).collect()
    most = max({r.referrer_id for r in whole}, key=[r.referrer_id for r in whole].count)
    mine = sorted((r for r in whole if r.referrer_id == most), key=lambda r: (r.created_at, r.referred_id), reverse=True)
    page = publisher.referral_report_job(spark, sf01, page=2, limit=2).filter(F.col("referrer_id") == most).orderBy("position").collect()
    assert [r.referred_id for r in page] == [r.referred_id for r in mine[2:4]]
    assert {r.total for r in page} <= {len(mine)}


def test_link_reports_of_one_owner(spark, sf01):
    owned = {r.id for r in load_tables(spark, sf01).short_links.filter("user_id = 1").collect()}
    for job in (links.link_daily_job, links.link_countries_job, links.link_referrers_job, links.link_devices_job,
                links.link_recent_views_job, links.link_stats_bundle_job):
        every = job(spark, sf01).filter(F.col("link_id").isin(*owned))
        got = job(spark, sf01, owner=1)
        assert got.count() == every.count() > 0 and {r.link_id for r in got.collect()} <= owned
