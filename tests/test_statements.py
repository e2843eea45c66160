"""Statements, repeated clicks, money in cents and referral codes."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from linkledger.plans import audits, statements, traffic
from linkledger.sources.tables import CENTS_SETTING, load_tables
from oracle import assert_same

CASES = [(statements.publisher_statements_job, statements.PUBLISHER_STATEMENTS_SQL),
         (audits.repeat_click_audit_job, audits.REPEAT_CLICK_AUDIT_SQL),
         (statements.cents_comparison_job, statements.CENTS_COMPARISON_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_statements_match_sql_on_odd_rows(spark, odd):
    assert_same(statements.publisher_statements_job(spark, odd), odd, statements.PUBLISHER_STATEMENTS_SQL)


def test_repeats_at_the_edges_of_the_window(spark):
    day, t = timedelta(hours=24), datetime(2025, 2, 1, 23, 59)
    micro = timedelta(microseconds=1)
    rows = [(1, 1, "a", t), (1, 2, "a", t + day), (1, 3, "a", t + 2 * day + micro), (1, 4, "a", t + 2 * day + micro),
            (1, 5, "b", t), (2, 6, "a", t), (3, 7, None, t), (3, 8, None, t), (3, 9, "", t), (3, 10, "", t)]
    clicks = spark.createDataFrame([(*r, Decimal(1), Decimal(r[1])) for r in rows],
                                   "link_id long, request_id long, visitor_id string, clicked_at timestamp_ntz, "
                                   "earnings decimal(18,9), platform_share decimal(18,9)")
    got = {r.link_id: (r.clicks, r.repeat_clicks, int(r.repeat_platform_share)) for r in audits.repeat_clicks(clicks).collect()}
    assert got == {1: (5, 2, 6), 2: (1, 0, 0), 3: (4, 0, 0)}


def test_any_job_runs_in_cents(spark, sf01):
    exact = traffic.build_views_job(spark, sf01)
    spark.conf.set(CENTS_SETTING, "true")
    try:
        cents = traffic.build_views_job(spark, sf01)
        members = load_tables(spark, sf01).members()
    finally:
        spark.conf.unset(CENTS_SETTING)
    assert cents.count() == exact.filter("country is not null").count() < exact.count()
    assert cents.filter(F.col("earnings") != F.round("earnings", 2)).count() == 0
    assert members.filter("is_premium").count() == 0
