from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from linkledger.plans import beacons, payouts
from linkledger.sources.schemas import API_CALLS, PUBLISHERS
from oracle import assert_same


def test_ad_views_match_sql(spark, sf01):
    assert_same(beacons.ad_view_extract_job(spark, sf01), sf01, beacons.AD_VIEW_EXTRACT_SQL)


def test_shares_match_sql(spark, sf01, tmp_path):
    assert_same(beacons.share_attribution_job(spark, sf01, out=str(tmp_path)), sf01, beacons.SHARE_ATTRIBUTION_SQL)


def test_decisions_match_sql(spark, sf01, tmp_path):
    assert_same(payouts.payout_decisions_job(spark, sf01, out=str(tmp_path)), sf01, payouts.PAYOUT_DECISIONS_SQL)


def _calls(spark, rows):
    full = [(i, ts, "1.1.1.1", m, p, u, False, None, b) for i, (ts, m, p, u, b) in enumerate(rows, start=1)]
    return spark.createDataFrame(full, API_CALLS)


def test_admission_folds_running_balance(spark):
    from datetime import datetime

    pubs = spark.createDataFrame(
        [(1, "a", "a@x", None, None, Decimal("30"), None, None, True, None, False, False, None),
         (2, "b", "b@x", None, None, None, None, None, True, None, False, True, None)], PUBLISHERS)
    body = '{{"amount": {}, "method": "bank", "accountDetails": "acct"}}'
    t = [datetime(2025, 2, 1, 0, i) for i in range(10)]
    rows = [(t[0], "POST", "/api/withdraw", 1, body.format(20)),
            (t[1], "POST", "/api/withdraw", 1, body.format(15)),
            (t[2], "POST", "/api/withdraw", 1, body.format('"10"')),
            (t[3], "POST", "/api/withdraw", 1, body.format('"12.5x"')),
            (t[4], "POST", "/api/withdraw", 2, body.format(6)),
            (t[5], "POST", "/api/withdraw", None, body.format(50)),
            (t[6], "POST", "/api/withdraw", 1, '{"amount": 11'),
            (t[7], "POST", "/api/withdraw", 1, body.format('" 1e1 "'))]
    out = {r.call_id: r for r in payouts.admissions(_calls(spark, rows), pubs).collect()}
    assert [out[i].outcome for i in range(1, 9)] == [
        "accepted", "insufficient_balance", "accepted", "invalid_amount", "insufficient_balance",
        "unauthorized", "missing_fields", "insufficient_balance"]
    assert out[3].balance_after == Decimal("0")
    assert out[8].amount == Decimal("10.00")


def test_admission_never_overdraws(spark, sf01, tmp_path):
    out = payouts.payout_admission_job(spark, sf01, out=str(tmp_path))
    assert out.filter((F.col("outcome") == "accepted") & (F.col("balance_after") < 0)).count() == 0
    n = spark.read.parquet(f"{sf01}/api_calls.parquet").filter("path = '/api/withdraw'").count()
    assert out.count() == n
