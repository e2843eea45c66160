import pytest
from pyspark.sql import functions as F

from linkledger.plans import audits as AU
from oracle import assert_same

CASES = [(AU.publisher_balance_audit_job, AU.PUBLISHER_BALANCE_AUDIT_SQL),
         (AU.daily_ledger_close_job, AU.DAILY_LEDGER_CLOSE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    location = request.getfixturevalue(folder)
    assert_same(job(spark, location), location, sql)


def test_balance_audit_adds_up(spark, sf01):
    audit = AU.publisher_balance_audit_job(spark, sf01)
    off = audit.filter(F.col("ledger_balance") != F.col("earned") + F.col("commission") - F.col("withdrawn"))
    assert off.count() == 0
    assert audit.filter(~F.col("consistent")).count() > 0


def test_days_priced_by_the_rules_balance(spark, sf01):
    close = AU.daily_ledger_close_job(spark, sf01)
    assert close.filter("balanced").count() > 0
    assert close.select("date").distinct().count() == close.count()
