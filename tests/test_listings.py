import pytest

from linkledger.functions.text import like_pattern
from linkledger.plans import listings as F_
from oracle import assert_same

CASES = [
    (F_.search_users_job, F_.SEARCH_USERS_SQL),
    (F_.list_payouts_job, F_.LIST_PAYOUTS_SQL),
    (F_.search_links_job, F_.SEARCH_LINKS_SQL),
    (F_.list_views_job, F_.LIST_VIEWS_SQL),
    (F_.publisher_links_job, F_.PUBLISHER_LINKS_SQL),
    (F_.payment_history_job, F_.PAYMENT_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_wildcards_and_case(spark):
    df = spark.createDataFrame(
        [(1, "ABC", "x@y"), (2, "abd", "q@r"), (3, None, "A_C@z"), (4, "a%c", "n@m")],
        "id long, username string, email string")
    from linkledger.functions.text import contains_ci
    from pyspark.sql import functions as F

    hits = sorted(r.id for r in df.filter(contains_ci(F.col("username"), "a_c") | contains_ci(F.col("email"), "a_c")).collect())
    assert hits == [1, 3, 4]
    literal = sorted(r.id for r in df.filter(contains_ci(F.col("username"), "a\\%c")).collect())
    assert literal == [4]
    assert like_pattern("a\\b") == "%ab%"


def test_pages_neither_overlap_nor_skip(spark, sf01):
    pages = [F_.search_users_job(spark, sf01, page_no=p, limit=7).collect() for p in (1, 2, 3)]
    ids = [r.id for pg in pages for r in pg]
    assert len(ids) == len(set(ids)) == 21
    assert ids == sorted(ids, reverse=True)
    assert [r.position for r in pages[2]] == list(range(15, 22))


def test_status_filter_is_exact(spark, sf01):
    rows = F_.list_payouts_job(spark, sf01, status="pending", limit=100).collect()
    assert rows and all(r.status == "pending" for r in rows)
