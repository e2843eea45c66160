import os

from pyspark.sql import functions as F

from linkledger.plans import ingest, traffic
from oracle import assert_same


def test_batch_ingest_matches_and_replays(spark, sf01, tmp_path):
    out = str(tmp_path / "ingest")
    first = ingest.click_ingest_batch(spark, sf01, out=out, batch_id="7")
    assert_same(first, sf01, traffic.BUILD_VIEWS_SQL)
    n_first = first.count()
    gross_first = first.agg(F.sum(F.col("earnings") + F.col("platform_share"))).first()[0]
    first = ingest.click_ingest_batch(spark, sf01, out=out, batch_id="7")
    assert first.count() == n_first
    ledger = spark.read.parquet(os.path.join(out, "platform_ledger"))
    assert ledger.count() == first.count()
    rejected = spark.read.parquet(os.path.join(out, "rejected_hits")).count()
    distinct = spark.read.parquet(os.path.join(sf01, "redirect_log.parquet")).select("request_id").distinct().count()
    assert rejected + first.count() == distinct
    assert gross_first == ledger.agg(F.sum("amount")).first()[0] + first.agg(F.sum("earnings")).first()[0]
    balances = spark.read.parquet(os.path.join(out, "publisher_balances"))
    assert balances.filter("batch_id = 7").count() == spark.read.parquet(os.path.join(sf01, "publishers.parquet")).count()


def test_snapshots_equal_totals_over_posted_history(spark, sf01, tmp_path):
    from linkledger.operators import ledgers as G
    from linkledger.sources.tables import load_tables

    t = load_tables(spark, sf01)
    out = str(tmp_path / "ingest")
    ingest.click_ingest_batch(spark, sf01, out=out, batch_id="1")
    clicks = spark.read.parquet(os.path.join(out, "clicks"))
    commissions = spark.read.parquet(os.path.join(out, "referral_ledger"))
    want = {tuple(r) for r in G.link_counters(t.short_links, clicks).collect()}
    got = spark.read.parquet(os.path.join(out, "link_counters")).filter("batch_id = 1").drop("batch_id")
    assert {tuple(r) for r in got.select("id", "clicks", "unique_clicks", "earnings", "last_clicked_at").collect()} == want
    want_b = {tuple(r) for r in G.publisher_balances(t.publishers, clicks, commissions).collect()}
    got_b = spark.read.parquet(os.path.join(out, "publisher_balances")).filter("batch_id = 1")
    assert {tuple(r) for r in got_b.select("id", "earned", "commission", "balance").collect()} == want_b
