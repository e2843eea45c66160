import os
import shutil

from pyspark.sql import functions as F

from linkledger.operators import clicks as C
from linkledger.operators import ledgers as G
from linkledger.sources.schemas import REDIRECT_LOG
from linkledger.sources.tables import load_tables
from linkledger.streaming import clicks as S
from linkledger.streaming.common import read_stream


def _add_file(spark, rows, folder, n):
    """Append one parquet file to a stream source folder (files are picked up in write order)."""
    tmp = f"{folder}-part{n}"
    rows.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    shutil.copy(os.path.join(tmp, part), os.path.join(folder, f"part-{n:03d}.parquet"))


def test_stream_equals_batch_across_restart(spark, sf01, tmp_path):
    t = load_tables(spark, sf01)
    log = t.redirect_log.cache()
    ids = sorted(r.request_id for r in log.select("request_id").distinct().collect())
    cut1, cut2 = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    src = str(tmp_path / "src")
    folder = os.path.join(src, "redirect_log.parquet")
    _add_file(spark, log.filter(F.col("request_id") < cut1), folder, 1)
    _add_file(spark, log.filter((F.col("request_id") >= cut1) & (F.col("request_id") < cut2)), folder, 2)
    out = str(tmp_path / "out")
    q = S.start_click_stream(t, read_stream(spark, src, "redirect_log", max_files=1), out)
    q.awaitTermination()
    first = S.posted(spark, out, "clicks").count()
    assert first > 0
    # after a stop: copies of already posted hits, hits late by days, and the rest of the log
    copies = log.filter(F.col("request_id").between(cut1 - 50, cut1 - 1))
    late_ids = log.filter(F.col("request_id").between(cut2, cut2 + 30)).select("request_id").distinct()
    late = log.join(late_ids, "request_id").withColumn("ts", F.col("ts") - F.expr("INTERVAL 3 DAYS"))
    _add_file(spark, copies.unionByName(late.select(*REDIRECT_LOG.fieldNames())), folder, 3)
    _add_file(spark, log.filter(F.col("request_id") >= cut2).join(late_ids, "request_id", "left_anti")
              .select(*REDIRECT_LOG.fieldNames()), folder, 4)
    q = S.start_click_stream(t, read_stream(spark, src, "redirect_log", max_files=1), out)
    q.awaitTermination()

    full = spark.read.schema(REDIRECT_LOG).parquet(folder)
    expected = C.build_views(full, t.short_links, t.owned_domains, t.api_calls, t.rate_card, t.geo_ranges)
    got = S.posted(spark, out, "clicks").select(*C.CLICK_COLUMNS)
    assert got.count() == got.select("request_id").distinct().count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    # each distinct request has one outcome, posted once
    outcomes = got.count() + S.posted(spark, out, "rejected_hits").count()
    assert outcomes == full.select("request_id").distinct().count()
    # ledgers and counters equal the batch computation over the same hits
    platform = S.posted(spark, out, "platform_ledger").agg(F.sum("amount")).first()[0]
    assert platform == expected.agg(F.sum("platform_share")).first()[0]
    commissions = G.referral_commissions(expected, t.publishers)
    assert S.posted(spark, out, "referral_ledger").count() == commissions.count()
    want = {tuple(r) for r in G.link_counters(t.short_links, expected).collect()}
    assert {tuple(r) for r in S.running_counters(t, out).collect()} == want
    want_b = {tuple(r) for r in G.publisher_balances(t.publishers, expected, commissions).collect()}
    assert {tuple(r) for r in S.running_balances(t, out).collect()} == want_b
    log.unpersist()


def test_repeats_and_replays_pay_once(spark, odd, tmp_path):
    t = load_tables(spark, odd)
    out, src = str(tmp_path / "out"), str(tmp_path / "src")
    folder = os.path.join(src, "redirect_log.parquet")
    totals = lambda: S.posted(spark, out, "platform_ledger").agg(F.count("*"), F.sum("amount")).first()

    def run():
        S.start_click_stream(t, read_stream(spark, src, "redirect_log", max_files=1), out).awaitTermination()

    _add_file(spark, t.redirect_log, folder, 1)
    run()
    once = totals()
    assert once[0] > 0
    # the same micro-batch again, as after a failure before it was committed
    S.post_micro_batch(t, t.redirect_log, out, 0)
    assert totals() == once
    # every hit delivered again after a restart
    _add_file(spark, t.redirect_log, folder, 2)
    run()
    assert totals() == once
    assert S.posted(spark, out, "clicks").filter(F.col("batch_id") == 1).count() == 0


def test_stream_in_cents_equals_batch_in_cents(spark, sf01, tmp_path):
    from linkledger.plans import ingest

    t = load_tables(spark, sf01, cents=True)
    batch, stream = str(tmp_path / "batch"), str(tmp_path / "stream")
    ingest.post_batch(t, t.redirect_log, batch, "0")
    S.start_click_stream(t, read_stream(spark, sf01, "redirect_log"), stream).awaitTermination()
    for name in ("clicks", "platform_ledger", "link_deltas", "balance_deltas"):
        columns = [c for c in S.posted(spark, stream, name).columns if c != "batch_id"]
        want, got = ({tuple(r) for r in frame.select(*columns).collect()}
                     for frame in (ingest.posted(spark, batch, name), S.posted(spark, stream, name)))
        assert got == want and want, name


def test_mentions_count_each_update_once(spark, tmp_path):
    from datetime import datetime

    from linkledger.sources.schemas import CHAT_UPDATES, SHORT_LINKS
    from linkledger.streaming import mentions as M

    t0 = datetime(2025, 2, 1, 12)
    src = str(tmp_path / "src")
    links = [(1, 1, "https://a", "abc", None, None, None, 0, 0, None, False, None, None, t0, None),
             (2, 1, "https://b", "abc now", None, None, None, 0, 0, None, False, None, None, t0, None),
             (3, 1, "https://c", "", None, None, None, 0, 0, None, False, None, None, t0, None),
             (4, 1, "https://d", "Zed", None, None, None, 0, 0, None, False, None, None, t0, None)]
    spark.createDataFrame(links, SHORT_LINKS).write.parquet(os.path.join(src, "short_links.parquet"))
    # chat texts are made up for the test
    first = [(1, t0, 10, 1, "see https://lnk.example/abc"),
             (2, t0, 10, 2, "https://lnk.example/abc now"),
             (3, t0, 10, 3, "https://lnk.example/abc/"),
             (4, t0, 10, 4, "HTTPS://LNK.EXAMPLE/abc"),
             (5, t0, 10, 5, None),
             (6, t0, 10, 6, "https://lnk.example/Zed and https://lnk.example/abc")]
    second = [(1, t0, 10, 1, "see https://lnk.example/abc"),
              (7, t0, 11, 1, "http://x/https://lnk.example/abc"),
              (6, t0, 10, 6, "https://lnk.example/Zed and https://lnk.example/abc")]
    folder = os.path.join(src, "chat_updates.parquet")
    _add_file(spark, spark.createDataFrame(first, CHAT_UPDATES), folder, 1)
    out = str(tmp_path / "out")
    M.mention_counts_stream(spark, src, out=out, max_files=1)
    _add_file(spark, spark.createDataFrame(second, CHAT_UPDATES), folder, 2)
    got = {r.link_id: r.mentions for r in M.mention_counts_stream(spark, src, out=out, max_files=1).collect()}
    assert got == {1: 3, 2: 1, 3: 1}
    # the second micro-batch posts only the count it changed
    posted = spark.read.parquet(os.path.join(out, "mention_counts"))
    assert {(r.batch_id, r.link_id, r.mentions) for r in posted.collect()} == {(0, 1, 2), (0, 2, 1), (0, 3, 1), (1, 1, 3)}
    assert M.running_mentions(spark, spark.read.parquet(os.path.join(src, "short_links.parquet")), out).count() == 3


def test_limits_flag_only_over_budget_windows(spark, tmp_path):
    from datetime import datetime, timedelta

    from linkledger.sources.schemas import API_CALLS
    from linkledger.streaming import limits as L

    t0 = datetime(2025, 2, 1, 10, 0)
    rows = []

    def calls(ip, path, n, start, step):
        for i in range(n):
            rows.append((len(rows) + 1, start + i * step, ip, "GET", path, None, False, None, None))

    calls("1.1.1.1", "/api/links?page=2", 101, t0, timedelta(seconds=5))             # over: 101 in 15 minutes
    calls("2.2.2.2", "/api/links", 100, t0, timedelta(seconds=5))                    # at budget
    calls("::1", "/api/links", 150, t0, timedelta(seconds=1))                        # exempt
    calls("3.3.3.3", "/api/x", 60, t0 + timedelta(minutes=10), timedelta(seconds=5))  # split over two windows
    calls("4.4.4.4", "/auth/google", 11, t0 + timedelta(hours=1), timedelta(minutes=5))
    calls("127.0.0.1", "/auth/login", 12, t0 + timedelta(hours=2), timedelta(minutes=1))
    calls("5.5.5.5", "/apix/links", 200, t0, timedelta(seconds=1))                   # neither limiter
    rows.sort(key=lambda r: r[1])
    df = spark.createDataFrame([(i + 1, *r[1:]) for i, r in enumerate(rows)], API_CALLS)
    src = str(tmp_path / "src")
    folder = os.path.join(src, "api_calls.parquet")
    half = len(rows) // 2
    _add_file(spark, df.filter(F.col("call_id") <= half), folder, 1)
    out = str(tmp_path / "out")
    L.rate_limit_stream(spark, src, out=out, max_files=1)
    _add_file(spark, df.filter(F.col("call_id") > half), folder, 2)
    got = {tuple(r) for r in L.rate_limit_stream(spark, src, out=out, max_files=1).collect()}
    assert got == {("api", "1.1.1.1", t0, t0 + timedelta(minutes=15), 101),
                   ("auth", "4.4.4.4", t0 + timedelta(hours=1), t0 + timedelta(hours=2), 11),
                   ("auth", "127.0.0.1", t0 + timedelta(hours=2), t0 + timedelta(hours=3), 12)}
