import random
from datetime import datetime, timedelta
from decimal import Decimal

from linkledger.operators import ledgers as G
from linkledger.plans import totals
from linkledger.sources.sinks import write_batch

SCHEMA = "link_id bigint, n bigint, earnings decimal(18,9), last timestamp_ntz"


def test_totals_read_few_tables_and_follow_repeated_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(totals, "FANOUT", 3)
    draw, posted, path, store = random.Random(7), {}, str(tmp_path / "link deltas"), str(tmp_path / "store")

    def post(batch):
        posted[batch] = [(link, draw.randrange(1, 9), Decimal(draw.randrange(100)), datetime(2025, 2, 1) + timedelta(minutes=draw.randrange(9000)))
                         for link in draw.sample(range(20), draw.randrange(1, 9))]
        write_batch(spark.createDataFrame(posted[batch], SCHEMA), path, batch)

    def check():
        table = spark.read.parquet(path)
        got = totals.combined_totals(table, G.combine_link_deltas, store)
        want = {}
        for rows in posted.values():
            for link, n, earned, last in rows:
                old = want.get(link, (0, 0, last))
                want[link] = old[0] + n, old[1] + earned, max(old[2], last)
        assert {r.link_id: (r.n, r.earnings, r.last) for r in got.collect()} == want
        return {file.rsplit("/", 1)[0] for file in got.inputFiles()}

    for batch in range(13):
        post(batch)
        if batch in (0, 2, 8, 12):
            folders = check()
    # nine in one table, three in another, and the last by itself
    assert len(folders) == 3
    post(4)  # an early batch runs again with other rows
    assert len(check()) == 3
    empty = spark.createDataFrame([], f"{SCHEMA}, batch_id int")
    assert totals.combined_totals(empty, G.combine_link_deltas, store).count() == 0
