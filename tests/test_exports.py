import json
import os
from datetime import datetime
from decimal import Decimal

from linkledger.plans import exports as X
from linkledger.sources.schemas import SHORT_LINKS
from oracle import assert_same


def test_round_trip_keeps_codes_and_nulls(spark, tmp_path):
    t0 = datetime(2025, 1, 1)
    rows = [(1, 1, "https://a", "Ab c ", None, None, None, 0, 0, Decimal("0"), False, None, None, t0, None),
            (2, 1, "https://b", "dup", "dup", "Ünïcode ✓", None, 3, 0, Decimal("1.5"), True, "", None, t0, None),
            (3, None, "https://c", "dup", None, None, None, None, None, None, None, "s", None, t0, None)]
    links = spark.createDataFrame(rows, SHORT_LINKS)
    X.export_short_urls(links, str(tmp_path), "https://lnk.example")
    back = sorted(tuple(r) for r in X.read_short_urls(spark, str(tmp_path), links, "https://lnk.example").collect())
    assert back == [(1, "https://lnk.example/Ab c "), (2, "https://lnk.example/dup"), (3, "https://lnk.example/dup")]
    folder = tmp_path / "link_details"
    lines = [json.loads(x) for f in os.listdir(folder) if f.endswith(".json")
             for x in open(folder / f, encoding="utf-8") if x.strip()]
    by_id = {d["id"]: d for d in lines}
    assert set(by_id) == {1, 2, 3}
    assert by_id[1]["alias"] is None and "alias" in by_id[1]
    assert by_id[2]["has_password"] is True and by_id[3]["clicks"] is None


def test_job_matches_sql(spark, odd, tmp_path):
    assert_same(X.export_short_urls_job(spark, odd, out=str(tmp_path)), odd, X.EXPORT_SHORT_URLS_SQL)
