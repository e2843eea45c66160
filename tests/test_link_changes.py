from datetime import datetime

from linkledger.plans import link_changes as LC
from linkledger.sources.schemas import API_CALLS, LINK_VIEWS, SHORT_LINKS
from oracle import assert_same


def test_patches_match_sql(spark, sf01, tmp_path):
    assert_same(LC.link_patches_job(spark, sf01, out=str(tmp_path)), sf01, LC.LINK_PATCHES_SQL)


def _calls(spark, rows):
    full = [(i, datetime(2025, 2, 1, 0, i), "1.1.1.1", m, p, u, adm, None, b)
            for i, (m, p, u, adm, b) in enumerate(rows, start=1)]
    return spark.createDataFrame(full, API_CALLS)


def _links(spark, owners):
    return spark.createDataFrame(
        [(i, o, "https://x", f"c{i}", None, None, None, 0, 0, None, False, None, None, None, None)
         for i, o in owners.items()], SHORT_LINKS)


def test_bulk_actions_against_replay(spark):
    links = _links(spark, {1: 10, 2: 10, 3: 20, 4: 10})
    views = spark.createDataFrame([(1, 4, 10) + (None,) * 8 + (None, None, None)], LINK_VIEWS)
    rows = [("POST", "/api/links/bulk-action", 10, False, '{"action": "hide", "linkIds": [1, 2, 3]}'),
            ("POST", "/api/links/bulk-action", 10, False, '{"action": "archive", "linkIds": [1]}'),
            ("POST", "/api/links/bulk-action", 10, False, '{"action": "delete", "linkIds": [2, 4]}'),
            ("DELETE", "/api/links/2", 10, False, None),
            ("POST", "/api/links/bulk-action", 10, False, '{"action": "delete", "linkIds": [1, 2]}'),
            ("POST", "/api/links/bulk-action", 10, False, '{"action": "unhide", "linkIds": [1, 2, 3]}'),
            ("DELETE", "/api/admin/links/3", 10, False, None),
            ("DELETE", "/api/admin/links/3", 99, True, None),
            ("POST", "/api/links/bulk-action", 10, False, '{"action": "hide", "linkIds": []}')]
    outcome, snap = LC.bulk_actions(_calls(spark, rows), links, views)
    got = {r.call_id: (r.outcome, r.affected) for r in outcome.collect()}
    assert got == {1: ("done", 2), 2: ("invalid", 0), 3: ("failed", 0), 4: ("done", 1), 5: ("done", 1),
                   6: ("done", 0), 7: ("invalid", 0), 8: ("done", 1), 9: ("invalid", 0)}
    assert sorted(r.id for r in snap.collect()) == [4]
