import os
from datetime import datetime
from decimal import Decimal

import pytest

from linkledger.sources import schemas as S
from linkledger.sources import validate as V
from linkledger.sources.tables import read_table
from linkledger.sources.text_tables import read_text_table, write_text_table
from oracle import assert_same

T0 = datetime(2025, 1, 1)


def _write(spark, root, name, rows):
    spark.createDataFrame(rows, S.TABLES[name]).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))


def _tables(spark, root):
    _write(spark, root, "publishers", [
        (1, "alice", "a@x", "A1", None, None, None, T0, None, None, None, None, None),
        (2, "Alice", "b@x", "A1", 1, None, None, T0, True, None, False, False, None),      # repeated code
        (3, "alice", "c@x", None, 99, None, None, T0, True, None, False, False, None),      # repeated name
        (4, None, "d@x", None, 98, None, None, T0, True, None, False, False, None),         # missing name
        (5, "x" * 51, None, None, None, None, None, T0, True, None, False, False, None),    # null beats length
        (6, "émile", "e@x", "R" * 21, 77, None, None, T0, True, None, False, False, None),  # length beats fk
    ])
    _write(spark, root, "short_links", [
        (10, 1, "https://a", "abc", None, "t" * 255, None, 0, 0, Decimal("0"), False, None, None, T0, None),
        (11, 42, "https://b", "abc", None, None, None, 0, 0, Decimal("0"), False, None, None, T0, None),
        (12, 42, "https://c", "ABC", "a" * 51, None, None, 0, 0, Decimal("0"), False, None, None, T0, None),
        (13, None, None, "zz", None, None, None, None, None, None, None, None, None, T0, None),
    ])
    _write(spark, root, "link_views", [
        (100, 10, 1, "1.1.1.1", None, "USA", None, None, None, None, None, Decimal("0"), T0, None),
        (101, 55, 1, "1.1.1.1", None, "US", "c" * 101, None, None, None, None, Decimal("0"), T0, None),
        (102, 55, 9, "1.1.1.1", None, "US", None, None, None, None, None, Decimal("0"), T0, None),
        (103, 10, None, "1.1.1.1", None, None, None, None, None, None, None, None, T0, None),
    ])
    _write(spark, root, "payouts", [
        (200, 1, Decimal("10"), Decimal("10"), None, "bank", "acct", "pending", T0, None),
        (201, 1, None, Decimal("10"), None, "bank", "acct", "x" * 21, T0, None),
        (202, 8, Decimal("10"), Decimal("10"), None, "bank", "acct", None, T0, None),
    ])
    _write(spark, root, "owned_domains", [
        (300, 1, "a.example", "v", False, T0), (301, 2, "a.example", "v", None, T0),
        (302, 2, "A.example", None, None, T0),
    ])
    _write(spark, root, "referral_ledger", [(400, 1, 2, Decimal("1"), T0), (401, 1, 70, None, T0)])
    _write(spark, root, "platform_ledger", [(500, "click", Decimal("1"), None, T0), (501, None, None, None, T0)])
    _write(spark, root, "rate_card", [(1, "US", "United States", Decimal("0.6"), True, T0, T0),
                                      (2, "US", "Again", Decimal("0.6"), None, T0, T0),
                                      (3, "GB", None, None, True, T0, T0)])


EXPECTED = {
    ("publishers", 2, "unique", "referral_code"), ("publishers", 3, "unique", "username"),
    ("publishers", 4, "not_null", "username"), ("publishers", 5, "not_null", "email"),
    ("publishers", 6, "length", "referral_code"),
    ("short_links", 11, "unique", "short_code"), ("short_links", 12, "length", "alias"),
    ("short_links", 13, "not_null", "original_url"),
    ("link_views", 100, "length", "country"), ("link_views", 101, "length", "city"),
    ("link_views", 102, "foreign_key", "link_id"),
    ("payouts", 201, "not_null", "amount"), ("payouts", 202, "foreign_key", "user_id"),
    ("owned_domains", 301, "unique", "domain"), ("owned_domains", 302, "not_null", "verification_code"),
    ("referral_ledger", 401, "not_null", "amount"),
    ("platform_ledger", 501, "not_null", "amount"),
    ("rate_card", 2, "unique", "country_code"), ("rate_card", 3, "not_null", "country_name"),
}


def test_first_broken_check_per_row(spark, tmp_path):
    root = str(tmp_path / "in")
    _tables(spark, root)
    got = V.table_load_validate_job(spark, root, out=str(tmp_path / "out"))
    assert {tuple(r) for r in got.collect()} == EXPECTED
    assert_same(got, root, V.TABLE_LOAD_VALIDATE_SQL)


def test_accepted_rows_get_defaults(spark, tmp_path):
    root = str(tmp_path / "in")
    _tables(spark, root)
    V.table_load_validate_job(spark, root, out=str(tmp_path / "out"))
    pubs = spark.read.parquet(str(tmp_path / "out" / "accepted" / "publishers"))
    rows = {r.id: r for r in pubs.collect()}
    assert set(rows) == {1}
    assert rows[1].is_active is True and rows[1].balance == Decimal("0")
    views = spark.read.parquet(str(tmp_path / "out" / "accepted" / "link_views"))
    assert {r.id for r in views.collect()} == {103}


def test_accepted_plus_rejected_is_input(spark, sf01, tmp_path):
    got = V.table_load_validate_job(spark, sf01, out=str(tmp_path))
    for table in V.VALIDATED:
        total = spark.read.parquet(os.path.join(sf01, f"{table}.parquet")).count()
        kept = spark.read.parquet(str(tmp_path / "accepted" / table)).count()
        assert kept + got.filter(got.table_name == table).count() == total


def test_rerun_into_same_folder_replaces_quarantine(spark, sf01, tmp_path):
    root = str(tmp_path / "in")
    _tables(spark, root)
    out = str(tmp_path / "out")
    assert V.table_load_validate_job(spark, root, out=out).count() == len(EXPECTED)
    clean = {tuple(r) for r in V.table_load_validate_job(spark, sf01).collect()}
    assert {tuple(r) for r in V.table_load_validate_job(spark, sf01, out=out).collect()} == clean


def test_every_length_limit(spark, tmp_path):
    defaults = {"bigint": 1, "boolean": True, "timestamp_ntz": T0}
    for table in V.VALIDATED:
        schema = S.TABLES[table]
        limits = V.MAX_LENGTH.get(table, [])
        rows = []
        for n, (column, limit) in enumerate(limits):
            for row_id, length in ((2 * n + 2, limit), (2 * n + 3, limit + 1)):
                values = {f.name: defaults.get(f.dataType.simpleString(), Decimal(1) if "decimal" in f.dataType.simpleString() else f"{row_id}")
                          for f in schema}
                rows.append(tuple((values | {"id": row_id, column: f"{row_id:x}".ljust(length, "x")[:length]}).values()))
        owner = tuple(defaults.get(f.dataType.simpleString(), Decimal(1) if "decimal" in f.dataType.simpleString() else "a") for f in schema)
        _write(spark, str(tmp_path), table, [owner, *rows])
    got = {tuple(r) for r in V.table_load_validate_job(spark, str(tmp_path), out=str(tmp_path / "out")).collect()}
    assert got == {(table, 2 * n + 3, "length", column) for table, limits in V.MAX_LENGTH.items() for n, (column, _) in enumerate(limits)}


def test_text_tables_refuse_what_does_not_fit(spark, tmp_path):
    root = str(tmp_path / "in")
    _tables(spark, root)
    for fmt in ("csv", "json"):
        for table in V.VALIDATED:
            rows = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
            if table == "rate_card":
                rows = rows.selectExpr("id", "country_code", "country_name", "if(id = 1, 'abc', cast(rate as string)) AS rate",
                                       "is_active", "created_at", "updated_at")
            write_text_table(rows, os.path.join(root, f"{table}.{fmt}"), fmt)
        got = {tuple(r) for r in V.table_load_validate_job(spark, root, out=str(tmp_path / fmt), fmt=fmt).collect()}
        # without the first "US" row the second is no repeat
        assert got == EXPECTED - {("rate_card", 2, "unique", "country_code")} | {("rate_card", 1, "type", "rate")}
        with pytest.raises(Exception, match="rate abc"):
            read_table(spark, root, "rate_card", fmt).collect()


def test_text_round_trip_is_exact(spark, tmp_path):
    texts = [None, "", " a ", 'say "hi"', "a,b", "line\nbreak", "\\", "émile 漢字", "null", "'"]
    rows = [(n, text, f"{n}@x", text, None, Decimal("0.000000001") * n, None, datetime(2024, 2, 29, 1, 2, 3, 456789 + n), n % 2 == 0,
             None, None, False, None) for n, text in enumerate(texts)]
    table = spark.createDataFrame(rows, S.PUBLISHERS)
    for fmt in ("csv", "json"):
        path = str(tmp_path / fmt)
        write_text_table(table, path, fmt)
        back = read_text_table(spark, path, S.PUBLISHERS, fmt)
        assert sorted(map(tuple, back.collect())) == [(*row, None, None) for row in rows]
