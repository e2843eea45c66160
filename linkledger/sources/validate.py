"""Schema enforcement on load: split each table into accepted and quarantined rows.

The checks are the constraints of the source schema, applied in this order,
and a rejected row reports the first one it breaks:

0. ``type``       values that don't fit their column, in CSV and JSON tables only
1. ``not_null``   required columns
2. ``length``     character limits of the VARCHAR columns
3. ``unique``     ids and natural keys; the lowest id keeps a repeated value
4. ``foreign_key`` references to publishers and links that name no row

Each check yields only the violating ``(id, rule, column)`` rows: NOT NULL and
length are plain filters on the scan; uniqueness first finds the repeated
values with a partial aggregate on the key column alone (a hot value costs one
row per partition) and joins only those values back; foreign keys are anti
joins of the child's key column against the parent ids.  The violations are
unioned and reduced to the first broken check per row, so the full tables are
never shuffled for the checks themselves.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.operators.sizing import broadcast_if_small
from linkledger.session import run_folder
from linkledger.sources.schemas import TABLES
from linkledger.sources.sinks import write_parquet
from linkledger.sources.tables import Tables, load_tables, table_path
from linkledger.sources.text_tables import load_text_table

# Constraint lists of the source schema, in the order a row is reported against them.
NOT_NULL = {
    "publishers": ["username", "email"],
    "short_links": ["original_url", "short_code"],
    "payouts": ["amount", "publisher_earnings", "method", "account_details"],
    "owned_domains": ["domain", "verification_code"],
    "referral_ledger": ["amount"],
    "platform_ledger": ["amount", "source"],
    "rate_card": ["country_code", "country_name", "rate"],
}
MAX_LENGTH = {
    "publishers": [("username", 50), ("email", 100), ("referral_code", 20)],
    "short_links": [("short_code", 200), ("alias", 50), ("title", 255), ("password", 255)],
    "payouts": [("method", 50), ("status", 20)],
    "owned_domains": [("domain", 255), ("verification_code", 100)],
    "link_views": [("country", 2), ("city", 100), ("device_type", 50), ("browser", 50), ("os", 50)],
    "platform_ledger": [("source", 50)],
    "rate_card": [("country_code", 10), ("country_name", 100)],
}
UNIQUE = {
    "publishers": ["id", "username", "email", "referral_code"],
    "short_links": ["id", "short_code"],
    "link_views": ["id"],
    "payouts": ["id"],
    "owned_domains": ["id", "domain"],
    "referral_ledger": ["id"],
    "platform_ledger": ["id"],
    "rate_card": ["id", "country_code"],
}
FOREIGN_KEYS = {
    "publishers": [("referred_by", "publishers")],
    "short_links": [("user_id", "publishers")],
    "link_views": [("link_id", "short_links"), ("user_id", "publishers")],
    "payouts": [("user_id", "publishers")],
    "owned_domains": [("user_id", "publishers")],
    "referral_ledger": [("referrer_id", "publishers"), ("referred_id", "publishers")],
}
# Column defaults of the source schema, filled on accepted rows.
DEFAULTS = {
    "publishers": {"balance": (0, "decimal(18,9)"), "total_withdrawn": (0, "decimal(18,9)"),
                   "is_active": (True, "boolean"), "is_oauth": (False, "boolean"), "is_premium": (False, "boolean")},
    "short_links": {"clicks": (0, "bigint"), "unique_clicks": (0, "bigint"), "earnings": (0, "decimal(18,9)"),
                    "is_hidden": (False, "boolean")},
    "link_views": {"earnings": (0, "decimal(18,9)"), "telegram_share": (False, "boolean")},
    "payouts": {"referral_earnings": (0, "decimal(10,2)"), "status": ("pending", "string")},
    "owned_domains": {"is_verified": (False, "boolean")},
    "rate_card": {"is_active": (True, "boolean")},
}
VALIDATED = list(UNIQUE)
RULE_ORDER = ["not_null", "length", "unique", "foreign_key"]
QUARANTINE_SCHEMA = "id bigint, rule string, column string, table_name string"
MAX_BROADCAST_REPEATS = 1_000_000
MAX_BROADCAST_CHECK = 5_000_000


def _table_rules(table: str) -> list[tuple[str, str]]:
    """(rule, column) pairs of ``table`` in reporting order."""
    out = [("not_null", c) for c in NOT_NULL.get(table, [])]
    out += [("length", c) for c, _ in MAX_LENGTH.get(table, [])]
    out += [("unique", c) for c in UNIQUE.get(table, [])]
    out += [("foreign_key", c) for c, _ in FOREIGN_KEYS.get(table, [])]
    return out


def _tag(df: DataFrame, priority: int, rule: str, column: str) -> DataFrame:
    return df.select("id", F.lit(priority).alias("_p"), F.lit(rule).alias("rule"), F.lit(column).alias("column"))


def violations(t: Tables, table: str) -> DataFrame:
    """One row per (row id, broken check), for every check ``table`` has."""
    df = t[table]
    found = []
    for priority, (rule, column) in enumerate(_table_rules(table)):
        c = F.col(column)
        if rule == "not_null":
            bad = df.filter(c.isNull())
        elif rule == "length":
            limit = dict(MAX_LENGTH[table])[column]
            bad = df.filter(F.length(c) > limit)
        elif rule == "unique" and column == "id":
            repeated = df.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("id")
            bad = repeated
        elif rule == "unique":
            repeated = (df.filter(c.isNotNull()).groupBy(column)
                        .agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("_first"))
                        .filter(F.col("_n") > 1).drop("_n"))
            bad = df.select("id", column).join(broadcast_if_small(repeated, MAX_BROADCAST_REPEATS), column).filter(
                F.col("id") > F.col("_first"))
        else:
            parent = dict(FOREIGN_KEYS[table])[column]
            parents = t[parent].select(F.col("id").alias(column))
            bad = df.select("id", column).filter(c.isNotNull()).join(parents, column, "left_anti")
        found.append(_tag(bad, priority, rule, column))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def quarantine(t: Tables, table: str) -> DataFrame:
    """The first broken check of every rejected row of ``table``."""
    first = violations(t, table).groupBy("id").agg(F.min(F.struct("_p", "rule", "column")).alias("v"))
    return first.select(F.lit(table).alias("table_name"), "id", F.col("v.rule").alias("rule"),
                        F.col("v.column").alias("column"))


def accepted(t: Tables, table: str, rejected: DataFrame) -> DataFrame:
    """Rows of ``table`` that break no check, with column defaults filled in.

    A repeated id keeps one copy: its rows are few, so only they are de-duplicated.
    """
    df = t[table]
    ids = rejected.filter(F.col("table_name") == table)
    dup_ids = ids.filter((F.col("rule") == "unique") & (F.col("column") == "id")).select("id")
    other = ids.filter(~((F.col("rule") == "unique") & (F.col("column") == "id"))).select("id")
    clean = df.join(other, "id", "left_anti")
    dups = broadcast_if_small(dup_ids, MAX_BROADCAST_CHECK)
    kept = clean.join(dups, "id", "left_anti").unionByName(clean.join(dups, "id", "left_semi").dropDuplicates(["id"]))
    defaults = DEFAULTS.get(table, {})
    return kept.select(*[F.coalesce(F.col(c), F.lit(defaults[c][0]).cast(defaults[c][1])).alias(c)
                         if c in defaults else F.col(c) for c in df.columns])


def misfits(t: Tables, table: str, target: str) -> DataFrame:
    """Rows of a text table with a value that doesn't fit its column; the others become the table to be checked."""
    folder = os.path.join(target, "typed", table)
    load_text_table(t.spark, table_path(t.location, table, t.fmt), TABLES[table], folder, t.fmt)
    t.replace(table, t.spark.read.schema(TABLES[table]).parquet(os.path.join(folder, "accepted")))
    refused = t.spark.read.parquet(os.path.join(folder, "refused"))
    return refused.select(F.lit(table).alias("table_name"), "id", F.lit("type").alias("rule"), F.col("bad_column").alias("column"))


def table_load_validate_job(spark: SparkSession, location: str, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Validate every table; write accepted rows per table and the quarantine; return the quarantine."""
    t = load_tables(spark, location, fmt)
    target = out or run_folder(spark, "table_load_validate")
    found = [misfits(t, table, target) for table in VALIDATED] if fmt in ("csv", "json") else []
    rejected = reduce(DataFrame.unionByName, found + [quarantine(t, table) for table in VALIDATED])
    write_parquet(rejected, os.path.join(target, "quarantine"), ["table_name"], dynamic=False)
    stored = spark.read.schema(QUARANTINE_SCHEMA).parquet(os.path.join(target, "quarantine"))
    for table in VALIDATED:
        write_parquet(accepted(t, table, stored), os.path.join(target, "accepted", table))
    return stored.select("table_name", "id", "rule", "column")


def _sql_rules(table: str) -> list[str]:
    parts = []
    for priority, (rule, column) in enumerate(_table_rules(table)):
        head = f"SELECT '{table}' AS table_name, id, {priority} AS p, '{rule}' AS rule, '{column}' AS \"column\""
        if rule == "not_null":
            parts.append(f"{head} FROM {table} WHERE {column} IS NULL")
        elif rule == "length":
            parts.append(f"{head} FROM {table} WHERE length({column}) > {dict(MAX_LENGTH[table])[column]}")
        elif rule == "unique" and column == "id":
            parts.append(f"{head} FROM {table} GROUP BY id HAVING count(*) > 1")
        elif rule == "unique":
            parts.append(f"{head} FROM (SELECT id, min(id) OVER (PARTITION BY {column}) AS f FROM {table} "
                         f"WHERE {column} IS NOT NULL) WHERE id > f")
        else:
            parent = dict(FOREIGN_KEYS[table])[column]
            parts.append(f"{head} FROM {table} c WHERE {column} IS NOT NULL AND NOT EXISTS "
                         f"(SELECT 1 FROM {parent} p WHERE p.id = c.{column})")
    return parts


# Reference SQL: the first broken check of every rejected row, over all validated tables.
TABLE_LOAD_VALIDATE_SQL = (
    "WITH v AS (" + " UNION ALL ".join(q for table in VALIDATED for q in _sql_rules(table)) + ") "
    "SELECT table_name, id, arg_min(rule, p) AS rule, arg_min(\"column\", p) AS \"column\" "
    "FROM v GROUP BY table_name, id")
