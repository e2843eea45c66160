"""Typed scans of the link tables.

Every table is read with its declared schema (no inference), so column pruning
and predicate pushdown reach the Parquet scan and a drifting file fails loudly
instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.sources.schemas import MONEY, TABLES
from linkledger.sources.text_tables import BAD_COLUMNS, read_text_table

CENTS_SETTING = "linkledger.money.cents"


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    """Path of one table under ``location``: ``<location>/<name>.<fmt>``."""
    return os.path.join(location, f"{name}.{fmt}")


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``location`` with its declared schema.

    In CSV and JSON tables, a value that doesn't fit its column is an error.
    """
    path = table_path(location, name, fmt)
    if fmt in ("csv", "json"):
        rows = read_text_table(spark, path, TABLES[name], fmt)
        problem = F.concat_ws(" ", F.lit(f"{name}: value does not fit its column:"), "bad_column", "bad_value")
        return rows.filter(F.when(F.col("bad_value").isNull(), True).otherwise(F.raise_error(problem).cast("boolean"))).drop(*BAD_COLUMNS)
    return spark.read.schema(TABLES[name]).format(fmt).load(path)


def in_cents(df: DataFrame) -> DataFrame:
    """Every exact money column rounded to cents, halves away from zero."""
    return df.select(*[F.round(f.name, 2).cast(MONEY).alias(f.name) if f.dataType == MONEY else F.col(f.name)
                       for f in df.schema.fields])


class Tables:
    """Lazy bundle of the tables under one location; ``t.link_views`` etc.

    With ``cents`` set, money is kept as an application with two decimals keeps
    it: every stored amount is read in cents, and jobs pass new postings through
    ``posted``, which rounds them too.
    """

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet", cents: bool = False):
        self.spark = spark
        self.cents = cents
        self.location = location
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = self.posted(read_table(self.spark, self.location, name, self.fmt))
        return self._frames[name]

    def replace(self, name: str, frame: DataFrame) -> None:
        """Use ``frame`` as table ``name`` from now on."""
        self._frames[name] = self.posted(frame)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def posted(self, df: DataFrame) -> DataFrame:
        """Money as it is posted: exact, or rounded with ``cents``."""
        return in_cents(df) if self.cents else df

    def payable(self, clicks: DataFrame) -> DataFrame:
        """Clicks that are stored: all, or with ``cents`` only those with a country."""
        return clicks.filter(F.col("country").isNotNull()) if self.cents else clicks

    def members(self) -> DataFrame:
        """Publishers as limits see them: with ``cents`` nobody counts as premium."""
        return self.publishers.withColumn("is_premium", F.lit(False)) if self.cents else self.publishers


def load_tables(spark: SparkSession, location: str, fmt: str = "parquet", cents: bool | None = None) -> Tables:
    """Typed, lazily read bundle of every table under ``location``.

    Without ``cents``, the session setting ``linkledger.money.cents`` decides, so
    that any job can be run in cents.
    """
    if cents is None:
        cents = spark.conf.get(CENTS_SETTING, "false") == "true"
    return Tables(spark, location, fmt, cents)
