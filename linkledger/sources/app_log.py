"""The application's JSON-lines log as a typed table.

Each line is one JSON object with at least ``level``, ``message`` and an ISO
8601 ``timestamp`` (UTC, ``Z`` suffix); error lines raised from system calls
also carry ``code``, ``errno``, ``hostname``, ``syscall`` and ``stack``.  Lines are
parsed with that schema (no inference), the timestamp becomes a
``TIMESTAMP_NTZ`` in UTC, and the password-reset tokens the application writes
into its messages are masked before anything else sees them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from linkledger.functions.zones import parse_iso_utc
from linkledger.session import run_folder
from linkledger.sources.sinks import write_parquet
from linkledger.sources.tables import load_tables

APP_LOG_SCHEMA = StructType([
    StructField("level", StringType()), StructField("message", StringType()),
    StructField("timestamp", StringType()), StructField("code", StringType()),
    StructField("errno", LongType()), StructField("hostname", StringType()),
    StructField("syscall", StringType()), StructField("stack", StringType()),
])
# The message the application logs when it issues a reset token, with the token as the last group.
RESET_TOKEN = r"(Password reset token for [^:]*: )([0-9A-Fa-f]+)"
MASK = "***"


def mask_tokens(message: Column) -> Column:
    return F.regexp_replace(message, RESET_TOKEN, "$1" + MASK)


def parse_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """The rows with their log line replaced by its declared fields; tokens are masked and levels in lower case.

    Lines that are not JSON objects (stack lines, lines cut short) keep their
    text in ``message``; so does a NULL line, as NULL.
    """
    schema = StructType(APP_LOG_SCHEMA.fields + [StructField("_corrupt", StringType())])
    parsed = lines.withColumn("_v", F.from_json(F.trim(column), schema, {"columnNameOfCorruptRecord": "_corrupt"}))
    broken = F.col("_v").isNull() | F.col("_v._corrupt").isNotNull()
    field = lambda name: F.when(~broken, F.col(f"_v.{name}")).alias(name)
    return parsed.select(
        *[c for c in lines.columns if c != column],
        F.lower(F.trim(field("level"))).alias("level"),
        mask_tokens(F.when(broken, F.col(column)).otherwise(F.col("_v.message"))).alias("message"),
        parse_iso_utc(field("timestamp")).alias("ts"), field("code"), field("errno"), field("hostname"),
        field("syscall"), mask_tokens(field("stack")).alias("stack"))


def read_app_log(spark: SparkSession, path: str) -> DataFrame:
    """A log file, or a folder of them, as typed rows."""
    return parse_lines(spark.read.text(path), "value")


def errors_only(log: DataFrame) -> DataFrame:
    """The error-level view, as the application's separate error file holds it."""
    return log.filter(F.col("level") == "error")


def read_app_log_job(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Parse the stored log lines, write the error-only view to ``errors``, and return all lines."""
    log = parse_lines(load_tables(spark, location).app_log)
    write_parquet(errors_only(log), os.path.join(out or run_folder(spark, "read_app_log"), "errors"))
    return log
