"""Exports: every link's full short URL as plain text, and link details as JSON lines.

The text folder holds one line per link (base URL, ``/``, the code exactly as
stored); the JSON folder holds the detail rows with NULL fields written as
``null``.  Reading the text back gives only the lines, so each line is paired
with a link id by value: lines and links with the same URL are numbered and
matched number to number, which keeps repeated URLs whole instead of
multiplying them in the join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkledger.plans.links import BASE_URL, link_details
from linkledger.session import run_folder
from linkledger.sources.sinks import write_json
from linkledger.sources.tables import load_tables

LINE_SEPARATOR = "\n"


def export_short_urls(links: DataFrame, path: str, base_url: str = BASE_URL) -> None:
    """Write ``<path>/short_urls`` (text) and ``<path>/link_details`` (JSON lines)."""
    details = link_details(links, base_url)
    (details.select(F.col("short_url").alias("value")).write.mode("overwrite")
     .option("lineSep", LINE_SEPARATOR).text(os.path.join(path, "short_urls")))
    write_json(details, os.path.join(path, "link_details"))


def read_short_urls(spark: SparkSession, path: str, links: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """The exported lines read back, each paired with the id of a link having that URL."""
    lines = spark.read.option("lineSep", LINE_SEPARATOR).text(os.path.join(path, "short_urls"))
    numbered_lines = lines.withColumn("_k", F.row_number().over(Window.partitionBy("value").orderBy("value")))
    ids = link_details(links, base_url).select("id", F.col("short_url").alias("value"))
    numbered_ids = ids.withColumn("_k", F.row_number().over(Window.partitionBy("value").orderBy("id")))
    return numbered_lines.join(numbered_ids, ["value", "_k"]).select("id", "value")


def export_short_urls_job(spark: SparkSession, location: str, out: str | None = None,
                          base_url: str = BASE_URL) -> DataFrame:
    t = load_tables(spark, location)
    target = out or run_folder(spark, "export_short_urls")
    export_short_urls(t.short_links, target, base_url)
    return read_short_urls(spark, target, t.short_links, base_url)


# Reference SQL: one line per link, the base URL, a slash and the code unchanged.
EXPORT_SHORT_URLS_SQL = "SELECT id, 'https://lnk.example/' || short_code AS value FROM short_links"
