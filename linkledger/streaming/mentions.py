"""Chat mentions of short links, counted continuously from the chat update stream.

A message mentions a link when its text contains the base URL and the text
after its last ``/`` equals the link's code exactly.  Each update id counts
once, however late a copy is delivered.

Both the update ids seen and the running count per code live in Spark's streaming
state, so a micro-batch looks up only its own messages and codes, however long the
stream has been running, and a restart goes on from the checkpoint.  Every
micro-batch posts the new counts of the links it touched; the full table of counts
is read from the state.  Counts are kept per code: a link created later also gets
the mentions that came before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkledger.plans.links import BASE_URL
from linkledger.session import run_folder
from linkledger.sources.sinks import write_batch
from linkledger.sources.tables import load_tables
from linkledger.streaming.common import aggregation_state, keep_state_on_disk, read_stream


def mentioned_codes(updates: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Updates whose text contains ``base_url``, with the text after the last ``/`` as the code."""
    text = F.col("text")
    return updates.filter(text.isNotNull() & text.contains(base_url)).select(
        "update_id", F.substring_index(text, "/", -1).alias("short_code"), "received_at")


def code_counts(updates: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Distinct updates that mention each code; over a stream, the running counts.

    A copy of a message that mentions nothing mentions nothing either, so only
    ids of updates with a mention are remembered.
    """
    return mentioned_codes(updates, base_url).dropDuplicates(["update_id"]).groupBy("short_code").agg(
        F.count(F.lit(1)).alias("mentions"))


def per_link(counts: DataFrame, links: DataFrame) -> DataFrame:
    """The counts of those codes that are some link's code exactly."""
    return counts.join(links.select(F.col("id").alias("link_id"), "short_code"), "short_code").select("link_id", "mentions")


def start_mention_counts(spark: SparkSession, updates: DataFrame, links: DataFrame, out: str,
                         base_url: str = BASE_URL) -> StreamingQuery:
    """Start counting; each micro-batch writes the changed counts below ``mention_counts``."""
    keep_state_on_disk(spark)
    return (code_counts(updates, base_url).writeStream.outputMode("update")
            .foreachBatch(lambda changed, batch_id: write_batch(per_link(changed, links), os.path.join(out, "mention_counts"), batch_id))
            .option("checkpointLocation", os.path.join(out, "checkpoint"))
            .trigger(availableNow=True).start())


def running_mentions(spark: SparkSession, links: DataFrame, out: str) -> DataFrame:
    """Mentions of every link so far, from the state of the stream at ``out``."""
    state = aggregation_state(spark, os.path.join(out, "checkpoint"))
    if state is None:
        return spark.createDataFrame([], "link_id bigint, mentions bigint")
    return per_link(state.select(F.col("key.short_code"), F.col("value.count").alias("mentions")), links)


def mention_counts_stream(spark: SparkSession, location: str, out: str | None = None,
                          base_url: str = BASE_URL, max_files: int | None = None) -> DataFrame:
    """Count mentions over the whole chat update stream; returns the running counts at its end."""
    links = load_tables(spark, location).short_links
    target = out or run_folder(spark, "mention_counts_stream")
    updates = read_stream(spark, location, "chat_updates", max_files)
    start_mention_counts(spark, updates, links, target, base_url).awaitTermination()
    return running_mentions(spark, links, target)


# Reference SQL: distinct qualifying updates, their code, and the links with that exact code.
MENTION_COUNTS_STREAM_SQL = """
WITH u AS (SELECT DISTINCT update_id, text FROM chat_updates),
m AS (SELECT update_id, regexp_extract(text, '([^/]*)$', 1) AS code
      FROM u WHERE text IS NOT NULL AND contains(text, 'https://lnk.example'))
SELECT l.id AS link_id, count(*) AS mentions FROM m JOIN short_links l ON l.short_code = m.code GROUP BY l.id
"""
