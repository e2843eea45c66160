"""Request budgets per client IP, found with windowed counts over the API call stream.

Two limiters, each a streaming aggregation over tumbling event-time windows
aligned to midnight UTC:

* ``api``:  paths under ``/api/``, 15-minute windows, budget 100; the local
  addresses ``::1`` and ``127.0.0.1`` are exempt;
* ``auth``: paths under ``/auth/``, one-hour windows, budget 10.

Every micro-batch counts its own calls and posts the counts under its batch id,
so a replayed batch replaces its rows.  A window's count is the sum over all
batches.  The stream keeps no state, which leaves nothing to bound, and a call
counts however late it arrives; a watermark would drop it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkledger.functions.zones import utc_instant, utc_wall
from linkledger.session import run_folder
from linkledger.sources.sinks import write_batch
from linkledger.streaming.common import ensure_table, read_stream

COUNTS_SCHEMA = ("limiter string, ip string, window_start timestamp_ntz, window_end timestamp_ntz, "
                      "requests bigint, batch_id bigint")


@dataclass(frozen=True)
class Limiter:
    name: str
    prefix: str
    window: str
    budget: int
    exempt: tuple[str, ...] = ()


# The two request budgets: path prefix, window length, calls allowed per window, exempt addresses.
LIMITERS = (
    Limiter("api", "/api/", "15 minutes", 100, ("::1", "127.0.0.1")),
    Limiter("auth", "/auth/", "1 hour", 10),
)


def window_counts(calls: DataFrame, limiter: Limiter) -> DataFrame:
    """Calls that a limiter counts, per IP and window."""
    chosen = calls.filter(F.col("path").startswith(limiter.prefix) & F.col("ip").isNotNull())
    if limiter.exempt:
        chosen = chosen.filter(~F.col("ip").isin(*limiter.exempt))
    # windows need a zoned timestamp
    timed = chosen.select("ip", F.window(utc_instant(F.col("ts")), limiter.window).alias("w"))
    return timed.groupBy("ip", "w").agg(F.count(F.lit(1)).alias("requests")).select(
        F.lit(limiter.name).alias("limiter"), "ip", utc_wall(F.col("w.start")).alias("window_start"),
        utc_wall(F.col("w.end")).alias("window_end"), "requests")


def over_budget(spark: SparkSession, out: str) -> DataFrame:
    """The windows whose posted counts add up to more than the budget."""
    posted = spark.read.schema(COUNTS_SCHEMA).parquet(os.path.join(out, "window_counts"))
    total = posted.groupBy("limiter", "ip", "window_start", "window_end").agg(F.sum("requests").alias("requests"))
    budget = F.create_map(*[F.lit(x) for limiter in LIMITERS for x in (limiter.name, limiter.budget)])
    return total.filter(F.col("requests") > F.element_at(budget, F.col("limiter")))


def start_limiters(spark: SparkSession, calls: DataFrame, out: str) -> StreamingQuery:
    """Start the stream that posts the counts of every limiter."""
    path = os.path.join(out, "window_counts")
    ensure_table(spark, path, COUNTS_SCHEMA, ["batch_id"])

    def post(batch: DataFrame, batch_id: int) -> None:
        counts = reduce(DataFrame.unionByName, [window_counts(batch, limiter) for limiter in LIMITERS])
        write_batch(counts, path, batch_id)

    return (calls.writeStream.foreachBatch(post).option("checkpointLocation", os.path.join(out, "checkpoint"))
            .trigger(availableNow=True).start())


def rate_limit_stream(spark: SparkSession, location: str, out: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Run both limiters over the whole API call stream; returns every over-budget window."""
    target = out or run_folder(spark, "rate_limit_stream")
    start_limiters(spark, read_stream(spark, location, "api_calls", max_files), target).awaitTermination()
    return over_budget(spark, target).select("limiter", "ip", "window_start", "window_end", "requests")


# Reference SQL: calls per limiter, IP and aligned window, kept when over the budget.
RATE_LIMIT_STREAM_SQL = """
WITH c AS (
  SELECT 'api' AS limiter, ip, time_bucket(INTERVAL 15 MINUTE, ts) AS window_start, INTERVAL 15 MINUTE AS len,
         100 AS budget
  FROM api_calls WHERE starts_with(path, '/api/') AND ip NOT IN ('::1', '127.0.0.1')
  UNION ALL
  SELECT 'auth', ip, time_bucket(INTERVAL 1 HOUR, ts), INTERVAL 1 HOUR, 10
  FROM api_calls WHERE starts_with(path, '/auth/'))
SELECT limiter, ip, window_start, window_start + len AS window_end, count(*) AS requests
FROM c GROUP BY limiter, ip, window_start, len, budget HAVING count(*) > budget
"""
