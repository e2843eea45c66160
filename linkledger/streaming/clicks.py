"""Continuous click ingest: redirect hits to clicks, ledgers, counters and balances.

Every micro-batch goes through the same operators as the batch job:

1. a request id that any micro-batch has seen is dropped by Spark's streaming
   state, which holds the ids in RocksDB on the executors: a repeat pays nothing
   however late it comes, and no posted row is read to find it;
2. the fresh hits are resolved, gated, labelled, located and priced; late hits
   are simply posted under their own date;
3. clicks and rejected hits are written by batch id and date, and both ledgers
   plus per-batch counter and balance deltas by batch id.  A micro-batch that is
   replayed after a failure starts from the same state and replaces its own
   output, so it pays nothing twice either.

Running counters and balances are the stored snapshots plus the sum of the
posted deltas; nothing is incremented in place.  With money kept in cents, clicks
are rounded and left out by the same rules as in the batch job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linkledger.operators import clicks as C
from linkledger.plans import ingest
from linkledger.session import ensure_checkpoint_dir, run_folder
from linkledger.sources.sinks import write_parquet
from linkledger.sources.tables import Tables, load_tables
from linkledger.streaming.common import ensure_table, keep_state_on_disk, read_stream

CLICKS_SCHEMA = ("request_id bigint, link_id bigint, user_id bigint, ip string, country string, "
                 "device_type string, browser string, os string, referrer string, earnings decimal(18,9), "
                 "platform_share decimal(18,9), clicked_at timestamp_ntz, date date, batch_id bigint")
REJECTED_SCHEMA = ("request_id bigint, link_id bigint, verdict string, ts timestamp_ntz, date date, "
                   "batch_id bigint")
PLATFORM_SCHEMA = ("request_id bigint, source string, amount decimal(18,9), details string, "
                   "earned_at timestamp_ntz, batch_id bigint")
REFERRAL_SCHEMA = ("request_id bigint, referrer_id bigint, referred_id bigint, amount decimal(18,9), "
                   "created_at timestamp_ntz, batch_id bigint")
LINK_DELTA_SCHEMA = "link_id bigint, n bigint, earnings decimal(18,9), last timestamp_ntz, batch_id bigint"
BALANCE_DELTA_SCHEMA = "id bigint, earned decimal(18,9), commission decimal(18,9), batch_id bigint"

OUTPUTS = {
    "clicks": (CLICKS_SCHEMA, ["batch_id", "date"]),
    "rejected_hits": (REJECTED_SCHEMA, ["batch_id", "date"]),
    "platform_ledger": (PLATFORM_SCHEMA, ["batch_id"]),
    "referral_ledger": (REFERRAL_SCHEMA, ["batch_id"]),
    "link_deltas": (LINK_DELTA_SCHEMA, ["batch_id"]),
    "balance_deltas": (BALANCE_DELTA_SCHEMA, ["batch_id"]),
}


def _path(out: str, name: str) -> str:
    return os.path.join(out, name)


def post_micro_batch(t: Tables, batch: DataFrame, out: str, batch_id: int) -> None:
    """Price the hits of one micro-batch and write every output for ``batch_id``."""
    ensure_checkpoint_dir(t.spark)
    ingest.post_decided(t, ingest.decided_hits(t, batch).checkpoint(eager=True), out, batch_id)


def posted(spark: SparkSession, out: str, name: str) -> DataFrame:
    schema, _ = OUTPUTS[name]
    return spark.read.schema(schema).parquet(_path(out, name))


def running_counters(t: Tables, out: str) -> DataFrame:
    """Stored link counters plus every posted delta."""
    return ingest.running_counters(t, out, posted(t.spark, out, "link_deltas"))


def running_balances(t: Tables, out: str) -> DataFrame:
    """Opening balances plus every posted delta."""
    return ingest.running_balances(t, out, posted(t.spark, out, "balance_deltas"))


def start_click_stream(t: Tables, requests: DataFrame, out: str, available_now: bool = True,
                       processing_time: str | None = None):
    """Start the ingest query over the streaming ``requests``; returns the running query."""
    for name, (schema, parts) in OUTPUTS.items():
        ensure_table(t.spark, _path(out, name), schema, parts)
    keep_state_on_disk(t.spark)
    writer = (requests.dropDuplicates(["request_id"]).writeStream.foreachBatch(lambda df, bid: post_micro_batch(t, df, out, bid))
              .option("checkpointLocation", _path(out, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def click_ingest_stream(spark: SparkSession, location: str, out: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Stream the whole redirect log through the ingest query, write the counter and
    balance snapshots, and return the posted clicks."""
    t = load_tables(spark, location)
    target = out or run_folder(spark, "click_ingest_stream")
    query = start_click_stream(t, read_stream(spark, location, "redirect_log", max_files), target)
    query.awaitTermination()
    write_parquet(running_counters(t, target), _path(target, "link_counters"))
    write_parquet(running_balances(t, target), _path(target, "publisher_balances"))
    return posted(spark, target, "clicks").select(*C.CLICK_COLUMNS)
