"""Restartable batch ingest: raw redirect log to clicks, ledgers and totals.

The decided hits are checkpointed once to the cluster's shared checkpoint
folder; clicks, rejected hits and both ledgers are written from that cut, so a
lost executor recomputes from the checkpoint rather than from the raw log.
Every output has a folder per ``batch_id`` that a re-run replaces as a whole, so
a batch leaves exactly the rows of its last run and pays nothing twice.  Each batch also posts its per-link and per-publisher totals; the counter
and balance snapshots are the stored snapshots plus the combined totals of
every posted batch, never incremented in place and never re-read from the
click history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.operators import clicks as C
from linkledger.operators import ledgers as G
from linkledger.plans.totals import combined_totals
from linkledger.session import ensure_checkpoint_dir, run_folder
from linkledger.sources.sinks import write_batch, write_parquet
from linkledger.sources.tables import Tables, load_tables

DEFAULT_BATCH = "0"


# what the outputs of a batch need from a decided hit; the raw agent and cookie are left behind
DECIDED_COLUMNS = ["request_id", "ts", "short_code", "link_id", "owner_id", "ip", "country", "device_type", "browser",
                   "os", "referrer", "earnings", "platform_share", "verdict", "admitted"]


def decided_hits(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Every distinct hit with verdict, admission and, for admitted ones, labels and price."""
    decided = C.decide_hits(requests if requests is not None else t.redirect_log, t.short_links,
                            t.owned_domains, t.api_calls)
    return C.price(C.locate(C.label_agents(decided), t.geo_ranges), t.rate_card).select(*DECIDED_COLUMNS)


def clicks_of(decided: DataFrame, keep_code: bool = False) -> DataFrame:
    cols = [
        "request_id", "link_id", F.col("owner_id").alias("user_id"), "ip", "country", "device_type", "browser",
        "os", F.coalesce(F.col("referrer"), F.lit("")).alias("referrer"), "earnings", "platform_share",
        F.col("ts").alias("clicked_at")]
    if keep_code:
        cols.append("short_code")
    return decided.filter(F.col("admitted")).select(*cols)


def write_outputs(decided: DataFrame, clicks: DataFrame, commissions: DataFrame, out: str, batch_id: int | str) -> None:
    """Replace every output of batch ``batch_id``, with its totals per link and publisher for the snapshots."""
    def write(name: str, rows: DataFrame, partition_by: list[str] | None = None) -> None:
        write_batch(rows, os.path.join(out, name), batch_id, partition_by)

    write("clicks", clicks.drop("short_code").withColumn("date", F.to_date("clicked_at")), ["date"])
    write("rejected_hits", decided.filter(~F.col("admitted")).select(
        "request_id", "link_id", "verdict", "ts", F.to_date("ts").alias("date")), ["date"])
    write("platform_ledger", G.platform_shares(clicks))
    write("referral_ledger", commissions)
    write("link_deltas", G.link_deltas(clicks))
    write("balance_deltas", G.balance_deltas(clicks, commissions))


def post_batch(t: Tables, requests: DataFrame, out: str, batch_id: str) -> None:
    """Price one batch of hits and write every output for ``batch_id``."""
    ensure_checkpoint_dir(t.spark)
    post_decided(t, decided_hits(t, requests).checkpoint(eager=True), out, batch_id)


def post_decided(t: Tables, decided: DataFrame, out: str, batch_id: str) -> None:
    """Write every output for ``batch_id`` from its decided hits."""
    clicks = t.payable(clicks_of(decided, keep_code=True)).cache()
    commissions = G.referral_commissions(clicks, t.publishers)
    write_outputs(decided, t.posted(clicks), t.posted(commissions), out, batch_id)
    clicks.unpersist()


def posted(spark: SparkSession, out: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, name))


def running_counters(t: Tables, out: str, deltas: DataFrame | None = None) -> DataFrame:
    """Stored link counters plus the totals of every posted batch."""
    deltas = posted(t.spark, out, "link_deltas") if deltas is None else deltas
    totals = combined_totals(deltas, G.combine_link_deltas, os.path.join(out, "link_totals"))
    return G.apply_link_deltas(t.short_links, totals)


def running_balances(t: Tables, out: str, deltas: DataFrame | None = None) -> DataFrame:
    """Opening balances plus the totals of every posted batch."""
    deltas = posted(t.spark, out, "balance_deltas") if deltas is None else deltas
    totals = combined_totals(deltas, G.combine_balance_deltas, os.path.join(out, "balance_totals"))
    return G.apply_balance_deltas(t.publishers, totals)


def write_snapshots(t: Tables, out: str, batch_id: str) -> None:
    """Link counters and balances as of batch ``batch_id``.

    They equal aggregating all posted clicks and commissions, but read one row per
    touched link or publisher from a bounded number of stored totals.
    """
    write_parquet(running_counters(t, out), os.path.join(out, "link_counters", f"batch_id={batch_id}"))
    write_parquet(running_balances(t, out), os.path.join(out, "publisher_balances", f"batch_id={batch_id}"))


def click_ingest_batch(spark: SparkSession, location: str, out: str | None = None,
                       batch_id: str = DEFAULT_BATCH) -> DataFrame:
    """Ingest the whole redirect log as batch ``batch_id`` and return that batch's clicks."""
    t = load_tables(spark, location)
    target = out or run_folder(spark, "click_ingest_batch")
    post_batch(t, t.redirect_log, target, batch_id)
    write_snapshots(t, target, batch_id)
    clicks = posted(spark, target, "clicks").filter(F.col("batch_id") == str(batch_id))
    return clicks.select(*C.CLICK_COLUMNS)
