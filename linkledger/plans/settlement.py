"""Settling new traffic and withdrawal requests as one timeline.

Clicks and commissions credit a publisher when they happen, and a withdrawal
request is judged against the balance of that moment.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkledger.functions.requests import calls
from linkledger.plans import ingest, payouts
from linkledger.session import ensure_checkpoint_dir, run_folder
from linkledger.sources.schemas import MONEY
from linkledger.sources.sinks import write_parquet
from linkledger.sources.tables import load_tables


def credits_at(requests: DataFrame, credits: DataFrame) -> DataFrame:
    """Per request (``call_id, user_id, ts``), the ``credit`` its publisher got up to and including that time.

    ``credits`` has ``user_id, ts, amount``.  Sums run over a publisher's hours
    first and then within the hour of the request, so that a publisher with much
    of the traffic is spread over hours.
    """
    hour = F.date_trunc("hour", F.col("ts").cast("timestamp")).alias("hour")
    asking = requests.filter(F.col("user_id").isNotNull())
    relevant = credits.join(asking.select("user_id").distinct(), "user_id", "left_semi")
    events = relevant.select("user_id", "ts", hour, "amount", F.lit(None).cast("long").alias("call_id")).unionByName(
        asking.select("user_id", "ts", hour, F.lit(0).cast(MONEY).alias("amount"), "call_id"))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("user_id", "hour").agg(F.sum("amount").alias("_sum")).select(
        "user_id", "hour", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("user_id", "hour").orderBy("ts", F.col("call_id").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    so_far = events.withColumn("_within", F.sum("amount").over(within)).filter(F.col("call_id").isNotNull())
    return so_far.join(hours, ["user_id", "hour"]).groupBy("call_id").agg(
        F.max(F.col("_before") + F.col("_within")).cast(MONEY).alias("credit"))


def settlement_run_job(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Post new clicks and both ledgers, admit withdrawals along the way, write new balances; one row per publisher."""
    ensure_checkpoint_dir(spark)
    t = load_tables(spark, location)
    target = out or run_folder(spark, "settlement_run")
    ingest.post_decided(t, ingest.decided_hits(t).checkpoint(), target, ingest.DEFAULT_BATCH)
    clicks, commissions = ingest.posted(spark, target, "clicks"), ingest.posted(spark, target, "referral_ledger")
    credits = clicks.select("user_id", F.col("clicked_at").alias("ts"), F.col("earnings").alias("amount")).unionByName(
        commissions.select(F.col("referrer_id").alias("user_id"), F.col("created_at").alias("ts"), "amount"))
    requests = calls(t.api_calls, "POST", r"^/api/withdraw\z").select("call_id", "user_id", "ts")
    write_parquet(payouts.admissions(t.api_calls, t.members(), credits_at(requests, credits)), os.path.join(target, "outcomes"))
    outcomes = spark.read.parquet(os.path.join(target, "outcomes"))
    payouts.insert_accepted(t, outcomes, target)
    accepted = F.col("outcome") == "accepted"
    asked = outcomes.filter(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("id")).agg(
        F.count_if(accepted).alias("accepted"), F.count_if(~accepted).alias("refused"),
        F.sum(F.when(accepted, F.col("amount"))).alias("withdrawn"))

    def money(column: str) -> F.Column:
        return F.coalesce(column, F.lit(0)).cast(MONEY).alias(column)

    came_in = ingest.posted(spark, target, "balance_deltas").select("id", "earned", "commission")
    settled = (t.publishers.select("id", F.col("balance").alias("opening")).join(came_in, "id", "left").join(asked, "id", "left")
               .select("id", money("opening"), money("earned"), money("commission"),
                       F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
                       F.coalesce("refused", F.lit(0)).cast("long").alias("refused"), money("withdrawn"))
               .withColumn("closing", F.expr("opening + earned + commission - withdrawn").cast(MONEY)))
    write_parquet(settled, os.path.join(target, "settled"))
    settled = spark.read.parquet(os.path.join(target, "settled"))
    closing = settled.groupBy("id").agg(F.max("closing").alias("_closing"))
    write_parquet(t.publishers.join(closing, "id", "left").withColumn("balance", F.col("_closing")).drop("_closing"),
                  os.path.join(target, "publishers"))
    return settled
