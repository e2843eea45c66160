"""Withdrawal requests and admin decisions."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkledger.functions import json_body as J
from linkledger.functions.requests import calls, new_ids, order_key, path_id
from linkledger.operators.fold import ordered_scan
from linkledger.session import run_folder
from linkledger.sources.schemas import CENTS, MONEY
from linkledger.sources.sinks import write_parquet
from linkledger.sources.tables import Tables, load_tables

DECISION_STATUSES = ["pending", "approved", "rejected"]
MINIMUM, PREMIUM_MINIMUM = Decimal("10"), Decimal("5")
OUTCOME_SCHEMA = "call_id long, user_id long, outcome string, amount decimal(10,2), balance_after decimal(18,9)"
NUMERAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def decisions(api_calls: DataFrame, payouts: DataFrame) -> DataFrame:
    """Last accepted status decision per existing payout, with its processing time."""
    reqs = calls(api_calls, "PUT", r"^/api/admin/withdrawals/[^/]+/status\z").filter(
        F.col("is_admin") == F.lit(True))
    typed = reqs.select(path_id(r"^/api/admin/withdrawals/([^/]+)/status\z").alias("id"), "ts", "call_id",
                        J.string_field(F.col("v"), "status").alias("status"))
    accepted = typed.filter(F.col("status").isin(*DECISION_STATUSES) & F.col("id").isNotNull())
    last = accepted.groupBy("id").agg(F.max_by(F.struct("status", "ts"), order_key()).alias("d"))
    return last.join(payouts.select("id"), "id", "left_semi").select(
        "id", F.col("d.status").alias("status"),
        F.when(F.col("d.status") == "pending", F.lit(None).cast("timestamp_ntz")).otherwise(F.col("d.ts"))
        .alias("processed_at"))


def payout_decisions_job(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Apply decisions, write the new payouts snapshot, return the decided payouts."""
    t = load_tables(spark, location)
    decided = decisions(t.api_calls, t.payouts)
    d = decided.select("id", F.col("status").alias("_s"), F.col("processed_at").alias("_p"), F.lit(True).alias("_hit"))
    snapshot = t.payouts.join(d, "id", "left").select(
        *[F.when(F.col("_hit"), F.col("_s")).otherwise(F.col("status")).alias("status") if c == "status"
          else F.when(F.col("_hit"), F.col("_p")).otherwise(F.col("processed_at")).alias("processed_at")
          if c == "processed_at" else F.col(c) for c in t.payouts.columns])
    write_parquet(snapshot, os.path.join(out or run_folder(spark, "payout_decisions"), "payouts"))
    return decided


PAYOUT_DECISIONS_SQL = """
WITH d AS (
  SELECT TRY_CAST(regexp_extract(path, '^/api/admin/withdrawals/([^/]+)/status$', 1) AS BIGINT) AS id, ts, call_id,
         CASE WHEN json_valid(body) AND json_type(body, '$.status') = 'VARCHAR'
              THEN json_extract_string(body, '$.status') END AS status
  FROM api_calls WHERE method = 'PUT' AND regexp_matches(path, '^/api/admin/withdrawals/[^/]+/status$') AND is_admin),
a AS (SELECT * FROM d WHERE status IN ('pending', 'approved', 'rejected') AND id IN (SELECT id FROM payouts)),
l AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, call_id DESC) AS rn FROM a)
SELECT id, status, CASE WHEN status = 'pending' THEN NULL ELSE ts END AS processed_at FROM l WHERE rn = 1
"""


def _admission_requests(api_calls: DataFrame, publishers: DataFrame) -> DataFrame:
    """Withdrawal requests with static checks done and the requester's stored balance attached."""
    reqs = calls(api_calls, "POST", r"^/api/withdraw\z")
    v = F.col("v")
    known = publishers.select(F.col("id").alias("user_id"), F.col("balance").alias("_balance"),
                              F.col("is_premium").alias("_premium"), F.lit(True).alias("_known"))
    typed = reqs.join(known, "user_id", "left").select(
        "call_id", "ts", "user_id", "_balance", "_premium", "_known", v.alias("v"),
        J.text(v, "amount").alias("_amount_text"), J.field_type(v, "amount").alias("_amount_type"))

    def filled(field):
        t = J.text(F.col("v"), field)
        return t.isNotNull() & (t != "")

    numeric = F.coalesce(F.col("_amount_type").isin("BIGINT", "INT", "DOUBLE") | F.col("_amount_type").startswith(
        "DECIMAL") | ((F.col("_amount_type") == "STRING") & F.col("_amount_text").rlike(NUMERAL)), F.lit(False))
    amount = F.trim(F.col("_amount_text")).try_cast("double")
    minimum = F.when(F.col("_premium") == F.lit(True), F.lit(float(PREMIUM_MINIMUM))).otherwise(float(MINIMUM))
    static = (
        F.when(F.col("user_id").isNull() | F.col("_known").isNull(), "unauthorized")
        .when(~J.is_object(F.col("v")) | ~filled("amount") | ~filled("method") | ~filled("accountDetails"),
              "missing_fields")
        .when(~numeric | amount.isNull(), "invalid_amount")
        .when(amount < minimum, "below_minimum"))
    return typed.select(
        "call_id", "ts", "user_id", static.alias("static"),
        # half up to cents; NULL if the column cannot hold it
        F.when(numeric & amount.isNotNull(), F.trim(F.col("_amount_text"))).try_cast(CENTS).alias("amount"),
        F.coalesce(F.col("_balance"), F.lit(0)).cast(MONEY).alias("balance"))


def with_running_sums(prepared: DataFrame) -> DataFrame:
    """Add ``asked``, what a publisher's possible requests add up to so far, and ``over``, whether that ever exceeded its balance.

    A request for more than the untouched balance is refused whatever came before.
    Requests without an account depend on no other, so each is a group of its own.
    """
    hopeless = F.col("amount").isNull() | (F.col("amount") > F.col("balance"))
    prepared = prepared.withColumn("static", F.coalesce("static", F.when(hopeless, "insufficient_balance")))
    valid = F.col("static").isNull()
    alone = F.when(F.col("static") == "unauthorized", F.col("call_id"))
    so_far = Window.partitionBy("user_id", "_alone").orderBy("ts", "call_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = prepared.withColumn("_alone", alone).withColumn(
        "asked", F.coalesce(F.sum(F.when(valid, F.col("amount"))).over(so_far), F.lit(0)))
    return summed.withColumn("over", F.max(valid & (F.col("asked") > F.col("balance"))).over(so_far)).drop("_alone")


def admissions(api_calls: DataFrame, publishers: DataFrame, credits: DataFrame | None = None) -> DataFrame:
    """One outcome per withdrawal request, in order over each publisher's running balance.

    As long as a publisher's requests together stay within its balance, running sums
    decide them.  Once one is refused they no longer do, since it takes nothing; from
    there on the publisher's requests are folded one by one.  ``credits``
    (``call_id``, ``credit``) is what came in on top of the stored balance by the
    time of a request.
    """
    prepared = _admission_requests(api_calls, publishers)
    if credits is not None:
        held = (F.col("balance") + F.coalesce("credit", F.lit(0))).cast(MONEY)
        prepared = prepared.join(credits, "call_id", "left").withColumn("balance", held).drop("credit")
    summed = with_running_sums(prepared)
    within = summed.filter(~F.col("over")).select(
        "call_id", "user_id", F.coalesce("static", F.lit("accepted")).alias("outcome"), "amount",
        F.when(~F.col("static").eqNullSafe("unauthorized"), F.col("balance") - F.col("asked")).cast(MONEY).alias("balance_after"))

    def start(row):
        # the first row is the first request refused for what came before it, and took nothing
        return {"spent": row["asked"] - row["amount"]}

    def step(state, row):
        outcome, amount = row["static"], row["amount"]
        balance = row["balance"] - state["spent"]
        if outcome is None:
            outcome = "insufficient_balance" if amount > balance else "accepted"
        if outcome == "accepted":
            state["spent"] += amount
            balance -= amount
        return {"call_id": row["call_id"], "user_id": row["user_id"], "outcome": outcome, "amount": amount, "balance_after": balance}

    folded = ordered_scan(summed.filter("over"), ["user_id"], ["ts", "call_id"], OUTCOME_SCHEMA, start, step)
    return within.unionByName(folded)


def payout_admission_job(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Admit requests, insert accepted ones as pending payouts, write new balances; returns outcomes."""
    t = load_tables(spark, location)
    target = out or run_folder(spark, "payout_admission")
    outcomes_path = os.path.join(target, "outcomes")
    write_parquet(admissions(t.api_calls, t.members()), outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    accepted = insert_accepted(t, outcomes, target)
    debit = accepted.groupBy(F.col("user_id").alias("id")).agg(F.sum("amount").alias("_debit"))
    balances = t.publishers.join(debit, "id", "left").withColumn(
        "balance", (F.coalesce(F.col("balance"), F.lit(0)) - F.coalesce(F.col("_debit"), F.lit(0))).cast(MONEY)
    ).drop("_debit")
    write_parquet(balances, os.path.join(target, "publishers"))
    return outcomes


def insert_accepted(t: Tables, outcomes: DataFrame, target: str) -> DataFrame:
    """Write the payouts with accepted requests added as pending; returns those requests."""
    reqs = calls(t.api_calls, "POST", r"^/api/withdraw\z").select(
        "call_id", "ts", J.text(F.col("v"), "method").alias("method"),
        J.text(F.col("v"), "accountDetails").alias("account_details"))
    accepted = outcomes.filter(F.col("outcome") == "accepted").join(reqs, "call_id")
    inserted = new_ids(accepted, t.payouts, [F.col("ts"), F.col("call_id")]).select(
        "id", "user_id", "amount", F.col("amount").alias("publisher_earnings"),
        F.lit(0).cast(CENTS).alias("referral_earnings"), "method", "account_details",
        F.lit("pending").alias("status"), F.col("ts").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("processed_at"))
    write_parquet(t.payouts.unionByName(inserted), os.path.join(target, "payouts"))
    return accepted
