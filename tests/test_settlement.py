"""The settlement compared with a replay of all events, one by one."""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from linkledger.plans import settlement
from linkledger.sources.tables import load_tables


def test_matches_a_replay(spark, sf01, tmp_path):
    settled = {r.id: r for r in settlement.settlement_run_job(spark, sf01, out=str(tmp_path)).collect()}
    read = lambda name: spark.read.parquet(str(tmp_path / name))
    tables = load_tables(spark, sf01)
    times = {r.call_id: r.ts for r in tables.api_calls.select("call_id", "ts").collect()}
    events = defaultdict(list)
    for r in read("clicks").filter("user_id is not null").collect():
        events[r.user_id].append((r.clicked_at, 0, 0, r.earnings, None))
    for r in read("referral_ledger").collect():
        events[r.referrer_id].append((r.created_at, 0, 0, r.amount, None))
    for r in read("outcomes").filter("outcome <> 'unauthorized'").collect():
        events[r.user_id].append((times[r.call_id], 1, r.call_id, r.amount, r.outcome))
    stored = {r.id: r.balance or Decimal(0) for r in tables.publishers.collect()}
    accepted = 0
    for user, balance in stored.items():
        for _, kind, _, amount, outcome in sorted(events[user], key=lambda e: e[:3]):
            if kind == 0:
                balance += amount
            elif outcome in ("accepted", "insufficient_balance"):
                assert (outcome == "accepted") == (amount is not None and amount <= balance)
                if outcome == "accepted":
                    balance -= amount
                    accepted += 1
        row = settled[user]
        assert row.closing == balance == row.opening + row.earned + row.commission - row.withdrawn
    assert accepted == sum(r.accepted for r in settled.values()) > 0
    assert {r.id: r.balance for r in read("publishers").collect()} == {i: r.closing for i, r in settled.items()}


def test_credits_count_up_to_the_moment_of_the_request(spark):
    t = datetime(2025, 2, 1, 12, 59, 59)
    second = timedelta(seconds=1)
    credits = spark.createDataFrame([(1, t, Decimal(1)), (1, t + second, Decimal(2)), (1, t + 3 * second, Decimal(4)), (2, t, Decimal(8))],
                                    "user_id long, ts timestamp_ntz, amount decimal(18,9)")
    requests = spark.createDataFrame([(1, 1, t - second), (2, 1, t), (3, 1, t + second), (4, 1, t + 9 * second), (5, 3, t), (6, None, t)],
                                     "call_id long, user_id long, ts timestamp_ntz")
    got = {r.call_id: int(r.credit) for r in settlement.credits_at(requests, credits).collect()}
    assert got == {1: 0, 2: 1, 3: 3, 4: 7, 5: 0}
