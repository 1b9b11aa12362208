"""Grant history, bursts, changes and audits against plain-Python versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from rewardlens.plans import audits, behaviour, report

T0 = dt.datetime(2024, 1, 1)


def test_grant_history_matches_a_plain_walk(spark):
    draw = random.Random(3)
    logs = [(draw.choice(["a", "a", "a", "b", None]), draw.choice([None, *[T0 + dt.timedelta(hours=h) for h in range(30)]]),
             k, draw.choice([True, False, None])) for k in range(400)]
    frame = spark.createDataFrame(logs, "user_referral_id string, created_at timestamp, line_no long, is_reward_granted boolean")
    ids = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "referral_id string")
    got = {r[0]: tuple(r)[1:] for r in behaviour.grant_history(ids, frame).collect()}
    for key in ("a", "b", "c", None):
        mine = sorted((r for r in logs if r[0] == key and r[3] is not None), key=lambda r: (r[1] is None, r[1] or T0, r[2]))
        grants = revocations = 0
        before, since = False, None
        for _, at, _, flag in mine:
            if flag and not before:
                grants, since = grants + 1, at
            revocations += before and not flag
            before = flag
        assert got[key] == (grants, revocations, before, since if before else None)


def test_bursts_match_a_count_from_every_start(spark):
    draw = random.Random(4)
    span = dt.timedelta(days=7)
    rows = [(draw.choice("xxxyz"), T0 + dt.timedelta(hours=12 * draw.randrange(120))) for _ in range(300)]
    rows += [("edge", T0), ("edge", T0 + span), ("edge", T0 + span - dt.timedelta(microseconds=1)), (None, T0), ("x", None)]
    got = {r[0]: tuple(r)[1:] for r in behaviour.referral_bursts(spark.createDataFrame(rows, "referrer_id string, referral_at timestamp")).collect()}
    for key in ("x", "y", "z", "edge"):
        times = [t for k, t in rows if k == key and t]
        peak, start = max((sum(s <= t < s + span for t in times), T0 - s) for s in times)
        assert got[key] == (len(times), peak, T0 - start)
    assert None not in got


def test_report_changes(spark, sf001):
    now = report.referral_report(spark, sf001, "2024-07-01").where("referral_details_id <= 120")
    before = now.where("referral_details_id > 101").withColumn(
        "referee_name", F.when(F.col("referral_details_id") == 105, "made up").otherwise(F.col("referee_name"))).withColumn(
        "referral_id", F.when(F.col("referral_details_id") == 110, "gone").otherwise(F.col("referral_id")))
    got = behaviour.report_changes(before, now)
    assert sorted((r["change"], r["changed_columns"]) for r in got.collect()) == [
        ("added", None), ("added", None), ("changed", "referee_name"), ("removed", None)]


def test_duplicate_keys_compare_as_numbers(spark):
    rows = [("1", "x", None, 1), ("01", "x", None, 2), ("2", "y", None, 3), ("2", "y", None, 4), (None, "z", None, 5)]
    raw = spark.createDataFrame(rows, "id string, description string, created_at string, line_no long")
    got = audits.key_audit("user_referral_statuses", raw, "id").first()
    assert tuple(got)[2:] == (5, 3, 2, 1, 1)
