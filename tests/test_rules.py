"""The verdict over every combination of facts, and the reference's own scenario."""

from __future__ import annotations

import datetime as dt
import itertools


from rewardlens.plans.report import finalise
from rewardlens.plans.rules import FACTS, accept_rules, reject_rules, verdict_expr, with_rule_flags


def reduced(f: dict) -> bool:
    earned = all(f[n] for n in ("rewarded", "succeeded", "linked", "paid", "new", "after", "same_month", "active",
                                "not_deleted", "granted"))
    return earned or (f["unsettled"] and not f["rewarded"] and (not f["linked"] or (f["after"] and not f["paid"])))


def test_truth_table(spark):
    # A status is never both exactly Berhasil and pending or failed, so those rows cannot occur.
    rows = [r for r in itertools.product([False, True], repeat=len(FACTS))
            if not (r[FACTS.index("succeeded")] and r[FACTS.index("unsettled")])]
    df = spark.createDataFrame(rows, ", ".join(f"{n} boolean" for n in FACTS))
    rules = {**accept_rules(), **reject_rules()}
    got = df.select(*FACTS, verdict_expr().alias("v"), *[c.alias(n) for n, c in rules.items()]).collect()
    assert len(got) == 3 * 2 ** (len(FACTS) - 2)
    for r in got:
        facts = {n: r[n] for n in FACTS}
        assert r["v"] == reduced(facts)
        if r["v"]:
            assert r["earned_reward"] or r["no_reward_due"]


MASTER = ("referral_id string, referral_status string, num_reward_days bigint, effective_transaction_id string, "
          "transaction_status string, transaction_type string, transaction_at timestamp_ntz, "
          "referral_at_local timestamp_ntz, membership_expired_date timestamp_ntz, is_deleted boolean, "
          "is_reward_granted boolean")


def verdicts(spark, rows):
    df = spark.createDataFrame(rows, MASTER)
    return {r[0]: r[1] for r in with_rule_flags(df, dt.date(2024, 7, 1)).select(
        "referral_id", "is_business_logic_valid").collect()}


def test_success_without_transaction_is_invalid(spark):
    row = ("r1", "Berhasil", 10, None, None, None, None, dt.datetime(2024, 5, 1, 12), dt.datetime(2024, 12, 31),
           False, True)
    assert verdicts(spark, [row]) == {"r1": False}


def test_valid_and_null_inputs(spark):
    ok = ("ok", "Berhasil", 10, "t", "Paid", "New", dt.datetime(2024, 5, 2), dt.datetime(2024, 5, 1),
          dt.datetime(2024, 12, 31), None, True)
    same_time = ("eq", "Berhasil", 10, "t", "Paid", "New", dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 1),
                 dt.datetime(2024, 12, 31), None, True)
    pending = ("pend", "Menunggu", None, None, None, None, None, None, None, None, None)
    pending_unmatched = ("pend_tx", "Menunggu", 0, "t9", None, None, None, dt.datetime(2024, 5, 1), None, None, None)
    nothing = ("none", None, None, None, None, None, None, None, None, None, None)
    expired = ("old", "Berhasil", 10, "t", "Paid", "New", dt.datetime(2024, 5, 2), dt.datetime(2024, 5, 1),
               dt.datetime(2024, 6, 30), False, True)
    got = verdicts(spark, [ok, same_time, pending, pending_unmatched, nothing, expired])
    assert got == {"ok": True, "eq": False, "pend": True, "pend_tx": False, "none": False, "old": False}


def test_facts_never_null(spark):
    df = spark.createDataFrame([("n",) + (None,) * 10], MASTER)
    r = with_rule_flags(df, dt.date(2024, 7, 1)).select(*FACTS).first()
    assert all(v is not None for v in r)
    assert r["not_deleted"] is True and sum(bool(v) for v in r) == 1


def test_report_leaves_out_columns_that_the_frame_lacks(spark):
    frame = spark.sql("SELECT 101L AS referral_details_id, 'r1' AS referral_id, 'draft transaction' AS referral_source, "
                      "'t1' AS effective_transaction_id, TIMESTAMP_NTZ'2024-05-01 10:00:00.5' AS referral_at_local, "
                      "true AS is_business_logic_valid, 1 AS line_no")
    assert finalise(frame).first().asDict() == {
        "referral_details_id": 101, "referral_id": "r1", "referral_source": "Draft Transaction",
        "referral_at": "2024-05-01 10:00:00", "transaction_id": "t1", "is_business_logic_valid": True}
