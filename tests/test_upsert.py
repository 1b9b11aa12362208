"""Merges of successive ranges give the batch tables, also when a merge is repeated."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from rewardlens.plans import cleaning, report
from rewardlens.sources.bronze import TABLE_NAMES
from rewardlens.streaming import upsert
from rewardlens.streaming.upsert import ReportStore, merge_referral_range, read_silver_referrals


def ranges(spark, folder, table, pieces):
    raw = spark.read.parquet(f"{folder}/{table}.parquet")
    lo, hi = raw.agg(F.min("line_no"), F.max("line_no") + 1).first()
    step = (hi - lo) // pieces + 1
    return [raw.where((F.col("line_no") >= lo + i * step) & (F.col("line_no") < lo + (i + 1) * step))
            for i in range(pieces)]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_silver_referrals_upsert_repeat_safe(spark, odd):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/user_referrals"
    parts = ranges(spark, odd, "user_referrals", 3)
    for k, part in enumerate(parts):
        merge_referral_range(spark, part, store, k)
    merge_referral_range(spark, parts[1], store, 1)
    got = read_silver_referrals(spark, store)
    assert got.count() == got.select("referral_id").distinct().count()
    assert rows(got) == rows(cleaning.clean_user_referrals(spark, odd))


def test_report_upsert_matches_full_report(spark, sf001):
    store = ReportStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "2024-07-01")
    pieces = {name: ranges(spark, sf001, name, 3) for name in TABLE_NAMES}
    for k in range(3):
        arrival = {name: parts[k] for name, parts in pieces.items()}
        store.merge(arrival, k)
        if k == 1:
            store.merge(arrival, k)
    assert rows(store.report()) == rows(report.referral_report(spark, sf001, "2024-07-01"))


def test_a_merge_computes_known_and_new_referrals_together(spark, odd, monkeypatch):
    computed = []
    monkeypatch.setattr(upsert, "finalise", lambda frame: computed.append(1) or report.finalise(frame))
    store = ReportStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "2024-07-01")
    for k, part in enumerate(ranges(spark, odd, "user_referrals", 2)):
        store.merge({"user_referrals": part}, k)
    assert len(computed) == 2
    assert store.report().count() == cleaning.clean_user_referrals(spark, odd).count()
