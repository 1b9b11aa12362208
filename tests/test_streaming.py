"""Streams give the batch result, across batch boundaries and a restart."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from rewardlens.plans import cleaning, enrich, report
from rewardlens.streaming.hours import PAYMENT_HOURS_SQL, read_payment_hours, run_payment_hours
from rewardlens.streaming.logs import read_latest_logs, run_latest_log_stream
from rewardlens.streaming.matches import MATCHES_SQL, read_matches, run_match_stream
from rewardlens.streaming.payments import read_payments, run_payment_stream
from rewardlens.streaming.verdicts import read_verdicts, run_verdict_stream, stage_lookups

from oracle_compare import assert_same_rows


def land_range(spark, folder, table, landing, lo, hi, pieces):
    """Append rows lo <= line_no < hi of a raw table to ``landing``, one file per piece, in order."""
    raw = spark.read.parquet(f"{folder}/{table}.parquet")
    step = (hi - lo) // pieces + 1
    for i in range(pieces):
        a, b = lo + i * step, min(hi, lo + (i + 1) * step)
        raw.where((F.col("line_no") >= a) & (F.col("line_no") < b)).coalesce(1).write.mode("append").parquet(landing)


def bounds(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet").agg(F.min("line_no"), F.max("line_no") + 1).first()


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_latest_log_stream_with_restart(spark, odd):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lo, hi = bounds(spark, odd, "user_referral_logs")
    mid = (lo + hi) // 2
    land_range(spark, odd, "user_referral_logs", f"{base}/landing", lo, mid, 2)
    run_latest_log_stream(spark, f"{base}/landing", f"{base}/store", f"{base}/ck")
    land_range(spark, odd, "user_referral_logs", f"{base}/landing", mid, hi, 3)
    run_latest_log_stream(spark, f"{base}/landing", f"{base}/store", f"{base}/ck", files_per_batch=2)
    assert rows(read_latest_logs(spark, f"{base}/store")) == rows(enrich.latest_log_per_referral(spark, odd))


def test_payment_stream_with_restart(spark, odd):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lo, hi = bounds(spark, odd, "paid_transactions")
    mid = lo + (hi - lo) // 3
    land_range(spark, odd, "paid_transactions", f"{base}/landing", lo, mid, 1)
    run_payment_stream(spark, f"{base}/landing", f"{base}/out", f"{base}/ck")
    land_range(spark, odd, "paid_transactions", f"{base}/landing", mid, hi, 2)
    run_payment_stream(spark, f"{base}/landing", f"{base}/out", f"{base}/ck")
    run_payment_stream(spark, f"{base}/landing", f"{base}/out", f"{base}/ck")
    assert rows(read_payments(spark, f"{base}/out")) == rows(cleaning.clean_paid_transactions(spark, odd))


def test_verdict_stream(spark, sf001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lo, hi = bounds(spark, sf001, "user_referrals")
    land_range(spark, sf001, "user_referrals", f"{base}/landing", lo, hi, 3)
    run_verdict_stream(spark, f"{base}/landing", sf001, f"{base}/staging", f"{base}/out", f"{base}/ck", "2024-07-01")
    assert rows(read_verdicts(spark, f"{base}/out")) == rows(report.validate_referrals(spark, sf001, "2024-07-01"))


def test_payment_hours_with_restart(spark, odd):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lo, hi = bounds(spark, odd, "paid_transactions")
    mid = lo + (hi - lo) // 3
    land_range(spark, odd, "paid_transactions", f"{base}/landing", lo, mid, 2)
    run_payment_hours(spark, f"{base}/landing", f"{base}/store", f"{base}/ck")
    land_range(spark, odd, "paid_transactions", f"{base}/landing", mid, hi, 1)
    run_payment_hours(spark, f"{base}/landing", f"{base}/store", f"{base}/ck")
    assert_same_rows(read_payment_hours(spark, f"{base}/store"), odd, PAYMENT_HOURS_SQL)


def test_matches_when_payments_run_ahead(spark, odd):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landings = {name: f"{base}/{name}" for name in ("user_referrals", "paid_transactions")}
    for name, share in (("user_referrals", 4), ("paid_transactions", 1)):
        lo, hi = bounds(spark, odd, name)
        land_range(spark, odd, name, landings[name], lo, lo + (hi - lo) // share, 1)
    run_match_stream(spark, landings, f"{base}/store", f"{base}/ck")
    lo, hi = bounds(spark, odd, "user_referrals")
    land_range(spark, odd, "user_referrals", landings["user_referrals"], lo + (hi - lo) // 4, hi, 2)
    run_match_stream(spark, landings, f"{base}/store", f"{base}/ck")
    assert_same_rows(read_matches(spark, f"{base}/store"), odd, MATCHES_SQL)


def test_verdict_stream_stages_only_logs_and_leads_that_count(spark, write_extracts):
    folder = write_extracts(
        user_referral_logs=[{"id": "1", "user_referral_id": "r", "created_at": "2024-01-02T00:00:00Z", "source_transaction_id": "new"},
                            {"id": "2", "user_referral_id": "r", "created_at": "2024-01-01T00:00:00Z", "source_transaction_id": "old"}],
        lead_logs=[{"id": "1", "lead_id": "l", "source_category": "Online"}, {"id": "2", "lead_id": "l", "source_category": "Offline"}])
    staged = stage_lookups(spark, folder, f"{folder}/staged")
    assert rows(staged["user_referral_logs"].select("user_referral_id", "source_transaction_id")) == [("r", "new")]
    assert rows(staged["lead_logs"].select("lead_id", "source_category")) == [("l", "Online")]
