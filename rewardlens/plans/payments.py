"""Referrals against their payments over time: what was known, how fast, and what was undone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.functions import month_start
from rewardlens.operators.dedup import drop_internal, top_one
from rewardlens.operators.lookup import lookup
from rewardlens.operators.medians import exact_medians
from rewardlens.operators.sequence import as_of_join
from rewardlens.plans.behaviour import grant_history
from rewardlens.plans.cleaning import SPECS, convert, load_silver
from rewardlens.plans.enrich import with_effective_transaction, with_latest_log, with_local_times, with_referrer_zone, with_reward
from rewardlens.plans.silver_sql import with_silver
from rewardlens.sources.bronze import ORDER_COLUMN, load_bronze

MICROS_AN_HOUR = 3_600_000_000
PAID = "paid"


def with_payment(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Silver referrals with their effective transaction's status and instant (``payment_at``)."""
    referrals = with_effective_transaction(with_latest_log(silver["user_referrals"], silver["user_referral_logs"]))
    return lookup(referrals, silver["paid_transactions"], "effective_transaction_id", "transaction_id",
                  {"transaction_status": "transaction_status", "transaction_at": "payment_at"}, null_safe=False)


def reward_state(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Per referral with a dated payment, the last log row at or before that payment."""
    paid = drop_internal(with_payment(silver)).where("payment_at is not null").select(
        "referral_id", F.col("effective_transaction_id").alias("transaction_id"), "payment_at")
    logs = drop_internal(silver["user_referral_logs"]).withColumnRenamed("created_at", "logged_at").withColumnRenamed("user_referral_id", "referral_id")
    return as_of_join(paid, logs, "referral_id", "payment_at", "logged_at", ORDER_COLUMN,
                      {"id": "log_id", "logged_at": "logged_at", "is_reward_granted": "is_reward_granted"})


def reward_state_at_payment(spark: SparkSession, folder: str) -> DataFrame:
    """What the referral log said at the moment each referral's payment arrived."""
    return reward_state(load_silver(spark, folder))


def payment_cohorts(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Per month of referral: referrals, those paid within a week, a month or at all, and the exact median delay."""
    dated = with_local_times(with_referrer_zone(with_payment(silver), silver["user_logs"]))
    delay = F.unix_micros("payment_at") - F.unix_micros("referral_at")
    paid = (F.lower("transaction_status") == PAID) & (delay >= 0)
    rows = dated.select(month_start("referral_at_local").alias("month"), F.when(paid, delay).alias("delay")).checkpoint()
    within = lambda days: F.count_if(F.col("delay") <= days * 24 * MICROS_AN_HOUR)
    counts = rows.groupBy("month").agg(F.count(F.lit(1)).alias("referrals"), F.count("delay").alias("paid"),
                                       within(7).alias("paid_7_days"), within(30).alias("paid_30_days"))
    medians = exact_medians(rows, "month", "delay").withColumnRenamed("month", "of_month")
    return counts.join(medians, F.col("month").eqNullSafe(F.col("of_month")), "left").select(
        *counts.columns, (F.col("median") / MICROS_AN_HOUR).alias("median_delay_hours"))


def referral_payment_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of referral, how many referrals led to a payment, how soon, and the exact median delay."""
    return payment_cohorts(load_silver(spark, folder))


def clawbacks(silver: Mapping[str, DataFrame], raw_payments: DataFrame) -> DataFrame:
    """Granted rewards whose payment was paid at first and has another status in its last raw row."""
    last = top_one(convert(raw_payments, SPECS["paid_transactions"]), "transaction_id", [F.col(ORDER_COLUMN).desc()])
    first = silver["paid_transactions"].where(F.lower("transaction_status") == PAID)
    undone = lookup(first, last, "transaction_id", "transaction_id", {"transaction_status": "status_now"}).where(F.lower("status_now") != PAID)
    claims = with_reward(with_effective_transaction(with_latest_log(silver["user_referrals"], silver["user_referral_logs"])),
                         silver["referral_rewards"]).where("num_reward_days > 0")
    held = drop_internal(lookup(claims, undone, "effective_transaction_id", "transaction_id", ["status_now"], null_safe=False)).where(
        "status_now is not null").select("referral_id", "referrer_id", F.col("effective_transaction_id").alias("transaction_id"), "status_now", "num_reward_days")
    granted = grant_history(silver["user_referrals"], silver["user_referral_logs"]).where("granted").withColumn("__granted", F.lit(True))
    return lookup(held, granted, "referral_id", "referral_id", ["__granted"]).where("__granted").drop("__granted")


def reward_clawback_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rewards to take back: granted on a payment that was later refunded, charged back or otherwise undone."""
    return clawbacks(load_silver(spark, folder), load_bronze(spark, folder, names=("paid_transactions",))["paid_transactions"])


_PAYMENT = """, paid AS (SELECT m.*, p.transaction_at AS payment_at, p.transaction_status AS payment_status
  FROM master m LEFT JOIN s_paid_transactions p ON p.transaction_id = m.effective_transaction_id)
"""

# DuckDB statements of the payment queries.
REWARD_STATE_AT_PAYMENT_SQL = with_silver(_PAYMENT + """SELECT referral_id, effective_transaction_id AS transaction_id, payment_at,
  l.id AS log_id, l.created_at AS logged_at, l.is_reward_granted AS is_reward_granted
FROM paid LEFT JOIN s_user_referral_logs l ON l.user_referral_id IS NOT DISTINCT FROM referral_id AND l.created_at <= payment_at
WHERE payment_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY referral_id ORDER BY l.created_at DESC NULLS LAST, l.line_no DESC) = 1""")

REFERRAL_PAYMENT_COHORTS_SQL = with_silver(_PAYMENT + """SELECT CAST(date_trunc('month', referral_at_local) AS DATE) AS month, count(*) AS referrals,
  count(delay) AS paid, count(*) FILTER (delay <= 168 * 3600000000) AS paid_7_days, count(*) FILTER (delay <= 720 * 3600000000) AS paid_30_days,
  median(delay) / 3600000000 AS median_delay_hours
FROM (SELECT *, CASE WHEN lower(payment_status) = 'paid' AND payment_at >= referral_at THEN epoch_us(payment_at) - epoch_us(referral_at) END AS delay FROM paid)
GROUP BY ALL""")

REWARD_CLAWBACK_AUDIT_SQL = with_silver("""
, last_payment AS (SELECT * FROM t_paid_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no DESC) = 1),
last_flag AS (SELECT * FROM s_user_referral_logs WHERE is_reward_granted IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_referral_id ORDER BY created_at DESC NULLS FIRST, line_no DESC) = 1)
SELECT m.referral_id, m.referrer_id, n.transaction_id, n.transaction_status AS status_now, m.num_reward_days
FROM master m JOIN last_payment n ON n.transaction_id = m.effective_transaction_id
JOIN last_flag f ON f.user_referral_id IS NOT DISTINCT FROM m.referral_id AND f.is_reward_granted
WHERE lower(m.transaction_status) = 'paid' AND lower(n.transaction_status) <> 'paid' AND m.num_reward_days > 0""")
