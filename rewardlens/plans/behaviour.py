"""How rewards, referrers and leads behave over time, from the cleaned tables.

One referral can hold a tenth of all log rows and one referrer a tenth of all
referrals, so no step gathers the rows of one key in one task: neighbouring log
rows are found on a global order that is cut into even parts, and bursts are
counted span by span.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardlens.functions import month_start
from rewardlens.operators.dedup import drop_internal, top_one
from rewardlens.operators.lookup import lookup
from rewardlens.operators.packing import packed, unpack
from rewardlens.operators.sequence import carried, in_sorted_parts, same_keys, with_previous
from rewardlens.plans.cleaning import SPECS, convert, load_silver
from rewardlens.plans.enrich import (LEAD_SOURCE, REFERRER_COLUMNS, build_master, first_lead_rows, with_effective_transaction,
                                     with_latest_log, with_local_times, with_referrer, with_transaction)
from rewardlens.plans.report import REPORT_COLUMNS
from rewardlens.plans.rules import FACTS, inputs_of, resolve_as_of, with_verdict
from rewardlens.plans.silver_sql import with_silver
from rewardlens.sources.bronze import ORDER_COLUMN, load_bronze

BURST_SPAN = _dt.timedelta(days=7)
LOG_GAP = _dt.timedelta(hours=6)


def grant_history(referrals: DataFrame, logs: DataFrame) -> DataFrame:
    """Per referral, how often its reward was granted and revoked, and since when it stands.

    A grant is a true flag that comes first or after a false one, a revocation a false
    flag after a true one, in order of time (missing times last), then extract order.
    """
    flags = drop_internal(logs).where("is_reward_granted is not null").select(
        F.coalesce("user_referral_id", F.lit("")).alias("id"), F.col("user_referral_id").isNull().alias("no_id"),
        F.col("created_at").isNull().alias("undated"), "created_at", ORDER_COLUMN, F.col("is_reward_granted").alias("flag"))
    rows = with_previous(flags, ["id", "no_id"], ["undated", "created_at", ORDER_COLUMN], "flag")
    place = F.struct("undated", "created_at", ORDER_COLUMN)
    starts = F.col("flag") & ~F.coalesce("previous", F.lit(False))
    history = rows.groupBy("id", "no_id").agg(
        F.count_if(starts).alias("grants"), F.count_if(~F.col("flag") & F.col("previous")).alias("revocations"),
        F.max_by("flag", place).alias("granted"), F.max_by("created_at", F.when(starts, place)).alias("granted_at"),
    ).withColumn("log_id", F.when(~F.col("no_id"), F.col("id")))
    found = lookup(drop_internal(referrals), history, "referral_id", "log_id", ["grants", "revocations", "granted", "granted_at"])
    return found.select(
        "referral_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("grants", "revocations")],
        F.coalesce("granted", F.lit(False)).alias("granted"), F.when(F.col("granted"), F.col("granted_at")).alias("granted_at"))


def reward_grant_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each referral's reward was really granted, and how often it was granted or revoked."""
    s = load_silver(spark, folder)
    return grant_history(s["user_referrals"], s["user_referral_logs"])


def referral_bursts(referrals: DataFrame, span: _dt.timedelta = BURST_SPAN) -> DataFrame:
    """Per referrer, the most referrals within one ``span`` and the earliest start of such a span.

    Time is cut into spans.  A span that starts in one of them ends in the next, so each
    referral is counted in its own and in the one before, and a busy referrer's spans are
    counted in separate tasks.
    """
    micros = span // _dt.timedelta(microseconds=1)
    dated = referrals.where("referrer_id is not null and referral_at is not null").select(
        "referrer_id", F.unix_micros("referral_at").alias("at"))
    instants = dated.groupBy("referrer_id", "at").agg(F.count(F.lit(1)).alias("n"))
    own = F.floor(F.col("at") / F.lit(micros)).cast("bigint")
    seats = instants.withColumn("own", own).withColumn("span", F.explode(F.array("own", F.col("own") - 1)))
    ahead = Window.partitionBy("referrer_id", "span").orderBy("at").rangeBetween(0, micros - 1)
    peaks = seats.withColumn("peak", F.sum("n").over(ahead)).where("span = own")
    best = peaks.groupBy("referrer_id").agg(F.sum("n").alias("referrals"), F.max(F.struct("peak", (-F.col("at")).alias("back"))).alias("best"))
    return best.select("referrer_id", "referrals", F.col("best.peak").alias("peak_referrals"),
                       F.timestamp_micros(-F.col("best.back")).alias("peak_start"))


def referral_burst_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per referrer, the most referrals made within any seven days, and when."""
    return referral_bursts(load_silver(spark, folder)["user_referrals"])


def log_bursts(logs: DataFrame, gap: _dt.timedelta = LOG_GAP) -> DataFrame:
    """Runs of a referral's dated log rows in which each comes less than ``gap`` after the one before.

    Log rows are sorted as a whole.  A row that begins a burst passes its time on to the
    rows after it, which are then counted by it.
    """
    key, micros = "user_referral_id", gap // _dt.timedelta(microseconds=1)
    rows = in_sorted_parts(drop_internal(logs).where("created_at is not null").select(key, "created_at", "is_reward_granted"), [key, "created_at"])
    rows = carried(rows, F.struct(key, "created_at"), "before")
    follows = same_keys("before", [key]) & (F.unix_micros("created_at") - F.unix_micros("before.created_at") < micros)
    rows = carried(rows, F.when(~F.coalesce(follows, F.lit(False)), F.col("created_at")), "burst_start", own_row=True)
    return rows.groupBy(key, "burst_start").agg(
        F.max("created_at").alias("burst_end"), F.count(F.lit(1)).alias("log_rows"),
        F.count_if("is_reward_granted").alias("granted"), F.count_if(~F.col("is_reward_granted")).alias("not_granted"))


def log_activity_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Each referral's log rows in bursts of activity, which end after six quiet hours."""
    return log_bursts(load_silver(spark, folder)["user_referral_logs"])


def lead_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per lead category and month: leads, those referred, and those who joined as new paying members."""
    s = load_silver(spark, folder)
    referrals = s["user_referrals"].where((F.col("referral_source") == LEAD_SOURCE) & F.col("referee_id").isNotNull())
    paid = with_transaction(with_effective_transaction(with_latest_log(referrals, s["user_referral_logs"])), s["paid_transactions"])
    joined = (F.lower("transaction_status") == "paid") & (F.lower("transaction_type") == "new")
    named = paid.groupBy("referee_id").agg(F.max(F.coalesce(joined, F.lit(False))).alias("joined"))
    leads = first_lead_rows(s["lead_logs"]).where("lead_id is not null")
    counts = leads.join(named, leads["lead_id"] == named["referee_id"], "left").groupBy(
        "source_category", month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("leads"), F.count("referee_id").alias("referred"), F.count_if("joined").alias("joined"))
    return counts.withColumn("joined_share", F.col("joined") / F.col("leads"))


def snapshot_choice(silver: Mapping[str, DataFrame], raw_users: DataFrame, as_of: _dt.date) -> DataFrame:
    """Referrals whose verdict differs between their referrer's first and last member snapshot."""
    needed = inputs_of(FACTS) | {"referrer_id"}
    last = top_one(convert(raw_users, SPECS["user_logs"]), "user_id", [F.col(ORDER_COLUMN).desc()])
    master = build_master(silver, ("referral_at", "updated_at"), needed)
    first = with_verdict(master, as_of).withColumnRenamed("is_business_logic_valid", "valid_first")
    again = with_referrer(first.drop("referral_at_local", "updated_at_local", *REFERRER_COLUMNS.values()), last, with_zone=True)
    judged = with_verdict(with_local_times(again), as_of).withColumnRenamed("is_business_logic_valid", "valid_last")
    return judged.where("valid_first <> valid_last").select("referral_id", "referrer_id", "valid_first", "valid_last")


def snapshot_choice_audit(spark: SparkSession, folder: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Referrals that would be judged otherwise if the last member snapshot counted, not the first."""
    raw = load_bronze(spark, folder, names=("user_logs",))["user_logs"]
    return snapshot_choice(load_silver(spark, folder), raw, resolve_as_of(as_of))


def report_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """What changed between two gold reports: referrals added, removed, or with other values.

    Report numbers are not compared.  Referrals with equal rows are left out.
    """
    compared = [c for c in REPORT_COLUMNS if c not in ("referral_details_id", "referral_id")]
    old, new = (df.select(F.col("referral_id").alias(f"{side}_id"), F.struct(*compared).alias(side))
                for df, side in ((packed(previous), "old"), (packed(current), "new")))
    both = old.join(new, F.col("old_id").eqNullSafe(F.col("new_id")), "full")
    differing = F.concat_ws(",", *[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differing != "", "changed")
    return both.select(
        unpack(F.coalesce("old_id", "new_id")).alias("referral_id"), change.alias("change"),
        F.col("old.is_business_logic_valid").alias("valid_before"), F.col("new.is_business_logic_valid").alias("valid_now"),
        F.when(change == "changed", differing).alias("changed_columns")).where("change is not null")


# DuckDB statement: burst starts counted up along each referral's log rows.
LOG_ACTIVITY_BURSTS_SQL = with_silver(""", marked AS (SELECT *, coalesce(created_at - lag(created_at) OVER w < INTERVAL 6 HOUR, false) AS follows
  FROM s_user_referral_logs WHERE created_at IS NOT NULL WINDOW w AS (PARTITION BY user_referral_id ORDER BY created_at, line_no)),
bursts AS (SELECT *, count(*) FILTER (NOT follows) OVER (PARTITION BY user_referral_id ORDER BY created_at, line_no ROWS UNBOUNDED PRECEDING) AS burst FROM marked)
SELECT user_referral_id, min(created_at) AS burst_start, max(created_at) AS burst_end, count(*) AS log_rows,
  count(*) FILTER (is_reward_granted) AS granted, count(*) FILTER (NOT is_reward_granted) AS not_granted
FROM bursts GROUP BY user_referral_id, burst""")
