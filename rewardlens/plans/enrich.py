"""Lookups that build one wide row per referral.

Every lookup is a many-to-one left join onto the silver referrals, so the
referral count never changes.  Null keys match null keys, as a dataframe merge
does.  Deduplication groups each table by the same expressions a null-safe
join hashes, so the silver referrals and the latest logs (both keyed by the
referral id) join without another shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.functions import same_month, to_local_time
from rewardlens.operators.dedup import dedup_first, keys_only, latest_per_key
from rewardlens.operators.lookup import lookup
from rewardlens.operators.packing import packed, unpacked
from rewardlens.plans.cleaning import load_silver
from rewardlens.sources.bronze import OPTIONAL_COLUMNS, ORDER_COLUMN

DEFAULT_ZONE = "Asia/Jakarta"

# How referral_source maps to a category; "Lead" takes the lead's own category.
SOURCE_CATEGORIES = {"User Sign Up": "Online", "Draft Transaction": "Offline"}
LEAD_SOURCE = "Lead"

MASTER_COLUMNS = (
    "referral_id", "referral_source", "referrer_id", "referee_id", "referee_name", "referee_phone",
    "referral_at_local", "updated_at_local", "source_category", "source_transaction_id",
    "is_reward_granted", "reward_granted_at", "effective_transaction_id", "referral_status",
    "num_reward_days", "transaction_status", "transaction_location", "transaction_type",
    "transaction_at", "referrer_name", "referrer_phone_number", "referrer_homeclub",
    "membership_expired_date", "is_deleted",
)


def first_lead_rows(leads: DataFrame) -> DataFrame:
    """Each lead's first row in extract order; later rows are ignored."""
    return dedup_first(leads, "lead_id", ORDER_COLUMN)


def latest_logs(logs: DataFrame) -> DataFrame:
    """Each referral's latest log row; a missing time counts as latest."""
    return latest_per_key(logs, "user_referral_id", "created_at", ORDER_COLUMN)


def with_referrer_zone(referrals: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``timezone``: the referrer's home-club zone, else Asia/Jakarta."""
    joined = lookup(referrals, users, "referrer_id", "user_id", {"timezone_homeclub": "__zone"})
    return joined.withColumn("timezone", F.coalesce(F.col("__zone"), F.lit(DEFAULT_ZONE))).drop("__zone")


def with_local_times(referrals: DataFrame) -> DataFrame:
    """Add the referral and update instants as wall clocks in ``timezone``."""
    return referrals.withColumns({
        "referral_at_local": to_local_time("referral_at", "timezone"),
        "updated_at_local": to_local_time("updated_at", "timezone"),
    })


def with_lead_category(referrals: DataFrame, leads: DataFrame) -> DataFrame:
    """Add ``lead_source_category`` from the first row of the lead named by referee_id."""
    return lookup(referrals, first_lead_rows(leads), "referee_id", "lead_id",
                  {"source_category": "lead_source_category"})


def source_category_expr(source: str = "referral_source", lead_category: str = "lead_source_category"):
    """Category by exact source text; the first matching branch wins, else null."""
    src = F.col(source)
    expr = None
    for text, category in SOURCE_CATEGORIES.items():
        expr = F.when(src == text, F.lit(category)) if expr is None else expr.when(src == text, F.lit(category))
    return expr.when(src == LEAD_SOURCE, F.col(lead_category))


def with_source_category(referrals: DataFrame, leads: DataFrame) -> DataFrame:
    """Add ``source_category``.  Only the keys of lead referrals travel to the leads and back."""
    asked = keys_only(referrals.where(F.col("referral_source") == LEAD_SOURCE), "referral_id", "referee_id")
    found = lookup(referrals, with_lead_category(asked, leads), "referral_id", "referral_id", ["lead_source_category"])
    return found.withColumn("source_category", source_category_expr()).drop("lead_source_category")


def with_latest_log(referrals: DataFrame, logs: DataFrame) -> DataFrame:
    """Add the latest log's transaction id, grant flag and time (as reward_granted_at)."""
    return lookup(
        referrals, latest_logs(logs), "referral_id", "user_referral_id",
        {"source_transaction_id": "source_transaction_id", "is_reward_granted": "is_reward_granted",
         "created_at": "reward_granted_at"},
    )


def with_effective_transaction(referrals: DataFrame) -> DataFrame:
    """The latest log's transaction id when set, else the referral's own."""
    return referrals.withColumn(
        "effective_transaction_id", F.coalesce(F.col("source_transaction_id"), F.col("transaction_id")))


def with_status(referrals: DataFrame, statuses: DataFrame) -> DataFrame:
    return lookup(referrals, statuses, "user_referral_status_id", "id", {"description": "referral_status"})


def with_reward(referrals: DataFrame, rewards: DataFrame) -> DataFrame:
    return lookup(referrals, rewards, "referral_reward_id", "id", {"reward_value": "num_reward_days"})


TRANSACTION_COLUMNS = {
    "transaction_status": "transaction_status", "transaction_location": "transaction_location",
    "transaction_type": "transaction_type", "transaction_at_local": "transaction_at",
}


def with_transaction(referrals: DataFrame, payments: DataFrame, more: Iterable[str] = ()) -> DataFrame:
    """Add the payment's status, location, type and local time, and ``more`` of its columns."""
    columns = [*TRANSACTION_COLUMNS.items(), *((c, c) for c in more)]
    right = payments.select("transaction_id", *[F.col(src).alias(dst) for src, dst in columns])
    return lookup(referrals, right, "effective_transaction_id", "transaction_id", [dst for _, dst in columns], often_null=True)


REFERRER_COLUMNS = {
    "name": "referrer_name", "phone_number": "referrer_phone_number", "homeclub": "referrer_homeclub",
    "membership_expired_date": "membership_expired_date", "is_deleted": "is_deleted",
}


def with_referrer(referrals: DataFrame, users: DataFrame, with_zone: bool = False) -> DataFrame:
    """Add the referrer's name, phone, club, expiry and deletion flag (and zone)."""
    cols = dict(REFERRER_COLUMNS)
    if with_zone:
        cols["timezone_homeclub"] = "__zone"
    out = lookup(referrals, users, "referrer_id", "user_id", cols)
    if with_zone:
        out = out.withColumn("timezone", F.coalesce(F.col("__zone"), F.lit(DEFAULT_ZONE))).drop("__zone")
    return out


LOG_COLUMNS = frozenset({"source_transaction_id", "is_reward_granted", "reward_granted_at", "effective_transaction_id"})
LOCAL_TIMES = frozenset({"referral_at_local", "updated_at_local"})
# Ids and personal data, which take up most of a row; they travel packed from join to join.
LONG_TEXTS = {
    "user_referrals": ("referral_id", "referee_id", "referee_name", "referee_phone", "referrer_id", "transaction_id"),
    "user_referral_logs": ("user_referral_id", "source_transaction_id"),
    "user_logs": ("user_id", "name", "phone_number"),
    "paid_transactions": ("transaction_id",),
    "lead_logs": ("lead_id",),
}


def build_master(silver: Mapping[str, DataFrame], keep: tuple[str, ...] = (),
                 columns: Iterable[str] = MASTER_COLUMNS, of_payment: tuple[str, ...] = ()) -> DataFrame:
    """One wide row per silver referral; ``line_no`` of the kept referral row is kept.

    Join order: the lead's category and the latest log first (same key as the
    referrals, which don't move), then the two fixed catalogues (broadcast), then the
    payment named by the effective transaction id and the referrer (name and zone in
    one join).  ``columns`` limits the row to the columns wanted; tables that add none
    of them are neither read nor joined.  ``keep`` names extra referral columns to
    carry through, ``of_payment`` columns to add from the payment in the same join.
    Optional columns that the referrals lack are left out.
    """
    return unpacked(packed_master(silver, keep, columns, of_payment))


def packed_table(silver: Mapping[str, DataFrame], name: str) -> DataFrame:
    return packed(silver[name], LONG_TEXTS[name])


def packed_master(silver: Mapping[str, DataFrame], keep: tuple[str, ...] = (),
                  columns: Iterable[str] = MASTER_COLUMNS, of_payment: tuple[str, ...] = ()) -> DataFrame:
    """The rows of :func:`build_master` with ids and personal data packed, for further joins."""
    r = packed_table(silver, "user_referrals")
    wanted = set(columns) - OPTIONAL_COLUMNS["user_referrals"].difference(r.columns)
    if "source_category" in wanted:
        r = with_source_category(r, packed_table(silver, "lead_logs"))
    paid = bool(of_payment or wanted & set(TRANSACTION_COLUMNS.values()))
    if paid or wanted & LOG_COLUMNS:
        r = with_effective_transaction(with_latest_log(r, packed_table(silver, "user_referral_logs")))
    if "referral_status" in wanted:
        r = with_status(r, silver["user_referral_statuses"])
    if "num_reward_days" in wanted:
        r = with_reward(r, silver["referral_rewards"])
    if paid:
        r = with_transaction(r, packed_table(silver, "paid_transactions"), of_payment)
    if wanted & (LOCAL_TIMES | set(REFERRER_COLUMNS.values())):
        r = with_local_times(with_referrer(r, packed_table(silver, "user_logs"), with_zone=True))
    return r.select(*[c for c in MASTER_COLUMNS if c in wanted], ORDER_COLUMN, *keep, *of_payment)


# Queries over the seven raw extracts of a folder.

def first_lead_row(spark: SparkSession, folder: str) -> DataFrame:
    """Each lead's first row in extract order, whose category counts for lead referrals."""
    leads = load_silver(spark, folder)["lead_logs"]
    return first_lead_rows(leads).select("lead_id", "id", "source_category", "created_at", "current_status")


def latest_log_per_referral(spark: SparkSession, folder: str) -> DataFrame:
    """Each referral's latest log row by log time, a missing time counting as latest."""
    logs = load_silver(spark, folder)["user_referral_logs"]
    return latest_logs(logs).select("user_referral_id", "id", "source_transaction_id", "created_at",
                                    "is_reward_granted")


def lead_category_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The category of the lead each referral's referee id names."""
    s = load_silver(spark, folder)
    return with_lead_category(s["user_referrals"], s["lead_logs"]).select(
        "referral_id", "referee_id", "lead_source_category")


def latest_log_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each referral's latest log transaction id, grant flag and time."""
    s = load_silver(spark, folder)
    return with_latest_log(s["user_referrals"], s["user_referral_logs"]).select(
        "referral_id", "source_transaction_id", "is_reward_granted", "reward_granted_at")


def status_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each referral's status description."""
    s = load_silver(spark, folder)
    return with_status(s["user_referrals"], s["user_referral_statuses"]).select(
        "referral_id", "user_referral_status_id", "referral_status")


def reward_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each referral's reward days."""
    s = load_silver(spark, folder)
    return with_reward(s["user_referrals"], s["referral_rewards"]).select(
        "referral_id", "referral_reward_id", "num_reward_days")


def effective_transaction_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each referral's transaction: its latest log's when set, else its own."""
    s = load_silver(spark, folder)
    r = with_effective_transaction(with_latest_log(s["user_referrals"], s["user_referral_logs"]))
    return r.select("referral_id", "effective_transaction_id")


def transaction_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The payment each referral's effective transaction id names."""
    s = load_silver(spark, folder)
    r = with_effective_transaction(with_latest_log(s["user_referrals"], s["user_referral_logs"]))
    return with_transaction(r, s["paid_transactions"]).select(
        "referral_id", "effective_transaction_id", "transaction_status", "transaction_location",
        "transaction_type", "transaction_at")


def referrer_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each referral's referrer name, phone, club, expiry and deletion flag."""
    s = load_silver(spark, folder)
    return with_referrer(s["user_referrals"], s["user_logs"]).select(
        "referral_id", "referrer_id", *REFERRER_COLUMNS.values())


def referrer_zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each referral's referrer home-club zone, Asia/Jakarta when unknown."""
    s = load_silver(spark, folder)
    return with_referrer_zone(s["user_referrals"], s["user_logs"]).select("referral_id", "referrer_id", "timezone")


def localize_referrals(spark: SparkSession, folder: str) -> DataFrame:
    """Each referral's referral and update instants on its referrer's wall clock."""
    s = load_silver(spark, folder)
    r = with_local_times(with_referrer_zone(s["user_referrals"], s["user_logs"]))
    return r.select("referral_id", "timezone", "referral_at_local", "updated_at_local")


def source_category(spark: SparkSession, folder: str) -> DataFrame:
    """Online or Offline by referral source; lead referrals take the lead's category."""
    s = load_silver(spark, folder)
    r = with_lead_category(s["user_referrals"], s["lead_logs"])
    return r.select("referral_id", "referral_source", source_category_expr().alias("source_category"))


def master_report(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per referral: times, category, latest log, status, reward, payment, referrer."""
    return build_master(load_silver(spark, folder)).drop(ORDER_COLUMN)


def same_month_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each referral's payment falls in the referral's calendar month, each on its own clock."""
    m = build_master(load_silver(spark, folder), columns=("referral_id", "referral_at_local", "transaction_at"))
    return m.select("referral_id", same_month("referral_at_local", "transaction_at").alias("same_month"))


def _sql(select: str) -> str:
    from rewardlens.plans.silver_sql import with_silver

    return with_silver(select)


# DuckDB statements of the lookups and the master report.
MASTER_REPORT_SQL = _sql("SELECT " + ", ".join(MASTER_COLUMNS) + " FROM master")
FIRST_LEAD_ROW_SQL = _sql("SELECT lead_id, id, source_category, created_at, current_status FROM first_lead")
LATEST_LOG_PER_REFERRAL_SQL = _sql(
    "SELECT user_referral_id, id, source_transaction_id, created_at, is_reward_granted FROM latest")
SAME_MONTH_CHECK_SQL = _sql("""SELECT referral_id, coalesce(date_trunc('month', transaction_at)
    = date_trunc('month', referral_at_local), false) AS same_month FROM master""")
LOCALIZE_REFERRALS_SQL = _sql("""SELECT r.referral_id, coalesce(u.timezone_homeclub, 'Asia/Jakarta') AS timezone,
    m.referral_at_local, m.updated_at_local FROM s_user_referrals r
    LEFT JOIN s_user_logs u ON u.user_id IS NOT DISTINCT FROM r.referrer_id
    JOIN master m ON m.referral_id IS NOT DISTINCT FROM r.referral_id""")
TRANSACTION_LOOKUP_SQL = _sql("""SELECT referral_id, effective_transaction_id, transaction_status,
    transaction_location, transaction_type, transaction_at FROM master""")
REFERRER_LOOKUP_SQL = _sql("""SELECT referral_id, referrer_id, referrer_name, referrer_phone_number,
    referrer_homeclub, membership_expired_date, is_deleted FROM master""")
SOURCE_CATEGORY_SQL = _sql("SELECT referral_id, referral_source, source_category FROM master")
LEAD_CATEGORY_LOOKUP_SQL = _sql("""SELECT r.referral_id, r.referee_id, fl.source_category AS lead_source_category
    FROM s_user_referrals r LEFT JOIN first_lead fl ON fl.lead_id IS NOT DISTINCT FROM r.referee_id""")
LATEST_LOG_LOOKUP_SQL = _sql(
    "SELECT referral_id, source_transaction_id, is_reward_granted, reward_granted_at FROM master")
STATUS_LOOKUP_SQL = _sql("SELECT referral_id, user_referral_status_id, referral_status FROM master")
REWARD_LOOKUP_SQL = _sql("SELECT referral_id, referral_reward_id, num_reward_days FROM master")
EFFECTIVE_TRANSACTION_ID_SQL = _sql("SELECT referral_id, effective_transaction_id FROM master")
REFERRER_ZONE_LOOKUP_SQL = _sql("SELECT referral_id, referrer_id, timezone FROM master")
