"""Data-quality and fraud-signal summaries over the raw and cleaned tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.functions import (
    first_integer,
    iana_zone,
    lenient_integer,
    month_start,
    parse_boolean,
    parse_naive_date,
    parse_utc,
    title_case,
)
from rewardlens.operators.sequence import prior_max
from rewardlens.plans.cleaning import SPECS, clean_table, load_silver
from rewardlens.plans.enrich import build_master, first_lead_rows, latest_logs, with_effective_transaction, with_latest_log
from rewardlens.plans.rules import resolve_as_of, with_verdict
from rewardlens.session import use_utc
from rewardlens.sources.bronze import ORDER_COLUMN, RAW_COLUMNS, load_bronze, read_bronze

# Lenient conversions per raw column: a present value they turn into null is quarantined.
LENIENT_CONVERSIONS = {
    "user_referrals": {"referral_at": parse_utc, "updated_at": parse_utc, "referral_reward_id": lenient_integer},
    "user_referral_logs": {"created_at": parse_utc, "is_reward_granted": parse_boolean},
    "user_logs": {"membership_expired_date": parse_naive_date, "is_deleted": parse_boolean,
                  "timezone_homeclub": iana_zone},
    "paid_transactions": {"transaction_at": parse_utc, "timezone_transaction": iana_zone},
    "lead_logs": {"created_at": parse_utc},
    "referral_rewards": {"created_at": parse_utc, "reward_value": first_integer, "reward_type": lenient_integer},
    "user_referral_statuses": {"created_at": parse_utc},
}


def quarantine(bronze: dict[str, DataFrame]) -> DataFrame:
    """Every present raw value that its conversion turns into null, with where it came from."""
    parts = []
    for name, conversions in LENIENT_CONVERSIONS.items():
        df = bronze[name]
        if not set(conversions) & set(df.columns):
            continue
        cells = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                     (F.col(c).isNotNull() & conv(F.col(c)).isNull()).alias("bad"))
            for c, conv in conversions.items() if c in df.columns
        ])
        parts.append(
            df.select(ORDER_COLUMN, F.inline(cells)).where("bad")
            .select(F.lit(name).alias("table_name"), "column_name", ORDER_COLUMN, "raw_value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unparseable_value_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Present raw values that cleaning nulls because they fail to parse."""
    use_utc(spark)
    return quarantine(load_bronze(spark, folder))


def key_audit(name: str, raw: DataFrame, key: str) -> DataFrame:
    """Rows dropped as repeats of a key, exact repeats among them, and conflicting keys.

    Keys are compared as cleaning compares them, so ids ``1`` and ``01`` are one key.
    Equal rows are counted first; the versions of a key are then folded.
    """
    values = [c for c in RAW_COLUMNS[name] if c in raw.columns]
    typed = SPECS[name].conversions.get(key, F.col)(key)
    versions = raw.groupBy(typed.alias("__k"), *values).agg(F.count(F.lit(1)).alias("n"), F.min(ORDER_COLUMN).alias("first"))
    per_key = versions.groupBy("__k").agg(
        F.sum("n").alias("n"), (F.min_by("n", "first") - 1).alias("exact"),
        (F.count(F.lit(1)) - 1).alias("differing"))
    return per_key.groupBy().agg(
        F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_keys"),
        F.sum("exact").alias("exact_repeats"), F.count_if(F.col("differing") > 0).alias("conflicting_keys"),
    ).select(
        F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_keys")).cast("bigint").alias("dropped_rows"),
        F.coalesce("exact_repeats", F.lit(0)).cast("bigint").alias("exact_repeats"),
        F.col("conflicting_keys").cast("bigint").alias("conflicting_keys"),
    )


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table: rows cleaning drops as key repeats, and keys with conflicting content."""
    use_utc(spark)
    bronze = load_bronze(spark, folder)
    parts = [key_audit(name, bronze[name], SPECS[name].key) for name in RAW_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _orphans(label: str, source: DataFrame, key: Column, targets: DataFrame, target_key: str) -> DataFrame:
    keyed = source.select(key.alias("__src")).where(F.col("__src").isNotNull())
    t = targets.select(F.col(target_key).alias("__tgt"), F.lit(True).alias("__hit"))
    joined = keyed.join(t, keyed["__src"] == t["__tgt"], "left")
    return joined.groupBy().agg(
        F.count(F.lit(1)).alias("with_key"), F.count_if(F.col("__hit").isNull()).alias("unmatched"),
    ).select(F.lit(label).alias("reference"), F.col("with_key").cast("bigint"), F.col("unmatched").cast("bigint"))


def orphan_references(silver: dict[str, DataFrame]) -> DataFrame:
    """Per kind of reference between cleaned tables: keys set, and keys matching nothing."""
    r = silver["user_referrals"]
    eff = with_effective_transaction(with_latest_log(r, silver["user_referral_logs"]))
    leads = first_lead_rows(silver["lead_logs"])
    parts = [
        _orphans("referrer", r, F.col("referrer_id"), silver["user_logs"], "user_id"),
        _orphans("lead", r.where(F.col("referral_source") == "Lead"), F.col("referee_id"), leads, "lead_id"),
        _orphans("transaction", r, F.col("transaction_id"), silver["paid_transactions"], "transaction_id"),
        _orphans("effective_transaction", eff, F.col("effective_transaction_id"), silver["paid_transactions"],
                 "transaction_id"),
        _orphans("status", r, F.col("user_referral_status_id"), silver["user_referral_statuses"], "id"),
        _orphans("reward", r, F.col("referral_reward_id"), silver["referral_rewards"], "id"),
        _orphans("log", silver["user_referral_logs"], F.col("user_referral_id"), r, "referral_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """References between the cleaned tables that point at nothing, per kind."""
    return orphan_references(load_silver(spark, folder))


def transaction_claims(silver: dict[str, DataFrame]) -> DataFrame:
    """Payments claimed by two or more referrals through their effective transaction id."""
    r = with_effective_transaction(with_latest_log(silver["user_referrals"], silver["user_referral_logs"]))
    claims = (
        r.where(F.col("effective_transaction_id").isNotNull())
        .groupBy("effective_transaction_id")
        .agg(F.count(F.lit(1)).alias("referrals"), F.min_by("referral_id", ORDER_COLUMN).alias("first_referral_id"))
        .where(F.col("referrals") >= 2)
    )
    paid = silver["paid_transactions"].select(F.col("transaction_id").alias("__t"), F.lit(True).alias("__m"))
    return claims.join(paid, claims["effective_transaction_id"] == paid["__t"], "left").select(
        F.col("effective_transaction_id").alias("transaction_id"),
        F.col("referrals").cast("bigint"), "first_referral_id",
        F.coalesce(F.col("__m"), F.lit(False)).alias("matched"))


def shared_transaction_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Payments claimed by more than one referral, a sign of possible reward fraud."""
    return transaction_claims(load_silver(spark, folder))


def late_referrals(referrals: DataFrame) -> DataFrame:
    """Per month of ``referral_at``, referrals and the late ones among them.

    A referral is late when a line before it in the extract (smaller
    ``line_no``) carries a later ``referral_at``: a row appended after rows of a
    later time, such as a backfill at the end of an extract.  ``max_lateness_seconds``
    is the largest gap between the latest earlier ``referral_at`` and a late
    referral's own.  Referrals without a ``referral_at`` belong to no month and
    are left out; they do not move the latest earlier time either.
    """
    dated = referrals.select(ORDER_COLUMN, "referral_at").where(F.col("referral_at").isNotNull())
    seen = prior_max(dated, "referral_at", "__prior")
    late = F.col("referral_at") < F.col("__prior")
    gap = F.col("__prior").cast("long") - F.col("referral_at").cast("long")
    return (
        seen.groupBy(month_start("referral_at").alias("month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("referrals"),
             F.count_if(late).cast("bigint").alias("late_referrals"),
             F.max(F.when(late, gap)).cast("bigint").alias("max_lateness_seconds"))
        .select("month", "referrals", "late_referrals",
                (F.col("late_referrals") / F.col("referrals")).alias("late_share"), "max_lateness_seconds")
    )


def late_referral_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Referrals whose extract order disagrees with their referral time, per month."""
    use_utc(spark)
    raw = read_bronze(spark, f"{folder.rstrip('/')}/user_referrals.parquet")
    return late_referrals(clean_table(raw, SPECS["user_referrals"], keep_order=True))


def _judged(spark: SparkSession, folder: str, as_of) -> DataFrame:
    return with_verdict(build_master(load_silver(spark, folder)), resolve_as_of(as_of))


def invalid_share_by_referrer(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Per referrer: referrals, those judged possible fraud, and their share."""
    j = _judged(spark, folder, as_of)
    return j.groupBy("referrer_id").agg(
        F.count(F.lit(1)).alias("referrals"), F.count_if(~F.col("is_business_logic_valid")).alias("invalid"),
    ).select("referrer_id", F.col("referrals").cast("bigint"), F.col("invalid").cast("bigint"),
             (F.col("invalid") / F.col("referrals")).alias("invalid_share"))


def referrer_review(silver: dict[str, DataFrame], as_of) -> DataFrame:
    """Per referrer, the figures a reviewer ranks referrers by for manual review.

    ``shared_claim_referrals`` counts the referrer's referrals whose payment is
    also claimed by another referral.  Claims are counted per transaction on
    the narrow referral-and-log frame (partial aggregation before the shuffle,
    so a transaction named by a third of all referrals is still one row per
    map task), and only transactions with two or more claims are joined back.
    """
    judged = with_verdict(build_master(silver), as_of)
    r = with_effective_transaction(with_latest_log(silver["user_referrals"], silver["user_referral_logs"]))
    shared = (
        r.where(F.col("effective_transaction_id").isNotNull())
        .groupBy("effective_transaction_id").agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") >= 2).select(F.col("effective_transaction_id").alias("__t"))
    )
    flagged = judged.join(shared, judged["effective_transaction_id"] == shared["__t"], "left")
    invalid = ~F.col("is_business_logic_valid")
    days = F.when(F.col("num_reward_days") > 0, F.col("num_reward_days")).otherwise(F.lit(0))
    counts = flagged.groupBy("referrer_id").agg(
        F.count(F.lit(1)).alias("referrals"),
        F.count_if(invalid).alias("invalid"),
        F.count_if(F.col("__t").isNotNull()).alias("shared_claim_referrals"),
        F.coalesce(F.sum(F.when(invalid, days).otherwise(F.lit(0))), F.lit(0)).alias("invalid_reward_days"),
    )
    return counts.select(
        "referrer_id", F.col("referrals").cast("bigint"), F.col("invalid").cast("bigint"),
        (F.col("invalid") / F.col("referrals")).alias("invalid_share"),
        F.col("shared_claim_referrals").cast("bigint"), F.col("invalid_reward_days").cast("bigint"))


def referrer_review_summary(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Per referrer: referrals, possible-fraud verdicts and their share, referrals
    on a payment another referral also claims, and reward days promised on
    possible-fraud referrals."""
    return referrer_review(load_silver(spark, folder), resolve_as_of(as_of))


def _verdict_counts(j: DataFrame, *keys: Column) -> DataFrame:
    v = F.col("is_business_logic_valid")
    return j.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("referrals"),
        F.count_if(v).cast("bigint").alias("valid"),
        F.count_if(~v).cast("bigint").alias("invalid"),
    )


def invalid_by_club_month(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Valid and invalid referrals per referrer home club and month of referral."""
    j = _judged(spark, folder, as_of)
    return _verdict_counts(j, F.col("referrer_homeclub"), month_start("referral_at_local").alias("month"))


def reward_days_by_month(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Reward days promised per referral month, split by verdict."""
    j = _judged(spark, folder, as_of)
    rewarded = F.col("num_reward_days") > 0
    days = F.when(rewarded, F.col("num_reward_days")).otherwise(F.lit(0))
    v = F.col("is_business_logic_valid")
    return j.groupBy(month_start("referral_at_local").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("referrals"),
        F.count_if(F.coalesce(rewarded, F.lit(False))).cast("bigint").alias("rewarded"),
        F.coalesce(F.sum(days), F.lit(0)).cast("bigint").alias("reward_days"),
        F.coalesce(F.sum(F.when(v, days).otherwise(0)), F.lit(0)).cast("bigint").alias("valid_reward_days"),
        F.coalesce(F.sum(F.when(~v, days).otherwise(0)), F.lit(0)).cast("bigint").alias("invalid_reward_days"),
    )


def verdict_by_source_category(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Valid and invalid referrals per printed referral source and source category."""
    j = _judged(spark, folder, as_of)
    return _verdict_counts(j, title_case("referral_source").alias("referral_source"),
                           title_case("source_category").alias("referral_source_category"))


def _audit_sql() -> dict[str, str]:
    from rewardlens.plans.silver_sql import (
        boolean, lenient, naive_date, title, utc, with_judged, with_silver)

    conversions = {
        "user_referrals": {"referral_at": utc, "updated_at": utc, "referral_reward_id": lenient},
        "user_referral_logs": {"created_at": utc, "is_reward_granted": boolean},
        "user_logs": {"membership_expired_date": naive_date, "is_deleted": boolean,
                      "timezone_homeclub": lambda c: f"CASE WHEN {c} IN (SELECT name FROM zones) THEN {c} END"},
        "paid_transactions": {"transaction_at": utc,
                              "timezone_transaction": lambda c: f"CASE WHEN {c} IN (SELECT name FROM zones) THEN {c} END"},
        "lead_logs": {"created_at": utc},
        "referral_rewards": {"created_at": utc, "reward_type": lenient,
                             "reward_value": lambda c: f"try_cast(nullif(regexp_extract({c}, '[0-9]+'), '') AS BIGINT)"},
        "user_referral_statuses": {"created_at": utc},
    }
    quarantine_sql = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, line_no, {c} AS raw_value FROM b_{t} "
        f"WHERE {c} IS NOT NULL AND ({conv(c)}) IS NULL"
        for t, convs in conversions.items() for c, conv in convs.items())
    checked = ", ".join(f"('{t}', '{c}')" for t, convs in conversions.items() for c in convs)
    quarantine_counts_sql = f"""SELECT k.table_name, k.column_name,
  CAST(count(q.line_no) AS BIGINT) AS bad_values, CAST(count(DISTINCT q.raw_value) AS BIGINT) AS distinct_bad_values
FROM (VALUES {checked}) k(table_name, column_name)
LEFT JOIN ({quarantine_sql}) q ON q.table_name = k.table_name AND q.column_name = k.column_name
GROUP BY k.table_name, k.column_name"""

    dup_parts = []
    for t in RAW_COLUMNS:
        key = SPECS[t].key
        same = " AND ".join(f"r.{c} IS NOT DISTINCT FROM f.{c}" for c in RAW_COLUMNS[t])
        dup_parts.append(f"""SELECT '{t}' AS table_name, '{key}' AS key_column,
  CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(DISTINCT r.{key}) + max(CASE WHEN r.{key} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys,
  CAST(count(*) - count(DISTINCT r.{key}) - max(CASE WHEN r.{key} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS dropped_rows,
  CAST(count(*) FILTER (WHERE r.line_no <> f.line_no AND {same}) AS BIGINT) AS exact_repeats,
  CAST(count(DISTINCT CASE WHEN NOT ({same}) THEN coalesce(r.{key}, '\\u0000') END) AS BIGINT) AS conflicting_keys
FROM b_{t} r JOIN (SELECT * FROM b_{t} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY line_no) = 1) f
  ON r.{key} IS NOT DISTINCT FROM f.{key}""")

    def orphan(label: str, source: str, key: str, target: str, tkey: str) -> str:
        return (f"SELECT '{label}' AS reference, CAST(count(*) AS BIGINT) AS with_key, "
                f"CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.{tkey} = s.{key})) AS BIGINT) "
                f"AS unmatched FROM {source} s WHERE s.{key} IS NOT NULL")

    orphans = " UNION ALL ".join([
        orphan("referrer", "s_user_referrals", "referrer_id", "s_user_logs", "user_id"),
        orphan("lead", "(SELECT * FROM s_user_referrals WHERE referral_source = 'Lead')", "referee_id",
               "first_lead", "lead_id"),
        orphan("transaction", "s_user_referrals", "transaction_id", "s_paid_transactions", "transaction_id"),
        orphan("effective_transaction", "master", "effective_transaction_id", "s_paid_transactions", "transaction_id"),
        orphan("status", "s_user_referrals", "user_referral_status_id", "s_user_referral_statuses", "id"),
        orphan("reward", "s_user_referrals", "referral_reward_id", "s_referral_rewards", "id"),
        orphan("log", "s_user_referral_logs", "user_referral_id", "s_user_referrals", "referral_id"),
    ])
    month = "CAST(date_trunc('month', referral_at_local) AS DATE)"
    days = "CASE WHEN num_reward_days > 0 THEN num_reward_days ELSE 0 END"
    return {
        "unparseable_value_quarantine": with_silver(quarantine_sql),
        "quarantine_job": with_silver(quarantine_counts_sql),
        "late_referral_audit": with_silver("""SELECT CAST(date_trunc('month', referral_at) AS DATE) AS month,
  CAST(count(*) AS BIGINT) AS referrals,
  CAST(count(*) FILTER (WHERE referral_at < prior) AS BIGINT) AS late_referrals,
  count(*) FILTER (WHERE referral_at < prior) / count(*) AS late_share,
  CAST(max(CAST(floor(epoch(prior)) AS BIGINT) - CAST(floor(epoch(referral_at)) AS BIGINT))
    FILTER (WHERE referral_at < prior) AS BIGINT) AS max_lateness_seconds
FROM (SELECT line_no, referral_at, max(referral_at) OVER (ORDER BY line_no
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM s_user_referrals)
WHERE referral_at IS NOT NULL GROUP BY ALL"""),
        "duplicate_key_audit": with_silver(" UNION ALL ".join(dup_parts)),
        "orphan_reference_audit": with_silver(orphans),
        "shared_transaction_claims": with_silver("""SELECT effective_transaction_id AS transaction_id,
  CAST(count(*) AS BIGINT) AS referrals, arg_min(referral_id, line_no) AS first_referral_id,
  effective_transaction_id IN (SELECT transaction_id FROM s_paid_transactions) AS matched
FROM master WHERE effective_transaction_id IS NOT NULL GROUP BY effective_transaction_id HAVING count(*) >= 2"""),
        "invalid_share_by_referrer": with_judged("""SELECT referrer_id, CAST(count(*) AS BIGINT) AS referrals,
  CAST(count(*) FILTER (WHERE NOT is_business_logic_valid) AS BIGINT) AS invalid,
  count(*) FILTER (WHERE NOT is_business_logic_valid) / count(*) AS invalid_share
FROM judged GROUP BY referrer_id"""),
        "referrer_review_summary": with_judged(f"""SELECT referrer_id, CAST(count(*) AS BIGINT) AS referrals,
  CAST(count(*) FILTER (WHERE NOT is_business_logic_valid) AS BIGINT) AS invalid,
  count(*) FILTER (WHERE NOT is_business_logic_valid) / count(*) AS invalid_share,
  CAST(count(*) FILTER (WHERE effective_transaction_id IN (
    SELECT effective_transaction_id FROM master WHERE effective_transaction_id IS NOT NULL
    GROUP BY effective_transaction_id HAVING count(*) >= 2)) AS BIGINT) AS shared_claim_referrals,
  CAST(coalesce(sum({days}) FILTER (WHERE NOT is_business_logic_valid), 0) AS BIGINT) AS invalid_reward_days
FROM judged GROUP BY referrer_id"""),
        "invalid_by_club_month": with_judged(f"""SELECT referrer_homeclub, {month} AS month,
  CAST(count(*) AS BIGINT) AS referrals, CAST(count(*) FILTER (WHERE is_business_logic_valid) AS BIGINT) AS valid,
  CAST(count(*) FILTER (WHERE NOT is_business_logic_valid) AS BIGINT) AS invalid
FROM judged GROUP BY ALL"""),
        "reward_days_by_month": with_judged(f"""SELECT {month} AS month, CAST(count(*) AS BIGINT) AS referrals,
  CAST(count(*) FILTER (WHERE num_reward_days > 0) AS BIGINT) AS rewarded,
  CAST(coalesce(sum({days}), 0) AS BIGINT) AS reward_days,
  CAST(coalesce(sum({days}) FILTER (WHERE is_business_logic_valid), 0) AS BIGINT) AS valid_reward_days,
  CAST(coalesce(sum({days}) FILTER (WHERE NOT is_business_logic_valid), 0) AS BIGINT) AS invalid_reward_days
FROM judged GROUP BY ALL"""),
        "verdict_by_source_category": with_judged(f"""SELECT {title('referral_source')} AS referral_source,
  {title('source_category')} AS referral_source_category, CAST(count(*) AS BIGINT) AS referrals,
  CAST(count(*) FILTER (WHERE is_business_logic_valid) AS BIGINT) AS valid,
  CAST(count(*) FILTER (WHERE NOT is_business_logic_valid) AS BIGINT) AS invalid
FROM judged GROUP BY ALL"""),
    }


# DuckDB statements of the audits, by query name (verdicts for the audit date 2024-07-01).
AUDITS_SQL = _audit_sql()
