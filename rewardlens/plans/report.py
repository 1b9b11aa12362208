"""The gold report and the rule queries built on the master report.

The report numbers referrals 101, 102, ... in extract order of their kept
rows, title-cases the printed categories and statuses, renders the four times
as text to the second, and carries the verdict.  Referrals are numbered before
they are joined to other tables.
"""

from __future__ import annotations

import datetime as _dt
from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.functions import format_timestamp, title_case, utc_text
from rewardlens.operators.dedup import keys_only
from rewardlens.operators.lookup import lookup
from rewardlens.operators.sequence import sequence_ids
from rewardlens.plans.cleaning import load_silver
from rewardlens.plans.enrich import REFERRER_COLUMNS, TRANSACTION_COLUMNS, build_master, packed_master
from rewardlens.plans.rules import (FACTS, RULE_FACTS, RULE_NAMES, accept_rules, inputs_of, reject_rules, resolve_as_of,
                                    with_facts, with_rule_flags)
from rewardlens.plans.silver_sql import title, with_judged
from rewardlens.sources.bronze import ORDER_COLUMN

ID_START = 101

REPORT_SCHEMA = (
    "referral_details_id bigint, referral_id string, referral_source string, referral_source_category string, "
    "referral_at string, referrer_id string, referrer_name string, referrer_phone_number string, "
    "referrer_homeclub string, referee_id string, referee_name string, referee_phone string, "
    "referral_status string, num_reward_days bigint, transaction_id string, transaction_status string, "
    "transaction_at string, transaction_location string, transaction_type string, updated_at string, "
    "reward_granted_at string, is_business_logic_valid boolean"
)
REPORT_COLUMNS = [f.split()[0] for f in REPORT_SCHEMA.split(", ")]


def referral_ids(silver_referrals: DataFrame) -> DataFrame:
    """(referral_id, referral_details_id): 101, 102, ... by the kept row's ``line_no``.

    Numbering runs on the two-column frame, so only narrow rows move.
    """
    narrow = silver_referrals.select("referral_id", ORDER_COLUMN)
    return sequence_ids(narrow, "referral_details_id", ORDER_COLUMN, ID_START).select(
        "referral_id", "referral_details_id")


def numbered_keys(silver_referrals: DataFrame) -> DataFrame:
    """The keys of the silver referrals with their report id."""
    return sequence_ids(keys_only(silver_referrals, "referral_id", ORDER_COLUMN), "referral_details_id", ORDER_COLUMN, ID_START)


def with_referral_ids(silver_referrals: DataFrame) -> DataFrame:
    """The silver referrals with their report id.

    Only the keys are numbered and looked up again, so the full rows stay where their
    deduplication put them, ready for the join with the latest logs.
    """
    return lookup(silver_referrals, numbered_keys(silver_referrals), "referral_id", "referral_id", ["referral_details_id"])


def audited(silver: Mapping[str, DataFrame], as_of: _dt.date) -> DataFrame:
    """Master rows with facts, rule flags, verdict and report id."""
    numbered = ChainMap({"user_referrals": with_referral_ids(silver["user_referrals"])}, silver)
    return with_rule_flags(build_master(numbered, keep=("referral_details_id",)), as_of)


#: Audited columns by where they come from: the referral with its catalogues, the latest log with its payment, the referrer.
SOURCES = (
    ("referral_id", "referral_source", "referrer_id", "referee_id", "referee_name", "referee_phone", "source_category",
     "referral_status", "num_reward_days"),
    ("is_reward_granted", "reward_granted_at", "effective_transaction_id", *TRANSACTION_COLUMNS.values()),
    ("referral_at_local", "updated_at_local", *REFERRER_COLUMNS.values()),
)


def report_parts(numbered: Mapping[str, DataFrame]) -> list[DataFrame]:
    """The columns that :func:`finished_report` needs, by report id, as one table per source.

    So a referral's own columns don't travel to its payment and its referrer.
    ``numbered`` holds silver tables whose referrals have their report id.
    """
    return [packed_master(numbered, ("referral_details_id",), columns).drop(ORDER_COLUMN) for columns in SOURCES]


def finished_report(rows: DataFrame, as_of: _dt.date) -> DataFrame:
    """The report from the joined columns of :func:`report_parts`."""
    return finalise(with_rule_flags(rows, as_of))


def report_times(frame: DataFrame) -> dict:
    return {
        "referral_at": format_timestamp("referral_at_local"),
        "transaction_at": format_timestamp("transaction_at"),
        "updated_at": format_timestamp("updated_at_local"),
        "reward_granted_at": utc_text("reward_granted_at"),
    }


#: Report columns that are printed from a column of another name.
PRINTED_FROM = {"referral_source_category": "source_category", "transaction_id": "effective_transaction_id",
                "referral_at": "referral_at_local", "updated_at": "updated_at_local"}
TITLE_CASED = frozenset({"referral_source", "referral_source_category", "referral_status", "transaction_status", "transaction_type"})


def finalise(frame: DataFrame) -> DataFrame:
    """The report columns, in order, from an audited frame; those that the frame lacks are left out."""
    times, printed = report_times(frame), []
    for name in REPORT_COLUMNS:
        source = PRINTED_FROM.get(name, name)
        if source in frame.columns:
            value = times[name] if name in times else title_case(source) if name in TITLE_CASED else F.col(source)
            printed.append(value.alias(name))
    return frame.select(*printed)


def build_report(silver: Mapping[str, DataFrame], as_of: _dt.date | str | None = None) -> DataFrame:
    return finalise(audited(silver, resolve_as_of(as_of)))


def referral_report(spark: SparkSession, folder: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """The gold report: one numbered, formatted 22-column row per referral with its verdict."""
    return build_report(load_silver(spark, folder), as_of)


def report_sequence_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Referral ids numbered 101, 102, ... without gaps in extract order."""
    return referral_ids(load_silver(spark, folder)["user_referrals"])


def format_report_times(spark: SparkSession, folder: str) -> DataFrame:
    """The report's four times as text to the second, fractions cut off."""
    m = build_master(load_silver(spark, folder), columns=(
        "referral_id", "referral_at_local", "updated_at_local", "transaction_at", "reward_granted_at"))
    times = report_times(m)
    return m.select("referral_id", *[c.alias(n) for n, c in times.items()])


def referral_facts(spark: SparkSession, folder: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """The eleven never-null facts the rules are built from, one row per referral."""
    m = with_facts(build_master(load_silver(spark, folder), columns=inputs_of(FACTS)), resolve_as_of(as_of))
    return m.select("referral_id", *FACTS)


def _rule_rows(spark: SparkSession, folder: str, rule: str, as_of) -> DataFrame:
    """Report ids of the referrals that a rule catches, from only the tables that the rule needs."""
    silver, facts = load_silver(spark, folder), RULE_FACTS[rule]
    numbered = ChainMap({"user_referrals": with_referral_ids(silver["user_referrals"])}, silver)
    m = with_facts(build_master(numbered, ("referral_details_id",), inputs_of(facts)), resolve_as_of(as_of), facts)
    return m.where({**accept_rules(), **reject_rules()}[rule]).select("referral_id", "referral_details_id")


def rule_earned_reward(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Referrals that earned their reward: every condition for a valid reward holds."""
    return _rule_rows(spark, folder, "earned_reward", as_of)


def rule_no_reward_due(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Pending or failed referrals that rightly carry no reward."""
    return _rule_rows(spark, folder, "no_reward_due", as_of)


def rule_reward_without_success(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Referrals carrying a reward although the referral did not succeed."""
    return _rule_rows(spark, folder, "reward_without_success", as_of)


def rule_reward_without_transaction(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Referrals carrying a reward but naming no transaction at all."""
    return _rule_rows(spark, folder, "reward_without_transaction", as_of)


def rule_paid_without_reward(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Referrals with a paid transaction after the referral but no reward."""
    return _rule_rows(spark, folder, "paid_without_reward", as_of)


def rule_success_without_reward(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Successful referrals that carry no reward."""
    return _rule_rows(spark, folder, "success_without_reward", as_of)


def rule_transaction_not_after(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Referrals naming a transaction not shown to come after the referral."""
    return _rule_rows(spark, folder, "transaction_not_after", as_of)


def validate_referrals(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Every referral marked valid or possible fraud."""
    m = with_rule_flags(build_master(load_silver(spark, folder), columns=inputs_of(FACTS)), resolve_as_of(as_of))
    return m.select("referral_id", "is_business_logic_valid")


def referral_rule_flags(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """For every referral, which rules hold, beside the verdict."""
    a = audited(load_silver(spark, folder), resolve_as_of(as_of))
    return a.select("referral_id", "referral_details_id", *RULE_NAMES, "is_business_logic_valid")


def hit_counts(flags: DataFrame) -> DataFrame:
    """Nine rows: referrals per rule, valid referrals, and referrals matching no rule."""
    no_rule = None
    for name in RULE_NAMES:
        no_rule = ~F.col(name) if no_rule is None else no_rule & ~F.col(name)
    counts = flags.groupBy().agg(
        *[F.count_if(F.col(n)).alias(n) for n in RULE_NAMES],
        F.count_if(F.col("is_business_logic_valid")).alias("valid"),
        F.count_if(no_rule).alias("no_rule"),
    )
    names = list(RULE_NAMES) + ["valid", "no_rule"]
    return counts.unpivot([], names, "rule", "referrals").select(
        "rule", F.col("referrals").cast("bigint").alias("referrals"))


def rule_hit_counts(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """How many referrals each rule catches, with valid and unmatched totals."""
    m = with_rule_flags(build_master(load_silver(spark, folder), columns=inputs_of(FACTS)), resolve_as_of(as_of))
    return hit_counts(m)


def _fmt(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S')"


# DuckDB statements of the report queries, for the audit date 2024-07-01.
REFERRAL_REPORT_SQL = with_judged(f"""SELECT referral_details_id, referral_id,
  {title('referral_source')} AS referral_source, {title('source_category')} AS referral_source_category,
  {_fmt('referral_at_local')} AS referral_at, referrer_id, referrer_name, referrer_phone_number, referrer_homeclub,
  referee_id, referee_name, referee_phone, {title('referral_status')} AS referral_status, num_reward_days,
  effective_transaction_id AS transaction_id, {title('transaction_status')} AS transaction_status,
  {_fmt('transaction_at')} AS transaction_at, transaction_location, {title('transaction_type')} AS transaction_type,
  {_fmt('updated_at_local')} AS updated_at, {_fmt('reward_granted_at')} AS reward_granted_at,
  is_business_logic_valid
FROM judged""")

REFERRAL_FACTS_SQL = with_judged(
    "SELECT referral_id, " + ", ".join(FACTS) + " FROM judged")

VALIDATE_REFERRALS_SQL = with_judged("SELECT referral_id, is_business_logic_valid FROM judged")

REFERRAL_RULE_FLAGS_SQL = with_judged(
    "SELECT referral_id, referral_details_id, " + ", ".join(RULE_NAMES) + ", is_business_logic_valid FROM judged")

RULE_HIT_COUNTS_SQL = with_judged(" UNION ALL ".join(
    [f"SELECT '{n}' AS rule, CAST(count(*) FILTER (WHERE {n}) AS BIGINT) AS referrals FROM judged" for n in RULE_NAMES]
    + ["SELECT 'valid', CAST(count(*) FILTER (WHERE is_business_logic_valid) AS BIGINT) FROM judged",
       "SELECT 'no_rule', CAST(count(*) FILTER (WHERE NOT (" + " OR ".join(RULE_NAMES) + ")) AS BIGINT) FROM judged"]))

RULE_ROWS_SQL = {
    f"rule_{n}": with_judged(f"SELECT referral_id, referral_details_id FROM judged WHERE {n}") for n in RULE_NAMES
}

REPORT_SEQUENCE_IDS_SQL = with_judged("SELECT referral_id, referral_details_id FROM judged")

FORMAT_REPORT_TIMES_SQL = with_judged(f"""SELECT referral_id, {_fmt('referral_at_local')} AS referral_at,
  {_fmt('transaction_at')} AS transaction_at, {_fmt('updated_at_local')} AS updated_at,
  {_fmt('reward_granted_at')} AS reward_granted_at FROM judged""")
