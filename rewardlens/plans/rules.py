"""Facts, accept and reject rules, and the validity verdict.

Every fact is a two-valued boolean: a comparison with a missing value is
false, and each fact is coalesced to false *before* any rule negates it (the
one exception, ``not_deleted``, treats an unknown flag as not deleted).  A
referral is valid when an accept rule holds and no reject rule does; a
referral that matches no rule is invalid.

The verdict depends on the audit date ``as_of`` (membership must not have
expired by then).  It is resolved once per job; by default it is today's
date in UTC.
"""

from __future__ import annotations

import datetime as _dt
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardlens.functions import same_month

SUCCESS = "Berhasil"
UNSETTLED = ("Menunggu", "Tidak Berhasil")

# Each fact with the master-report columns that it is built from.
FACT_INPUTS = {
    "rewarded": ("num_reward_days",),
    "succeeded": ("referral_status",),
    "unsettled": ("referral_status",),
    "linked": ("effective_transaction_id",),
    "paid": ("transaction_status",),
    "new": ("transaction_type",),
    "after": ("transaction_at", "referral_at_local"),
    "same_month": ("transaction_at", "referral_at_local"),
    "active": ("membership_expired_date",),
    "not_deleted": ("is_deleted",),
    "granted": ("is_reward_granted",),
}
FACTS = tuple(FACT_INPUTS)
# The facts that each rule asks for.
RULE_FACTS = {
    "earned_reward": tuple(f for f in FACTS if f != "unsettled"),
    "no_reward_due": ("unsettled", "rewarded"),
    "reward_without_success": ("rewarded", "succeeded"),
    "reward_without_transaction": ("rewarded", "linked"),
    "paid_without_reward": ("rewarded", "linked", "paid", "after"),
    "success_without_reward": ("succeeded", "rewarded"),
    "transaction_not_after": ("linked", "after"),
}


def resolve_as_of(as_of: _dt.date | str | None) -> _dt.date:
    """The audit date: the given date, else today's date in UTC."""
    if as_of is None:
        return _dt.datetime.now(_dt.timezone.utc).date()
    if isinstance(as_of, str):
        return _dt.date.fromisoformat(as_of)
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    return as_of


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def active_expr(expiry: Column | str, as_of: _dt.date) -> Column:
    """Membership not expired: the expiry date is on or after ``as_of``."""
    e = F.col(expiry) if isinstance(expiry, str) else expiry
    return _false_if_null(e >= F.lit(as_of.isoformat()).cast("date").cast("timestamp_ntz"))


def fact_columns(as_of: _dt.date) -> dict[str, Column]:
    """The eleven facts as never-null boolean columns over a master-report row."""
    return {
        "rewarded": _false_if_null(F.col("num_reward_days") > 0),
        "succeeded": _false_if_null(F.col("referral_status") == SUCCESS),
        "unsettled": _false_if_null(F.col("referral_status").isin(*UNSETTLED)),
        "linked": F.col("effective_transaction_id").isNotNull(),
        "paid": _false_if_null(F.lower(F.col("transaction_status")) == "paid"),
        "new": _false_if_null(F.lower(F.col("transaction_type")) == "new"),
        "after": _false_if_null(F.col("transaction_at") > F.col("referral_at_local")),
        "same_month": same_month("referral_at_local", "transaction_at"),
        "active": active_expr("membership_expired_date", as_of),
        "not_deleted": ~_false_if_null(F.col("is_deleted")),
        "granted": _false_if_null(F.col("is_reward_granted")),
    }


def _f(name: str) -> Column:
    return F.col(name)


def accept_rules() -> dict[str, Column]:
    """A referral that earned its reward properly, or an unsettled one that carries none."""
    earned = None
    for name in ("rewarded", "succeeded", "linked", "paid", "new", "after", "same_month", "active",
                 "not_deleted", "granted"):
        earned = _f(name) if earned is None else earned & _f(name)
    return {
        "earned_reward": earned,
        "no_reward_due": _f("unsettled") & ~_f("rewarded"),
    }


def reject_rules() -> dict[str, Column]:
    """Signs of possible fraud."""
    return {
        "reward_without_success": _f("rewarded") & ~_f("succeeded"),
        "reward_without_transaction": _f("rewarded") & ~_f("linked"),
        "paid_without_reward": ~_f("rewarded") & _f("linked") & _f("paid") & _f("after"),
        "success_without_reward": _f("succeeded") & ~_f("rewarded"),
        "transaction_not_after": _f("linked") & ~_f("after"),
    }


ACCEPT_NAMES = ("earned_reward", "no_reward_due")
REJECT_NAMES = ("reward_without_success", "reward_without_transaction", "paid_without_reward",
                "success_without_reward", "transaction_not_after")
RULE_NAMES = ACCEPT_NAMES + REJECT_NAMES


def verdict_expr() -> Column:
    """Valid when an accept rule holds and no reject rule does (over fact columns)."""
    accept = None
    for c in accept_rules().values():
        accept = c if accept is None else accept | c
    reject = None
    for c in reject_rules().values():
        reject = c if reject is None else reject | c
    return accept & ~reject


def with_facts(master: DataFrame, as_of: _dt.date, facts: tuple[str, ...] = FACTS) -> DataFrame:
    columns = fact_columns(as_of)
    return master.withColumns({f: columns[f] for f in facts})


def inputs_of(facts: tuple[str, ...]) -> set[str]:
    """The master-report columns that the facts are built from, and the referral id."""
    return {"referral_id"}.union(*(FACT_INPUTS[f] for f in facts))


def with_rule_flags(master: DataFrame, as_of: _dt.date) -> DataFrame:
    """Facts, one flag per rule, and ``is_business_logic_valid``."""
    facts = with_facts(master, as_of)
    flags = {**accept_rules(), **reject_rules()}
    return facts.withColumns(flags).withColumn("is_business_logic_valid", verdict_expr())


def with_verdict(master: DataFrame, as_of: _dt.date) -> DataFrame:
    """Add only ``is_business_logic_valid`` (facts computed inline, then dropped)."""
    return with_rule_flags(master, as_of).drop(*FACTS, *RULE_NAMES)
