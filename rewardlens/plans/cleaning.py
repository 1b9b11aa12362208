"""Bronze to silver: type each raw table and keep one row per key.

Each cleaner reads its table as the bronze reader gives it (reader tokens
already null), converts the listed columns, and keeps the first row per key
in extract order.  Internally the kept row's ``line_no`` travels with the
table, because later steps order by it (first lead row, report numbering);
the public silver tables drop it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.functions import (
    first_integer,
    lenient_integer,
    parse_boolean,
    parse_naive_date,
    parse_utc,
    strict_integer,
    title_case,
    to_local_time,
)
from rewardlens.operators.dedup import dedup_first, drop_internal
from rewardlens.session import use_utc
from rewardlens.sources.bronze import OPTIONAL_COLUMNS, ORDER_COLUMN, RAW_COLUMNS, load_bronze, read_bronze


@dataclass(frozen=True)
class TableSpec:
    """How one raw table becomes a silver table."""

    name: str
    key: str
    conversions: Mapping[str, Callable[[str], Column]]
    added: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    @property
    def columns(self) -> tuple[str, ...]:
        return RAW_COLUMNS[self.name] + tuple(self.added)


def _strict(label: str) -> Callable[[str], Column]:
    return lambda c: strict_integer(c, label)


SPECS: dict[str, TableSpec] = {
    "user_referrals": TableSpec(
        "user_referrals", "referral_id",
        {
            "referral_at": parse_utc,
            "updated_at": parse_utc,
            "user_referral_status_id": _strict("user_referrals.user_referral_status_id"),
            "referral_reward_id": lenient_integer,
            "referee_name": title_case,
        },
    ),
    "user_referral_logs": TableSpec(
        "user_referral_logs", "id",
        {
            "id": _strict("user_referral_logs.id"),
            "created_at": parse_utc,
            "is_reward_granted": parse_boolean,
        },
    ),
    "user_logs": TableSpec(
        "user_logs", "user_id",
        {
            "id": _strict("user_logs.id"),
            "membership_expired_date": parse_naive_date,
            "is_deleted": parse_boolean,
        },
    ),
    "paid_transactions": TableSpec(
        "paid_transactions", "transaction_id",
        {
            "transaction_at": parse_utc,
            "transaction_status": title_case,
            "transaction_type": title_case,
        },
        {"transaction_at_local": lambda: to_local_time("transaction_at", "timezone_transaction")},
    ),
    "lead_logs": TableSpec(
        "lead_logs", "id",
        {
            "id": _strict("lead_logs.id"),
            "created_at": parse_utc,
            "source_category": title_case,
            "current_status": title_case,
        },
    ),
    "referral_rewards": TableSpec(
        "referral_rewards", "id",
        {
            "id": _strict("referral_rewards.id"),
            "reward_value": first_integer,
            "created_at": parse_utc,
            "reward_type": lenient_integer,
        },
    ),
    "user_referral_statuses": TableSpec(
        "user_referral_statuses", "id",
        {"id": _strict("user_referral_statuses.id"), "created_at": parse_utc},
    ),
}


def convert(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply a spec's conversions to every raw row (no dedup); ``line_no`` kept.

    Optional columns that ``raw`` lacks are left out.
    """
    absent = OPTIONAL_COLUMNS.get(spec.name, frozenset()).difference(raw.columns)
    cols = [
        spec.conversions[c](c).alias(c) if c in spec.conversions else F.col(c)
        for c in RAW_COLUMNS[spec.name] if c not in absent
    ]
    typed = raw.select(*cols, F.col(ORDER_COLUMN))
    for name, make in spec.added.items():
        typed = typed.withColumn(name, make())
    return typed.select(*[c for c in spec.columns if c not in absent], ORDER_COLUMN)


def clean_table(raw: DataFrame, spec: TableSpec, keep_order: bool = True) -> DataFrame:
    """Typed rows of ``raw``, one per key, each the key's first row in extract order.

    With ``keep_order`` the frame keeps ``line_no`` and the carried key
    columns used by later lookups; without it, it is the public silver table.
    """
    out = dedup_first(convert(raw, spec), spec.key, ORDER_COLUMN)
    return out if keep_order else drop_internal(out).drop(ORDER_COLUMN)


def silver_tables(bronze: Mapping[str, DataFrame], keep_order: bool = True) -> dict[str, DataFrame]:
    """Clean every table of a bronze catalogue."""
    return {name: clean_table(bronze[name], SPECS[name], keep_order) for name in SPECS if name in bronze}


class SilverTables(Mapping):
    """The cleaned tables of a folder by name; a raw extract is opened when its table is first asked for."""

    def __init__(self, spark: SparkSession, folder: str, keep_order: bool = True, fmt: str = "parquet"):
        self._source, self._keep_order, self._tables = (spark, folder, fmt), keep_order, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            spark, folder, fmt = self._source
            raw = load_bronze(spark, folder, fmt, names=(name,))[name]
            self._tables[name] = clean_table(raw, SPECS[name], self._keep_order)
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SPECS)

    def __len__(self) -> int:
        return len(SPECS)


def load_silver(spark: SparkSession, folder: str, keep_order: bool = True, fmt: str = "parquet") -> Mapping[str, DataFrame]:
    """The cleaned tables of ``folder``; a query opens only the extracts that it uses."""
    use_utc(spark)
    return SilverTables(spark, folder, keep_order, fmt)


def _clean_one(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return clean_table(read_bronze(spark, f"{folder.rstrip('/')}/{name}.parquet"), SPECS[name], keep_order=False)


def clean_user_referrals(spark: SparkSession, folder: str) -> DataFrame:
    """Typed referrals, one per referral_id, each from its first row."""
    return _clean_one(spark, folder, "user_referrals")


def clean_user_referral_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed referral log rows, one per log id, each from its first row."""
    return _clean_one(spark, folder, "user_referral_logs")


def clean_user_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's first snapshot in extract order, typed."""
    return _clean_one(spark, folder, "user_logs")


def clean_paid_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed payments with their local wall-clock time, one per transaction_id."""
    return _clean_one(spark, folder, "paid_transactions")


def clean_lead_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lead rows with title-cased category and status, one per lead log id."""
    return _clean_one(spark, folder, "lead_logs")


def clean_referral_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """The reward catalogue with reward length in whole days, one row per id."""
    return _clean_one(spark, folder, "referral_rewards")


def clean_user_referral_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """The status catalogue, one row per id, descriptions unchanged."""
    return _clean_one(spark, folder, "user_referral_statuses")


def _silver_sql(name: str) -> str:
    from rewardlens.plans.silver_sql import silver_select

    return silver_select(name)


# DuckDB statements of the cleaners.
CLEAN_USER_REFERRALS_SQL = _silver_sql("user_referrals")
CLEAN_USER_REFERRAL_LOGS_SQL = _silver_sql("user_referral_logs")
CLEAN_USER_LOGS_SQL = _silver_sql("user_logs")
CLEAN_PAID_TRANSACTIONS_SQL = _silver_sql("paid_transactions")
CLEAN_LEAD_LOGS_SQL = _silver_sql("lead_logs")
CLEAN_REFERRAL_REWARDS_SQL = _silver_sql("referral_rewards")
CLEAN_USER_REFERRAL_STATUSES_SQL = _silver_sql("user_referral_statuses")
