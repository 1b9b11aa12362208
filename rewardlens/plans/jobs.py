"""End-to-end jobs that write their outputs.

Every output is written with ``overwrite``, so a rerun, also after a run that
stopped midway, replaces each output whole.  The full audit keeps the cleaned tables
(with their ``line_no``) cached while it runs and builds everything downstream from them:
the deduplications run once, each silver table is written once, and what a lost executor
held is computed again from the raw extracts.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.operators.dedup import drop_internal, keys_only
from rewardlens.operators.lookup import lookup
from rewardlens.operators.packing import packed, unpacked
from rewardlens.operators.profile import PROFILE_SCHEMA, profile_catalog
from rewardlens.plans.audits import LENIENT_CONVERSIONS, quarantine
from rewardlens.plans.cleaning import SPECS, silver_tables
from rewardlens.plans.report import ID_START, REPORT_SCHEMA, finished_report, report_parts, with_referral_ids
from rewardlens.plans.rules import resolve_as_of
from rewardlens.session import checkpoint_dir, use_utc
from rewardlens.sources.bronze import ORDER_COLUMN, load_bronze, require_raw_schema
from rewardlens.sources.sinks import read_csv_back, write_csv, write_partitioned_csv, write_tables

BRONZE_PROFILE = "data_profiling_report_bronze"
SILVER_PROFILE = "data_profiling_report_silver"
PROFILE_SLICES = "data_profiling_report_bronze_by_table"
SILVER_SLICES = "data_profiling_report_silver_by_table"
REPORT_NAME = "referral_report"
FILE_ROWS = 1 << 17


def _join(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for this run's intermediate files under the shared checkpoint folder."""
    return _join(checkpoint_dir(spark), f"rewardlens-{purpose}-{uuid.uuid4().hex}")


def write_profile(profile: DataFrame, profile_dir: str, name: str) -> DataFrame:
    """Write a profile as one headered CSV and return it read back."""
    path = _join(profile_dir, name)
    write_csv(profile.orderBy("table_name", "column_name"), path, single_file=True)
    return read_csv_back(profile.sparkSession, path, PROFILE_SCHEMA)


def write_profile_slices(profile: DataFrame, profile_dir: str, name: str = PROFILE_SLICES) -> DataFrame:
    """Write one profile slice per table (``table_name=<name>`` folders) and read all back."""
    path = _join(profile_dir, name)
    write_partitioned_csv(profile, path, "table_name")
    schema = ", ".join(f for f in PROFILE_SCHEMA.split(", ") if not f.startswith("table_name "))
    back = read_csv_back(profile.sparkSession, path, schema + ", table_name string")
    return back.select(*[f.split()[0] for f in PROFILE_SCHEMA.split(", ")])


def profile_export_by_table(spark: SparkSession, folder: str, profile_dir: str) -> DataFrame:
    """Write the bronze profile as one slice per table and return the slices read back."""
    use_utc(spark)
    return write_profile_slices(profile_catalog(load_bronze(spark, folder)), profile_dir)


def bronze_profile_job(spark: SparkSession, folder: str, profile_dir: str) -> DataFrame:
    """Profile the raw extracts; write the combined profile and one slice per table."""
    use_utc(spark)
    combined = write_profile(profile_catalog(load_bronze(spark, folder)), profile_dir, BRONZE_PROFILE)
    write_profile_slices(combined, profile_dir)
    return combined


@contextmanager
def cached(tables: Mapping[str, DataFrame]) -> Iterator[dict[str, DataFrame]]:
    """The tables, each kept by the executors once it is computed, until the block ends."""
    kept = {name: df.persist() for name, df in tables.items()}
    try:
        yield kept
    finally:
        for df in kept.values():
            df.unpersist()


def write_silver(silver: Mapping[str, DataFrame], silver_dir: str) -> DataFrame:
    """Write each silver table under its name without ``line_no``; one row per table with its rows."""
    spark = next(iter(silver.values())).sparkSession
    written = write_tables({name: (drop_internal(df).drop(ORDER_COLUMN), _join(silver_dir, name))
                            for name, df in silver.items()})
    parts = [spark.read.parquet(path).groupBy().agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint")) for name, path in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_tables_job(spark: SparkSession, folder: str, silver_dir: str) -> DataFrame:
    """Clean the seven raw extracts, write each under its name, and count what was written."""
    use_utc(spark)
    bronze = load_bronze(spark, folder)
    require_raw_schema(bronze)
    return write_silver(silver_tables(bronze, keep_order=True), silver_dir)


def silver_profile_job(spark: SparkSession, folder: str, profile_dir: str) -> DataFrame:
    """Profile the seven cleaned tables; write the combined profile and one slice per table."""
    use_utc(spark)
    silver = silver_tables(load_bronze(spark, folder), keep_order=False)
    combined = write_profile(profile_catalog(silver), profile_dir, SILVER_PROFILE)
    write_profile_slices(combined, profile_dir, SILVER_SLICES)
    return combined


def write_quarantine(bronze: Mapping[str, DataFrame], quarantine_dir: str) -> DataFrame:
    """Write the unparseable raw values to their own table and return it read back.

    The table is partitioned by raw table and written straight from the scan tasks (no
    shuffle, so one table holding most of the bad values does not land in one task).
    """
    spark = next(iter(bronze.values())).sparkSession
    quarantine(bronze).write.mode("overwrite").partitionBy("table_name").parquet(quarantine_dir)
    schema = "column_name string, line_no bigint, raw_value string, table_name string"
    return spark.read.schema(schema).parquet(quarantine_dir).select("table_name", "column_name", ORDER_COLUMN, "raw_value")


def quarantine_counts(values: DataFrame) -> DataFrame:
    """Bad and distinct bad values of every checked column, zero included."""
    counts = values.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("bad_values"), F.count_distinct("raw_value").alias("distinct_bad_values"))
    checked = values.sparkSession.createDataFrame(
        [(t, c) for t, conversions in LENIENT_CONVERSIONS.items() for c in conversions],
        "table_name string, column_name string")
    return checked.join(counts, ["table_name", "column_name"], "left").select(
        "table_name", "column_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("bad_values", "distinct_bad_values")])


def quarantined_values(spark: SparkSession, folder: str, quarantine_dir: str) -> DataFrame:
    """Write the raw values that cleaning nulls to ``quarantine_dir`` and return them."""
    use_utc(spark)
    bronze = load_bronze(spark, folder)
    require_raw_schema(bronze)
    return write_quarantine(bronze, quarantine_dir)


def quarantine_job(spark: SparkSession, folder: str, quarantine_dir: str) -> DataFrame:
    """Write the raw values that cleaning nulls to ``quarantine_dir``; return counts per table and column."""
    return quarantine_counts(quarantined_values(spark, folder, quarantine_dir))


def write_report(report: DataFrame, report_dir: str, referrals: DataFrame, more: Iterable[DataFrame] = (),
                 finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Write the report as headered CSV in id order; return it read back typed.

    Ids have no gaps, so each row's file follows from its id, and the joins need not run
    once more to find even ranges.  ``referrals`` has at least as many rows as the report.
    ``more`` holds further columns by id.  They are joined in the file's task, where
    ``finish`` then makes report rows of all columns.
    """
    path = _join(report_dir, REPORT_NAME)
    files = max(referrals.count() // FILE_ROWS + 1, 2)      # Spark deals a single part out anew for the joins
    place = ["__file", "referral_details_id"]
    number = F.expr(f"int((referral_details_id - {ID_START}) div {FILE_ROWS})")
    placed = [packed(part).withColumn("__file", number).repartitionById(files, F.col("__file")) for part in (report, *more)]
    rows = reduce(lambda left, right: left.join(right, place, "left"), placed).sortWithinPartitions(*place)
    printed = unpacked(rows.drop("__file"))
    printed = finish(printed) if finish else printed.select(report.columns)
    write_csv(printed, path)
    schema = ", ".join(f for f in REPORT_SCHEMA.split(", ") if f.split()[0] in printed.columns)
    return read_csv_back(report.sparkSession, path, schema)


def export_report(silver: Mapping[str, DataFrame], report_dir: str, as_of: _dt.date) -> DataFrame:
    """Build the report from cached silver tables and write it as :func:`write_report` does."""
    referrals = silver["user_referrals"]
    with cached({"keys": keys_only(with_referral_ids(referrals), "referral_id", "referral_details_id")}) as kept:
        numbered = lookup(referrals, kept["keys"], "referral_id", "referral_id", ["referral_details_id"])
        first, *more = report_parts(ChainMap({"user_referrals": numbered}, silver))
        return write_report(first, report_dir, referrals, more, lambda rows: finished_report(rows, as_of))


def report_csv_export(spark: SparkSession, folder: str, report_dir: str, as_of=None) -> DataFrame:
    """Write the gold report as headered CSV and return what reading it back gives."""
    use_utc(spark)
    with cached(silver_tables(load_bronze(spark, folder), keep_order=True)) as silver:
        return export_report(silver, report_dir, resolve_as_of(as_of))


def referral_audit_job(spark: SparkSession, folder: str, silver_dir: str, report_dir: str,
                       profile_dir: str, save_silver: bool = True, profile: bool = True,
                       quarantine_dir: str | None = None, as_of: _dt.date | str | None = None,
                       fmt: str = "parquet", files: Mapping[str, str] | None = None, multi_line: bool = True) -> DataFrame:
    """Run the whole audit: profile, clean, join, validate, and write the gold report.

    ``as_of`` is resolved once, before any work.  Silver tables are complete
    before the report is written; a non-integer strict id fails the run while
    cleaning, before any report exists.  With ``quarantine_dir`` the raw values
    that cleaning nulls are written there.  Extracts can be headered CSV
    (``fmt="csv"``, ``multi_line`` as in :func:`read_bronze`); ``files`` names those that
    are not ``<table>.<fmt>``.  Optional columns that an extract lacks are left out of all
    outputs.  Returns the report read back.
    """
    use_utc(spark)
    audit_date = resolve_as_of(as_of)
    bronze = load_bronze(spark, folder, fmt, files, multi_line=multi_line)
    require_raw_schema(bronze)
    if profile:
        combined = write_profile(profile_catalog(bronze), profile_dir, BRONZE_PROFILE)
        write_profile_slices(combined, profile_dir, PROFILE_SLICES)
    if quarantine_dir:
        write_quarantine(bronze, quarantine_dir)
    with cached(silver_tables(bronze, keep_order=True)) as silver:
        if save_silver:
            write_silver(silver, silver_dir)
        else:
            for table in silver.values():
                table.count()           # computes every value, so that a junk id stops the run here
        if profile:
            public = {name: drop_internal(df).drop(ORDER_COLUMN) for name, df in silver.items()}
            combined = write_profile(profile_catalog(public), profile_dir, SILVER_PROFILE)
            write_profile_slices(combined, profile_dir, SILVER_SLICES)
        return export_report(silver, report_dir, audit_date)


def erase_members(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Silver tables without the names and phone numbers of deleted members.

    A deleted member's own row loses both, and so does every referral that names the
    member as referee.  Ids, flags and all other values stay, so verdicts don't change.
    """
    users, gone = silver["user_logs"], F.coalesce("is_deleted", F.lit(False)) & F.col("user_id").isNotNull()
    erased = packed(users.where(gone).select("user_id"))
    asked = packed(keys_only(silver["user_referrals"], "referral_id", "referee_id"), ["referee_id"])
    found = asked.join(erased, F.col("referee_id") == F.col("user_id"), "left_semi").withColumn("__erased", F.lit(True))
    referrals = lookup(silver["user_referrals"], found, "referral_id", "referral_id", ["__erased"])
    return {**silver,
            "user_logs": users.withColumns({c: F.when(~gone, F.col(c)) for c in ("name", "phone_number")}),
            "user_referrals": referrals.withColumns(
                {c: F.when(F.col("__erased").isNull(), F.col(c)) for c in ("referee_name", "referee_phone") if c in referrals.columns}).drop("__erased")}


def member_erasure_job(spark: SparkSession, folder: str, silver_dir: str, report_dir: str,
                       as_of: _dt.date | str | None = None) -> DataFrame:
    """Replace the silver tables and the gold report by ones without deleted members' personal data."""
    use_utc(spark)
    audit_date = resolve_as_of(as_of)
    bronze = load_bronze(spark, folder)
    require_raw_schema(bronze)
    with cached(silver_tables(bronze, keep_order=True)) as clean, cached(erase_members(clean)) as silver:
        write_silver(silver, silver_dir)
        return export_report(silver, report_dir, audit_date)


def _jobs_sql() -> dict[str, str]:
    from rewardlens.plans.cleaning import CLEAN_PAID_TRANSACTIONS_SQL, CLEAN_USER_REFERRALS_SQL
    from rewardlens.plans.enrich import LATEST_LOG_PER_REFERRAL_SQL
    from rewardlens.plans.profiling import PROFILE_CATALOG_SQL
    from rewardlens.plans.report import REFERRAL_REPORT_SQL, VALIDATE_REFERRALS_SQL
    from rewardlens.plans.silver_sql import with_silver

    written = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM s_{name}" for name in SPECS)
    return {
        "bronze_profile_job": PROFILE_CATALOG_SQL,
        "profile_export_by_table": PROFILE_CATALOG_SQL,
        "silver_tables_job": with_silver(written),
        "report_csv_export": REFERRAL_REPORT_SQL,
        "referral_audit_job": REFERRAL_REPORT_SQL,
        "latest_log_stream": LATEST_LOG_PER_REFERRAL_SQL,
        "paid_transactions_stream": CLEAN_PAID_TRANSACTIONS_SQL,
        "referral_verdict_stream": VALIDATE_REFERRALS_SQL,
        "silver_referrals_upsert": CLEAN_USER_REFERRALS_SQL,
        "report_upsert_by_referral": REFERRAL_REPORT_SQL,
    }


# DuckDB statements of the jobs, streams and merges: each ends equal to a batch query.
JOBS_SQL = _jobs_sql()


__all__ = [
    "BRONZE_PROFILE", "SILVER_PROFILE", "SPECS", "bronze_profile_job",
    "profile_export_by_table", "quarantine_job", "referral_audit_job", "report_csv_export", "silver_profile_job", "silver_tables_job",
]
