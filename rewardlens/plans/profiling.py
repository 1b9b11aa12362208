"""Bronze and silver profiles, and how cleaning changed them.

Bronze profiles read the raw extracts as text (reader tokens null).  Silver
profiles read the cleaned tables with their types and no ``line_no``.  The
narrow queries (nulls, extremes, lengths) use the single-aggregate profile,
whose every column but the distinct count is exact, so they skip the
per-value shuffle the exact distinct count needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.operators.profile import profile_catalog as profile_tables, profile_table as profile_one
from rewardlens.plans.cleaning import load_silver
from rewardlens.session import use_utc
from rewardlens.sources.bronze import ORDER_COLUMN, load_bronze, read_bronze


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_bronze(spark, f"{folder.rstrip('/')}/{name}.parquet")


def bronze_profile(spark: SparkSession, folder: str, approximate: bool = False) -> DataFrame:
    use_utc(spark)
    return profile_tables(load_bronze(spark, folder), approximate=approximate)


def silver_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile_tables(load_silver(spark, folder, keep_order=False))


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and Spark type of every value column of the seven raw extracts."""
    use_utc(spark)
    parts = []
    for name, df in load_bronze(spark, folder).items():
        columns = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"))
            for c in df.columns if c != ORDER_COLUMN
        ])
        total = df.groupBy().agg(F.count(F.lit(1)).alias("total_rows"))
        parts.append(total.select(F.lit(name).alias("table_name"), F.inline(columns), "total_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value counts and percentages per column of the raw referral log."""
    p = profile_one(_raw(spark, folder, "user_referral_logs"), "user_referral_logs", approximate=True)
    return p.select("column_name", "total_rows", "null_count", "null_pct", "populated_pct")


def profile_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct present values per column of the raw member snapshots, counted exactly."""
    p = profile_one(_raw(spark, folder, "user_logs"), "user_logs")
    return p.select("column_name", "distinct_count")


def profile_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Extremes per column of the raw payments, numeric where the whole column is numeric."""
    p = profile_one(_raw(spark, folder, "paid_transactions"), "paid_transactions", approximate=True)
    return p.select("column_name", "min_value", "max_value")


def profile_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Longest present value per column of the raw lead rows."""
    p = profile_one(_raw(spark, folder, "lead_logs"), "lead_logs", approximate=True)
    return p.select("column_name", "max_actual_length")


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """The full eleven-column profile of the raw referral table."""
    return profile_one(_raw(spark, folder, "user_referrals"), "user_referrals")


def profile_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of all seven raw extracts: one row per (table, column)."""
    return bronze_profile(spark, folder)


def approx_profile_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """The raw profile with HyperLogLog++ distinct counts, for very large extracts."""
    return bronze_profile(spark, folder, approximate=True)


def stage_drift(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Bronze and silver statistics side by side per (table, column)."""
    b = bronze.select("table_name", "column_name", F.col("data_type").alias("bronze_type"),
                      F.col("total_rows").alias("bronze_rows"), F.col("null_count").alias("bronze_nulls"),
                      F.col("distinct_count").alias("bronze_distinct"))
    s = silver.select("table_name", "column_name", F.col("data_type").alias("silver_type"),
                      F.col("total_rows").alias("silver_rows"), F.col("null_count").alias("silver_nulls"),
                      F.col("distinct_count").alias("silver_distinct"))
    return b.join(s, ["table_name", "column_name"], "full").select(
        "table_name", "column_name", "bronze_type", "silver_type", "bronze_rows", "silver_rows",
        "bronze_nulls", "silver_nulls", "bronze_distinct", "silver_distinct")


def profile_stage_drift(spark: SparkSession, folder: str) -> DataFrame:
    """What cleaning removed or changed, column by column."""
    return stage_drift(bronze_profile(spark, folder), silver_profile(spark, folder))


def _profile_sql() -> str:
    from rewardlens.plans.silver_sql import SILVER_CTES
    from rewardlens.sources.bronze import RAW_COLUMNS

    integer = "regexp_full_match(v, '[+-]?[0-9]+')"
    decimal = "regexp_full_match(v, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')"

    def plain(x: str) -> str:
        return (f"regexp_replace(regexp_replace(CAST(CAST({x} AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), "
                f"'\\.$', '.0')")

    def extreme(fn: str) -> str:
        return (f"CASE WHEN count(v) = 0 THEN NULL "
                f"WHEN bool_and({integer}) FILTER (WHERE v IS NOT NULL) THEN CAST({fn}(try_cast(v AS HUGEINT)) AS VARCHAR) "
                f"WHEN bool_and({decimal}) FILTER (WHERE v IS NOT NULL) THEN {plain(f'{fn}(try_cast(v AS DOUBLE))')} "
                f"ELSE {fn}(v) END")

    parts = []
    for table, cols in RAW_COLUMNS.items():
        for col in cols:
            parts.append(f"""SELECT '{table}' AS table_name, '{col}' AS column_name, 'string' AS data_type,
  CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_count,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST((20000 * count(*) FILTER (WHERE v IS NULL) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS null_pct,
  CASE WHEN count(*) = 0 THEN 100.0 ELSE (10000 - CAST((20000 * count(*) FILTER (WHERE v IS NULL) + count(*)) // (2 * count(*)) AS DOUBLE)) / 100 END AS populated_pct,
  CAST(count(DISTINCT v) AS BIGINT) AS distinct_count, {extreme('min')} AS min_value, {extreme('max')} AS max_value,
  CAST(coalesce(max(length(v)), 0) AS BIGINT) AS max_actual_length
FROM (SELECT CASE WHEN {col} IS NULL OR lower({col}) = 'null' THEN NULL ELSE {col} END AS v FROM b_{table})""")
    return SILVER_CTES + ", prof AS (" + "\nUNION ALL\n".join(parts) + ")\n"


_PROFILE_PRELUDE = _profile_sql()


def _one(table: str, columns: str) -> str:
    return _PROFILE_PRELUDE + f"SELECT {columns} FROM prof WHERE table_name = '{table}'"


# DuckDB statements of the raw-extract profiles.
PROFILE_CATALOG_SQL = _PROFILE_PRELUDE + "SELECT * FROM prof"
PROFILE_SHAPE_SQL = _PROFILE_PRELUDE + "SELECT table_name, column_name, data_type, total_rows FROM prof"
PROFILE_NULLS_SQL = _one("user_referral_logs", "column_name, total_rows, null_count, null_pct, populated_pct")
PROFILE_DISTINCT_SQL = _one("user_logs", "column_name, distinct_count")
PROFILE_MIN_MAX_SQL = _one("paid_transactions", "column_name, min_value, max_value")
PROFILE_MAX_LENGTH_SQL = _one("lead_logs", "column_name, max_actual_length")
PROFILE_TABLE_SQL = _one("user_referrals", "*")
