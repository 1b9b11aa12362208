"""The bronze layer: the seven raw extracts, every value column as text.

A raw table carries its value columns as strings plus ``line_no``, a bigint
that increases in extract order.  "First row" anywhere in the audit means the
row with the smallest ``line_no``.  Extracts can come as Parquet (one file or
folder per table, ``line_no`` included) or as headered CSV, in which case the
reader numbers the rows itself in file order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rewardlens.functions.text import READER_NULL_TOKENS, null_tokens

ORDER_COLUMN = "line_no"

# Value columns of each extract, in extract order.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "user_referrals": (
        "referral_at", "referral_id", "referee_id", "referee_name", "referee_phone",
        "referral_reward_id", "referral_source", "referrer_id", "transaction_id", "updated_at",
        "user_referral_status_id",
    ),
    "user_referral_logs": (
        "id", "user_referral_id", "source_transaction_id", "created_at", "is_reward_granted",
    ),
    "user_logs": (
        "id", "user_id", "name", "phone_number", "homeclub", "timezone_homeclub",
        "membership_expired_date", "is_deleted",
    ),
    "paid_transactions": (
        "transaction_id", "transaction_status", "transaction_at", "transaction_location",
        "timezone_transaction", "transaction_type",
    ),
    "lead_logs": (
        "id", "lead_id", "source_category", "created_at", "preferred_location",
        "timezone_location", "current_status",
    ),
    "referral_rewards": ("id", "reward_value", "created_at", "reward_type"),
    "user_referral_statuses": ("id", "description", "created_at"),
}
TABLE_NAMES: tuple[str, ...] = tuple(RAW_COLUMNS)

# Value columns the audit can do without: an extract that lacks one gives tables, profiles and a report without it.
OPTIONAL_COLUMNS: dict[str, frozenset[str]] = {
    "user_referrals": frozenset({"referee_phone"}),
    "lead_logs": frozenset({"created_at", "preferred_location", "timezone_location"}),
    "referral_rewards": frozenset({"created_at"}),
    "user_referral_statuses": frozenset({"created_at"}),
}


def apply_reader_tokens(df: DataFrame) -> DataFrame:
    """Null every text cell that equals one of the reader's missing-value tokens."""
    cols = [
        null_tokens(F.col(f.name), READER_NULL_TOKENS).alias(f.name)
        if isinstance(f.dataType, StringType) and f.name != ORDER_COLUMN else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def _numbered(df: DataFrame) -> DataFrame:
    """Number rows by file name, then by row within the file, with gaps.

    Spark reads files whole or in blocks, large ones first, so the block's place among the
    sorted names and starts goes above the running row id.
    """
    block = [F.col("_metadata.file_path").alias("__file"), F.col("_metadata.file_block_start").alias("__start")]
    order = Window.orderBy("__file", "__start")
    places = df.select(*block).distinct().withColumn("__place", F.row_number().over(order).cast("bigint"))   # a row per block
    rows = df.select("*", *block, F.monotonically_increasing_id().alias("__row"))
    row = F.col("__row").bitwiseAND(F.lit((1 << 33) - 1))
    return (rows.join(F.broadcast(places), ["__file", "__start"])
            .withColumn(ORDER_COLUMN, F.shiftleft("__place", 33) + row).drop("__file", "__start", "__place", "__row"))


def read_bronze(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Read one raw extract as text, turning the reader's missing-value tokens into nulls.

    Parquet input must carry ``line_no``.  CSV input is read with a header,
    quotes doubled inside quoted fields and no trimming; its rows are numbered by file
    name, then by row within the file.  Values may hold line breaks, so one task reads a
    whole file; without ``multi_line`` they may not, and several tasks share a large file.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        df = (
            spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", None).option("emptyValue", "").option("enforceSchema", False)
            .option("inferSchema", False).csv(path)
        )
        if ORDER_COLUMN not in df.columns:
            df = _numbered(df)
    else:
        raise ValueError(f"unknown raw format: {fmt}")
    return apply_reader_tokens(df)


def _table_path(folder: str, name: str, fmt: str, files: Mapping[str, str] | None) -> str:
    if files and name in files:
        return f"{folder.rstrip('/')}/{files[name]}"
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def load_bronze(spark: SparkSession, folder: str, fmt: str = "parquet",
                files: Mapping[str, str] | None = None,
                names: tuple[str, ...] = TABLE_NAMES, multi_line: bool = True) -> dict[str, DataFrame]:
    """Load the raw extracts of ``folder`` under their catalogue names.

    A missing table fails the load at once (the reader resolves each path).
    ``files`` maps a table name to its file name when it is not ``<name>.<fmt>``.
    """
    return {name: read_bronze(spark, _table_path(folder, name, fmt, files), fmt, multi_line) for name in names}


def catalog_summary(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """One row per loaded table: its name, all its rows and its value-column count."""
    tables = load_bronze(spark, folder, fmt)
    parts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.lit(len([c for c in df.columns if c != ORDER_COLUMN])).cast("bigint").alias("value_columns"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_raw_schema(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """One row per expected value column: whether the raw table carries it (case counts)."""
    rows = []
    for name in TABLE_NAMES:
        present = set(spark.read.parquet(_table_path(folder, name, fmt, None)).columns) \
            if fmt == "parquet" else set(read_bronze(spark, _table_path(folder, name, fmt, None), fmt).columns)
        for pos, col in enumerate(RAW_COLUMNS[name], start=1):
            rows.append((name, col, pos, col in present))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position bigint, present boolean")


class MissingColumnsError(ValueError):
    """A raw extract lacks columns its cleaner needs."""


def require_raw_schema(tables: Mapping[str, DataFrame]) -> None:
    """Stop before cleaning when any raw table lacks a column that isn't optional."""
    missing = [
        f"{name}.{col}" for name, df in tables.items()
        for col in RAW_COLUMNS.get(name, ()) if col not in df.columns and col not in OPTIONAL_COLUMNS.get(name, ())
    ]
    if missing:
        raise MissingColumnsError("raw extracts lack required columns: " + ", ".join(missing))
