"""Which columns refer to which others, found from the values alone.

Every present value is gathered once with the set of columns that hold it.  The few
distinct sets are counted, and each set adds its count to all of its column pairs, so no
pair of columns is ever joined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.functions import profile_missing
from rewardlens.session import use_utc
from rewardlens.sources.bronze import ORDER_COLUMN, RAW_COLUMNS, load_bronze


def column_overlaps(tables: Mapping[str, DataFrame], exclude: tuple[str, ...] = (ORDER_COLUMN,)) -> DataFrame:
    """One row per ordered pair of columns that share a value, with how much of the first the second covers."""
    columns = [(name, c) for name, df in tables.items() for c in df.columns if c not in exclude]
    cells = None
    for name, df in tables.items():
        found = df.select(F.inline(F.array(*[
            F.struct(F.lit(k).alias("column"), F.col(c).cast("string").alias("value")) for k, (t, c) in enumerate(columns) if t == name])))
        cells = found if cells is None else cells.union(found)
    holders = cells.where(~profile_missing("value")).groupBy("value").agg(F.sort_array(F.collect_set("column")).alias("columns"))
    sets = holders.groupBy("columns").agg(F.count(F.lit(1)).alias("n"))
    pairs = (sets.withColumn("a", F.explode("columns")).withColumn("b", F.explode("columns")).groupBy("a", "b").agg(F.sum("n").alias("matched")))
    sizes = pairs.where("a = b").select("a", F.col("matched").alias("size"))
    name = lambda part, key: F.array(*[F.lit(c[part]) for c in columns])[F.col(key)]
    return pairs.where("a <> b").join(sizes, "a").select(
        name(0, "a").alias("table_name"), name(1, "a").alias("column_name"), name(0, "b").alias("target_table"), name(1, "b").alias("target_column"),
        F.col("size").alias("distinct_values"), F.col("matched").alias("matched_values"), (F.col("matched") / F.col("size")).alias("coverage"))


def reference_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the raw extracts refer to which others, with no pair named beforehand."""
    use_utc(spark)
    return column_overlaps(load_bronze(spark, folder))


def _reference_sql() -> str:
    from rewardlens.plans.silver_sql import with_silver

    cells = " UNION ".join(f"SELECT '{t}' AS t, '{c}' AS c, {c} AS v FROM b_{t} WHERE lower({c}) <> 'null'" for t, cs in RAW_COLUMNS.items() for c in cs)
    return with_silver(f""", cells AS ({cells}), sizes AS (SELECT t, c, count(*) AS n FROM cells GROUP BY ALL)
SELECT a.t AS table_name, a.c AS column_name, b.t AS target_table, b.c AS target_column, any_value(s.n) AS distinct_values,
  count(*) AS matched_values, count(*) / any_value(s.n) AS coverage
FROM cells a JOIN cells b ON a.v = b.v AND (a.t, a.c) <> (b.t, b.c) JOIN sizes s ON s.t = a.t AND s.c = a.c
GROUP BY a.t, a.c, b.t, b.c""")


# DuckDB statement: the columns' values joined with each other.
REFERENCE_DISCOVERY_SQL = _reference_sql()
