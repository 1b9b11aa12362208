"""Exact medians by group without sorting a group.

Values are counted by their leading bits, which tells in which range of values each
median lies; only the values of that range are counted again, more finely, until a range
holds a single value.  Three passes settle any 64-bit whole number.  Every count is
pre-aggregated before it is shuffled, so a group holding most rows is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.session import checkpoint_dir

SHIFTS = (32, 16, 0)


def exact_medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """``group, median`` (double) of the non-null whole numbers in ``value``; null groups form one.

    The median of an even number of values is the mean of the middle two.
    """
    checkpoint_dir(df.sparkSession)
    rows = df.where(F.col(value).isNotNull()).select(F.col(group).alias("g"), F.col(value).cast("bigint").alias("v")).checkpoint()
    middle = F.array(F.expr("(n + 1) div 2"), F.expr("n div 2 + 1"))
    sought = rows.groupBy("g").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("g").alias("sg"), F.lit(0).cast("bigint").alias("range"), F.posexplode(middle).alias("side", "rank"))
    outer = F.lit(0).cast("bigint")
    for shift in SHIFTS:
        ranges = sought.select("sg", "range").distinct()
        within = rows.join(ranges, F.col("g").eqNullSafe(F.col("sg")) & (outer == F.col("range")), "left_semi")
        counts = within.groupBy("g", outer.alias("outer"), F.shiftright("v", shift).alias("inner")).agg(F.count(F.lit(1)).alias("n"))
        upto = counts.withColumn("upto", F.sum("n").over(Window.partitionBy("g", "outer").orderBy("inner")))
        here = (F.col("g").eqNullSafe(F.col("sg")) & (F.col("outer") == F.col("range"))
                & (F.col("rank") <= F.col("upto")) & (F.col("rank") > F.col("upto") - F.col("n")))
        sought = sought.join(upto, here).select(
            "sg", F.col("inner").alias("range"), "side", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank")).checkpoint()
        outer = F.shiftright("v", shift)
    return sought.groupBy(F.col("sg").alias(group)).agg(F.avg("range").alias("median"))
