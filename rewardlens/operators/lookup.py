"""Many-to-one lookup joins.

A lookup adds columns of a dimension table to every row of a fact table
through a left outer equi-join.  The dimension must hold at most one row per
key (deduplicate it first), so a lookup never adds or removes a fact row.

Many facts may share a key, such as a busy referrer or a missing transaction.
The lookup therefore joins on the plain key, so that Spark shuffles both sides for
the join and adaptive execution can split the partition of a hot key.  With
``often_null``, facts without a key are dealt out to several tasks, and the row they look
up is sent to each of those.  Facts that
were deduplicated by the very key they look up hold each key once; they join on the
columns that :mod:`rewardlens.operators.dedup` carries, by which both sides are
partitioned already, and neither side moves again.

Join strategy is left to Spark: a dimension whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` is broadcast, anything larger is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.operators.dedup import key_columns, normalized_key

SHARES = 64                    # tasks at most that facts without a key are dealt out to


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           columns: Mapping[str, str] | Sequence[str], null_safe: bool = True, often_null: bool = False) -> DataFrame:
    """Left-join ``dim`` onto ``fact`` where ``fact[fact_key]`` equals ``dim[dim_key]``.

    ``columns`` lists the dimension columns to add, or maps them to new names.
    With ``null_safe`` a null fact key matches a null dimension key, as in a
    dataframe merge; without it null keys match nothing.  Say ``often_null`` when many
    facts may lack the key.
    """
    mapping = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    values = [F.col(src).alias(dst) for src, dst in mapping.items()]
    if not null_safe:
        right = dim.select(F.col(dim_key).alias("__rk"), *values)
        return fact.join(right, fact[fact_key] == right["__rk"], "left").drop("__rk")
    if key_columns(fact_key)[0] not in fact.columns:
        if not often_null:
            right = dim.select(F.col(dim_key).alias("__rk"), *values)
            return fact.join(right, fact[fact_key].eqNullSafe(right["__rk"]), "left").drop("__rk")
        everywhere = F.when(F.col(dim_key).isNull(), F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(F.array(F.lit(0)))
        right = dim.select(F.col(dim_key).alias("__rk"), F.explode(everywhere).alias("__rs"), *values)
        share = F.when(F.col(fact_key).isNull(), F.spark_partition_id() % SHARES).otherwise(F.lit(0))
        left = fact.withColumn("__share", share)
        return left.join(right, left[fact_key].eqNullSafe(right["__rk"]) & (F.col("__share") == F.col("__rs")), "left").drop("__rk", "__rs", "__share")
    dim_fill, dim_null = normalized_key(dim, dim_key)
    fact_fill, fact_null = normalized_key(fact, fact_key)
    right = dim.select(dim_fill.alias("__rk"), dim_null.alias("__rn"), *values)
    cond = (fact_fill == right["__rk"]) & (fact_null == right["__rn"])
    return fact.join(right, cond, "left").drop("__rk", "__rn")
