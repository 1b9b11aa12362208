"""Ordered deduplication.

``dropDuplicates`` keeps an arbitrary row; these keep a defined one.  Both are
a ``row_number`` window filtered to 1, which Spark plans with a partial
per-key limit *before* the shuffle, so a key holding a third of all rows
still ships at most one row per input partition.

Null keys form one group.  To make that exact and cheap, each key is carried
through the window as two columns, ``__nk_<key>`` (the key with nulls filled
by the type's default) and ``__nn_<key>`` (whether it was null); the key is
rebuilt from them afterwards.  Two tables deduplicated by the same key can join on
these columns, by which both are partitioned already, without another shuffle.

Text moves packed (see :mod:`rewardlens.operators.packing`), and ``__nk_<key>`` of a
text key stays packed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType

from rewardlens.operators.packing import pack, packed, unpack, unpacked

_RANK = "__rank"
INTERNAL_PREFIXES = ("__nk_", "__nn_")


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def key_columns(key: str) -> tuple[str, str]:
    """Names of the filled-key and is-null columns carried for ``key``."""
    return f"__nk_{key}", f"__nn_{key}"


def fill_default(dtype: DataType) -> Column:
    if isinstance(dtype, BinaryType):
        return F.lit(b"")
    return F.lit("") if isinstance(dtype, StringType) else F.lit(0).cast(dtype)


def normalized_key(df: DataFrame, key: str) -> tuple[Column, Column]:
    """(filled key, is-null flag) for ``key``: the carried columns when present, else computed."""
    nk, nn = key_columns(key)
    if nk in df.columns and nn in df.columns:
        return F.col(nk), F.col(nn)
    c, dtype = F.col(key), df.schema[key].dataType
    filled = F.coalesce(c, fill_default(dtype))
    return pack(filled) if isinstance(dtype, StringType) else filled, c.isNull()


def keys_only(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """The key of a deduplicated table, as it is carried when it is, beside only ``columns``.

    Work on these narrow rows can be looked up by the full rows, which then need not move for it.
    """
    carried = [c for c in key_columns(key) if c in df.columns]
    return df.select(*(carried or [key]), *columns)


def drop_internal(df: DataFrame) -> DataFrame:
    """Drop the carried key columns."""
    return df.drop(*[c for c in df.columns if c.startswith(INTERNAL_PREFIXES)])


def top_one(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``; null keys form one group."""
    keys = _cols(keys)
    carried = []
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    d = df
    for k in keys:
        nk, nn = key_columns(k)
        fill, isnull = normalized_key(df, k)
        d = d.withColumns({nk: fill, nn: isnull}).drop(k)
        carried += [nk, nn]
    w = Window.partitionBy(*carried).orderBy(*order)
    d = packed(d, texts).withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
    d = unpacked(d, texts)
    found = {k: unpack(F.col(key_columns(k)[0])) if k in texts else F.col(key_columns(k)[0]) for k in keys}
    d = d.withColumns({k: F.when(~F.col(key_columns(k)[1]), value) for k, value in found.items()})
    others = [c for c in df.columns if c not in carried]
    return d.select(*others, *carried)


def dedup_first(df: DataFrame, keys: str | Sequence[str], order_col: str = "line_no") -> DataFrame:
    """Keep each key's row with the smallest ``order_col`` (the first in extract order)."""
    return top_one(df, keys, [F.col(order_col).asc()])


def latest_per_key(df: DataFrame, key: str | Sequence[str], time_col: str,
                   order_col: str = "line_no") -> DataFrame:
    """Keep each key's row with the greatest ``time_col``.

    A null time counts as later than every time; ties go to the larger ``order_col``.
    """
    return top_one(df, key, [F.col(time_col).desc_nulls_first(), F.col(order_col).desc()])
