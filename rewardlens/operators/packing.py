"""Text in a form that takes less room while rows move between tasks.

Ids, and names and phone numbers that the source system has hashed, are digests
written as 32 hex digits.  Compression hardly shortens those, but their 16 bytes say the
same.  A digest that cleaning has title-cased, as it does names, gets the byte 1 added.
Every other text keeps its own bytes, and one of 16 bytes or more gets the byte 0 added, so
no two texts share a form: packed values can be joined, grouped and compared for equality,
and come back exactly.  They don't sort as their texts do.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from rewardlens.functions.text import title_case

_DIGEST_BYTES = 16
_TITLE_CASED = r"^[0-9]*(?:[A-F][a-f]*(?:[0-9]+|\z))*\z"


def pack(text: Column) -> Column:
    """The packed form of a text; null stays null."""
    data, is_long = text.cast("binary"), F.octet_length(text) == 2 * _DIGEST_BYTES
    return (F.when(is_long & text.rlike(r"^[0-9a-f]+\z"), F.unhex(text))
            .when(is_long & text.rlike(_TITLE_CASED), F.concat(F.unhex(text), F.lit(b"\1")))
            .when(F.octet_length(text) >= _DIGEST_BYTES, F.concat(data, F.lit(b"\0")))
            .otherwise(data))


def unpack(data: Column) -> Column:
    """The text that :func:`pack` was given."""
    size = F.octet_length(data)
    without_mark = F.substring(data, F.lit(1), size - 1)
    return (F.when(size == _DIGEST_BYTES, F.lower(F.hex(data)))
            .when((size == _DIGEST_BYTES + 1) & F.endswith(data, F.lit(b"\1")), title_case(F.lower(F.hex(without_mark))))
            .when(size > _DIGEST_BYTES, without_mark.cast("string"))
            .otherwise(data.cast("string")))


def packed(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """``df`` with its text columns packed, or only those named in ``columns``."""
    chosen = set(df.columns if columns is None else columns)
    return df.select(*[pack(F.col(f.name)).alias(f.name) if f.name in chosen and isinstance(f.dataType, StringType) else F.col(f.name)
                       for f in df.schema.fields])


def unpacked(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """``df`` with its packed columns as text again, or only those named in ``columns``."""
    chosen = set(df.columns if columns is None else columns)
    return df.select(*[unpack(F.col(f.name)).alias(f.name) if f.name in chosen and isinstance(f.dataType, BinaryType) else F.col(f.name)
                       for f in df.schema.fields])
