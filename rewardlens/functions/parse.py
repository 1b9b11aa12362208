"""Parsers from raw text to typed values.

Each parser reads one value on its own and never depends on the session's
ANSI setting: junk gives null, except :func:`strict_integer`, which fails the
job on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, T or space, time, optional fraction (<= 6 digits), optional zone.
_ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_STRICT_INTEGER = r"^-?[0-9]+\z"
# Decimal number text: optional sign, digits, optional fraction, optional exponent.
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_utc(col: Column | str) -> Column:
    """Parse ISO-8601 text to an instant; a value without a zone is read as UTC.

    Invalid calendar dates, day-first dates, bare times, words and numbers
    give null.  Fractions of up to six digits are kept.
    """
    c = _c(col)
    shaped = c.rlike(_ISO_INSTANT)
    zoned = F.when(c.rlike(_ZONE_SUFFIX), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(shaped, zoned.try_cast("timestamp"))


def parse_naive_date(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` naming a real date to midnight as a zone-less time."""
    c = _c(col)
    return F.when(c.rlike(_ISO_DATE), c.try_cast("date")).cast("timestamp_ntz")


def strict_integer(col: Column | str, label: str = "value") -> Column:
    """Cast integer text to bigint; any other non-null value fails the job."""
    c = _c(col)
    parsed = c.try_cast("bigint")
    return (
        F.when(c.isNull(), F.lit(None).cast("bigint"))
        .when(c.rlike(_STRICT_INTEGER) & parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"not an integer in {label}: "), c)).cast("bigint"))
    )


def is_decimal_text(col: Column | str) -> Column:
    """True when text reads as a decimal number (no hex, no words such as inf)."""
    return _c(col).rlike(_DECIMAL_TEXT)


def lenient_integer(col: Column | str) -> Column:
    """Read a whole number written in decimal notation (``2.0`` gives 2); else null."""
    c = F.when(is_decimal_text(col), _c(col))
    part = lambda group: F.regexp_extract(c, r"^([+-]?)([0-9]+)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?", group)
    digits = F.regexp_replace(F.concat(part(2), part(3)), "^0+", "")
    significant = F.regexp_replace(digits, "0+$", "")
    # zeros that follow the significant digits once the point has moved by the exponent; negative: a fraction remains
    power = F.when(part(4) == "", F.lit(0)).otherwise(part(4).try_cast("bigint"))
    zeros = F.length(digits) - F.length(significant) - F.length(part(3)) + power
    written = F.concat(part(1), significant, F.repeat(F.lit("0"), F.least(zeros, F.lit(20)).cast("int")))
    return F.when(significant == "", F.lit(0).cast("bigint")).when(zeros >= 0, written.try_cast("bigint"))


def first_integer(col: Column | str) -> Column:
    """The first run of ASCII digits as a whole number; signs and units are ignored."""
    return F.regexp_substr(_c(col), F.lit("[0-9]+")).try_cast("bigint")


def parse_boolean(col: Column | str) -> Column:
    """``true`` or ``false`` in any letter case; everything else is null."""
    folded = F.lower(_c(col))
    return F.when(folded == "true", F.lit(True)).when(folded == "false", F.lit(False))
