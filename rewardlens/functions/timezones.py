"""Wall-clock conversions and formatting.

Instants are converted to the wall-clock time a zone shows at that instant
under IANA rules.  A zone that is not an IANA name written exactly gives null
rather than an error.
"""

from __future__ import annotations

import zoneinfo
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# IANA links the JVM does not resolve, mapped to the zone they stand for.
ZONE_ALIASES = {"ROC": "Asia/Taipei"}
# Entries of the tz database that are not zones.
_NOT_ZONES = {"Factory", "localtime"}


@lru_cache(maxsize=1)
def iana_zone_names() -> tuple[str, ...]:
    """All IANA zone names known to this Python installation."""
    return tuple(sorted(zoneinfo.available_timezones() - _NOT_ZONES))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iana_zone(col: Column | str) -> Column:
    """The zone name when it is an exact IANA name, resolved for the JVM; else null."""
    z = _c(col)
    resolved = z
    for alias, target in ZONE_ALIASES.items():
        resolved = F.when(z == alias, F.lit(target)).otherwise(resolved)
    return F.when(z.isin(*iana_zone_names()), resolved)


_EPOCH = "1970-01-01 00:00:00"


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall clock of an instant, whatever the session time zone.

    Built from the instant's microseconds since the epoch, so no session-zone
    conversion (and no daylight-saving ambiguity) is involved.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(ts)), F.lit(_EPOCH).cast("timestamp_ntz"))


def to_local_time(ts: Column | str, zone: Column | str) -> Column:
    """Instant to zone-less wall-clock time in ``zone``; null for a bad or missing zone."""
    z = iana_zone(zone)
    return F.when(z.isNotNull(), F.convert_timezone(F.lit("UTC"), z, utc_wall_clock(ts)))


def format_timestamp(col: Column | str) -> Column:
    """A wall-clock time as ``yyyy-MM-dd HH:mm:ss``, fractions cut off, never rounded.

    The zone-less text of the value is cut after the seconds, so the session
    time zone plays no part.
    """
    return F.substring(_c(col).cast("timestamp_ntz").cast("string"), 1, 19)


def utc_text(col: Column | str) -> Column:
    """An instant as UTC text to the second, whatever the session time zone."""
    return format_timestamp(utc_wall_clock(col))


def month_start(col: Column | str) -> Column:
    """First day of the calendar month of a wall-clock time."""
    return F.trunc(F.to_date(_c(col)), "month")


def same_month(a: Column | str, b: Column | str) -> Column:
    """True when both wall clocks are present and share a calendar year and month."""
    return F.coalesce(month_start(a) == month_start(b), F.lit(False))
