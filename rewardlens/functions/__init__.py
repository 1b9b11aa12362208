"""Column expressions used by the cleaners, lookups and rules."""

from rewardlens.functions.text import (
    CLEANER_NULL_TOKENS,
    READER_NULL_TOKENS,
    null_tokens,
    profile_missing,
    title_case,
)
from rewardlens.functions.parse import (
    first_integer,
    is_decimal_text,
    lenient_integer,
    parse_boolean,
    parse_naive_date,
    parse_utc,
    strict_integer,
)
from rewardlens.functions.timezones import (
    format_timestamp,
    iana_zone,
    month_start,
    same_month,
    to_local_time,
    utc_text,
)

__all__ = [
    "CLEANER_NULL_TOKENS", "READER_NULL_TOKENS", "profile_missing", "title_case",
    "first_integer", "is_decimal_text", "lenient_integer", "parse_boolean", "parse_naive_date",
    "parse_utc", "strict_integer", "format_timestamp", "iana_zone", "month_start", "same_month",
    "to_local_time", "utc_text",
]
