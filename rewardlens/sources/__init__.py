"""Reading raw extracts and writing tables."""

from rewardlens.sources.bronze import (
    RAW_COLUMNS,
    TABLE_NAMES,
    catalog_summary,
    check_raw_schema,
    load_bronze,
    read_bronze,
    require_raw_schema,
)

__all__ = [
    "RAW_COLUMNS", "TABLE_NAMES", "catalog_summary", "check_raw_schema", "load_bronze",
    "read_bronze", "require_raw_schema",
]
