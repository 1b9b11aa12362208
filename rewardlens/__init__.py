"""rewardlens: clean, profile and audit member-referral extracts with Spark.

The package turns seven raw text extracts of a club-membership referral
programme into typed tables, one wide row per referral, and a report that
marks each referral as valid or possible fraud.  Every step is a lazy Spark
DataFrame built from built-in expressions, so the same code runs on a laptop
and on a cluster.

Layout:
    functions   Column expressions: null tokens, parsers, title case, zones.
    sources     Reading raw extracts and writing tables and CSV files.
    operators   Generic relational steps: ordered dedup, lookups, gap-free
                numbering, profiling, graph labelling, sketches.
    plans       The referral audit composed from the operators.
    streaming   Incremental versions of the cleaning and judging steps.
"""

from rewardlens.session import build_session, use_utc

__all__ = ["build_session", "use_utc"]
