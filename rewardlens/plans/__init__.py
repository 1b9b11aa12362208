"""The referral audit, composed from the generic operators.

Layers:
    steps       Single conversions applied to raw rows, for inspection.
    cleaning    Bronze to silver: one typed row per key for each table.
    enrich      Lookups that build one wide row per referral.
    rules       The facts, the accept and reject rules, and the verdict.
    report      The numbered, formatted gold report.
    profiling   Bronze and silver profiles and their comparison.
    audits      Data-quality and fraud-signal summaries.
    jobs        End-to-end jobs that write their outputs.
"""
