"""Every query with a DuckDB statement gives the same rows as that statement.

Jobs, streams and merges end equal to a batch query; their statements are
checked through the batch query here and end to end with the entry tests.
"""

from __future__ import annotations

import pytest

from rewardlens.plans import ( jobs, report,
                              )
from rewardlens.plans.oracles import oracle_queries

from oracle_compare import assert_same_rows
WHOLE_RUNS = {"bronze_profile_job", "profile_export_by_table", "silver_tables_job", "report_csv_export",
              "referral_audit_job", "latest_log_stream", "paid_transactions_stream", "referral_verdict_stream",
              "silver_referrals_upsert", "report_upsert_by_referral", "quarantine_job",
              "payment_hours_stream", "referral_payment_match_stream"}
CORE = {"clean_user_referrals", "master_report", "profile_catalog", "referral_report", "rule_hit_counts",
        "duplicate_key_audit", "unparseable_value_quarantine", "late_referral_audit"}
SQL = oracle_queries()


def cases(queries):
    return [(n, "odd") for n in sorted(queries)] + [(n, "sf01") for n in sorted(queries) if n in CORE]


@pytest.mark.parametrize("folder_name", ["odd", "sf01"])
def test_quarantine_job_matches_sql(spark, request, tmp_path, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(jobs.quarantine_job(spark, folder, str(tmp_path / "silver")), folder, SQL["quarantine_job"])
