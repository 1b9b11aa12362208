"""Reference SQL for DuckDB, collected by query name.

Each statement runs over the seven raw tables registered as DuckDB views
under their names, and states what the query of the same name returns
(for the audit date 2024-07-01 where one matters).  The statements live
beside the query code as ``*_SQL`` constants.
"""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    from rewardlens.plans import (audits, behaviour, cleaning, enrich, identity, jobs, network, payments, profiling, references, report,
                                  summaries)
    from rewardlens.streaming import hours, matches

    out = {
        "clean_user_referrals": cleaning.CLEAN_USER_REFERRALS_SQL,
        "clean_user_referral_logs": cleaning.CLEAN_USER_REFERRAL_LOGS_SQL,
        "clean_user_logs": cleaning.CLEAN_USER_LOGS_SQL,
        "clean_paid_transactions": cleaning.CLEAN_PAID_TRANSACTIONS_SQL,
        "clean_lead_logs": cleaning.CLEAN_LEAD_LOGS_SQL,
        "clean_referral_rewards": cleaning.CLEAN_REFERRAL_REWARDS_SQL,
        "clean_user_referral_statuses": cleaning.CLEAN_USER_REFERRAL_STATUSES_SQL,
        "master_report": enrich.MASTER_REPORT_SQL,
        "first_lead_row": enrich.FIRST_LEAD_ROW_SQL,
        "latest_log_per_referral": enrich.LATEST_LOG_PER_REFERRAL_SQL,
        "same_month_check": enrich.SAME_MONTH_CHECK_SQL,
        "localize_referrals": enrich.LOCALIZE_REFERRALS_SQL,
        "transaction_lookup": enrich.TRANSACTION_LOOKUP_SQL,
        "referrer_lookup": enrich.REFERRER_LOOKUP_SQL,
        "source_category": enrich.SOURCE_CATEGORY_SQL,
        "referral_report": report.REFERRAL_REPORT_SQL,
        "referral_facts": report.REFERRAL_FACTS_SQL,
        "validate_referrals": report.VALIDATE_REFERRALS_SQL,
        "referral_rule_flags": report.REFERRAL_RULE_FLAGS_SQL,
        "rule_hit_counts": report.RULE_HIT_COUNTS_SQL,
        "report_sequence_ids": report.REPORT_SEQUENCE_IDS_SQL,
        "profile_catalog": profiling.PROFILE_CATALOG_SQL,
        "profile_shape": profiling.PROFILE_SHAPE_SQL,
        "profile_nulls": profiling.PROFILE_NULLS_SQL,
        "profile_distinct": profiling.PROFILE_DISTINCT_SQL,
        "profile_min_max": profiling.PROFILE_MIN_MAX_SQL,
        "profile_max_length": profiling.PROFILE_MAX_LENGTH_SQL,
        "profile_table": profiling.PROFILE_TABLE_SQL,
        "lead_category_lookup": enrich.LEAD_CATEGORY_LOOKUP_SQL,
        "latest_log_lookup": enrich.LATEST_LOG_LOOKUP_SQL,
        "status_lookup": enrich.STATUS_LOOKUP_SQL,
        "reward_lookup": enrich.REWARD_LOOKUP_SQL,
        "effective_transaction_id": enrich.EFFECTIVE_TRANSACTION_ID_SQL,
        "referrer_zone_lookup": enrich.REFERRER_ZONE_LOOKUP_SQL,
        "format_report_times": report.FORMAT_REPORT_TIMES_SQL,
        "member_identity_groups": identity.MEMBER_IDENTITY_GROUPS_SQL,
        "referral_downline": network.REFERRAL_DOWNLINE_SQL,
        "reference_discovery": references.REFERENCE_DISCOVERY_SQL,
        "reward_state_at_payment": payments.REWARD_STATE_AT_PAYMENT_SQL,
        "reward_clawback_audit": payments.REWARD_CLAWBACK_AUDIT_SQL,
        "referral_payment_cohorts": payments.REFERRAL_PAYMENT_COHORTS_SQL,
        "log_activity_bursts": behaviour.LOG_ACTIVITY_BURSTS_SQL,
        "verdict_subtotals": summaries.VERDICT_SUBTOTALS_SQL,
        "verdict_lapse_dates": summaries.VERDICT_LAPSE_DATES_SQL,
        "payment_hours_stream": hours.PAYMENT_HOURS_SQL,
        "referral_payment_match_stream": matches.MATCHES_SQL,
    }
    out.update(report.RULE_ROWS_SQL)
    out.update(audits.AUDITS_SQL)
    out.update(jobs.JOBS_SQL)
    return out
