"""DuckDB statement of the bronze and silver layers, used as an independent check.

``SILVER_CTES`` is a ``WITH`` prelude over the seven raw tables (registered as
views under their names).  It defines ``b_<table>`` (bronze: reader tokens
null) and ``s_<table>`` (silver: typed, first row per key, ``line_no`` kept),
plus ``zones`` (the IANA zone names) and ``master`` (one wide row per
referral).  Query statements append a final ``SELECT`` to it.
"""

from __future__ import annotations

from rewardlens.functions.text import READER_NULL_TOKENS
from rewardlens.functions.timezones import iana_zone_names
from rewardlens.sources.bronze import RAW_COLUMNS


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_TOKENS = ", ".join(_q(t) for t in READER_NULL_TOKENS)
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?"


def _bronze(name: str) -> str:
    cols = ", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in RAW_COLUMNS[name])
    return f"b_{name} AS (SELECT {cols}, line_no FROM {name})"


def utc(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{_ISO}') THEN timezone('UTC', try_cast(CASE WHEN "
            f"regexp_matches({c}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {c} ELSE {c} || 'Z' END AS TIMESTAMPTZ)) END")


def title(c: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({c}, '[{_CASED}]+|[^{_CASED}]+'), "
            f"lambda t: CASE WHEN regexp_matches(t, '^[{_CASED}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '')")


def strict(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN regexp_full_match({c}, '-?[0-9]+') THEN CAST({c} AS BIGINT) "
            f"ELSE error('not an integer: ' || {c}) END")


def lenient(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?') "
            f"AND try_cast({c} AS DOUBLE) = floor(try_cast({c} AS DOUBLE)) "
            f"THEN try_cast(try_cast({c} AS DECIMAL(38,18)) AS BIGINT) END")


def boolean(c: str) -> str:
    return f"CASE lower({c}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def naive_date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_cast({c} AS DATE) AS TIMESTAMP) END"


def local(ts: str, zone: str) -> str:
    return f"CASE WHEN {zone} IN (SELECT name FROM zones) THEN timezone({zone}, CAST({ts} AS TIMESTAMP) AT TIME ZONE 'UTC') END"


_ZONES = ", ".join(f"({_q(z)})" for z in iana_zone_names())

SILVER_CTES = "WITH\n" + ",\n".join([
    f"zones(name) AS (VALUES {_ZONES})",
    *[_bronze(n) for n in RAW_COLUMNS],
    f"""t_user_referrals AS (SELECT {utc('referral_at')} AS referral_at, referral_id, referee_id,
        {title('referee_name')} AS referee_name, referee_phone, {lenient('referral_reward_id')} AS referral_reward_id,
        referral_source, referrer_id, transaction_id, {utc('updated_at')} AS updated_at,
        {strict('user_referral_status_id')} AS user_referral_status_id, line_no FROM b_user_referrals)""",
    "s_user_referrals AS (SELECT * FROM t_user_referrals QUALIFY row_number() OVER (PARTITION BY referral_id ORDER BY line_no) = 1)",
    f"""t_user_referral_logs AS (SELECT {strict('id')} AS id, user_referral_id, source_transaction_id,
        {utc('created_at')} AS created_at, {boolean('is_reward_granted')} AS is_reward_granted, line_no
        FROM b_user_referral_logs)""",
    "s_user_referral_logs AS (SELECT * FROM t_user_referral_logs QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1)",
    f"""t_user_logs AS (SELECT {strict('id')} AS id, user_id, name, phone_number, homeclub, timezone_homeclub,
        {naive_date('membership_expired_date')} AS membership_expired_date, {boolean('is_deleted')} AS is_deleted,
        line_no FROM b_user_logs)""",
    "s_user_logs AS (SELECT * FROM t_user_logs QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no) = 1)",
    f"""t_paid_transactions AS (SELECT transaction_id, {title('transaction_status')} AS transaction_status,
        {utc('transaction_at')} AS transaction_at, transaction_location, timezone_transaction,
        {title('transaction_type')} AS transaction_type, line_no FROM b_paid_transactions)""",
    f"""s_paid_transactions AS (SELECT transaction_id, transaction_status, transaction_at, transaction_location,
        timezone_transaction, transaction_type, {local('transaction_at', 'timezone_transaction')} AS transaction_at_local,
        line_no FROM t_paid_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no) = 1)""",
    f"""t_lead_logs AS (SELECT {strict('id')} AS id, lead_id, {title('source_category')} AS source_category,
        {utc('created_at')} AS created_at, preferred_location, timezone_location,
        {title('current_status')} AS current_status, line_no FROM b_lead_logs)""",
    "s_lead_logs AS (SELECT * FROM t_lead_logs QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1)",
    f"""t_referral_rewards AS (SELECT {strict('id')} AS id,
        try_cast(nullif(regexp_extract(reward_value, '[0-9]+'), '') AS BIGINT) AS reward_value,
        {utc('created_at')} AS created_at, {lenient('reward_type')} AS reward_type, line_no FROM b_referral_rewards)""",
    "s_referral_rewards AS (SELECT * FROM t_referral_rewards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1)",
    f"""t_user_referral_statuses AS (SELECT {strict('id')} AS id, description, {utc('created_at')} AS created_at,
        line_no FROM b_user_referral_statuses)""",
    "s_user_referral_statuses AS (SELECT * FROM t_user_referral_statuses QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1)",
    """latest AS (SELECT * FROM s_user_referral_logs QUALIFY row_number() OVER (
        PARTITION BY user_referral_id ORDER BY created_at DESC NULLS FIRST, line_no DESC) = 1)""",
    "first_lead AS (SELECT * FROM s_lead_logs QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY line_no) = 1)",
    f"""master AS (
        SELECT r.referral_id, r.referral_source, r.referrer_id, r.referee_id, r.referee_name, r.referee_phone,
          {local('r.referral_at', "coalesce(u.timezone_homeclub, 'Asia/Jakarta')")} AS referral_at_local,
          {local('r.updated_at', "coalesce(u.timezone_homeclub, 'Asia/Jakarta')")} AS updated_at_local,
          CASE WHEN r.referral_source = 'User Sign Up' THEN 'Online'
               WHEN r.referral_source = 'Draft Transaction' THEN 'Offline'
               WHEN r.referral_source = 'Lead' THEN fl.source_category END AS source_category,
          lg.source_transaction_id, lg.is_reward_granted, lg.created_at AS reward_granted_at,
          coalesce(lg.source_transaction_id, r.transaction_id) AS effective_transaction_id,
          st.description AS referral_status, rw.reward_value AS num_reward_days,
          p.transaction_status, p.transaction_location, p.transaction_type, p.transaction_at_local AS transaction_at,
          u.name AS referrer_name, u.phone_number AS referrer_phone_number, u.homeclub AS referrer_homeclub,
          u.membership_expired_date, u.is_deleted, r.line_no,
          r.user_referral_status_id, r.referral_reward_id, r.transaction_id AS own_transaction_id,
          r.referral_at, r.updated_at, coalesce(u.timezone_homeclub, 'Asia/Jakarta') AS timezone
        FROM s_user_referrals r
        LEFT JOIN latest lg ON lg.user_referral_id IS NOT DISTINCT FROM r.referral_id
        LEFT JOIN s_user_referral_statuses st ON st.id IS NOT DISTINCT FROM r.user_referral_status_id
        LEFT JOIN s_referral_rewards rw ON rw.id IS NOT DISTINCT FROM r.referral_reward_id
        LEFT JOIN s_paid_transactions p
          ON p.transaction_id IS NOT DISTINCT FROM coalesce(lg.source_transaction_id, r.transaction_id)
        LEFT JOIN s_user_logs u ON u.user_id IS NOT DISTINCT FROM r.referrer_id
        LEFT JOIN first_lead fl ON fl.lead_id IS NOT DISTINCT FROM r.referee_id)""",
]) + "\n"


def with_silver(select: str) -> str:
    """A full statement: the silver prelude followed by ``select``."""
    return SILVER_CTES + select


def silver_select(name: str) -> str:
    from rewardlens.plans.cleaning import SPECS

    return with_silver(f"SELECT {', '.join(SPECS[name].columns)} FROM s_{name}")


# The audit date the reference statements are written for.
ORACLE_AS_OF = "2024-07-01"

FACTS_SELECT = f"""facts AS (SELECT m.*,
    coalesce(num_reward_days > 0, false) AS rewarded,
    coalesce(referral_status = 'Berhasil', false) AS succeeded,
    coalesce(referral_status IN ('Menunggu', 'Tidak Berhasil'), false) AS unsettled,
    effective_transaction_id IS NOT NULL AS linked,
    coalesce(lower(transaction_status) = 'paid', false) AS paid,
    coalesce(lower(transaction_type) = 'new', false) AS new,
    coalesce(transaction_at > referral_at_local, false) AS after,
    coalesce(date_trunc('month', transaction_at) = date_trunc('month', referral_at_local), false) AS same_month,
    coalesce(membership_expired_date >= TIMESTAMP '{ORACLE_AS_OF} 00:00:00', false) AS active,
    NOT coalesce(is_deleted, false) AS not_deleted,
    coalesce(is_reward_granted, false) AS granted
  FROM master m),
flags AS (SELECT *,
    rewarded AND succeeded AND linked AND paid AND new AND after AND same_month AND active AND not_deleted
      AND granted AS earned_reward,
    unsettled AND NOT rewarded AS no_reward_due,
    rewarded AND NOT succeeded AS reward_without_success,
    rewarded AND NOT linked AS reward_without_transaction,
    NOT rewarded AND linked AND paid AND after AS paid_without_reward,
    succeeded AND NOT rewarded AS success_without_reward,
    linked AND NOT after AS transaction_not_after,
    100 + row_number() OVER (ORDER BY line_no) AS referral_details_id
  FROM facts),
judged AS (SELECT *,
    (earned_reward OR no_reward_due) AND NOT (reward_without_success OR reward_without_transaction
      OR paid_without_reward OR success_without_reward OR transaction_not_after) AS is_business_logic_valid
  FROM flags)
"""


def with_judged(select: str) -> str:
    """The silver prelude, facts, rule flags and verdict, then ``select``."""
    return SILVER_CTES + "," + FACTS_SELECT + select
