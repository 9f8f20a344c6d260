"""DuckDB SQL stating what the core jobs return, over the landings as views.

Each constant is an independent statement of one job's result, used by the
tests to check the Spark jobs. Time text is parsed with the same accepted
layout as ``claimguard.functions.times``.
"""

from __future__ import annotations

from claimguard.functions.times import ISO_TIME_PATTERN

_PAT = ISO_TIME_PATTERN.replace("'", "''")


def parse_sql(expr: str) -> str:
    """DuckDB expression: ISO time text to a naive UTC timestamp, NULL if invalid."""
    return (
        f"(CASE WHEN regexp_matches({expr}, '{_PAT}') THEN make_timestamp(epoch_us("
        f"TRY_CAST(regexp_replace({expr}, '(\\.\\d{{1,6}})\\d*', '\\1') AS TIMESTAMPTZ))) END)"
    )


def fmt_sql(expr: str) -> str:
    return f"strftime({expr}, '%Y-%m-%dT%H:%M:%SZ')"


STATUS_CTE = f"""
status_rec AS (
  SELECT payload.claim_id AS claim_id, payload.old_status AS old_status,
         payload.new_status AS new_status, payload.reason AS reason,
         {parse_sql('payload.event_time')} AS ts, log_partition, log_offset, log_time
  FROM claim_status_updated WHERE payload IS NOT NULL
),
status_ok AS (SELECT * FROM status_rec WHERE claim_id IS NOT NULL AND ts IS NOT NULL),
status_latest AS (
  SELECT * FROM status_ok
  QUALIFY row_number() OVER (PARTITION BY claim_id
          ORDER BY ts DESC, log_offset DESC, log_partition DESC) = 1
)"""

PROFILE_CTE = f"""
profile_rec AS (
  SELECT payload.provider_id AS provider_id, payload.specialty AS specialty,
         payload.region AS region, payload.risk_tier AS risk_tier,
         {parse_sql('payload.event_time')} AS ts, log_partition, log_offset
  FROM provider_profile_updated WHERE payload IS NOT NULL
),
profile_latest AS (
  SELECT * FROM profile_rec WHERE provider_id IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY provider_id
          ORDER BY ts DESC, log_offset DESC, log_partition DESC) = 1
)"""

DOCUMENT_CTE = f"""
doc_rec AS (
  SELECT DISTINCT ON (log_partition, log_offset) payload.claim_id AS claim_id,
         {parse_sql('payload.uploaded_at')} AS ts, log_partition, log_offset
  FROM claim_document_uploaded WHERE payload IS NOT NULL
),
doc_summary AS (
  SELECT claim_id, min(ts) AS first_ts, count(*) AS document_count
  FROM doc_rec WHERE claim_id IS NOT NULL AND ts IS NOT NULL GROUP BY claim_id
)"""

SUBMISSION_CTE = f"""
sub_rec AS (
  SELECT payload.claim_id AS claim_id, payload.member_id AS member_id,
         payload.provider_id AS provider_id, {parse_sql('payload.submitted_at')} AS sub_ts,
         payload.amount AS amount, payload.procedure_code AS procedure_code,
         payload.priority AS priority, payload.region AS claim_region,
         log_partition, log_offset
  FROM claim_submitted WHERE payload IS NOT NULL
),
sub_ok AS (SELECT * FROM sub_rec WHERE claim_id IS NOT NULL AND sub_ts IS NOT NULL),
claim_latest AS (
  SELECT * FROM sub_ok
  QUALIFY row_number() OVER (PARTITION BY claim_id
          ORDER BY log_offset DESC, log_partition DESC) = 1
),
enriched AS (
  SELECT c.claim_id, c.member_id, c.provider_id, c.sub_ts, c.amount, c.procedure_code,
         c.priority, c.claim_region, p.specialty AS provider_specialty,
         p.region AS provider_region, p.risk_tier AS provider_risk_tier,
         p.ts AS profile_ts, coalesce(s.new_status, 'submitted') AS current_status,
         s.reason AS current_status_reason, s.ts AS status_ts
  FROM claim_latest c
  LEFT JOIN status_latest s ON s.claim_id = c.claim_id
  LEFT JOIN profile_latest p ON p.provider_id = c.provider_id
)"""

RULES_CTE = (
    "WITH"
    + STATUS_CTE
    + ","
    + PROFILE_CTE
    + ","
    + DOCUMENT_CTE
    + ","
    + SUBMISSION_CTE
)

LATEST_STATUS_SQL = f"""WITH{STATUS_CTE}
SELECT claim_id, new_status, reason, {fmt_sql('ts')} AS event_time FROM status_latest"""

LATEST_PROFILE_SQL = f"""WITH{PROFILE_CTE}
SELECT provider_id, specialty, region, risk_tier, {fmt_sql('ts')} AS event_time
FROM profile_latest"""

DOCUMENT_SUMMARY_SQL = f"""WITH{DOCUMENT_CTE}
SELECT claim_id, {fmt_sql('first_ts')} AS first_uploaded_at, document_count FROM doc_summary"""

ENRICHED_CLAIMS_SQL = f"""{RULES_CTE}
SELECT claim_id, member_id, provider_id, {fmt_sql('sub_ts')} AS submitted_at, amount,
       procedure_code, priority, claim_region, provider_specialty, provider_region,
       provider_risk_tier, {fmt_sql('profile_ts')} AS provider_profile_event_time,
       current_status, current_status_reason,
       {fmt_sql('status_ts')} AS current_status_event_time
FROM enriched"""

MISSING_DOCUMENT_ALERTS_SQL = f"""{RULES_CTE}
SELECT 'ALT-MISSING-DOC-' || e.claim_id AS alert_id, e.claim_id, e.provider_id,
       'missing_documentation' AS alert_type,
       CASE WHEN e.priority = 'high' THEN 'critical' ELSE 'high' END AS severity,
       'No supporting document received for claim ' || e.claim_id
         || ' while claim remains open' AS message,
       {fmt_sql('coalesce(e.status_ts, e.sub_ts)')} AS event_time, e.current_status,
       {fmt_sql('e.sub_ts')} AS submitted_at, e.priority
FROM enriched e
WHERE e.current_status IN ('submitted', 'pending_review')
  AND NOT EXISTS (SELECT 1 FROM doc_summary d WHERE d.claim_id = e.claim_id)"""

SLA_BREACHES_SQL = f"""{RULES_CTE}
SELECT 'BRCH-SLA-' || claim_id AS breach_id, claim_id, provider_id,
       'claim_processing_sla' AS breach_type,
       CASE WHEN priority = 'high' THEN 'critical' ELSE 'high' END AS severity,
       'Claim ' || claim_id || ' has remained in ' || current_status
         || ' beyond the SLA review threshold' AS message,
       {fmt_sql('sub_ts')} AS submitted_at, current_status,
       {fmt_sql('coalesce(status_ts, sub_ts)')} AS event_time
FROM enriched
WHERE current_status IN ('submitted', 'pending_review') AND priority IN ('medium', 'high')"""

PROVIDER_RISK_SCORES_SQL = f"""{RULES_CTE},
sub_once AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM sub_ok),
per_claim AS (
  SELECT r.provider_id, coalesce(s.new_status, 'submitted') AS st,
         d.claim_id IS NOT NULL AS has_doc, coalesce(s.ts, r.sub_ts) AS act
  FROM sub_once r
  LEFT JOIN status_latest s ON s.claim_id = r.claim_id
  LEFT JOIN doc_summary d ON d.claim_id = r.claim_id
  WHERE r.provider_id IS NOT NULL
),
counts AS (
  SELECT provider_id, count(*) AS total_claims,
         count(*) FILTER (WHERE st = 'denied') AS denied_claims,
         count(*) FILTER (WHERE st IN ('submitted', 'pending_review')) AS stale_claims,
         count(*) FILTER (WHERE NOT has_doc
                          AND st IN ('submitted', 'pending_review', 'denied'))
           AS missing_document_claims,
         max(act) AS act
  FROM per_claim GROUP BY provider_id
),
scored AS (
  SELECT *, CAST(35 * denied_claims + 25 * stale_claims + 20 * missing_document_claims
                 AS DOUBLE) / CAST(total_claims AS DOUBLE) AS risk_score
  FROM counts
)
SELECT c.provider_id, p.region AS provider_region, p.specialty AS provider_specialty,
       p.risk_tier AS provider_risk_tier, total_claims, denied_claims, stale_claims,
       missing_document_claims, risk_score,
       CASE WHEN risk_score >= 80 THEN 'critical' WHEN risk_score >= 55 THEN 'high'
            WHEN risk_score >= 30 THEN 'medium' ELSE 'low' END AS risk_level,
       60 AS score_window_minutes, {fmt_sql('act')} AS event_time
FROM scored c LEFT JOIN profile_latest p ON p.provider_id = c.provider_id"""

UNDOCUMENTED_CLAIMS_SQL = f"""{RULES_CTE}
SELECT claim_id, provider_id, priority, current_status, {fmt_sql('sub_ts')} AS submitted_at,
       {fmt_sql('status_ts')} AS current_status_event_time
FROM enriched e WHERE NOT EXISTS (SELECT 1 FROM doc_summary d WHERE d.claim_id = e.claim_id)"""

DOCUMENT_PRESENCE_SQL = f"""{RULES_CTE}
SELECT e.claim_id, e.provider_id, e.current_status, d.claim_id IS NOT NULL AS has_documents,
       coalesce(d.document_count, 0) AS document_count,
       {fmt_sql('d.first_ts')} AS first_uploaded_at
FROM enriched e LEFT JOIN doc_summary d ON d.claim_id = e.claim_id"""

_FLAT_TAIL = "log_partition, log_offset"


def _flatten_sql(table: str, fields: str) -> str:
    return (
        f"SELECT DISTINCT ON (log_partition, log_offset) CAST(log_key AS VARCHAR) AS kafka_key, "
        f"{fields}, {_FLAT_TAIL} FROM {table} WHERE payload IS NOT NULL"
    )


FLATTEN_SUBMISSIONS_SQL = _flatten_sql(
    "claim_submitted",
    "payload.claim_id AS claim_id, payload.member_id AS member_id, "
    "payload.provider_id AS provider_id, payload.submitted_at AS submitted_at, "
    "payload.amount AS amount, payload.procedure_code AS procedure_code, "
    "payload.priority AS priority, payload.region AS claim_region",
)
FLATTEN_DOCUMENTS_SQL = _flatten_sql(
    "claim_document_uploaded",
    "payload.document_id AS document_id, payload.claim_id AS claim_id, "
    "payload.document_type AS document_type, payload.uploaded_at AS uploaded_at, "
    "payload.uploaded_by AS uploaded_by",
)
FLATTEN_STATUSES_SQL = _flatten_sql(
    "claim_status_updated",
    "payload.claim_id AS claim_id, payload.old_status AS old_status, "
    "payload.new_status AS new_status, payload.reason AS reason, "
    "payload.event_time AS event_time",
)
FLATTEN_PROFILES_SQL = _flatten_sql(
    "provider_profile_updated",
    "payload.provider_id AS provider_id, payload.specialty AS specialty, "
    "payload.region AS region, payload.risk_tier AS risk_tier, "
    "payload.event_time AS event_time",
)
FLATTEN_PAYMENTS_SQL = _flatten_sql(
    "claim_payment_processed",
    "payload.payment_id AS payment_id, payload.claim_id AS claim_id, "
    "payload.paid_amount AS paid_amount, payload.paid_at AS paid_at",
)
