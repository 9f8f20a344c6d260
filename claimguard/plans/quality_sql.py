"""DuckDB SQL stating what the data-quality and history jobs return."""

from __future__ import annotations

from claimguard.plans.core_sql import PROFILE_CTE, RULES_CTE, STATUS_CTE, fmt_sql, parse_sql

INVALID_STATUS_TRANSITIONS_SQL = f"""WITH{STATUS_CTE},
rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM status_ok),
once AS (
  SELECT * FROM rec
  QUALIFY row_number() OVER (PARTITION BY claim_id, old_status, new_status, ts
                             ORDER BY log_offset, log_partition) = 1
),
seq AS (
  SELECT *, coalesce(lag(new_status) OVER (PARTITION BY claim_id
                 ORDER BY ts, log_offset, log_partition), 'submitted') AS expected_old_status
  FROM once
)
SELECT log_partition, log_offset, claim_id, old_status, expected_old_status, new_status,
       {fmt_sql('ts')} AS event_time
FROM seq WHERE old_status IS DISTINCT FROM expected_old_status"""

DUPLICATE_SUBMISSIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM claim_submitted
           WHERE payload IS NOT NULL)
SELECT payload.claim_id AS claim_id, count(*) AS copies,
       count(DISTINCT payload::VARCHAR) = 1 AS identical,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM r WHERE payload.claim_id IS NOT NULL
GROUP BY payload.claim_id HAVING count(*) > 1"""

ORPHAN_EVENTS_SQL = """
WITH claims AS (SELECT DISTINCT payload.claim_id AS claim_id FROM claim_submitted
                WHERE payload IS NOT NULL AND payload.claim_id IS NOT NULL),
ev AS (
  SELECT DISTINCT ON (log_partition, log_offset) 'status' AS source, log_partition,
         log_offset, payload.claim_id AS claim_id
  FROM claim_status_updated WHERE payload IS NOT NULL
  UNION ALL
  SELECT DISTINCT ON (log_partition, log_offset) 'document', log_partition, log_offset,
         payload.claim_id FROM claim_document_uploaded WHERE payload IS NOT NULL
  UNION ALL
  SELECT DISTINCT ON (log_partition, log_offset) 'payment', log_partition, log_offset,
         payload.claim_id FROM claim_payment_processed WHERE payload IS NOT NULL
)
SELECT source, log_partition, log_offset, claim_id FROM ev
WHERE claim_id IS NULL OR claim_id NOT IN (SELECT claim_id FROM claims)"""

LATE_STATUS_EVENTS_SQL = f"""WITH{STATUS_CTE},
rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM status_ok)
SELECT r.log_partition, r.log_offset, r.claim_id, r.new_status, {fmt_sql('r.ts')} AS event_time,
       r.log_time,
       CAST(floor((epoch_us(r.log_time) - epoch_us(r.ts::TIMESTAMPTZ)) / 1000000.0) AS BIGINT)
         AS delay_seconds
FROM rec r
WHERE EXISTS (SELECT 1 FROM rec o WHERE o.claim_id = r.claim_id
              AND o.log_time < r.log_time AND o.ts > r.ts)"""


def _gap(table: str) -> str:
    return (
        f"SELECT '{table}' AS source, log_partition, min(log_offset) AS first_offset, "
        f"max(log_offset) AS last_offset, count(DISTINCT log_offset) AS records, "
        f"max(log_offset) - min(log_offset) + 1 - count(DISTINCT log_offset) AS missing_offsets "
        f"FROM {table} GROUP BY log_partition"
    )


OFFSET_GAP_REPORT_SQL = "\nUNION ALL\n".join(
    _gap(t)
    for t in (
        "claim_submitted",
        "claim_status_updated",
        "claim_document_uploaded",
        "provider_profile_updated",
        "claim_payment_processed",
    )
)


def _bad_time(table: str, field: str) -> str:
    return (
        f"SELECT '{table}' AS source, log_partition, log_offset, '{field}' AS field, "
        f"payload.{field} AS value FROM (SELECT DISTINCT ON (log_partition, log_offset) * "
        f"FROM {table} WHERE payload IS NOT NULL) WHERE {parse_sql('payload.' + field)} IS NULL"
    )


UNPARSEABLE_TIMES_SQL = "\nUNION ALL\n".join(
    _bad_time(t, f)
    for t, f in (
        ("claim_submitted", "submitted_at"),
        ("claim_status_updated", "event_time"),
        ("claim_document_uploaded", "uploaded_at"),
        ("provider_profile_updated", "event_time"),
        ("claim_payment_processed", "paid_at"),
    )
)

PROVIDER_PROFILE_VERSIONS_SQL = f"""WITH{PROFILE_CTE},
rec AS (
  SELECT p.*, payload.event_time AS event_text FROM profile_rec p
  JOIN provider_profile_updated u USING (log_partition, log_offset)
  WHERE p.provider_id IS NOT NULL AND p.ts IS NOT NULL
),
once AS (
  SELECT * FROM rec
  QUALIFY row_number() OVER (PARTITION BY provider_id, specialty, region, risk_tier, event_text
                             ORDER BY log_offset, log_partition) = 1
),
seq AS (
  SELECT *, row_number() OVER w AS version, lead(ts) OVER w AS next_ts
  FROM once WINDOW w AS (PARTITION BY provider_id ORDER BY ts, log_offset, log_partition)
)
SELECT provider_id, CAST(version AS INTEGER) AS version, specialty, region, risk_tier,
       {fmt_sql('ts')} AS valid_from, {fmt_sql('next_ts')} AS valid_to,
       next_ts IS NULL AS is_current
FROM seq"""

CLAIM_STATUS_TIMELINE_SQL = f"""{RULES_CTE},
rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM status_ok),
lists AS (
  SELECT claim_id,
         list(struct_pack(old_status := old_status, new_status := new_status,
                          event_time := {fmt_sql('ts')})
              ORDER BY ts, log_offset, log_partition) AS transitions
  FROM rec GROUP BY claim_id
)
SELECT e.claim_id, {fmt_sql('e.sub_ts')} AS submitted_at,
       coalesce(l.transitions, []) AS transitions,
       CAST(coalesce(len(l.transitions), 0) AS INTEGER) AS transition_count, e.current_status
FROM enriched e LEFT JOIN lists l ON l.claim_id = e.claim_id"""

PAYMENT_ANOMALIES_SQL = f"""{RULES_CTE},
pay_rec AS (
  SELECT DISTINCT ON (log_partition, log_offset) payload.payment_id AS payment_id,
         payload.claim_id AS claim_id, payload.paid_amount AS paid_amount,
         {parse_sql('payload.paid_at')} AS ts, log_partition, log_offset
  FROM claim_payment_processed WHERE payload IS NOT NULL
),
pays AS (
  SELECT * FROM pay_rec WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY log_offset, log_partition) = 1
),
per_claim AS (SELECT claim_id, count(DISTINCT payment_id) AS n FROM pays GROUP BY claim_id),
j AS (
  SELECT p.payment_id, p.claim_id, p.paid_amount, e.claim_id IS NOT NULL AS known,
         e.current_status, e.amount, c.n
  FROM pays p LEFT JOIN enriched e ON e.claim_id = p.claim_id
  LEFT JOIN per_claim c ON c.claim_id IS NOT DISTINCT FROM p.claim_id
)
SELECT payment_id, 'no_claim' AS kind, claim_id, paid_amount FROM j WHERE NOT known
UNION ALL
SELECT payment_id, 'not_approved', claim_id, paid_amount FROM j
  WHERE known AND current_status NOT IN ('approved', 'paid')
UNION ALL
SELECT payment_id, 'over_amount', claim_id, paid_amount FROM j
  WHERE known AND paid_amount > amount
UNION ALL
SELECT payment_id, 'repeat_payment', claim_id, paid_amount FROM j WHERE known AND n > 1"""
