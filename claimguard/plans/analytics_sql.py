"""DuckDB SQL stating what the alert lifecycle job returns."""

from __future__ import annotations

from claimguard.plans.core_sql import parse_sql

ALERT_LIFECYCLE_SQL = f"""
WITH subs AS (
  SELECT DISTINCT ON (log_partition, log_offset) payload.claim_id AS claim_id, log_time,
         0 AS tbl, log_offset, log_partition, NULL::TIMESTAMP AS ts, NULL::VARCHAR AS st
  FROM claim_submitted WHERE payload IS NOT NULL AND payload.claim_id IS NOT NULL
    AND {parse_sql('payload.submitted_at')} IS NOT NULL
),
stats AS (
  SELECT DISTINCT ON (log_partition, log_offset) payload.claim_id, log_time, 1, log_offset,
         log_partition, {parse_sql('payload.event_time')}, payload.new_status
  FROM claim_status_updated WHERE payload IS NOT NULL AND payload.claim_id IS NOT NULL
    AND {parse_sql('payload.event_time')} IS NOT NULL
),
docs AS (
  SELECT DISTINCT ON (log_partition, log_offset) payload.claim_id, log_time, 2, log_offset,
         log_partition, NULL::TIMESTAMP, NULL::VARCHAR
  FROM claim_document_uploaded WHERE payload IS NOT NULL AND payload.claim_id IS NOT NULL
    AND {parse_sql('payload.uploaded_at')} IS NOT NULL
),
ev AS (SELECT * FROM subs UNION ALL SELECT * FROM stats UNION ALL SELECT * FROM docs),
state AS (
  SELECT claim_id, log_time, tbl, log_offset, log_partition,
         sum(CASE WHEN tbl = 0 THEN 1 ELSE 0 END) OVER w > 0 AS has_sub,
         sum(CASE WHEN tbl = 2 THEN 1 ELSE 0 END) OVER w > 0 AS has_doc,
         coalesce(arg_max(st, struct_pack(a := ts, b := log_offset, c := log_partition)) OVER w,
                  'submitted') AS status
  FROM ev
  WINDOW w AS (PARTITION BY claim_id ORDER BY log_time, tbl, log_offset, log_partition
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ex AS (
  SELECT *, has_sub AND status IN ('submitted', 'pending_review') AND NOT has_doc AS e FROM state
),
r AS (
  SELECT *, e AND NOT coalesce(lag(e) OVER (PARTITION BY claim_id
              ORDER BY log_time, tbl, log_offset, log_partition), FALSE) AS raised
  FROM ex
)
SELECT 'ALT-MISSING-DOC-' || claim_id AS alert_id, claim_id,
       count(*) FILTER (WHERE raised) AS raised_count,
       min(log_time) FILTER (WHERE raised) AS first_raised_at,
       arg_max(e, struct_pack(a := log_time, b := tbl, c := log_offset, d := log_partition))
         AS is_open
FROM r GROUP BY claim_id HAVING count(*) FILTER (WHERE raised) > 0"""
