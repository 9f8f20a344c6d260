"""DuckDB SQL stating what the provider report jobs return."""

from __future__ import annotations

from claimguard.plans.analytics_sql import ALERT_LIFECYCLE_SQL
from claimguard.plans.core_sql import PROVIDER_RISK_SCORES_SQL, RULES_CTE, fmt_sql, parse_sql

STATUS_DWELL_TIMES_SQL = f"""{RULES_CTE},
steps AS (
  SELECT claim_id, 'submitted' AS status, sub_ts AS ts, -1 AS log_offset, -1 AS log_partition FROM enriched
  UNION ALL
  SELECT DISTINCT s.claim_id, s.new_status, s.ts, s.log_offset, s.log_partition
  FROM status_ok s SEMI JOIN enriched e ON e.claim_id = s.claim_id WHERE s.new_status IS NOT NULL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY claim_id
            ORDER BY log_offset >= 0, ts, log_offset, log_partition) AS n FROM steps
),
starts AS (
  SELECT * FROM numbered
  QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY claim_id ORDER BY n)
),
stays AS (
  SELECT claim_id, status, ts, lead(ts) OVER (PARTITION BY claim_id ORDER BY n) AS ended,
         lead(n) OVER (PARTITION BY claim_id ORDER BY n) IS NULL AS is_open
  FROM starts
)
SELECT e.provider_id, s.status, count(*) AS stays, count(*) FILTER (WHERE is_open) AS open_stays,
       avg(date_diff('second', date_trunc('second', s.ts), date_trunc('second', s.ended))) / 3600 AS mean_hours
FROM stays s JOIN enriched e ON e.claim_id = s.claim_id
GROUP BY e.provider_id, s.status"""

PROVIDER_DENIAL_PATTERNS_SQL = f"""{RULES_CTE},
decided AS (
  SELECT provider_id, trim(procedure_code, ' ') AS code, (current_status = 'denied')::INT AS denied
  FROM enriched WHERE current_status IN ('approved', 'paid', 'denied')
)
SELECT a.provider_id, a.code AS procedure_code, a.n AS decided_claims, a.denied AS denied_claims,
       a.denied / a.n AS denial_rate, coalesce(p.n, 0) AS peer_decided_claims, p.rate AS peer_denial_rate
FROM (SELECT provider_id, code, count(*) AS n, sum(denied)::BIGINT AS denied FROM decided GROUP BY ALL) a
LEFT JOIN LATERAL (
  SELECT count(*) AS n, avg(d.denied) AS rate FROM decided d
  WHERE d.code IS NOT DISTINCT FROM a.code AND d.provider_id IS DISTINCT FROM a.provider_id
) p ON TRUE"""

PROVIDER_PATTERN_ALERTS_SQL = f"""
WITH scores AS ({PROVIDER_RISK_SCORES_SQL}),
activity AS (
  {RULES_CTE}
  SELECT r.provider_id, r.claim_id, {fmt_sql('coalesce(s.ts, r.sub_ts)')} AS at
  FROM sub_ok r LEFT JOIN status_latest s ON s.claim_id = r.claim_id
)
SELECT 'ALT-PROVIDER-PATTERN-' || s.provider_id AS alert_id, max(a.claim_id) AS claim_id, s.provider_id,
       'provider_pattern' AS alert_type, s.risk_level AS severity,
       'Provider ' || s.provider_id || ': ' || s.denied_claims || ' denied, ' || s.stale_claims || ' open and '
       || s.missing_document_claims || ' undocumented of ' || s.total_claims || ' claims' AS message, s.event_time
FROM scores s JOIN activity a ON a.provider_id = s.provider_id AND a.at = s.event_time
WHERE s.risk_level IN ('high', 'critical')
GROUP BY ALL"""

PAYMENT_RECONCILIATION_SQL = f"""{RULES_CTE},
records AS (
  SELECT DISTINCT ON (log_partition, log_offset) payload.payment_id AS id, payload.claim_id AS claim_id,
         coalesce(payload.paid_amount, 0) AS paid, log_partition, log_offset
  FROM claim_payment_processed WHERE {parse_sql('payload.paid_at')} IS NOT NULL
),
payments AS (
  SELECT claim_id, paid FROM records WHERE id IS NULL
  UNION ALL
  (SELECT claim_id, paid FROM records WHERE id IS NOT NULL
   QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_offset, log_partition) = 1)
),
claims AS (
  SELECT provider_id, date_trunc('month', sub_ts)::DATE AS month, coalesce(amount, 0) AS amount,
         current_status IN ('approved', 'paid') AS due,
         (SELECT sum(paid) FROM payments p WHERE p.claim_id = e.claim_id) AS paid
  FROM enriched e
)
SELECT provider_id, month, count(*) AS claims, round(sum(amount), 4) AS billed_amount, count(paid) AS paid_claims,
       round(coalesce(sum(paid), 0), 4) AS paid_amount, count(*) FILTER (WHERE due AND paid IS NULL) AS unpaid_claims,
       round(coalesce(sum(amount) FILTER (WHERE due AND paid IS NULL), 0), 4) AS unpaid_amount,
       round(coalesce(sum(paid - amount) FILTER (WHERE paid > amount), 0), 4) AS overpaid_amount
FROM claims GROUP BY provider_id, month"""

PROVIDER_ALERT_TREND_SQL = f"""
WITH raises AS (
  {ALERT_LIFECYCLE_SQL[ALERT_LIFECYCLE_SQL.index("WITH"):ALERT_LIFECYCLE_SQL.rindex("SELECT 'ALT")]}
  SELECT claim_id, log_time::DATE AS day, raised,
         NOT e AND coalesce(lag(e) OVER w, FALSE) AS withdrawn,
         raised AND sum(raised::INT) OVER w = 1 AS is_first
  FROM r WINDOW w AS (PARTITION BY claim_id ORDER BY log_time, tbl, log_offset, log_partition)
),
owners AS ({RULES_CTE} SELECT claim_id, provider_id FROM enriched)
SELECT provider_id, day, count(*) FILTER (WHERE is_first) AS new_alerts,
       count(*) FILTER (WHERE raised AND NOT is_first) AS reraised_alerts,
       count(*) FILTER (WHERE withdrawn) AS withdrawn_alerts,
       (sum(count(*) FILTER (WHERE raised) - count(*) FILTER (WHERE withdrawn))
        OVER (PARTITION BY provider_id ORDER BY day))::BIGINT AS open_alerts
FROM raises JOIN owners USING (claim_id) WHERE raised OR withdrawn
GROUP BY provider_id, day"""

MEMBER_CLAIM_FREQUENCY_SQL = f"""{RULES_CTE},
members AS (
  SELECT member_id, date_trunc('month', sub_ts)::DATE AS month, count(*) AS claims, count(DISTINCT provider_id) AS providers
  FROM enriched WHERE claim_id IS NOT NULL AND member_id IS NOT NULL GROUP BY ALL
)
SELECT member_id, month, claims, providers,
       claims > avg(claims) OVER w + 3 * stddev_pop(claims) OVER w + 1e-9
       OR providers > avg(providers) OVER w + 3 * stddev_pop(providers) OVER w + 1e-9 AS flagged
FROM members WINDOW w AS (PARTITION BY month)"""
