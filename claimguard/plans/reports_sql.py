"""DuckDB SQL stating what the report jobs return (see ``core_sql`` for the shared CTEs)."""

from __future__ import annotations

from claimguard.plans.core_sql import (
    ENRICHED_CLAIMS_SQL,
    MISSING_DOCUMENT_ALERTS_SQL,
    PROVIDER_RISK_SCORES_SQL,
    RULES_CTE,
    SLA_BREACHES_SQL,
    fmt_sql,
)

_OUTPUTS = f"""{RULES_CTE},
alerts AS (
  SELECT 'ALT-MISSING-DOC-' || e.claim_id AS alert_id, e.claim_id, e.provider_id,
         'missing_documentation' AS alert_type,
         CASE WHEN e.priority = 'high' THEN 'critical' ELSE 'high' END AS severity,
         'No supporting document received for claim ' || e.claim_id
           || ' while claim remains open' AS message,
         coalesce(e.status_ts, e.sub_ts) AS ev_ts, e.current_status, e.sub_ts, e.priority
  FROM enriched e
  WHERE e.current_status IN ('submitted', 'pending_review')
    AND NOT EXISTS (SELECT 1 FROM doc_summary d WHERE d.claim_id = e.claim_id)
),
breaches AS (
  SELECT 'BRCH-SLA-' || claim_id AS breach_id, claim_id, provider_id,
         'claim_processing_sla' AS breach_type,
         CASE WHEN priority = 'high' THEN 'critical' ELSE 'high' END AS severity,
         'Claim ' || claim_id || ' has remained in ' || current_status
           || ' beyond the SLA review threshold' AS message,
         sub_ts, current_status, coalesce(status_ts, sub_ts) AS ev_ts
  FROM enriched
  WHERE current_status IN ('submitted', 'pending_review') AND priority IN ('medium', 'high')
),
signals AS (
  SELECT 'risk_alert' AS feed_type, alert_id AS key, claim_id, provider_id, severity,
         alert_type, NULL::VARCHAR AS breach_type, message, current_status, ev_ts,
         sub_ts, priority FROM alerts
  UNION ALL
  SELECT 'sla_breach', breach_id, claim_id, provider_id, severity, NULL::VARCHAR,
         breach_type, message, current_status, ev_ts, sub_ts, NULL::VARCHAR FROM breaches
)"""

ALERT_SUMMARY_SQL = f"""{_OUTPUTS}
SELECT claim_id, count(alert_id) AS alert_count, max(severity) AS max_severity
FROM alerts GROUP BY claim_id"""

BREACH_SUMMARY_SQL = f"""{_OUTPUTS}
SELECT claim_id, count(breach_id) AS breach_count FROM breaches GROUP BY claim_id"""

SIGNAL_UNION_SQL = f"""{_OUTPUTS}
SELECT feed_type, key, claim_id, provider_id, severity, alert_type, breach_type, message,
       current_status, {fmt_sql('ev_ts')} AS event_time, {fmt_sql('sub_ts')} AS submitted_at,
       priority
FROM signals"""

ALERT_FEED_SQL = f"""{_OUTPUTS}
SELECT CAST(row_number() OVER (ORDER BY date_trunc('second', ev_ts) DESC NULLS LAST, feed_type, key) AS INTEGER)
         AS position, feed_type, key, claim_id, provider_id, severity, alert_type,
       breach_type, message, current_status, {fmt_sql('ev_ts')} AS event_time
FROM signals ORDER BY date_trunc('second', ev_ts) DESC NULLS LAST, feed_type, key LIMIT 20"""

SIGNAL_LABEL_SQL = f"""{_OUTPUTS}
SELECT feed_type, key,
       concat_ws(' | ', coalesce(feed_type, 'event'), coalesce(claim_id, 'unknown-claim'),
                 coalesce(severity, 'n/a'), coalesce(current_status, 'n/a'),
                 coalesce({fmt_sql('ev_ts')}, 'n/a')) AS label
FROM signals"""

CLAIM_DETAILS_SQL = f"""{_OUTPUTS},
asum AS (SELECT claim_id, count(alert_id) AS alert_count, max(severity) AS max_severity
         FROM alerts GROUP BY claim_id),
bsum AS (SELECT claim_id, count(breach_id) AS breach_count FROM breaches GROUP BY claim_id),
c AS (
  SELECT e.claim_id, e.provider_id, e.priority, e.current_status, e.provider_risk_tier,
         coalesce(a.alert_count, 0) AS alert_count, coalesce(b.breach_count, 0) AS breach_count,
         coalesce(a.max_severity, 'none') AS max_severity, e.sub_ts
  FROM enriched e LEFT JOIN asum a ON a.claim_id = e.claim_id
  LEFT JOIN bsum b ON b.claim_id = e.claim_id
)
SELECT CAST(row_number() OVER (ORDER BY alert_count DESC, breach_count DESC,
            date_trunc('second', sub_ts) DESC NULLS LAST, claim_id) AS INTEGER) AS position,
       claim_id, provider_id, priority, current_status, provider_risk_tier, alert_count,
       breach_count, max_severity, {fmt_sql('sub_ts')} AS submitted_at
FROM c"""

PROVIDER_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC NULLS LAST, provider_id) AS INTEGER)
         AS position, provider_id, provider_specialty, provider_region, provider_risk_tier,
       risk_score, risk_level, total_claims, denied_claims, stale_claims,
       missing_document_claims, event_time
FROM ({PROVIDER_RISK_SCORES_SQL}) s"""

DASHBOARD_KPIS_SQL = f"""
SELECT (SELECT count(DISTINCT claim_id) FROM ({ENRICHED_CLAIMS_SQL}) e) AS active_claims,
       (SELECT count(*) FILTER (WHERE severity IN ('high', 'critical'))
          FROM ({MISSING_DOCUMENT_ALERTS_SQL}) a) AS high_risk_claims,
       (SELECT count(DISTINCT claim_id) FROM ({SLA_BREACHES_SQL}) b) AS sla_breaches,
       (SELECT count(DISTINCT provider_id) FILTER (WHERE risk_level IN ('high', 'critical'))
          FROM ({PROVIDER_RISK_SCORES_SQL}) s) AS flagged_providers"""
