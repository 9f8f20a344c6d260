"""DuckDB SQL stating what the time-aware jobs return.

The replay and backtest statements recompute the rules from scratch for each
cut-off (a calendar join), independently of the incremental Spark design.
"""

from __future__ import annotations

import re

from claimguard.plans.core_sql import (
    MISSING_DOCUMENT_ALERTS_SQL,
    PROVIDER_RISK_SCORES_SQL,
    RULES_CTE,
    fmt_sql,
    parse_sql,
)
from claimguard.plans.timeaware import (
    DEFAULT_AGING_AS_OF,
    DEFAULT_GRACE_HOURS,
    DEFAULT_REPLAY_AS_OF,
    DEFAULT_THRESHOLD_HOURS,
)

_LANDINGS = (
    "claim_submitted",
    "claim_status_updated",
    "claim_document_uploaded",
    "provider_profile_updated",
    "claim_payment_processed",
)


def _received_by(sql: str, as_of: str) -> str:
    """Rewrite a statement so every landing holds only rows received by ``as_of``."""
    cut = f"epoch_us(log_time) <= epoch_us(TIMESTAMPTZ '{as_of.replace('T', ' ').replace('Z', '+00')}')"
    ctes = ",\n".join(f"cut_{t} AS (SELECT * FROM {t} WHERE {cut})" for t in _LANDINGS)
    body = sql.strip()
    assert body.startswith("WITH")
    for t in _LANDINGS:
        body = re.sub(rf"\b{t}\b", f"cut_{t}", body)
    return f"WITH {ctes},\n{body[4:]}"


ALERTS_AS_OF_SQL = _received_by(MISSING_DOCUMENT_ALERTS_SQL, DEFAULT_REPLAY_AS_OF)

_AS_OF_TS = f"make_timestamp(epoch_us(TIMESTAMPTZ '{DEFAULT_AGING_AS_OF.replace('T', ' ').replace('Z', '+00')}'))"

AGED_OPEN_CLAIMS_SQL = _received_by(
    f"""{RULES_CTE}
SELECT 'BRCH-SLA-' || claim_id AS breach_id, claim_id, provider_id, priority, current_status,
       {fmt_sql('coalesce(status_ts, sub_ts)')} AS last_activity,
       (epoch_us({_AS_OF_TS}) - epoch_us(coalesce(status_ts, sub_ts))) / 3600000000.0 AS age_hours
FROM enriched
WHERE current_status IN ('submitted', 'pending_review') AND priority IN ('medium', 'high')
  AND (epoch_us({_AS_OF_TS}) - epoch_us(coalesce(status_ts, sub_ts))) / 3600000000.0
      > {DEFAULT_THRESHOLD_HOURS}""",
    DEFAULT_AGING_AS_OF,
)

DOCUMENT_GRACE_ALERTS_SQL = _received_by(
    f"""{RULES_CTE}
SELECT 'ALT-MISSING-DOC-' || e.claim_id AS alert_id, e.claim_id, e.provider_id,
       CASE WHEN e.priority = 'high' THEN 'critical' ELSE 'high' END AS severity,
       e.current_status, {fmt_sql('e.sub_ts')} AS submitted_at, e.priority,
       (epoch_us({_AS_OF_TS}) - epoch_us(e.sub_ts)) / 3600000000.0 AS hours_open
FROM enriched e
WHERE e.current_status IN ('submitted', 'pending_review')
  AND NOT EXISTS (SELECT 1 FROM doc_summary d WHERE d.claim_id = e.claim_id)
  AND (epoch_us({_AS_OF_TS}) - epoch_us(e.sub_ts)) / 3600000000.0 > {DEFAULT_GRACE_HOURS}""",
    DEFAULT_AGING_AS_OF,
)

_SCORE_BASE = f"""{RULES_CTE},
sub_once AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM sub_ok),
per_claim AS (
  SELECT r.provider_id, coalesce(s.new_status, 'submitted') AS st,
         d.claim_id IS NOT NULL AS has_doc, coalesce(s.ts, r.sub_ts) AS act
  FROM sub_once r
  LEFT JOIN status_latest s ON s.claim_id = r.claim_id
  LEFT JOIN doc_summary d ON d.claim_id = r.claim_id
  WHERE r.provider_id IS NOT NULL
)"""


def _counts(group: str) -> str:
    return f"""
  SELECT {group}, count(*) AS total_claims,
         count(*) FILTER (WHERE st = 'denied') AS denied_claims,
         count(*) FILTER (WHERE st IN ('submitted', 'pending_review')) AS stale_claims,
         count(*) FILTER (WHERE NOT has_doc
                          AND st IN ('submitted', 'pending_review', 'denied'))
           AS missing_document_claims
  FROM per_claim_w GROUP BY ALL"""


_SCORE = """CAST(35 * denied_claims + 25 * stale_claims + 20 * missing_document_claims AS DOUBLE)
           / CAST(total_claims AS DOUBLE)"""
_LEVEL = """CASE WHEN risk_score >= 80 THEN 'critical' WHEN risk_score >= 55 THEN 'high'
            WHEN risk_score >= 30 THEN 'medium' ELSE 'low' END"""

PROVIDER_SCORES_HOURLY_SQL = f"""{_SCORE_BASE},
per_claim_w AS (SELECT *, date_trunc('hour', act) AS window_start FROM per_claim),
c AS ({_counts('provider_id, window_start')}),
s AS (SELECT *, {_SCORE} AS risk_score FROM c)
SELECT provider_id, window_start, total_claims, denied_claims, stale_claims,
       missing_document_claims, risk_score, {_LEVEL} AS risk_level
FROM s"""

CUSTOM_WEIGHT_SCORES_SQL = f"""{_SCORE_BASE},
per_claim_w AS (SELECT * FROM per_claim),
c AS ({_counts('provider_id')}),
s AS (SELECT *, {_SCORE} AS risk_score FROM c)
SELECT provider_id, total_claims, denied_claims, stale_claims, missing_document_claims,
       risk_score, {_LEVEL} AS risk_level
FROM s"""

PROVIDER_PEER_BENCHMARK_SQL = f"""
WITH s AS (SELECT * FROM ({PROVIDER_RISK_SCORES_SQL}) x
           WHERE provider_specialty IS NOT NULL AND provider_region IS NOT NULL)
SELECT a.provider_id, a.provider_specialty, a.provider_region, a.risk_score,
       (SELECT count(*) FROM s b WHERE b.provider_specialty = a.provider_specialty
          AND b.provider_region = a.provider_region) AS peer_providers,
       (SELECT avg(b.risk_score) FROM s b WHERE b.provider_specialty = a.provider_specialty
          AND b.provider_region = a.provider_region) AS peer_mean_score,
       CASE WHEN (SELECT count(*) FROM s b WHERE b.provider_specialty = a.provider_specialty
                    AND b.provider_region = a.provider_region) > 1
            THEN CAST((SELECT count(*) FROM s b WHERE b.provider_specialty = a.provider_specialty
                         AND b.provider_region = a.provider_region
                         AND b.risk_score < a.risk_score) AS DOUBLE)
                 / ((SELECT count(*) FROM s b WHERE b.provider_specialty = a.provider_specialty
                       AND b.provider_region = a.provider_region) - 1)
            ELSE 0.0 END AS score_percentile
FROM s a"""

# Backtest by brute force: the rules recomputed for every calendar day.
BACKTEST_DAILY_SIGNALS_SQL = f"""
WITH bounds AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT CAST(make_timestamp(epoch_us(log_time)) AS DATE) AS d FROM claim_submitted
    UNION ALL SELECT CAST(make_timestamp(epoch_us(log_time)) AS DATE) FROM claim_status_updated
    UNION ALL SELECT CAST(make_timestamp(epoch_us(log_time)) AS DATE) FROM claim_document_uploaded
    UNION ALL SELECT CAST(make_timestamp(epoch_us(log_time)) AS DATE) FROM provider_profile_updated)
),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
sub AS (
  SELECT DISTINCT ON (log_partition, log_offset) payload.claim_id AS claim_id,
         payload.provider_id AS provider_id, payload.priority AS priority,
         {parse_sql('payload.submitted_at')} AS sub_ts, log_partition, log_offset,
         CAST(make_timestamp(epoch_us(log_time)) AS DATE) AS ld
  FROM claim_submitted WHERE payload IS NOT NULL
),
sub_ok AS (SELECT * FROM sub WHERE claim_id IS NOT NULL AND sub_ts IS NOT NULL),
st AS (
  SELECT payload.claim_id AS claim_id, payload.new_status AS new_status,
         {parse_sql('payload.event_time')} AS ts, log_partition, log_offset,
         CAST(make_timestamp(epoch_us(log_time)) AS DATE) AS ld
  FROM claim_status_updated WHERE payload IS NOT NULL
),
st_ok AS (SELECT * FROM st WHERE claim_id IS NOT NULL AND ts IS NOT NULL),
dc AS (
  SELECT payload.claim_id AS claim_id, CAST(make_timestamp(epoch_us(log_time)) AS DATE) AS ld
  FROM claim_document_uploaded WHERE payload IS NOT NULL AND payload.claim_id IS NOT NULL
    AND {parse_sql('payload.uploaded_at')} IS NOT NULL
),
claim_d AS (
  SELECT c.day, s.* FROM cal c JOIN sub_ok s ON s.ld <= c.day
  QUALIFY row_number() OVER (PARTITION BY c.day, s.claim_id
                             ORDER BY s.log_offset DESC, s.log_partition DESC) = 1
),
status_d AS (
  SELECT c.day, s.claim_id, s.new_status FROM cal c JOIN st_ok s ON s.ld <= c.day
  QUALIFY row_number() OVER (PARTITION BY c.day, s.claim_id
                             ORDER BY s.ts DESC, s.log_offset DESC, s.log_partition DESC) = 1
),
doc_d AS (SELECT DISTINCT c.day, d.claim_id FROM cal c JOIN dc d ON d.ld <= c.day),
enr AS (
  SELECT cd.day, cd.claim_id, cd.priority, coalesce(sd.new_status, 'submitted') AS cs,
         dd.claim_id IS NOT NULL AS has_doc
  FROM claim_d cd
  LEFT JOIN status_d sd ON sd.day = cd.day AND sd.claim_id = cd.claim_id
  LEFT JOIN doc_d dd ON dd.day = cd.day AND dd.claim_id = cd.claim_id
),
rec_d AS (
  SELECT c.day, s.claim_id, s.provider_id FROM cal c JOIN sub_ok s ON s.ld <= c.day
  WHERE s.provider_id IS NOT NULL
),
prov AS (
  SELECT r.day, r.provider_id, count(*) AS total,
         count(*) FILTER (WHERE e.cs = 'denied') AS denied,
         count(*) FILTER (WHERE e.cs IN ('submitted', 'pending_review')) AS stale,
         count(*) FILTER (WHERE NOT e.has_doc
                          AND e.cs IN ('submitted', 'pending_review', 'denied')) AS missing
  FROM rec_d r JOIN enr e ON e.day = r.day AND e.claim_id = r.claim_id
  GROUP BY r.day, r.provider_id
),
flag AS (
  SELECT day, count(*) FILTER (WHERE CAST(35 * denied + 25 * stale + 20 * missing AS DOUBLE)
                                     / CAST(total AS DOUBLE) >= 55) AS flagged
  FROM prov GROUP BY day
),
sig AS (
  SELECT day,
         count(*) FILTER (WHERE cs IN ('submitted', 'pending_review') AND NOT has_doc) AS alerts,
         count(*) FILTER (WHERE cs IN ('submitted', 'pending_review')
                          AND priority IN ('medium', 'high')) AS breaches
  FROM enr GROUP BY day
)
SELECT c.day, coalesce(s.alerts, 0) AS alerts, coalesce(s.breaches, 0) AS breaches,
       coalesce(f.flagged, 0) AS flagged_providers
FROM cal c LEFT JOIN sig s ON s.day = c.day LEFT JOIN flag f ON f.day = c.day"""
