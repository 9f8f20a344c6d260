"""DuckDB SQL stating what the wire-log jobs return (wire_log as a view)."""

from __future__ import annotations

# Distinct records with key text and the body text after the 5-byte header.
_DECODED = """
WITH w AS (
  SELECT DISTINCT ON (topic, log_partition, log_offset) * FROM wire_log
),
d AS (
  SELECT topic, log_partition, log_offset, record_value,
         CASE WHEN octet_length(record_key) > 0 THEN try(decode(record_key)) END AS key,
         CASE WHEN record_value IS NOT NULL AND octet_length(record_value) > 5
                   AND substring(hex(record_value), 1, 2) = '00'
              THEN substring(try(decode(record_value)), 6) END AS body
  FROM w
),
ok AS (
  SELECT * FROM d WHERE body IS NOT NULL AND json_valid(body)
                    AND try(json_type(body)) = 'OBJECT'
)"""

DECODE_LOG_SQL = f"""{_DECODED}
SELECT topic, log_partition, log_offset, key, body FROM ok"""

TYPED_SCAN_SQL = f"""{_DECODED},
s AS (SELECT * FROM ok WHERE topic = 'claim-status')
SELECT key,
       struct_pack(
         claim_id := CASE WHEN try(json_type(body, '$.claim_id')) = 'VARCHAR'
                          THEN json_extract_string(body, '$.claim_id') END,
         old_status := CASE WHEN try(json_type(body, '$.old_status')) = 'VARCHAR'
                            THEN json_extract_string(body, '$.old_status') END,
         new_status := CASE WHEN try(json_type(body, '$.new_status')) = 'VARCHAR'
                            THEN json_extract_string(body, '$.new_status') END,
         reason := CASE WHEN try(json_type(body, '$.reason')) = 'VARCHAR'
                        THEN json_extract_string(body, '$.reason') END,
         event_time := CASE WHEN try(json_type(body, '$.event_time')) = 'VARCHAR'
                            THEN json_extract_string(body, '$.event_time') END
       ) AS payload,
       log_partition, log_offset
FROM s"""

LOG_TAIL_SQL = """
WITH w AS (SELECT DISTINCT ON (topic, log_partition, log_offset) * FROM wire_log),
h AS (SELECT topic, log_partition, max(log_offset) AS high FROM wire_log GROUP BY ALL)
SELECT w.record_key, w.record_value, w.topic, w.log_partition, w.log_offset, w.log_time
FROM w JOIN h USING (topic, log_partition)
WHERE w.log_offset > h.high - 50"""

LATEST_BY_KEY_SQL = f"""{_DECODED},
cand AS (
  SELECT topic, key, log_partition, log_offset, body, FALSE AS is_delete FROM ok
  UNION ALL
  SELECT topic, key, log_partition, log_offset, NULL, TRUE FROM d WHERE record_value IS NULL
),
pick AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY topic, key
                             ORDER BY log_offset DESC, log_partition DESC) = 1
)
SELECT topic, key, log_partition, log_offset, body FROM pick WHERE NOT is_delete"""
