"""DuckDB SQL stating what the keyed changelog of a day's wire records returns.

Valid wire records are found with the record contracts written as SQL, turned
into landing rows, and the four outputs are computed before and after adding
them; changed or vanished keys are listed.
"""

from __future__ import annotations

import re

from claimguard.plans.core_sql import (
    ENRICHED_CLAIMS_SQL,
    MISSING_DOCUMENT_ALERTS_SQL,
    PROVIDER_RISK_SCORES_SQL,
    SLA_BREACHES_SQL,
    parse_sql,
)
from claimguard.sources.contracts import RECORD_CONTRACTS

_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')"


def _valid_sql(contract) -> str:
    expected = ", ".join(f"'{f}'" for f in sorted(contract.fields))
    checks = [f"list_sort(json_keys(body)) = [{expected}]"]
    for f in contract.fields:
        t = f"try(json_type(body, '$.{f}'))"
        v = f"json_extract_string(body, '$.{f}')"
        if f in contract.numbers:
            checks.append(f"{t} IN {_NUMBER_TYPES}")
        else:
            checks.append(f"{t} = 'VARCHAR'")
        if f in contract.enums:
            allowed = ", ".join(f"'{x}'" for x in contract.enums[f])
            checks.append(f"{v} IN ({allowed})")
        if f in contract.times:
            checks.append(f"{parse_sql(v)} IS NOT NULL")
    return " AND ".join(checks)


def _payload_sql(contract) -> str:
    parts = []
    for f in contract.fields:
        if f in contract.numbers:
            parts.append(f"{f} := CAST(json_extract(body, '$.{f}') AS DOUBLE)")
        else:
            parts.append(f"{f} := json_extract_string(body, '$.{f}')")
    return "struct_pack(" + ", ".join(parts) + ")"


_WIRE = """
w AS (SELECT DISTINCT ON (topic, log_partition, log_offset) * FROM wire_log),
wd AS (
  SELECT topic, log_partition, log_offset, log_time, record_key,
         CASE WHEN record_value IS NOT NULL AND octet_length(record_value) > 5
                   AND substring(hex(record_value), 1, 2) = '00'
              THEN substring(try(decode(record_value)), 6) END AS body
  FROM w
),
wok AS (SELECT * FROM wd WHERE body IS NOT NULL AND json_valid(body)
                          AND try(json_type(body)) = 'OBJECT')"""


def _after_ctes() -> str:
    ctes = []
    for c in RECORD_CONTRACTS:
        ctes.append(
            f"after_{c.landing} AS (SELECT log_key, payload, log_partition, log_offset, log_time "
            f"FROM {c.landing} UNION ALL SELECT record_key, {_payload_sql(c)}, log_partition, "
            f"log_offset, log_time FROM wok WHERE topic = '{c.topic}' AND {_valid_sql(c)})"
        )
    return ",\n".join(ctes)


def _rename(sql: str) -> str:
    body = sql.strip()
    for c in RECORD_CONTRACTS:
        body = re.sub(rf"\b{c.landing}\b", f"after_{c.landing}", body)
    return body


def _diff(name: str, key: str, sql: str) -> str:
    return f"""
SELECT '{name}' AS output, coalesce(a.{key}, b.{key}) AS key,
       CASE WHEN a.{key} IS NULL THEN 'delete' ELSE 'upsert' END AS op
FROM ({sql.strip()}) b FULL OUTER JOIN ({_rename(sql)}) a ON a.{key} = b.{key}
WHERE a.{key} IS NULL OR b.{key} IS NULL OR b IS DISTINCT FROM a"""


OUTPUT_CHANGELOG_SQL = (
    "WITH" + _WIRE + ",\n" + _after_ctes() + "\n"
    + "\nUNION ALL\n".join(
        _diff(n, k, s)
        for n, k, s in (
            ("enriched", "claim_id", ENRICHED_CLAIMS_SQL),
            ("alerts", "alert_id", MISSING_DOCUMENT_ALERTS_SQL),
            ("breaches", "breach_id", SLA_BREACHES_SQL),
            ("scores", "provider_id", PROVIDER_RISK_SCORES_SQL),
        )
    )
)
