"""A hand-made claims scenario written as landing tables.

All ids, times and texts here are made up for the tests. Times are minutes
relative to 2024-01-01T12:00:00Z; every record reaches the log a few seconds
after its event time unless a test says otherwise.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

T0 = dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)

PAYLOAD_FIELDS = {
    "claim_submitted": [
        ("claim_id", pa.string()), ("member_id", pa.string()), ("provider_id", pa.string()),
        ("submitted_at", pa.string()), ("amount", pa.float64()), ("procedure_code", pa.string()),
        ("priority", pa.string()), ("region", pa.string()),
    ],
    "claim_status_updated": [
        ("claim_id", pa.string()), ("old_status", pa.string()), ("new_status", pa.string()),
        ("reason", pa.string()), ("event_time", pa.string()),
    ],
    "claim_document_uploaded": [
        ("document_id", pa.string()), ("claim_id", pa.string()), ("document_type", pa.string()),
        ("uploaded_at", pa.string()), ("uploaded_by", pa.string()),
    ],
    "provider_profile_updated": [
        ("provider_id", pa.string()), ("specialty", pa.string()), ("region", pa.string()),
        ("risk_tier", pa.string()), ("event_time", pa.string()),
    ],
    "claim_payment_processed": [
        ("payment_id", pa.string()), ("claim_id", pa.string()), ("paid_amount", pa.float64()),
        ("paid_at", pa.string()),
    ],
}
KEY_FIELD = {
    "claim_submitted": "claim_id",
    "claim_status_updated": "claim_id",
    "claim_document_uploaded": "document_id",
    "provider_profile_updated": "provider_id",
    "claim_payment_processed": "payment_id",
}


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def text(minutes: float) -> str:
    return at(minutes).strftime("%Y-%m-%dT%H:%M:%SZ")


def landing_table(name: str, records: list[tuple[dict, dt.datetime]], first_offset: int = 0) -> pa.Table:
    """Records (payload dict, log time) as a landing table on partition 0."""
    fields = PAYLOAD_FIELDS[name]
    payload_type = pa.struct(fields)
    schema = pa.schema([
        ("log_key", pa.binary()), ("payload", payload_type), ("log_partition", pa.int32()),
        ("log_offset", pa.int64()), ("log_time", pa.timestamp("us", tz="UTC")),
    ])
    rows = []
    for i, (payload, log_time) in enumerate(records):
        key = payload.get(KEY_FIELD[name]) if payload else None
        rows.append({
            "log_key": key.encode() if key else None,
            "payload": payload,
            "log_partition": 0,
            "log_offset": first_offset + i,
            "log_time": log_time,
        })
    return pa.Table.from_pylist(rows, schema=schema)


def write_landings(folder: str, batches: list[dict[str, list]]) -> None:
    """Write each landing as a folder of part files, one file per batch that has records."""
    offsets: dict[str, int] = {}
    for i, batch in enumerate(batches):
        for name in PAYLOAD_FIELDS:
            recs = batch.get(name, [])
            if not recs and i > 0:
                continue
            start = offsets.get(name, 0)
            table = landing_table(name, recs, start)
            offsets[name] = start + len(recs)
            d = os.path.join(folder, f"{name}.parquet")
            os.makedirs(d, exist_ok=True)
            pq.write_table(table, os.path.join(d, f"part-{i:05d}.parquet"))


def sub(claim, provider, priority, minute, member="M1", amount=100.0):
    return ({
        "claim_id": claim, "member_id": member, "provider_id": provider,
        "submitted_at": text(minute), "amount": amount, "procedure_code": "P1",
        "priority": priority, "region": "east",
    }, at(minute) + dt.timedelta(seconds=5))


def status(claim, old, new, minute, log_minute=None):
    log = at(log_minute if log_minute is not None else minute) + dt.timedelta(seconds=5)
    return ({
        "claim_id": claim, "old_status": old, "new_status": new, "reason": "checked",
        "event_time": text(minute),
    }, log)


def doc(doc_id, claim, minute):
    return ({
        "document_id": doc_id, "claim_id": claim, "document_type": "invoice",
        "uploaded_at": text(minute), "uploaded_by": "provider_portal",
    }, at(minute) + dt.timedelta(seconds=5))


def profile(provider, tier, minute):
    return ({
        "provider_id": provider, "specialty": "cardiology", "region": "east",
        "risk_tier": tier, "event_time": text(minute),
    }, at(minute) + dt.timedelta(seconds=5))


PROFILES = [profile("PA", "medium", -60), profile("PB", "low", -58),
            profile("PC", "high", -55), profile("PD", "high", -52)]
CLAIMS = [sub("K1", "PA", "high", -35), sub("K2", "PC", "high", -30),
          sub("K3", "PC", "medium", -28), sub("K4", "PB", "low", -18),
          sub("K5", "PD", "high", -26), sub("K6", "PD", "medium", -24)]
DOCS = [doc("D1", "K1", -31), doc("D3", "K3", -6), doc("D4", "K4", -15), doc("D6", "K6", -4)]
FIRST_STATUSES = [status("K1", "submitted", "pending_review", -29),
                  status("K2", "submitted", "pending_review", -24),
                  status("K3", "submitted", "pending_review", -22),
                  status("K5", "submitted", "pending_review", -21),
                  status("K6", "submitted", "pending_review", -17)]
LATER_STATUSES = [status("K1", "pending_review", "approved", -20),
                  status("K3", "pending_review", "denied", -3),
                  status("K4", "submitted", "approved", -12),
                  status("K6", "pending_review", "denied", -2)]


def scenario_batches() -> list[dict[str, list]]:
    """Three deliveries: claims and profiles; documents and first statuses; the rest."""
    return [
        {"claim_submitted": CLAIMS, "provider_profile_updated": PROFILES},
        {"claim_document_uploaded": DOCS, "claim_status_updated": FIRST_STATUSES},
        {"claim_status_updated": LATER_STATUSES},
    ]
