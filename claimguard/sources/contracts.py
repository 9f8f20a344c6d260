"""Record contracts of the six topics.

Every field is required and no other field is allowed. Amount fields are JSON
numbers, every other field a JSON string; enum fields take only the listed
values (exact, case-sensitive) and time fields are ISO-8601 date-times.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# Enum values of the record contracts, in their published order.
PRIORITIES = ("low", "medium", "high")
RISK_TIERS = ("low", "medium", "high")
STATUSES = ("submitted", "pending_review", "approved", "denied", "paid")
DOCUMENT_TYPES = ("clinical_notes", "lab_results", "prior_auth", "referral", "invoice")
UPLOADERS = ("provider_portal", "fax_ingest", "ops_user", "member_portal")
ALERT_TYPES = ("missing_documentation", "sla_breach", "provider_pattern")
SEVERITIES = ("low", "medium", "high", "critical")

# Claim statuses that count as open.
OPEN_STATUSES = ("submitted", "pending_review")


@dataclass(frozen=True)
class Contract:
    """One topic's record contract."""

    topic: str
    landing: str | None
    key_field: str
    schema_number: int
    fields: tuple[str, ...]
    numbers: tuple[str, ...] = ()
    times: tuple[str, ...] = ()
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def payload_schema(self) -> StructType:
        return StructType(
            [
                StructField(f, DoubleType() if f in self.numbers else StringType(), True)
                for f in self.fields
            ]
        )


SUBMITTED = Contract(
    topic="claim-submitted",
    landing="claim_submitted",
    key_field="claim_id",
    schema_number=101,
    fields=("claim_id", "member_id", "provider_id", "submitted_at", "amount",
            "procedure_code", "priority", "region"),
    numbers=("amount",),
    times=("submitted_at",),
    enums={"priority": PRIORITIES},
)
DOCUMENT = Contract(
    topic="claim-document",
    landing="claim_document_uploaded",
    key_field="document_id",
    schema_number=102,
    fields=("document_id", "claim_id", "document_type", "uploaded_at", "uploaded_by"),
    times=("uploaded_at",),
    enums={"document_type": DOCUMENT_TYPES, "uploaded_by": UPLOADERS},
)
STATUS = Contract(
    topic="claim-status",
    landing="claim_status_updated",
    key_field="claim_id",
    schema_number=103,
    fields=("claim_id", "old_status", "new_status", "reason", "event_time"),
    times=("event_time",),
    enums={"old_status": STATUSES, "new_status": STATUSES},
)
PROFILE = Contract(
    topic="provider-profile",
    landing="provider_profile_updated",
    key_field="provider_id",
    schema_number=104,
    fields=("provider_id", "specialty", "region", "risk_tier", "event_time"),
    times=("event_time",),
    enums={"risk_tier": RISK_TIERS},
)
PAYMENT = Contract(
    topic="claim-payment",
    landing="claim_payment_processed",
    key_field="payment_id",
    schema_number=105,
    fields=("payment_id", "claim_id", "paid_amount", "paid_at"),
    numbers=("paid_amount",),
    times=("paid_at",),
)
ALERT = Contract(
    topic="claim-alert",
    landing=None,
    key_field="alert_id",
    schema_number=106,
    fields=("alert_id", "claim_id", "provider_id", "alert_type", "severity", "message",
            "event_time"),
    times=("event_time",),
    enums={"alert_type": ALERT_TYPES, "severity": SEVERITIES},
)

RECORD_CONTRACTS = (SUBMITTED, DOCUMENT, STATUS, PROFILE, PAYMENT)
ALL_CONTRACTS = RECORD_CONTRACTS + (ALERT,)
BY_TOPIC = {c.topic: c for c in ALL_CONTRACTS}
BY_LANDING = {c.landing: c for c in RECORD_CONTRACTS}
