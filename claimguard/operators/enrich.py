"""Enriched claims: each submitted claim with its latest status and provider profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimguard.functions.times import utc_text
from claimguard.operators.latest import latest_by

CLAIM_FIELDS = [
    "member_id",
    "provider_id",
    "submitted_ts",
    "amount",
    "procedure_code",
    "priority",
    "claim_region",
]

ENRICHED_COLUMNS = [
    "claim_id",
    "member_id",
    "provider_id",
    "submitted_at",
    "amount",
    "procedure_code",
    "priority",
    "claim_region",
    "provider_specialty",
    "provider_region",
    "provider_risk_tier",
    "provider_profile_event_time",
    "current_status",
    "current_status_reason",
    "current_status_event_time",
]


def latest_submission(submission_records: DataFrame) -> DataFrame:
    """One row per claim: the submission with the greatest (log_offset, log_partition)."""
    return latest_by(
        submission_records, ["claim_id"], ["log_offset", "log_partition"], CLAIM_FIELDS
    ).drop("log_offset", "log_partition")


def enriched_state(
    submission_records: DataFrame, status_state: DataFrame, profile_state: DataFrame
) -> DataFrame:
    """Claims joined to their latest status (by claim) and latest profile (by provider).

    Keeps timestamps typed (``submitted_ts``, ``current_status_ts``,
    ``provider_profile_ts``). The profile is the provider's newest even when
    newer than the claim; a claim without status reads ``submitted``.

    Both claim-side inputs come out of aggregations keyed on claim_id, so their
    join needs no further exchange. The profile join is keyed on provider_id; AQE
    turns it into a broadcast join only when the measured profile side is under
    the broadcast threshold, and keeps the sort-merge join (with skew splitting)
    otherwise.
    """
    claims = latest_submission(submission_records)
    status = status_state.select(
        "claim_id",
        F.col("new_status").alias("_status"),
        F.col("reason").alias("current_status_reason"),
        F.col("event_ts").alias("current_status_ts"),
    )
    profile = profile_state.select(
        "provider_id",
        F.col("specialty").alias("provider_specialty"),
        F.col("region").alias("provider_region"),
        F.col("risk_tier").alias("provider_risk_tier"),
        F.col("event_ts").alias("provider_profile_ts"),
    )
    return (
        claims.join(status, "claim_id", "left")
        .join(profile, "provider_id", "left")
        .select(
            "claim_id",
            "member_id",
            "provider_id",
            "submitted_ts",
            "amount",
            "procedure_code",
            "priority",
            "claim_region",
            "provider_specialty",
            "provider_region",
            "provider_risk_tier",
            "provider_profile_ts",
            F.coalesce(F.col("_status"), F.lit("submitted")).alias("current_status"),
            "current_status_reason",
            "current_status_ts",
        )
    )


def enriched_public(state: DataFrame) -> DataFrame:
    """Public enriched-claims columns with times as UTC text."""
    return state.select(
        "claim_id",
        "member_id",
        "provider_id",
        utc_text("submitted_ts").alias("submitted_at"),
        "amount",
        "procedure_code",
        "priority",
        "claim_region",
        "provider_specialty",
        "provider_region",
        "provider_risk_tier",
        utc_text("provider_profile_ts").alias("provider_profile_event_time"),
        "current_status",
        "current_status_reason",
        utc_text("current_status_ts").alias("current_status_event_time"),
    )
