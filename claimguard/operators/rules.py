"""The three risk rules over enriched claims.

* Missing-document alerts: open claims with no document at all.
* SLA breaches: open claims of medium or high priority, documented or not.
* Provider risk scores: denied, open and undocumented claims over all history.

No rule looks at elapsed time: a claim alerts and breaches from submission on,
and the score's 60-minute window is a label. Time-aware variants live in
``claimguard.operators.timeaware``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimguard.functions.scoring import DEFAULT_RULE, SCORE_WINDOW_MINUTES, ScoreRule
from claimguard.functions.times import utc_text
from claimguard.sources.contracts import OPEN_STATUSES
from claimguard.sources.landings import distinct_records

# Fixed texts of the rule outputs.
ALERT_ID_PREFIX = "ALT-MISSING-DOC-"
ALERT_TYPE = "missing_documentation"
ALERT_MESSAGE = ("No supporting document received for claim ", " while claim remains open")
BREACH_ID_PREFIX = "BRCH-SLA-"
BREACH_TYPE = "claim_processing_sla"
BREACH_MESSAGE = ("Claim ", " has remained in ", " beyond the SLA review threshold")
SLA_PRIORITIES = ("medium", "high")

ALERT_COLUMNS = [
    "alert_id", "claim_id", "provider_id", "alert_type", "severity", "message",
    "event_time", "current_status", "submitted_at", "priority",
]
BREACH_COLUMNS = [
    "breach_id", "claim_id", "provider_id", "breach_type", "severity", "message",
    "submitted_at", "current_status", "event_time",
]
SCORE_COLUMNS = [
    "provider_id", "provider_region", "provider_specialty", "provider_risk_tier",
    "total_claims", "denied_claims", "stale_claims", "missing_document_claims",
    "risk_score", "risk_level", "score_window_minutes", "event_time",
]


def is_open(status_col="current_status"):
    return F.col(status_col).isin(*OPEN_STATUSES)


def severity_for(priority_col="priority"):
    """``critical`` for high priority, otherwise ``high``."""
    return F.when(F.col(priority_col) == "high", F.lit("critical")).otherwise(F.lit("high"))


def last_activity_ts():
    """Status time if any, else submission time (not the later of the two)."""
    return F.coalesce(F.col("current_status_ts"), F.col("submitted_ts"))


def missing_document_alerts_state(enriched: DataFrame, documented: DataFrame) -> DataFrame:
    """Alerts with typed ``event_ts`` and ``submitted_ts``.

    ``documented`` holds the distinct claim ids that have a document record.
    """
    open_claims = enriched.where(is_open())
    return open_claims.join(documented, "claim_id", "left_anti").select(
        F.concat(F.lit(ALERT_ID_PREFIX), F.col("claim_id")).alias("alert_id"),
        "claim_id",
        "provider_id",
        F.lit(ALERT_TYPE).alias("alert_type"),
        severity_for().alias("severity"),
        F.concat(F.lit(ALERT_MESSAGE[0]), F.col("claim_id"), F.lit(ALERT_MESSAGE[1])).alias(
            "message"
        ),
        last_activity_ts().alias("event_ts"),
        "current_status",
        "submitted_ts",
        "priority",
    )


def alerts_public(state: DataFrame) -> DataFrame:
    return state.select(
        "alert_id", "claim_id", "provider_id", "alert_type", "severity", "message",
        utc_text("event_ts").alias("event_time"), "current_status",
        utc_text("submitted_ts").alias("submitted_at"), "priority",
    )


def sla_breaches_state(enriched: DataFrame) -> DataFrame:
    """Breaches with typed ``event_ts`` and ``submitted_ts``."""
    return enriched.where(is_open() & F.col("priority").isin(*SLA_PRIORITIES)).select(
        F.concat(F.lit(BREACH_ID_PREFIX), F.col("claim_id")).alias("breach_id"),
        "claim_id",
        "provider_id",
        F.lit(BREACH_TYPE).alias("breach_type"),
        severity_for().alias("severity"),
        F.concat(
            F.lit(BREACH_MESSAGE[0]), F.col("claim_id"), F.lit(BREACH_MESSAGE[1]),
            F.col("current_status"), F.lit(BREACH_MESSAGE[2]),
        ).alias("message"),
        "submitted_ts",
        "current_status",
        last_activity_ts().alias("event_ts"),
    )


def breaches_public(state: DataFrame) -> DataFrame:
    return state.select(
        "breach_id", "claim_id", "provider_id", "breach_type", "severity", "message",
        utc_text("submitted_ts").alias("submitted_at"), "current_status",
        utc_text("event_ts").alias("event_time"),
    )


def claim_outcomes(
    submission_records: DataFrame, status_state: DataFrame, documented: DataFrame
) -> DataFrame:
    """Every submission record (replayed rows once) with its claim's outcome flags.

    A claim sent twice at different offsets yields two rows. Columns:
    claim_id, provider_id, current_status, has_documents, activity_ts.
    """
    recs = distinct_records(submission_records, ["claim_id", "provider_id", "submitted_ts"])
    status = status_state.select(
        "claim_id", F.col("new_status").alias("_status"), F.col("event_ts").alias("_status_ts")
    )
    docs = documented.select("claim_id", F.lit(True).alias("_has"))
    return (
        recs.join(status, "claim_id", "left")
        .join(docs, "claim_id", "left")
        .select(
            "claim_id",
            "provider_id",
            F.coalesce(F.col("_status"), F.lit("submitted")).alias("current_status"),
            F.coalesce(F.col("_has"), F.lit(False)).alias("has_documents"),
            F.coalesce(F.col("_status_ts"), F.col("submitted_ts")).alias("activity_ts"),
        )
    )


def provider_counts(outcomes: DataFrame, *extra_keys: str) -> DataFrame:
    """Per provider (and optional extra keys): claim counts and last activity.

    All measures are counts and a timestamp max, so the aggregation runs as a
    hash aggregate with a map-side partial step; a provider holding a large share
    of claims costs one partial row per map task, not one task for all its rows.
    """
    status = F.col("current_status")
    open_ = status.isin(*OPEN_STATUSES)
    return (
        outcomes.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id", *extra_keys)
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            F.count_if(status == "denied").alias("denied_claims"),
            F.count_if(open_).alias("stale_claims"),
            F.count_if(~F.col("has_documents") & (open_ | (status == "denied"))).alias(
                "missing_document_claims"
            ),
            F.max("activity_ts").alias("activity_ts"),
        )
    )


def with_score(counts: DataFrame, rule: ScoreRule = DEFAULT_RULE) -> DataFrame:
    score = rule.score(
        F.col("denied_claims"), F.col("stale_claims"), F.col("missing_document_claims"),
        F.col("total_claims"),
    )
    return counts.withColumn("risk_score", score).withColumn(
        "risk_level", rule.level(F.col("risk_score"))
    )


def provider_risk_scores_state(
    outcomes: DataFrame, profile_state: DataFrame, rule: ScoreRule = DEFAULT_RULE
) -> DataFrame:
    """Scores with profile columns and typed ``activity_ts``.

    Profile strings are joined after counting so the aggregation itself keeps
    fixed-width buffers (hash aggregate rather than sort aggregate).
    """
    scored = with_score(provider_counts(outcomes), rule)
    profile = profile_state.select(
        "provider_id",
        F.col("region").alias("provider_region"),
        F.col("specialty").alias("provider_specialty"),
        F.col("risk_tier").alias("provider_risk_tier"),
    )
    return scored.join(profile, "provider_id", "left")


def scores_public(state: DataFrame) -> DataFrame:
    return state.select(
        "provider_id", "provider_region", "provider_specialty", "provider_risk_tier",
        "total_claims", "denied_claims", "stale_claims", "missing_document_claims",
        "risk_score", "risk_level",
        F.lit(SCORE_WINDOW_MINUTES).cast("int").alias("score_window_minutes"),
        utc_text("activity_ts").alias("event_time"),
    )
