"""Alert context and explanation requests, for every current signal in one job.

Each signal (alert or breach) is bundled with its claim, its provider's score
and all current alerts and breaches of the same claim (itself included).
Missing records stay NULL and missing lists empty. From that bundle an
explanation request text is written: grounding instructions, the context as
JSON and an optional analyst question, asking for cause, evidence, next step
and urgency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimguard.operators.reports import signal_label

INSTRUCTIONS = (
    "A rule has flagged the insurance claim in the JSON record below. Write a note for the "
    "person who will work on it, in four short parts. Cause: what most probably set off the "
    "rule. Evidence: the fields and values that show it. Next step: one thing to do now. "
    "Urgency: low, medium, high or critical, with the reason. Where the record does not "
    "settle a point, write that it is unknown."
)


def _as_list(df: DataFrame, key: str, sort_col: str) -> DataFrame:
    """Per claim, its rows as a sorted list of structs (bounded by signals per claim)."""
    cols = [c for c in df.columns]
    return df.groupBy("claim_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col(sort_col).alias("_sort"), *[F.col(c) for c in cols]))).alias("_l")
    ).select(
        "claim_id",
        F.transform("_l", lambda x: x.dropFields("_sort")).alias(key),
    )


def alert_context(
    signals: DataFrame, enriched: DataFrame, scores: DataFrame, alerts: DataFrame, breaches: DataFrame
) -> DataFrame:
    """One row per signal: the signal, its claim, provider score and related signal lists."""
    sel = signals.select(
        "feed_type", "key", "claim_id", "provider_id",
        F.struct(*[F.col(c) for c in signals.columns]).alias("selected_event"),
    )
    claim = enriched.select("claim_id", F.struct(*[F.col(c) for c in enriched.columns]).alias("claim_context"))
    prov = scores.select(
        "provider_id", F.struct(*[F.col(c) for c in scores.columns]).alias("provider_context")
    )
    rel_a = _as_list(alerts, "related_claim_alerts", "alert_id")
    rel_b = _as_list(breaches, "related_claim_breaches", "breach_id")
    empty_a = F.array().cast(rel_a.schema["related_claim_alerts"].dataType)
    empty_b = F.array().cast(rel_b.schema["related_claim_breaches"].dataType)
    return (
        sel.join(claim, "claim_id", "left")
        .join(prov, "provider_id", "left")
        .join(rel_a, "claim_id", "left")
        .join(rel_b, "claim_id", "left")
        .select(
            "feed_type", "key", "selected_event", "claim_context", "provider_context",
            F.coalesce("related_claim_alerts", empty_a).alias("related_claim_alerts"),
            F.coalesce("related_claim_breaches", empty_b).alias("related_claim_breaches"),
        )
    )


def explanation_requests(context: DataFrame, signals: DataFrame, question: str | None = None) -> DataFrame:
    """One request text per signal: instructions, the record as JSON and the trimmed question."""
    ctx_json = F.to_json(
        F.struct("selected_event", "claim_context", "provider_context", "related_claim_alerts",
                 "related_claim_breaches"),
        {"ignoreNullFields": "false"},
    )
    q = (question or "").strip()
    parts = [F.lit(INSTRUCTIONS), ctx_json]
    if q:
        parts.append(F.lit(f"Also answer this: {q}"))
    labels = signal_label(signals)
    return context.join(labels, ["feed_type", "key"], "left").select(
        "feed_type", "key", "label", F.concat_ws("\n\n", *parts).alias("prompt")
    )
