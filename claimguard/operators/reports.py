"""Report tables over the current outputs: KPIs, signal feed, leaderboard, claim table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from claimguard.functions.times import utc_text
from claimguard.operators.ordering import top_n_with_position, with_position

SIGNAL_COLUMNS = [
    "feed_type", "key", "claim_id", "provider_id", "severity", "alert_type", "breach_type",
    "message", "current_status", "event_time", "submitted_at", "priority",
]
HIGH_SEVERITIES = ("high", "critical")
FLAGGED_LEVELS = ("high", "critical")


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Per claim: alerts with a non-NULL id and the greatest severity in text order.

    Text order ranks ``high`` above ``critical``; the report keeps that on purpose.
    """
    return alerts.groupBy("claim_id").agg(
        F.count("alert_id").alias("alert_count"), F.max("severity").alias("max_severity")
    )


def breach_summary(breaches: DataFrame) -> DataFrame:
    return breaches.groupBy("claim_id").agg(F.count("breach_id").alias("breach_count"))


def signal_union(alerts_state: DataFrame, breaches_state: DataFrame) -> DataFrame:
    """Alerts and breaches stacked by column name and tagged by kind.

    Keeps a typed ``event_ts`` for ordering; public text columns as in the outputs.
    """
    a = alerts_state.select(
        F.lit("risk_alert").alias("feed_type"),
        F.col("alert_id").alias("key"),
        "claim_id", "provider_id", "severity", "alert_type", "message", "current_status",
        "event_ts", "submitted_ts", "priority",
    )
    b = breaches_state.select(
        F.lit("sla_breach").alias("feed_type"),
        F.col("breach_id").alias("key"),
        "claim_id", "provider_id", "severity", "breach_type", "message", "current_status",
        "event_ts", "submitted_ts",
    )
    u = a.unionByName(b, allowMissingColumns=True)
    return u.withColumn("event_time", utc_text("event_ts")).withColumn(
        "submitted_at", utc_text("submitted_ts")
    )


def signals_public(signals: DataFrame) -> DataFrame:
    return signals.select(*SIGNAL_COLUMNS)


def feed_order():
    """Newest first by the whole seconds shown, then kind and key ascending."""
    return [F.date_trunc("second", "event_ts").desc_nulls_last(), F.col("feed_type").asc(), F.col("key").asc()]
FEED_COLUMNS = [
    "feed_type", "key", "claim_id", "provider_id", "severity", "alert_type", "breach_type",
    "message", "current_status", "event_time",
]


def alert_feed(signals: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest signals, newest first, numbered from 1."""
    top = top_n_with_position(signals.select(*FEED_COLUMNS, "event_ts"), feed_order(), n)
    return top.select("position", *FEED_COLUMNS)


LEADERBOARD_COLUMNS = [
    "provider_id", "provider_specialty", "provider_region", "provider_risk_tier", "risk_score",
    "risk_level", "total_claims", "denied_claims", "stale_claims", "missing_document_claims",
    "event_time",
]


def provider_leaderboard(scores: DataFrame) -> DataFrame:
    """All score rows, riskiest first (ties by provider id), numbered from 1, no limit."""
    return with_position(
        scores.select(*LEADERBOARD_COLUMNS),
        [F.col("risk_score").desc_nulls_last(), F.col("provider_id").asc()],
    )


CLAIM_DETAIL_COLUMNS = [
    "claim_id", "provider_id", "priority", "current_status", "provider_risk_tier",
    "alert_count", "breach_count", "max_severity", "submitted_at",
]


def claim_signal_counts(
    enriched_state: DataFrame, alerts: DataFrame, breaches: DataFrame
) -> DataFrame:
    """Every claim with its alert and breach counts; zero and ``none`` when absent.

    Both summaries are one row per claim, so the left joins never fan out.
    """
    return (
        enriched_state.join(alert_summary(alerts), "claim_id", "left")
        .join(breach_summary(breaches), "claim_id", "left")
        .select(
            "claim_id", "provider_id", "priority", "current_status", "provider_risk_tier",
            F.coalesce("alert_count", F.lit(0).cast("bigint")).alias("alert_count"),
            F.coalesce("breach_count", F.lit(0).cast("bigint")).alias("breach_count"),
            F.coalesce("max_severity", F.lit("none")).alias("max_severity"),
            "submitted_ts",
            utc_text("submitted_ts").alias("submitted_at"),
        )
    )


def claim_details(counts: DataFrame) -> DataFrame:
    """Claims by alert count, breach count and submission time in whole seconds (all descending), then id."""
    order = [
        F.col("alert_count").desc(), F.col("breach_count").desc(),
        F.date_trunc("second", "submitted_ts").desc_nulls_last(), F.col("claim_id").asc(),
    ]
    return with_position(counts.select(*CLAIM_DETAIL_COLUMNS, "submitted_ts"), order).select(
        "position", *CLAIM_DETAIL_COLUMNS
    )


def signal_label(signals: DataFrame) -> DataFrame:
    """Display label: kind | claim | severity | status | time, with fallbacks for NULLs."""
    na = F.lit("n/a")
    label = F.concat_ws(
        " | ",
        F.coalesce("feed_type", F.lit("event")),
        F.coalesce("claim_id", F.lit("unknown-claim")),
        F.coalesce("severity", na),
        F.coalesce("current_status", na),
        F.coalesce("event_time", na),
    )
    return signals.select("feed_type", "key", label.alias("label"))


def kpis(enriched: DataFrame, alerts: DataFrame, breaches: DataFrame, scores: DataFrame) -> DataFrame:
    """One KPI row; every count is 0 on empty input.

    Each output holds one row per key, so distinct counts are counts of rows
    with a non-NULL key. The four partial counts are stacked and summed, which
    keeps the job a set of map-side aggregates.
    """
    parts = [
        enriched.select(F.col("claim_id").isNotNull().cast("long").alias("active_claims")),
        alerts.select(F.col("severity").isin(*HIGH_SEVERITIES).cast("long").alias("high_risk_claims")),
        breaches.select(F.col("claim_id").isNotNull().cast("long").alias("sla_breaches")),
        scores.select(
            (F.col("risk_level").isin(*FLAGGED_LEVELS) & F.col("provider_id").isNotNull())
            .cast("long")
            .alias("flagged_providers")
        ),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    names = ["active_claims", "high_risk_claims", "sla_breaches", "flagged_providers"]
    return stacked.agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    )


def public_records(df: DataFrame, limit: int | None = None, order=None) -> DataFrame:
    """Report view of a table: metadata columns (leading ``_``) dropped, NaN shown as NULL.

    With ``limit`` only the first ``limit`` rows in ``order`` (a bounded top-k) are kept.
    """
    cols = []
    for f in df.schema.fields:
        if f.name.startswith("_"):
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType)).alias(f.name)
        cols.append(c)
    out = df.select(*cols)
    if limit is not None:
        out = out.orderBy(*(order or [F.col(out.columns[0])])).limit(limit)
    return out
