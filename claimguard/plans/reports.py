"""Report jobs over the current outputs: summaries, signals, feed, leaderboard, KPIs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimguard.operators import reports, rules
from claimguard.operators.enrich import enriched_public
from claimguard.plans.views import RiskViews
from claimguard.session import run_dir


def alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per claim: number of current alerts and greatest severity by text order."""
    return reports.alert_summary(RiskViews.read(spark, folder).alerts)


def breach_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per claim: number of current SLA breaches."""
    return reports.breach_summary(RiskViews.read(spark, folder).breaches)


def _signals(v: RiskViews) -> DataFrame:
    return reports.signal_union(v.alerts_state, v.breaches_state)


def signal_union(spark: SparkSession, folder: str) -> DataFrame:
    """Current alerts and breaches in one table, tagged risk_alert / sla_breach."""
    return reports.signals_public(_signals(RiskViews.read(spark, folder)))


def alert_feed(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The n newest signals, newest first."""
    return reports.alert_feed(_signals(RiskViews.read(spark, folder)), n)


def provider_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """All provider scores, riskiest first, numbered."""
    return reports.provider_leaderboard(RiskViews.read(spark, folder).scores)


def claim_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim with alert and breach counts, most signalled first."""
    v = RiskViews.read(spark, folder)
    # The numbered table is written inside claim_details; enriched claims feed it
    # three times (claims, alerts, breaches), so they are held for that write.
    with v.shared_state():
        return reports.claim_details(
            reports.claim_signal_counts(v.enriched_state, v.alerts, v.breaches)
        )


def signal_label(spark: SparkSession, folder: str) -> DataFrame:
    """Display label per current signal."""
    return reports.signal_label(reports.signals_public(_signals(RiskViews.read(spark, folder))))


def write_snapshot(v: RiskViews, out: str) -> dict[str, str]:
    """Write the four current outputs once; every report then reads these files."""
    paths = {}
    with v.shared_state():
        for name, df in (
            ("enriched", v.enriched_state),
            ("alerts", v.alerts_state),
            ("breaches", v.breaches_state),
            ("scores", v.scores_state),
        ):
            paths[name] = os.path.join(out, "snapshot", name)
            df.write.mode("overwrite").parquet(paths[name])
    return paths


def refresh_reports(spark: SparkSession, snapshot: dict[str, str], out: str, feed_n: int = 20) -> DataFrame:
    """Rebuild the report tables from one written snapshot; return the KPI row.

    The feed, leaderboard and claim table are written under ``out``; the KPI row
    is computed from the same snapshot files, so all four agree.
    """
    enriched_state = spark.read.parquet(snapshot["enriched"])
    alerts_state = spark.read.parquet(snapshot["alerts"])
    breaches_state = spark.read.parquet(snapshot["breaches"])
    scores_state = spark.read.parquet(snapshot["scores"])
    alerts = rules.alerts_public(alerts_state)
    breaches = rules.breaches_public(breaches_state)
    scores = rules.scores_public(scores_state)
    signals = reports.signal_union(alerts_state, breaches_state)
    reports.alert_feed(signals, feed_n).write.mode("overwrite").parquet(os.path.join(out, "alert_feed"))
    reports.provider_leaderboard(scores).write.mode("overwrite").parquet(
        os.path.join(out, "provider_leaderboard")
    )
    reports.claim_details(
        reports.claim_signal_counts(enriched_state, alerts, breaches)
    ).write.mode("overwrite").parquet(os.path.join(out, "claim_details"))
    return reports.kpis(enriched_public(enriched_state), alerts, breaches, scores)


def dashboard_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Refresh the report layer from the full current outputs; returns the KPI row."""
    v = RiskViews.read(spark, folder)
    out = out or run_dir(spark, "dashboard")
    snap = write_snapshot(v, out)
    return refresh_reports(spark, snap, os.path.join(out, "reports"))
