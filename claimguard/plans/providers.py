"""Provider report jobs over the landings under ``folder``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimguard.operators import providers as P
from claimguard.plans.views import RiskViews
from claimguard.session import run_dir


def status_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """Where claims get stuck: stays and their mean length per provider and status."""
    v = RiskViews.read(spark, folder)
    return P.status_dwell_times(v.enriched_state, P.status_changes(v.status_records))


def provider_denial_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Denial rates per provider and procedure beside those of all other providers."""
    return P.provider_denial_patterns(RiskViews.read(spark, folder).enriched_state)


def provider_pattern_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for providers whose claims show a pattern of denials, open claims and missing documents."""
    v = RiskViews.read(spark, folder)
    return P.provider_pattern_alerts(v.scores_state, v.outcomes)


def payment_reconciliation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Payments set against claims, per provider and month.

    Payments that match no claim go to the table ``out/unmatched_payments``.
    """
    v = RiskViews.read(spark, folder)
    payments = P.payments_once(v.payment_records)
    out = out or run_dir(spark, "payment-reconciliation")
    P.unmatched_payments(payments, v.enriched_state).write.mode("overwrite").parquet(os.path.join(out, "unmatched_payments"))
    return P.payment_reconciliation(payments, v.enriched_state)


def member_claim_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Members billed unusually often, or by unusually many providers, in a month."""
    return P.member_claim_frequency(RiskViews.read(spark, folder).enriched_state)


def document_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """How long providers take to send the first document of each type."""
    v = RiskViews.read(spark, folder)
    return P.document_turnaround(v.enriched_state, v.document_records)
