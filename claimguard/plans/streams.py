"""Streaming jobs: each reads its landings as streams and returns the final snapshot.

Every job takes ``trigger`` (default: process what is available, then stop)
and ``max_files`` (files per micro-batch); with a processing-time trigger the
same jobs run continuously. Work folders and checkpoints go under ``out``
(default: a new folder under ``spark.checkpoint.dir``), so a stopped job
restarts from its checkpoint when given the same ``out``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from claimguard.operators import reports as R
from claimguard.operators.rules import ALERT_COLUMNS, BREACH_COLUMNS, SCORE_COLUMNS
from claimguard.operators.enrich import ENRICHED_COLUMNS
from claimguard.functions.times import parse_iso_time
from claimguard.session import ensure_utc, run_dir
from claimguard.sources.contracts import BY_LANDING, DOCUMENT, PROFILE, STATUS
from claimguard.streaming import sinks
from claimguard.streaming import state as S
from claimguard.streaming.engine import RiskStream, start_risk_stream, tagged_union
from claimguard.streaming.sources import landing_pattern, landing_stream, wire_stream
from claimguard.streaming.wire import VERDICT_COLUMNS, start_wire_ingest

ALL_LANDINGS = (
    "claim_submitted",
    "claim_status_updated",
    "claim_document_uploaded",
    "provider_profile_updated",
    "claim_payment_processed",
)


def _streams(spark, folder, landings, max_files):
    return {
        name: landing_stream(spark, landing_pattern(folder, name), BY_LANDING[name], max_files)
        for name in landings
    }


def run_risk_stream(
    spark: SparkSession,
    folder: str,
    landings=ALL_LANDINGS,
    out: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
    on_commit=None,
    compact_every: int | None = 20,
) -> RiskStream:
    """Run the rules stream over ``landings`` until the trigger ends; return the engine."""
    ensure_utc(spark)
    out = out or run_dir(spark, "risk-stream")
    engine, query = start_risk_stream(
        spark, _streams(spark, folder, landings, max_files), out,
        os.path.join(out, "_checkpoint"), trigger, on_commit, compact_every,
    )
    query.awaitTermination()
    return engine


def risk_outputs_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Five landings in, four upsert changelogs out; returns the final alert table."""
    engine = run_risk_stream(spark, folder, ALL_LANDINGS, **kw)
    return engine.current(spark, "alerts").select(*ALERT_COLUMNS)


def stream_enriched(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Enriched claims kept current from submissions, statuses and profiles."""
    lands = ("claim_submitted", "claim_status_updated", "provider_profile_updated")
    engine = run_risk_stream(spark, folder, lands, **kw)
    return engine.current(spark, "enriched").select(*ENRICHED_COLUMNS)


def stream_alerts(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Missing-document alerts raised, withdrawn and re-raised as events stream in."""
    lands = ("claim_submitted", "claim_status_updated", "provider_profile_updated",
             "claim_document_uploaded")
    engine = run_risk_stream(spark, folder, lands, **kw)
    return engine.current(spark, "alerts").select(*ALERT_COLUMNS)


def stream_breaches(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """SLA breaches kept current; deleted on closure, back on reopening."""
    lands = ("claim_submitted", "claim_status_updated", "provider_profile_updated")
    engine = run_risk_stream(spark, folder, lands, **kw)
    return engine.current(spark, "breaches").select(*BREACH_COLUMNS)


def stream_scores(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Provider scores revised up and down as events stream in."""
    lands = ("claim_submitted", "claim_status_updated", "provider_profile_updated",
             "claim_document_uploaded")
    engine = run_risk_stream(spark, folder, lands, **kw)
    return engine.current(spark, "scores").select(*SCORE_COLUMNS)


def _typed(df: DataFrame, **times: str) -> DataFrame:
    for ts, text in times.items():
        df = df.withColumn(ts, parse_iso_time(F.col(text)))
    return df


def refresh_from_snapshots(spark: SparkSession, engine: RiskStream, out: str, refresh_id: int) -> None:
    """Rebuild feed, leaderboard, claim table and KPIs from the current snapshots.

    Every refresh gets a folder of its own and is published by a marker written
    last. Readers follow the newest marker, and earlier ones stay, so they never
    meet a half-written refresh, nor none.
    """
    enriched = engine.current(spark, "enriched")
    alerts = engine.current(spark, "alerts")
    breaches = engine.current(spark, "breaches")
    scores = engine.current(spark, "scores")
    folder = os.path.join(out, f"refresh={refresh_id}-{uuid.uuid4().hex[:8]}")
    signals = R.signal_union(
        _typed(alerts, event_ts="event_time", submitted_ts="submitted_at"),
        _typed(breaches, event_ts="event_time", submitted_ts="submitted_at"),
    )
    R.alert_feed(signals).write.mode("overwrite").parquet(os.path.join(folder, "alert_feed"))
    R.provider_leaderboard(scores).write.mode("overwrite").parquet(
        os.path.join(folder, "provider_leaderboard")
    )
    R.claim_details(
        R.claim_signal_counts(_typed(enriched, submitted_ts="submitted_at"), alerts, breaches)
    ).write.mode("overwrite").parquet(os.path.join(folder, "claim_details"))
    R.kpis(enriched, alerts, breaches, scores).write.mode("overwrite").parquet(
        os.path.join(folder, "kpis")
    )
    spark.createDataFrame([(folder,)], "folder string").write.mode("overwrite").json(
        sinks.batch_path(os.path.join(out, "_published"), refresh_id)
    )


def current_reports(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Read one report table of the published refresh."""
    marks = spark.read.schema(f"folder string, {sinks.BATCH_COLUMN} int").json(os.path.join(out, "_published"))
    return spark.read.parquet(os.path.join(marks.orderBy(F.desc(sinks.BATCH_COLUMN)).first()["folder"], name))


def stream_reports(
    spark: SparkSession, folder: str, out: str | None = None, trigger: dict | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Rules stream whose every micro-batch (one refresh interval) rebuilds the reports.

    Pass ``trigger={"processingTime": "10 seconds"}`` to refresh every 10 seconds.
    Returns the final KPI row.
    """
    ensure_utc(spark)
    out = out or run_dir(spark, "stream-reports")
    reports_out = os.path.join(out, "reports")
    holder: dict[str, RiskStream] = {}

    def on_commit(s: SparkSession, batch_id: int) -> None:
        refresh_from_snapshots(s, holder["engine"], reports_out, batch_id)

    engine = RiskStream(os.path.join(out, "rules"), on_commit)
    holder["engine"] = engine
    lands = ("claim_submitted", "claim_status_updated", "provider_profile_updated",
             "claim_document_uploaded")
    query = (
        tagged_union(_streams(spark, folder, lands, max_files))
        .writeStream.foreachBatch(engine.process)
        .option("checkpointLocation", os.path.join(out, "_checkpoint"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    return current_reports(spark, reports_out, "kpis")


def stream_latest_state(
    spark: SparkSession, folder: str, out: str | None = None, trigger: dict | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Latest status per claim (and latest profile per provider) kept on the state store."""
    ensure_utc(spark)
    out = out or run_dir(spark, "latest-state")
    st = landing_stream(spark, landing_pattern(folder, STATUS.landing), STATUS, max_files)
    pr = landing_stream(spark, landing_pattern(folder, PROFILE.landing), PROFILE, max_files)
    q1 = S.start_updates(
        S.latest_status_updates(st), os.path.join(out, "status"),
        os.path.join(out, "_checkpoint_status"), trigger,
    )
    q2 = S.start_updates(
        S.latest_profile_updates(pr), os.path.join(out, "profile"),
        os.path.join(out, "_checkpoint_profile"), trigger,
    )
    q1.awaitTermination()
    q2.awaitTermination()
    return S.current_from_updates(
        spark, os.path.join(out, "status"),
        _schema("claim_id string, new_status string, reason string, event_time string"),
        "claim_id",
    )


def stream_document_summary(
    spark: SparkSession, folder: str, out: str | None = None, trigger: dict | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Per-claim earliest upload and document count kept on the state store."""
    ensure_utc(spark)
    out = out or run_dir(spark, "document-summary")
    docs = landing_stream(spark, landing_pattern(folder, DOCUMENT.landing), DOCUMENT, max_files)
    q = S.start_updates(
        S.document_summary_updates(docs), os.path.join(out, "summary"),
        os.path.join(out, "_checkpoint"), trigger,
    )
    q.awaitTermination()
    return S.current_from_updates(
        spark, os.path.join(out, "summary"),
        _schema("claim_id string, first_uploaded_at string, document_count bigint"),
        "claim_id",
    )


def stream_wire_ingest(
    spark: SparkSession, folder: str, out: str | None = None, trigger: dict | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Continuously decode and validate the wire log; returns every committed verdict."""
    ensure_utc(spark)
    out = out or run_dir(spark, "wire-stream")
    q = start_wire_ingest(
        wire_stream(spark, landing_pattern(folder, "wire_log"), max_files), out,
        os.path.join(out, "_checkpoint"), trigger,
    )
    q.awaitTermination()
    checked = spark.read.parquet(os.path.join(out, "checked"))
    return sinks.committed(spark, out, checked).select(*VERDICT_COLUMNS)


def _schema(ddl: str) -> StructType:
    types = {"string": StringType(), "bigint": LongType()}
    return StructType(
        [StructField(n, types[t], True) for n, t in (p.split() for p in ddl.split(","))]
    )
