"""Latest-state and document-summary streams on Spark's own state store.

Both are keyed streaming aggregations in ``update`` mode with no watermark, so
no record is ever dropped for lateness. The latest record per key is a
``max(struct(order..., values...))``: an older record arriving later can never
replace a newer one. Each micro-batch emits the keys it updated; the changes
are written per batch and the current table is the latest emitted row per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimguard.functions.times import utc_text
from claimguard.sources import landings as L
from claimguard.streaming import sinks


def latest_status_updates(status_stream: DataFrame) -> DataFrame:
    recs = L.status_records(status_stream)
    return recs.groupBy("claim_id").agg(
        F.max(F.struct("event_ts", "log_offset", "log_partition", "new_status", "reason")).alias("_m")
    ).select(
        "claim_id", F.col("_m.new_status").alias("new_status"), F.col("_m.reason").alias("reason"),
        utc_text("_m.event_ts").alias("event_time"),
    )


def latest_profile_updates(profile_stream: DataFrame) -> DataFrame:
    recs = L.profile_records(profile_stream)
    return recs.groupBy("provider_id").agg(
        F.max(
            F.struct("event_ts", "log_offset", "log_partition", "specialty", "region", "risk_tier")
        ).alias("_m")
    ).select(
        "provider_id", F.col("_m.specialty").alias("specialty"), F.col("_m.region").alias("region"),
        F.col("_m.risk_tier").alias("risk_tier"), utc_text("_m.event_ts").alias("event_time"),
    )


def document_summary_updates(document_stream: DataFrame) -> DataFrame:
    """Per-claim earliest upload and record count; replayed rows are dropped by record id.

    The record-id dedupe keeps every seen id in state (no watermark), which is
    what makes late replays harmless; state grows with the number of records.
    """
    recs = L.document_records(document_stream).dropDuplicates(L.RECORD_ID)
    return recs.groupBy("claim_id").agg(
        F.min("uploaded_ts").alias("_first"), F.count(F.lit(1)).alias("document_count")
    ).select("claim_id", utc_text("_first").alias("first_uploaded_at"), "document_count")


def start_updates(
    updates: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
):
    """Write each micro-batch's updated keys under ``out/batch_id=N`` and commit it."""

    def write(df: DataFrame, batch_id: int) -> None:
        sinks.write_batch(df, out, batch_id)
        sinks.commit(df.sparkSession, out, batch_id)

    return (
        updates.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_from_updates(spark: SparkSession, out: str, schema: StructType, key: str) -> DataFrame:
    """Latest emitted row per key over committed batches."""
    rows = sinks.committed(spark, out, sinks.read_batches(spark, out, schema))
    cols = [c for c in schema.fieldNames()]
    packed = F.max(F.struct(F.col(sinks.BATCH_COLUMN), *[F.col(c) for c in cols if c != key]))
    return rows.groupBy(key).agg(packed.alias("_m")).select(
        key, *[F.col(f"_m.{c}").alias(c) for c in cols if c != key]
    )


def updates_root(out: str, name: str) -> str:
    return os.path.join(out, name)
