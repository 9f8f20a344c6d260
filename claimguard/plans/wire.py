"""Jobs over the wire log and the outbox: decode, scan, tail, compact, validate, publish."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimguard.session import ensure_utc, run_dir
from claimguard.sources import outbox as O
from claimguard.sources import wire as W
from claimguard.sources.contracts import RECORD_CONTRACTS

VERDICT_COLUMNS = ["topic", "log_partition", "log_offset", "key", "verdict", "reason"]


def _wire(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return W.read_wire_log(spark, f"{folder}/wire_log.parquet")


def _outbox(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return O.read_outbox(spark, f"{folder}/outbox_events.parquet")


def decode_log(spark: SparkSession, folder: str) -> DataFrame:
    """Unframed wire records that hold a JSON object, with log metadata."""
    return W.decode_log(_wire(spark, folder))


def typed_scan(spark: SparkSession, folder: str, topic: str = "claim-status") -> DataFrame:
    """One topic of the wire log bound to its payload schema."""
    return W.typed_scan(_wire(spark, folder), topic)


def log_tail(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The last n offsets of every topic partition."""
    return W.log_tail(_wire(spark, folder), n)


def latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Compacted wire log: newest record per topic and key, deletes honoured."""
    return W.latest_by_key(_wire(spark, folder))


def ingest_wire(wire: DataFrame, out: str) -> DataFrame:
    """Validate wire records and write valid typed records per topic plus a quarantine.

    Writes ``out/checked`` (every distinct record with its verdict),
    ``out/valid/<landing>`` (landing envelope) and ``out/quarantine``. Verdicts
    are computed once and written; the per-topic tables read that one table.
    Overwrite mode makes a rerun over the same input write the same tables.
    Returns the verdicts read back from ``out/checked``.
    """
    spark = wire.sparkSession
    checked_path = os.path.join(out, "checked")
    W.with_verdicts(wire).drop("doc").write.mode("overwrite").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    valid = checked.where(F.col("verdict") == "valid")
    for c in RECORD_CONTRACTS:
        W.as_landing(valid, c).write.mode("overwrite").parquet(os.path.join(out, "valid", c.landing))
    checked.where(F.col("verdict") != "valid").select(
        *VERDICT_COLUMNS, "record_key", "record_value", "log_time"
    ).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return checked.select(*VERDICT_COLUMNS)


def raw_topic_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Decode and validate the wire log; one verdict per record."""
    return ingest_wire(_wire(spark, folder), out or run_dir(spark, "wire-ingest"))


def contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and reason per queued outbox record."""
    return O.contract_check(_outbox(spark, folder)).select("event_id", "topic", "valid", "reason")


def publish_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted outbox records as keyed framed records."""
    return O.publish_keyed(O.contract_check(_outbox(spark, folder))).drop("batch_no")


def event_publish(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate, publish and count deliveries per topic batch.

    Writes ``out/rejects`` (event_id, topic, reason) and ``out/published``
    (framed keyed records); returns the delivery counts from the published table.
    """
    out = out or run_dir(spark, "publish")
    checked_path = os.path.join(out, "checked")
    O.contract_check(_outbox(spark, folder)).write.mode("overwrite").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    checked.where(~F.col("valid")).select("event_id", "topic", "batch_no", "reason").write.mode(
        "overwrite"
    ).parquet(os.path.join(out, "rejects"))
    pub_path = os.path.join(out, "published")
    O.publish_keyed(checked).write.mode("overwrite").parquet(pub_path)
    return O.delivery_counts(spark.read.parquet(pub_path))
