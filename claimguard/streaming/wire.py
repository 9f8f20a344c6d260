"""Continuous wire-log ingest: decode, validate, append typed records and quarantine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimguard.sources import wire as W
from claimguard.sources.contracts import RECORD_CONTRACTS
from claimguard.streaming import sinks

VERDICT_COLUMNS = ["topic", "log_partition", "log_offset", "key", "verdict", "reason"]


def ingest_batch(out: str):
    """foreachBatch function: per batch, verdicts, valid records per topic and quarantine.

    Everything of batch N lands under ``batch_id=N`` and is committed last, so a
    replayed batch overwrites its own folders and adds nothing twice.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checked = W.with_verdicts(batch).drop("doc")
        sinks.write_batch(checked, os.path.join(out, "checked"), batch_id)
        written = spark.read.parquet(sinks.batch_path(os.path.join(out, "checked"), batch_id))
        valid = written.where(F.col("verdict") == "valid")
        for c in RECORD_CONTRACTS:
            sinks.write_batch(W.as_landing(valid, c), os.path.join(out, "valid", c.landing), batch_id)
        sinks.write_batch(
            written.where(F.col("verdict") != "valid").select(
                *VERDICT_COLUMNS, "record_key", "record_value", "log_time"
            ),
            os.path.join(out, "quarantine"),
            batch_id,
        )
        sinks.commit(spark, out, batch_id)

    return run


def start_wire_ingest(wire_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Start the ingest. Records are deduplicated by (topic, partition, offset) in state
    across batches, so a replayed row in a later batch is not processed again."""
    deduped = wire_stream.dropDuplicates(W.WIRE_ID)
    return (
        deduped.writeStream.foreachBatch(ingest_batch(out))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
