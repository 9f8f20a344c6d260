"""The whole rules job as a batch, and the keyed changes a day of wire records causes."""

from __future__ import annotations

import os
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimguard.operators.changelog import diff, keyed
from claimguard.plans.views import RiskViews
from claimguard.plans.wire import ingest_wire
from claimguard.session import ensure_utc, run_dir
from claimguard.sources import landings as L
from claimguard.sources import wire as W
from claimguard.sources.contracts import RECORD_CONTRACTS

# Output name, key column and the RiskViews property holding the public rows.
OUTPUTS = (
    ("enriched", "claim_id", "enriched"),
    ("alerts", "alert_id", "alerts"),
    ("breaches", "breach_id", "breaches"),
    ("scores", "provider_id", "scores"),
)


def write_outputs(v: RiskViews, out: str) -> dict[str, str]:
    """Write the four keyed outputs (``key`` first) and the flattened payments.

    The state shared by several outputs is persisted (memory, spilling to disk)
    for the duration of the writes, so it is computed once, not four times.
    Overwrite mode: a rerun on the same input writes the same tables.
    """
    with v.shared_state():
        paths = {}
        for name, key, prop in OUTPUTS:
            paths[name] = os.path.join(out, name)
            keyed(getattr(v, prop), key).write.mode("overwrite").parquet(paths[name])
        paths["payments"] = os.path.join(out, "payments")
        payments = L.distinct_records(L.flatten_payments(v.landings.payments))
        payments.write.mode("overwrite").parquet(paths["payments"])
        return paths


def risk_outputs_batch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Landings to the four keyed output tables; returns the written provider scores."""
    v = RiskViews.read(spark, folder)
    paths = write_outputs(v, out or run_dir(spark, "risk-outputs"))
    return spark.read.parquet(paths["scores"]).drop("key")


def with_wire_records(lands: L.Landings, add: dict[str, DataFrame]) -> L.Landings:
    """Landings plus valid wire records already in landing form, keyed by landing name."""
    return L.Landings(
        lands.submissions.unionByName(add["claim_submitted"]),
        lands.statuses.unionByName(add["claim_status_updated"]),
        lands.documents.unionByName(add["claim_document_uploaded"]),
        lands.profiles.unionByName(add["provider_profile_updated"]),
        lands.payments.unionByName(add["claim_payment_processed"]),
    )


def output_changes(before: RiskViews, after: RiskViews) -> dict[str, DataFrame]:
    """Per output: key, op and new value for every key whose row differs."""
    return {
        name: diff(getattr(before, prop), getattr(after, prop), key)
        for name, key, prop in OUTPUTS
    }


@contextmanager
def day_changes(spark: SparkSession, folder: str, out: str):
    """The outputs before the day's valid wire records, and the written changes these records cause.

    Yields (views before, {output: written changes}). Changes go to
    ``out/changes/<output>`` (key, op, value), followed by a completion marker
    ``out/_complete``; readers use a change set only when its marker exists.
    Rerunning overwrites the same change sets.
    """
    ensure_utc(spark)
    before = RiskViews.read(spark, folder)
    wire_out = os.path.join(out, "wire")
    ingest_wire(W.read_wire_log(spark, f"{folder}/wire_log.parquet"), wire_out)
    add = {
        c.landing: L.read_landing(spark, os.path.join(wire_out, "valid", c.landing), c)
        for c in RECORD_CONTRACTS
    }
    after = RiskViews(with_wire_records(before.landings, add))
    shared = [
        df
        for v in (before, after)
        for df in (v.status_state, v.profile_state, v.documented, v.enriched_state, v.outcomes)
    ]
    for df in shared:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    paths = {}
    try:
        for name, changes in output_changes(before, after).items():
            paths[name] = os.path.join(out, "changes", name)
            changes.write.mode("overwrite").parquet(paths[name])
        spark.createDataFrame([(len(paths),)], "outputs int").write.mode("overwrite").json(
            os.path.join(out, "_complete")
        )
        yield before, {name: spark.read.parquet(p) for name, p in paths.items()}
    finally:
        for df in shared:
            df.unpersist()


def output_changelog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keyed changes to the four outputs when the day's valid wire records are added."""
    with day_changes(spark, folder, out or run_dir(spark, "changelog")) as (_, changes):
        parts = [df.select(F.lit(name).alias("output"), "key", "op") for name, df in changes.items()]
    return reduce(DataFrame.unionByName, parts)


# Schema number of each output's records on the wire.
OUTPUT_SCHEMA_NUMBERS = {"enriched": 201, "alerts": 202, "breaches": 203, "scores": 204}


def topic_records(output: str, keyed_rows: DataFrame) -> DataFrame:
    """Rows (key, value struct or NULL) as records of a compacted topic.

    A value is framed as a zero byte, the schema number and the UTF-8 JSON of the
    row with its key; a NULL value deletes the key. Rows without a key are left out.
    """
    head = F.lit(bytearray(b"\x00" + OUTPUT_SCHEMA_NUMBERS[output].to_bytes(4, "big")))
    body = F.to_json(F.struct("key", "value.*"), {"ignoreNullFields": "false"})
    return keyed_rows.where(F.col("key").isNotNull()).select(
        F.lit(output).alias("topic"), "key",
        F.when(F.col("value").isNotNull(), F.concat(head, F.encode(body, "UTF-8"))).alias("value"),
    )


def output_topic_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the four outputs as keyed records: first every row, then the day's changes.

    Records go to the log ``out/log``, batch 1 before batch 2. Whoever reads it and
    keeps the newest record per topic and key, without the deleted ones, has the
    current tables. Rerunning overwrites the same batches.
    """
    out = out or run_dir(spark, "output-topics")
    log = os.path.join(out, "log")
    with day_changes(spark, folder, out) as (before, changes):
        whole = {
            name: getattr(before, prop).select(F.col(key).cast("string").alias("key"), F.struct("*").alias("value"))
            for name, key, prop in OUTPUTS
        }
        for batch_no, rows in enumerate((whole, changes), 1):
            records = reduce(DataFrame.unionByName, [topic_records(name, df) for name, df in rows.items()])
            records.write.mode("overwrite").parquet(os.path.join(log, f"batch_no={batch_no}"))
    schema = "topic string, key string, value binary, batch_no int"
    return spark.read.schema(schema).parquet(log).select("topic", "batch_no", "key", "value")
