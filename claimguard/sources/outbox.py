"""The outbox: JSON records queued for publishing, checked and framed on executors.

Accepted records are published keyed by their id field as text, with the value
framed as one zero byte, the topic's 4-byte big-endian schema number and the
UTF-8 JSON. Rejects keep their event id and a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from claimguard.functions import json_checks as J
from claimguard.operators.ordering import range_slices
from claimguard.sources.contracts import ALL_CONTRACTS, Contract

OUTBOX_SCHEMA = StructType(
    [
        StructField("event_id", LongType(), True),
        StructField("topic", StringType(), True),
        StructField("batch_no", IntegerType(), True),
        StructField("body", StringType(), True),
        StructField("queued_at", TimestampType(), True),
    ]
)


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(OUTBOX_SCHEMA).parquet(path)


def strip_blanks(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def header(contract: Contract) -> bytearray:
    """Frame header of a topic: zero byte, then the schema number as 4 big-endian bytes."""
    return bytearray(b"\x00" + contract.schema_number.to_bytes(4, "big"))


def contract_check(outbox: DataFrame, contracts: tuple[Contract, ...] = ALL_CONTRACTS) -> DataFrame:
    """One row per event: ``valid`` and, for rejects, a ``reason`` naming a broken rule."""
    parsed = outbox.withColumn("_text", strip_blanks(F.col("body"))).withColumn(
        "_doc", J.parse_body(F.col("_text"))
    )
    reason = J.contract_reason("topic", "_text", "_doc", contracts)
    return parsed.select("event_id", "topic", reason.alias("reason"), "batch_no", "body").select(
        "event_id",
        "topic",
        F.col("reason").isNull().alias("valid"),
        "reason",
        "batch_no",
        "body",
    )


def _by_topic(contracts, make) -> Column:
    out = None
    for c in contracts:
        val = make(c)
        out = F.when(F.col("topic") == c.topic, val) if out is None else out.when(
            F.col("topic") == c.topic, val
        )
    return out


def publish_keyed(checked: DataFrame, contracts: tuple[Contract, ...] = ALL_CONTRACTS) -> DataFrame:
    """Accepted records as keyed framed records: event_id, topic, key, value (+ batch_no)."""
    text = strip_blanks(F.col("body"))
    ok = checked.where(F.col("valid")).withColumn("_doc", J.parse_body(text))
    doc = F.col("_doc")
    key = _by_topic(contracts, lambda c: F.try_variant_get(doc, f"$.{c.key_field}", "string"))
    head = _by_topic(contracts, lambda c: F.lit(header(c)))
    value = F.concat(head, F.encode(text, "UTF-8"))
    return ok.select("event_id", "topic", key.alias("key"), value.alias("value"), "batch_no")


def delivery_counts(published: DataFrame) -> DataFrame:
    """Records per (topic, batch) and the running total per topic up to each batch.

    The running total runs over the already-aggregated batch rows on ordered
    slices, so a topic with very many batches spans several tasks; each slice
    adds the total of the topic's earlier slices.
    """
    per_batch = published.groupBy("topic", "batch_no").agg(F.count(F.lit(1)).alias("records"))
    sliced = range_slices(per_batch, [F.col("topic"), F.col("batch_no")])
    upto = Window.partitionBy("_pid", "topic").orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sliced = sliced.withColumn("_local", F.sum("records").over(upto))
    tot = sliced.groupBy("_pid", "topic").agg(F.sum("records").alias("_t"))
    before = Window.partitionBy("topic").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = tot.select("_pid", "topic", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_c"))
    return sliced.join(carry, ["_pid", "topic"]).select(
        "topic", "batch_no", "records",
        (F.col("_local") + F.col("_c")).cast("bigint").alias("delivered_total"),
    )


def write_to_kafka(published: DataFrame, bootstrap_servers: str) -> None:
    """Send framed keyed records to their topics (needs Spark's Kafka connector)."""
    (
        published.select(F.col("key").cast("binary").alias("key"), "value", "topic")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )
