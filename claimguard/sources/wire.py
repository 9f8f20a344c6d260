"""The wire log: framed keyed records of the five topics as sent.

A well-formed value is one zero byte, a 4-byte big-endian schema number, then
UTF-8 JSON of the record. Records are identified by (topic, log_partition,
log_offset); rows equal in those are replayed copies. Bad records are never an
error: decoding drops them, validation quarantines them with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from claimguard.functions import json_checks as J
from claimguard.sources.contracts import BY_TOPIC, RECORD_CONTRACTS, Contract

WIRE_SCHEMA = StructType(
    [
        StructField("record_key", BinaryType(), True),
        StructField("record_value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("log_partition", IntegerType(), True),
        StructField("log_offset", LongType(), True),
        StructField("log_time", TimestampType(), True),
    ]
)
WIRE_ID = ["topic", "log_partition", "log_offset"]
HEADER_BYTES = 5


def read_wire_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WIRE_SCHEMA).parquet(path)


def key_text(key: Column) -> Column:
    """Record key bytes as UTF-8 text; NULL when NULL or empty."""
    return F.when(F.octet_length(key) > 0, key.cast("string"))


def frame_body(value: Column) -> Column:
    """UTF-8 text after the 5-byte header, or NULL when the frame is not readable.

    Unreadable: NULL value, fewer than 6 bytes, a first byte other than zero,
    or bytes after the header that are not valid UTF-8.
    """
    body = F.substring(value, F.lit(HEADER_BYTES + 1), F.octet_length(value)).cast("string")
    framed = (
        value.isNotNull()
        & (F.octet_length(value) > HEADER_BYTES)
        & (F.substring(value, 1, 1) == F.lit(bytearray(b"\x00")))
    )
    return F.when(framed & F.is_valid_utf8(body), body)


def with_decoding(wire: DataFrame) -> DataFrame:
    """Adds ``key``, ``body`` (NULL when unreadable), ``doc`` (variant) and ``drop_reason``."""
    body = frame_body(F.col("record_value"))
    df = wire.withColumn("key", key_text(F.col("record_key"))).withColumn("body", body)
    df = df.withColumn("doc", J.parse_body(F.col("body")))
    v = F.col("record_value")
    reason = (
        F.when(v.isNull(), F.lit("value is NULL"))
        .when(F.octet_length(v) <= HEADER_BYTES, F.lit("value shorter than 6 bytes"))
        .when(F.substring(v, 1, 1) != F.lit(bytearray(b"\x00")), F.lit("first byte is not zero"))
        .when(F.col("body").isNull(), F.lit("body is not valid UTF-8"))
        .when(F.col("doc").isNull(), F.lit("body is not valid JSON"))
        .when(~J.is_object(F.col("doc")), F.lit("body is not a JSON object"))
    )
    return df.withColumn("drop_reason", reason)


def decode_log(wire: DataFrame) -> DataFrame:
    """Records whose value is a framed JSON object, with their log metadata.

    Columns: topic, log_partition, log_offset, key, body. The schema number is
    ignored and the object is not checked against a contract.
    """
    d = with_decoding(wire.dropDuplicates(WIRE_ID))
    return d.where(F.col("drop_reason").isNull()).select(
        "topic", "log_partition", "log_offset", "key", "body"
    )


def typed_scan(wire: DataFrame, topic: str = "claim-status") -> DataFrame:
    """Decoded records of one topic with a typed payload struct.

    A field takes the JSON value of the same name when its JSON type matches;
    absent, null or mistyped fields are NULL, extra fields ignored.
    """
    contract = BY_TOPIC[topic]
    d = with_decoding(wire.where(F.col("topic") == topic).dropDuplicates(WIRE_ID))
    return d.where(F.col("drop_reason").isNull()).select(
        "key",
        J.typed_payload("doc", contract).alias("payload"),
        "log_partition",
        "log_offset",
    )


def log_tail(wire: DataFrame, n: int = 50) -> DataFrame:
    """For each (topic, partition), the records with offset > greatest offset - n.

    The per-partition maxima are one row per topic partition, a size fixed by
    the log's layout, so they are broadcast; the big side is only filtered.
    """
    high = wire.groupBy("topic", "log_partition").agg(F.max("log_offset").alias("_high"))
    kept = wire.join(F.broadcast(high), ["topic", "log_partition"]).where(
        F.col("log_offset") > F.col("_high") - F.lit(n)
    )
    return kept.drop("_high").dropDuplicates(WIRE_ID).select(*WIRE_SCHEMA.fieldNames())


def latest_by_key(wire: DataFrame, honour_deletes: bool = True) -> DataFrame:
    """Compacted log: per (topic, key) the newest record, deletes honoured.

    Candidates are decodable records and deletes (NULL value); all NULL keys of
    a topic form one group. The pick is a partial-aggregated max, so a hot key
    (or the NULL-key group) does not land on one task. With
    ``honour_deletes=False`` deletes are discarded before the pick, which is
    what a reader that ignores tombstones sees (a withdrawn row reappears).
    """
    d = with_decoding(wire)
    if honour_deletes:
        cand = d.where(F.col("drop_reason").isNull() | F.col("record_value").isNull())
    else:
        cand = d.where(F.col("drop_reason").isNull())
    latest = cand.groupBy("topic", "key").agg(
        F.max(
            F.struct(
                "log_offset",
                "log_partition",
                F.col("record_value").isNull().alias("is_delete"),
                "body",
            )
        ).alias("_m")
    )
    return latest.where(~F.col("_m.is_delete")).select(
        "topic",
        "key",
        F.col("_m.log_partition").alias("log_partition"),
        F.col("_m.log_offset").alias("log_offset"),
        F.col("_m.body").alias("body"),
    )


def with_verdicts(wire: DataFrame, contracts: tuple[Contract, ...] = RECORD_CONTRACTS) -> DataFrame:
    """Every distinct record with ``verdict`` (valid / rejected / dropped) and ``reason``."""
    d = with_decoding(wire.dropDuplicates(WIRE_ID))
    reject = J.contract_reason("topic", "body", "doc", contracts)
    d = d.withColumn("_reject", F.when(F.col("drop_reason").isNull(), reject))
    return d.withColumn(
        "verdict",
        F.when(F.col("drop_reason").isNotNull(), F.lit("dropped"))
        .when(F.col("_reject").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("valid")),
    ).withColumn("reason", F.coalesce(F.col("drop_reason"), F.col("_reject"))).drop("_reject")


def as_landing(valid: DataFrame, contract: Contract) -> DataFrame:
    """Valid records of one topic in the landing envelope (log_key, payload, ...)."""
    one = valid.where(F.col("topic") == contract.topic).withColumn(
        "_doc", J.parse_body(F.col("body"))
    )
    return one.select(
        F.col("record_key").alias("log_key"),
        J.typed_payload("_doc", contract).alias("payload"),
        "log_partition",
        "log_offset",
        "log_time",
    )
