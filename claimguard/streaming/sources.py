"""Streaming reads of the landings and the wire log (file sources in log order)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimguard.sources.contracts import Contract
from claimguard.sources.landings import landing_schema
from claimguard.sources.wire import WIRE_SCHEMA


def landing_pattern(folder: str, name: str) -> str:
    """Files of one landing under ``folder``: ``<name>.parquet`` as a file or a folder of parts."""
    return f"{folder}/{name}.parquet*"


def _stream(spark: SparkSession, schema, path: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def landing_stream(
    spark: SparkSession, path: str, contract: Contract, max_files: int | None = None
) -> DataFrame:
    """A landing read as a stream; files are picked up in name order."""
    return _stream(spark, landing_schema(contract), path, max_files)


def wire_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    return _stream(spark, WIRE_SCHEMA, path, max_files)


def kafka_wire_stream(
    spark: SparkSession, bootstrap_servers: str, topics: str, starting_offsets: str = "earliest"
) -> DataFrame:
    """Kafka topics as a stream in the wire-log envelope.

    Needs Spark's Kafka connector (``spark-sql-kafka``) on the classpath. To
    read only recent records, pass per-partition ``starting_offsets`` JSON.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.selectExpr(
        "key AS record_key",
        "value AS record_value",
        "topic",
        "partition AS log_partition",
        "offset AS log_offset",
        "timestamp AS log_time",
    )
