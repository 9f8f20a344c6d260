"""Topic landings: one Parquet table per event type in the log envelope.

Each landing row has ``log_key binary``, ``payload struct`` (NULL when the record
could not be read), ``log_partition int``, ``log_offset long`` and
``log_time timestamp``. A record is identified by ``(log_partition, log_offset)``;
rows equal in those two columns are replayed copies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from claimguard.functions.times import parse_iso_time
from claimguard.sources.contracts import DOCUMENT, PAYMENT, PROFILE, STATUS, SUBMITTED, Contract

RECORD_ID = ["log_partition", "log_offset"]


def landing_schema(contract: Contract) -> StructType:
    """The envelope schema of a landing table for one contract."""
    return StructType(
        [
            StructField("log_key", BinaryType(), True),
            StructField("payload", contract.payload_schema, True),
            StructField("log_partition", IntegerType(), True),
            StructField("log_offset", LongType(), True),
            StructField("log_time", TimestampType(), True),
        ]
    )


def read_landing(spark: SparkSession, path: str, contract: Contract) -> DataFrame:
    """Read one landing with its declared schema (an empty folder still has columns)."""
    return spark.read.schema(landing_schema(contract)).parquet(path)


@dataclass
class Landings:
    """The five landings of the claims workload."""

    submissions: DataFrame
    statuses: DataFrame
    documents: DataFrame
    profiles: DataFrame
    payments: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Landings":
        """Read ``<folder>/<landing>.parquet`` for the five landings."""

        def one(c: Contract) -> DataFrame:
            return read_landing(spark, f"{folder}/{c.landing}.parquet", c)

        return cls(one(SUBMITTED), one(STATUS), one(DOCUMENT), one(PROFILE), one(PAYMENT))

    def received_by(self, as_of) -> "Landings":
        """Only rows the log had received at ``as_of`` (a timestamp column or literal)."""
        cond = F.col("log_time") <= as_of
        return Landings(*(df.where(cond) for df in self.frames()))

    def received_before(self, bound) -> "Landings":
        cond = F.col("log_time") < bound
        return Landings(*(df.where(cond) for df in self.frames()))

    def frames(self) -> tuple[DataFrame, ...]:
        return (self.submissions, self.statuses, self.documents, self.profiles, self.payments)


def distinct_records(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop replayed rows: rows equal in (log_partition, log_offset) count once.

    Replayed rows are verbatim copies, so with ``cols`` the job keeps just those
    columns plus the record id and takes distinct rows: a hash aggregate with
    map-side combining over a narrow row. Without ``cols`` every column is kept
    (deduplicated on the record id). Either way the shuffle is keyed on values
    that include the unique record id, so it is balanced however skewed the
    business keys are.
    """
    if cols is None:
        return df.dropDuplicates(RECORD_ID)
    keep = list(dict.fromkeys(list(cols) + RECORD_ID))
    return df.select(*keep).distinct()


def _flatten(df: DataFrame, contract: Contract, renames: dict[str, str] | None = None) -> DataFrame:
    renames = renames or {}
    cols = [F.col("log_key").cast("string").alias("kafka_key")]
    cols += [F.col(f"payload.{f}").alias(renames.get(f, f)) for f in contract.fields]
    cols += [F.col("log_partition"), F.col("log_offset"), F.col("log_time")]
    return df.where(F.col("payload").isNotNull()).select(*cols)


def flatten_submissions(df: DataFrame) -> DataFrame:
    """Submissions as flat columns; ``region`` becomes ``claim_region``. Copies kept."""
    return _flatten(df, SUBMITTED, {"region": "claim_region"})


def flatten_documents(df: DataFrame) -> DataFrame:
    return _flatten(df, DOCUMENT)


def flatten_statuses(df: DataFrame) -> DataFrame:
    return _flatten(df, STATUS)


def flatten_profiles(df: DataFrame) -> DataFrame:
    return _flatten(df, PROFILE)


def flatten_payments(df: DataFrame) -> DataFrame:
    return _flatten(df, PAYMENT)


# Typed record views used by the rules: non-null payload, a non-null key and a
# parseable time. Replayed rows are NOT removed here; aggregations that count
# records call ``distinct_records`` first, and latest-per-key picks are immune.


def submission_records(df: DataFrame) -> DataFrame:
    """Submissions with ``submitted_ts``; unparseable times and NULL claim ids dropped."""
    return (
        flatten_submissions(df)
        .withColumn("submitted_ts", parse_iso_time("submitted_at"))
        .where(F.col("claim_id").isNotNull() & F.col("submitted_ts").isNotNull())
    )


def status_records(df: DataFrame) -> DataFrame:
    """Status transitions with ``event_ts``; unparseable times and NULL claim ids dropped."""
    return (
        flatten_statuses(df)
        .withColumn("event_ts", parse_iso_time("event_time"))
        .where(F.col("claim_id").isNotNull() & F.col("event_ts").isNotNull())
    )


def document_records(df: DataFrame) -> DataFrame:
    """Document uploads with ``uploaded_ts``; unparseable times and NULL claim ids dropped."""
    return (
        flatten_documents(df)
        .withColumn("uploaded_ts", parse_iso_time("uploaded_at"))
        .where(F.col("claim_id").isNotNull() & F.col("uploaded_ts").isNotNull())
    )


def profile_records(df: DataFrame) -> DataFrame:
    """Profile versions with ``event_ts``; unparseable times and NULL provider ids dropped."""
    return (
        flatten_profiles(df)
        .withColumn("event_ts", parse_iso_time("event_time"))
        .where(F.col("provider_id").isNotNull() & F.col("event_ts").isNotNull())
    )


def payment_records(df: DataFrame) -> DataFrame:
    """Payments with ``paid_ts``; unparseable times dropped."""
    return flatten_payments(df).withColumn("paid_ts", parse_iso_time("paid_at")).where(
        F.col("paid_ts").isNotNull()
    )
