"""The rules kept current over streams, with retractions, in ``foreachBatch``.

Spark's stream-stream joins cannot withdraw a row (a late document must delete
an alert), so the rules run per micro-batch on the affected keys:

1. The batch's records are appended to per-landing history under ``batch_id=N``.
2. Touched claims are those named by a record of the batch plus every claim of
   a provider whose profile changed; touched providers are the providers of
   touched claims plus those with a profile change.
3. The batch rule functions run on the history of just those keys (semi joins;
   nothing is collected to the driver). Scores use every claim of a touched
   provider.
4. The new rows are diffed with the previous snapshot of the same keys (latest
   change per key over earlier batches): new or changed rows are upserts,
   vanished keys are tombstones.
5. Changes are written under ``batch_id=N``, then a commit marker.

Replaying batch N rewrites the same folders from the same inputs, so a restart
from the checkpoint neither loses nor duplicates changes. A micro-batch hides
intermediate states another engine might emit record by record; what matches
the batch job is the snapshot after each batch.

History is compacted every ``compact_every`` batches into what the four
outputs need: distinct submission records, the winning status record per
claim, one document record per claim and the winning profile per provider
(payments change no output). Later batches read the newest compacted base
plus only the batches after it, so the rows read per batch track the number of
keys rather than the number of records ever received.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from claimguard.functions.times import parse_iso_time
from claimguard.operators.changelog import diff, snapshot
from claimguard.plans.views import RiskViews
from claimguard.sources import landings as L
from claimguard.operators import enrich, rules
from claimguard.sources.contracts import BY_LANDING, RECORD_CONTRACTS
from claimguard.streaming import sinks

# Output name, key column, the column its keys are touched by, and the touch kind.
STREAM_OUTPUTS = (
    ("enriched", "claim_id", "claim_id", "claims"),
    ("alerts", "alert_id", "claim_id", "claims"),
    ("breaches", "breach_id", "claim_id", "claims"),
    ("scores", "provider_id", "provider_id", "providers"),
)


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of all landings: envelope columns, ``source`` and one payload column per landing."""
    parts = [
        df.select(
            F.lit(name).alias("source"), "log_key", "log_partition", "log_offset", "log_time",
            F.col("payload").alias(name),
        )
        for name, df in streams.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _payload_schema(name: str) -> StructType:
    return L.landing_schema(BY_LANDING[name])


def output_schema(name: str) -> StructType:
    """Changelog row schema of one output: key, op and the value struct."""
    cols = {
        "enriched": enrich.ENRICHED_COLUMNS,
        "alerts": rules.ALERT_COLUMNS,
        "breaches": rules.BREACH_COLUMNS,
        "scores": rules.SCORE_COLUMNS,
    }[name]
    types = {
        "amount": DoubleType(), "total_claims": LongType(), "denied_claims": LongType(),
        "stale_claims": LongType(), "missing_document_claims": LongType(),
        "risk_score": DoubleType(), "score_window_minutes": IntegerType(),
    }
    value = StructType([StructField(c, types.get(c, StringType()), True) for c in cols])
    return StructType(
        [
            StructField("key", StringType(), True),
            StructField("op", StringType(), True),
            StructField("value", value, True),
        ]
    )


def compact_landing(landing: str, rows: DataFrame) -> DataFrame:
    """The rows of one landing the four outputs still need, in landing form.

    Status and profile picks keep the winning record (newest event time, then
    offset, then partition); any later record is compared with it as it would
    have been with the whole history. Document existence needs one record.
    """
    cols = ["log_key", "payload", "log_partition", "log_offset", "log_time"]
    if landing == "claim_submitted":
        recs = L.submission_records(rows).select("log_partition", "log_offset")
        return rows.join(recs.distinct(), ["log_partition", "log_offset"], "left_semi").dropDuplicates(
            L.RECORD_ID
        ).select(*cols)
    if landing in ("claim_status_updated", "provider_profile_updated", "claim_document_uploaded"):
        parse = {
            "claim_status_updated": ("claim_id", "event_time"),
            "provider_profile_updated": ("provider_id", "event_time"),
            "claim_document_uploaded": ("claim_id", "uploaded_at"),
        }[landing]
        key, time_field = parse
        ts = parse_iso_time(F.col(f"payload.{time_field}"))
        valid = rows.where(
            F.col("payload").isNotNull() & F.col(f"payload.{key}").isNotNull() & ts.isNotNull()
        ).withColumn("_ts", ts)
        row = F.struct(*[F.col(c) for c in cols])
        if landing == "claim_document_uploaded":
            pick = F.min(F.struct("log_offset", "log_partition", row.alias("r")))
        else:
            pick = F.max(F.struct("_ts", "log_offset", "log_partition", row.alias("r")))
        return valid.groupBy(F.col(f"payload.{key}").alias("_k")).agg(pick.alias("_m")).select(
            "_m.r.*"
        )
    return rows.where(F.lit(False)).select(*cols)


class RiskStream:
    """Keeps the four outputs as keyed changelogs under ``out`` while landings stream in."""

    def __init__(self, out: str, on_commit=None, compact_every: int | None = 20):
        self.out = out
        self.on_commit = on_commit
        self.compact_every = compact_every

    # locations
    def hist_root(self, landing: str) -> str:
        return os.path.join(self.out, "hist", landing)

    def changes_root(self, output: str) -> str:
        return os.path.join(self.out, "changes", output)

    def base_root(self, landing: str) -> str:
        return os.path.join(self.out, "base", landing)

    # reads
    def latest_base(self, spark: SparkSession, upto: int) -> int | None:
        """Newest completed compaction at or before batch ``upto`` (one scalar to the driver)."""
        marks = os.path.join(self.out, "base", "_commits")
        try:
            got = (
                spark.read.schema(f"done int, {sinks.BATCH_COLUMN} int").json(marks)
                .where(F.col(sinks.BATCH_COLUMN) <= upto)
                .agg(F.max(sinks.BATCH_COLUMN))
                .first()[0]
            )
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return None
            raise
        return got

    def history(
        self, spark: SparkSession, landing: str, upto: int, base_upto: int | None = None
    ) -> DataFrame:
        """Rows received up to batch ``upto``: the newest compacted base at or before
        ``base_upto`` (default ``upto``) plus the batches after it."""
        schema = _payload_schema(landing)
        df = sinks.read_batches(spark, self.hist_root(landing), schema)
        limit = upto if base_upto is None else base_upto
        base = self.latest_base(spark, limit) if self.compact_every and limit >= 0 else None
        if base is None:
            return df.where(F.col(sinks.BATCH_COLUMN) <= upto).drop(sinks.BATCH_COLUMN)
        recent = df.where(
            (F.col(sinks.BATCH_COLUMN) > base) & (F.col(sinks.BATCH_COLUMN) <= upto)
        ).drop(sinks.BATCH_COLUMN)
        compacted = spark.read.schema(schema).parquet(sinks.batch_path(self.base_root(landing), base))
        return compacted.unionByName(recent)

    def compact(self, spark: SparkSession, n: int) -> None:
        """Rewrite the history up to batch ``n`` as a compacted base, then mark it done.

        Built from an earlier base (never base ``n`` itself), so compacting a
        replayed batch does not read the folder it rewrites.
        """
        for c in RECORD_CONTRACTS:
            rows = compact_landing(c.landing, self.history(spark, c.landing, n, base_upto=n - 1))
            sinks.write_batch(rows, self.base_root(c.landing), n)
        sinks.commit(spark, os.path.join(self.out, "base"), n)

    def changes(self, spark: SparkSession, output: str) -> DataFrame:
        return sinks.read_batches(spark, self.changes_root(output), output_schema(output))

    def current(self, spark: SparkSession, output: str) -> DataFrame:
        """The output's current table: latest committed change per key, tombstones removed."""
        ch = sinks.committed(spark, self.out, self.changes(spark, output))
        return snapshot(ch, [sinks.BATCH_COLUMN])

    # the micro-batch
    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._process(spark, batch, batch_id)
        finally:
            batch.unpersist()
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(spark, batch_id)
        if self.on_commit is not None:
            self.on_commit(spark, batch_id)

    def _process(self, spark: SparkSession, batch: DataFrame, n: int) -> None:
        for c in RECORD_CONTRACTS:
            if c.landing not in batch.columns:
                rows = batch.where(F.lit(False)).select(
                    "log_key", F.lit(None).cast(c.payload_schema).alias("payload"),
                    "log_partition", "log_offset", "log_time",
                )
            else:
                rows = batch.where(F.col("source") == c.landing).select(
                    "log_key", F.col(c.landing).alias("payload"), "log_partition", "log_offset",
                    "log_time",
                )
            sinks.write_batch(rows, self.hist_root(c.landing), n)

        hist = {c.landing: self.history(spark, c.landing, n) for c in RECORD_CONTRACTS}
        claim_of = {
            "claim_submitted": "claim_id",
            "claim_status_updated": "claim_id",
            "claim_document_uploaded": "claim_id",
        }
        batch_claims = None
        for landing, field in claim_of.items():
            if landing in batch.columns:
                ids = batch.where(F.col("source") == landing).select(
                    F.col(f"{landing}.{field}").alias("claim_id")
                )
                batch_claims = ids if batch_claims is None else batch_claims.unionByName(ids)
        if "provider_profile_updated" in batch.columns:
            batch_providers = batch.where(F.col("source") == "provider_profile_updated").select(
                F.col("provider_profile_updated.provider_id").alias("provider_id")
            )
        else:
            batch_providers = spark.createDataFrame([], "provider_id string")
        if batch_claims is None:
            batch_claims = spark.createDataFrame([], "claim_id string")

        subs = hist["claim_submitted"].where(F.col("payload").isNotNull()).select(
            F.col("payload.claim_id").alias("claim_id"),
            F.col("payload.provider_id").alias("provider_id"),
        )
        claims = (
            batch_claims.unionByName(
                subs.join(batch_providers, "provider_id", "left_semi").select("claim_id")
            )
            .where(F.col("claim_id").isNotNull())
            .distinct()
        )
        claims.persist(StorageLevel.MEMORY_AND_DISK)
        providers = (
            batch_providers.unionByName(subs.join(claims, "claim_id", "left_semi").select("provider_id"))
            .where(F.col("provider_id").isNotNull())
            .distinct()
        )
        providers.persist(StorageLevel.MEMORY_AND_DISK)
        score_claims = (
            subs.join(providers, "provider_id", "left_semi").select("claim_id").distinct()
        )
        score_claims.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            def by_claim(df: DataFrame, keys: DataFrame) -> DataFrame:
                return df.join(
                    keys.withColumnRenamed("claim_id", "_k"),
                    F.col("payload.claim_id") == F.col("_k"),
                    "left_semi",
                )

            def by_provider(df: DataFrame) -> DataFrame:
                return df.join(
                    providers.withColumnRenamed("provider_id", "_k"),
                    F.col("payload.provider_id") == F.col("_k"),
                    "left_semi",
                )

            if n == 0 and self.latest_base(spark, 0) is None:
                # The first batch is the whole history: every key in it is touched.
                whole = RiskViews(
                    L.Landings(
                        hist["claim_submitted"],
                        hist["claim_status_updated"],
                        hist["claim_document_uploaded"],
                        hist["provider_profile_updated"],
                        hist["claim_payment_processed"],
                    )
                )
                claim_view = score_view = whole
            else:
                claim_view, score_view = self._touched_views(
                    hist, by_claim, by_provider, claims, score_claims
                )
            fresh = {
                "enriched": claim_view.enriched,
                "alerts": claim_view.alerts,
                "breaches": claim_view.breaches,
                "scores": score_view.scores,
            }
            touched = {"claims": claims, "providers": providers}
            with claim_view.shared_state(), score_view.shared_state():
                self._write_changes(spark, n, fresh, touched)
            sinks.commit(spark, self.out, n)
        finally:
            for df in (claims, providers, score_claims):
                df.unpersist()

    @staticmethod
    def _touched_views(hist, by_claim, by_provider, claims, score_claims):
        """Rule views over the history of touched claims and touched providers only."""
        claim_view = RiskViews(
            L.Landings(
                by_claim(hist["claim_submitted"], claims),
                by_claim(hist["claim_status_updated"], claims),
                by_claim(hist["claim_document_uploaded"], claims),
                by_provider(hist["provider_profile_updated"]),
                by_claim(hist["claim_payment_processed"], claims),
            )
        )
        score_view = RiskViews(
            L.Landings(
                by_provider(hist["claim_submitted"]),
                by_claim(hist["claim_status_updated"], score_claims),
                by_claim(hist["claim_document_uploaded"], score_claims),
                by_provider(hist["provider_profile_updated"]),
                hist["claim_payment_processed"].where(F.lit(False)),
            )
        )
        return claim_view, score_view

    def _write_changes(self, spark: SparkSession, n: int, fresh: dict, touched: dict) -> None:
        """Diff each output's fresh rows for the touched keys with their previous snapshot."""
        for name, key, touch_col, kind in STREAM_OUTPUTS:
            if n == 0:
                prev = fresh[name].where(F.lit(False))
            else:
                earlier = self.changes(spark, name).where(F.col(sinks.BATCH_COLUMN) < n)
                prev = snapshot(earlier, [sinks.BATCH_COLUMN]).join(
                    touched[kind], touch_col, "left_semi"
                ).select(*fresh[name].columns)
            sinks.write_batch(diff(prev, fresh[name], key), self.changes_root(name), n)


def start_risk_stream(
    spark: SparkSession,
    streams: dict[str, DataFrame],
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    on_commit=None,
    compact_every: int | None = 20,
):
    """Start the rules stream; ``streams`` maps landing names to streaming DataFrames."""
    engine = RiskStream(out, on_commit, compact_every)
    writer = (
        tagged_union(streams)
        .writeStream.foreachBatch(engine.process)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return engine, writer.start()
