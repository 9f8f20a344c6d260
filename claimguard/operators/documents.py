"""Per-claim document summary and presence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimguard.functions.times import utc_text
from claimguard.sources.landings import distinct_records


def document_summary_state(document_records: DataFrame) -> DataFrame:
    """Per claim named by a document: earliest upload and number of records.

    Replayed rows count once; the same document sent again at another offset
    counts again. Columns: claim_id, first_uploaded_ts, document_count.
    """
    return (
        distinct_records(document_records, ["claim_id", "uploaded_ts"])
        .groupBy("claim_id")
        .agg(
            F.min("uploaded_ts").alias("first_uploaded_ts"),
            F.count(F.lit(1)).alias("document_count"),
        )
    )


def document_summary(document_records: DataFrame) -> DataFrame:
    s = document_summary_state(document_records)
    return s.select(
        "claim_id", utc_text("first_uploaded_ts").alias("first_uploaded_at"), "document_count"
    )


def documented_claims(document_records: DataFrame) -> DataFrame:
    """Distinct claim ids with at least one document record (no record counting needed)."""
    return document_records.select("claim_id").distinct()


def undocumented_claims(enriched: DataFrame, documented: DataFrame) -> DataFrame:
    """Claims with no document of any type, whatever their status (an anti join)."""
    return enriched.join(documented, "claim_id", "left_anti")


def document_presence(enriched: DataFrame, summary_state: DataFrame) -> DataFrame:
    """Every claim once, marked with whether it has documents.

    The summary is already one row per claim, so the left join cannot fan out.
    """
    s = summary_state.select(
        "claim_id", "document_count", "first_uploaded_ts", F.lit(True).alias("_has")
    )
    return enriched.join(s, "claim_id", "left").select(
        "claim_id",
        "provider_id",
        "current_status",
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_documents"),
        F.coalesce(F.col("document_count"), F.lit(0).cast("bigint")).alias("document_count"),
        utc_text("first_uploaded_ts").alias("first_uploaded_at"),
    )
