"""Alert lifecycle by arrival order: how often each missing-document alert was raised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimguard.operators.ordering import range_slices
from claimguard.operators.rules import ALERT_ID_PREFIX
from claimguard.sources.contracts import OPEN_STATUSES


#: Arrival order of a claim's records.
ARRIVAL = ["log_time", "_table", "log_offset", "log_partition"]


def alert_history(
    submission_records: DataFrame, status_records: DataFrame, document_records: DataFrame
) -> DataFrame:
    """Replays each claim's records in arrival order and tracks its alert.

    One row per record: claim_id, the ARRIVAL columns, ``exists`` (the alert is
    present after the record), ``raised`` and ``withdrawn`` (the record changed it).

    Order: log time, then table (submission, status, document), then offset and
    partition. After each record the alert exists when the claim has a
    submission, its latest status so far (newest event time) is open and no
    document has arrived. The replay runs within ordered slices of each claim's
    history (a claim with a huge history spans several tasks) and takes the
    running counts and latest status of the claim's earlier slices as a carry.
    """
    cols = ["claim_id", "log_time", "_table", "log_offset", "log_partition", "_status"]
    subs = submission_records.select(
        "claim_id", "log_time", F.lit(0).alias("_table"), "log_offset", "log_partition",
        F.lit(None).cast("struct<event_ts:timestamp,log_offset:bigint,log_partition:int,new_status:string>").alias("_status"),
    )
    stats = status_records.select(
        "claim_id", "log_time", F.lit(1).alias("_table"), "log_offset", "log_partition",
        F.struct("event_ts", "log_offset", "log_partition", "new_status").alias("_status"),
    )
    docs = document_records.select(
        "claim_id", "log_time", F.lit(2).alias("_table"), "log_offset", "log_partition",
        F.lit(None).cast("struct<event_ts:timestamp,log_offset:bigint,log_partition:int,new_status:string>").alias("_status"),
    )
    events = (
        subs.select(*cols).unionByName(stats.select(*cols)).unionByName(docs.select(*cols))
        .withColumn("_is_sub", (F.col("_table") == 0).cast("long"))
        .withColumn("_is_doc", (F.col("_table") == 2).cast("long"))
    )
    order = ARRIVAL
    sliced = range_slices(events, [F.col("claim_id")] + [F.col(c) for c in order])

    # Running state within each slice of a claim's history; a single sort serves both windows.
    # Replayed rows share a slice, so they are dropped there.
    by_row = Window.partitionBy("_pid", "claim_id").orderBy(*order)
    running = sliced.distinct().withColumns({
        "_l_sub": F.sum("_is_sub").over(by_row.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_l_doc": F.sum("_is_doc").over(by_row.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_l_status": F.max("_status").over(by_row.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_p_status": F.max("_status").over(by_row.rowsBetween(Window.unboundedPreceding, -1)),
    })
    # Carry from a claim's earlier slices. Only a slice's first and last claim can reach
    # into another slice, so this table has at most two rows per slice. Replayed rows do not matter here.
    spread = sliced.groupBy("claim_id").agg(F.min("_pid").alias("_low"), F.max("_pid").alias("_high"))
    spread = spread.where("_low < _high").select("claim_id")
    tot = sliced.join(F.broadcast(spread), "claim_id", "left_semi").groupBy("_pid", "claim_id").agg(
        F.sum("_is_sub").alias("_t_sub"), F.sum("_is_doc").alias("_t_doc"),
        F.max("_status").alias("_t_status"),
    )
    before = Window.partitionBy("claim_id").orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = tot.select(
        "_pid", "claim_id",
        F.sum("_t_sub").over(before).alias("_c_sub"),
        F.sum("_t_doc").over(before).alias("_c_doc"),
        F.max("_t_status").over(before).alias("_c_status"),
    )

    def alert_exists(subs_seen, docs_seen, status_struct):
        status = F.coalesce(status_struct["new_status"], F.lit("submitted"))
        return (subs_seen > 0) & status.isin(*OPEN_STATUSES) & ~(docs_seen > 0)

    j = running.join(F.broadcast(carry), ["_pid", "claim_id"], "left")
    zero = F.lit(0).cast("long")
    subs_seen = F.coalesce("_c_sub", zero) + F.col("_l_sub")
    docs_seen = F.coalesce("_c_doc", zero) + F.col("_l_doc")
    exists = alert_exists(subs_seen, docs_seen, F.greatest("_c_status", "_l_status"))
    existed = alert_exists(
        subs_seen - F.col("_is_sub"), docs_seen - F.col("_is_doc"), F.greatest("_c_status", "_p_status")
    )
    return j.withColumns({"exists": exists, "_before": existed}).select(
        "claim_id", *order, "exists",
        (F.col("exists") & ~F.col("_before")).alias("raised"),
        (~F.col("exists") & F.col("_before")).alias("withdrawn"),
    )


def alert_lifecycle(
    submission_records: DataFrame, status_records: DataFrame, document_records: DataFrame
) -> DataFrame:
    """Per alert ever raised: how often, when first, and whether it is open now.

    Raises and withdrawals take turns, so an alert is open when it was raised more
    often than withdrawn.
    """
    history = alert_history(submission_records, status_records, document_records)
    per_claim = history.where(F.col("raised") | F.col("withdrawn")).groupBy("claim_id").agg(
        F.count_if("raised").alias("raised_count"),
        F.count_if("withdrawn").alias("_withdrawn"),
        F.min(F.when(F.col("raised"), F.col("log_time"))).alias("first_raised_at"),
    )
    return per_claim.select(
        F.concat(F.lit(ALERT_ID_PREFIX), F.col("claim_id")).alias("alert_id"),
        "claim_id",
        F.col("raised_count").cast("bigint").alias("raised_count"),
        "first_raised_at",
        (F.col("raised_count") > F.col("_withdrawn")).alias("is_open"),
    )


def provider_alert_trend(history: DataFrame, enriched: DataFrame) -> DataFrame:
    """New, re-raised and withdrawn alerts per provider and day, with the balance at the day's end.

    A change counts for the UTC day on which its record was received. The balance
    adds up all raises minus all withdrawals so far, so the last one equals the
    provider's current alerts. Days without a change have no row.
    """
    changes = history.where(F.col("raised") | F.col("withdrawn")).select(
        "claim_id", F.to_date("log_time").alias("day"),
        F.col("raised").cast("bigint").alias("raised"), F.col("withdrawn").cast("bigint").alias("withdrawn"),
    )
    # Fold to one row per claim and day before providers come in; the first day also marks the first raise.
    days = changes.groupBy("claim_id", "day").agg(F.sum("raised").alias("raised"), F.sum("withdrawn").alias("withdrawn"))
    first = changes.groupBy("claim_id").agg(F.min("day").alias("first_day"))
    per_day = (
        days.join(first, "claim_id")
        .join(enriched.select("claim_id", "provider_id"), "claim_id")
        .groupBy("provider_id", "day")
        .agg(
            F.count_if(F.col("day") == F.col("first_day")).alias("new_alerts"),
            F.sum("raised").alias("raised"),
            F.sum("withdrawn").alias("withdrawn_alerts"),
        )
    )
    so_far = Window.partitionBy("provider_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "provider_id", "day", "new_alerts", (F.col("raised") - F.col("new_alerts")).alias("reraised_alerts"),
        "withdrawn_alerts", F.sum(F.col("raised") - F.col("withdrawn_alerts")).over(so_far).alias("open_alerts"),
    )
