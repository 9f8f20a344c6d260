"""Reports per provider and member: time in each status, denials, pattern alerts, payments, billing frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimguard.functions.times import utc_text
from claimguard.operators.ordering import range_slices
from claimguard.sources.landings import distinct_records

PATTERN_ID_PREFIX = "ALT-PROVIDER-PATTERN-"
PATTERN_TYPE = "provider_pattern"
PATTERN_LEVELS = ("high", "critical")
DECIDED_STATUSES = ("approved", "paid", "denied")


def status_changes(status_records: DataFrame) -> DataFrame:
    """Records that give their claim another status: claim_id, event_ts, offset, partition, ``old``, ``new``.

    Records follow each other by event time, then offset, then partition, and a
    claim starts as ``submitted``. A claim with a long history spans several
    ordered slices; each slice takes over the last status of the earlier ones.
    """
    order = ["event_ts", "log_offset", "log_partition"]
    records = distinct_records(status_records.where(F.col("new_status").isNotNull()), ["claim_id", "event_ts", "new_status"])
    sliced = range_slices(records, [F.col("claim_id"), *map(F.col, order)])
    last = sliced.groupBy("_pid", "claim_id").agg(F.max(F.struct(*order, "new_status")).alias("_last"))
    earlier = Window.partitionBy("claim_id").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select("_pid", "claim_id", F.max("_last").over(earlier)["new_status"].alias("_carry"))
    previous = F.lag("new_status").over(Window.partitionBy("_pid", "claim_id").orderBy(*order))
    return (
        sliced.join(carry, ["_pid", "claim_id"])
        .withColumn("old", F.coalesce(previous, "_carry", F.lit("submitted")))
        .where(F.col("old") != F.col("new_status"))
        .select("claim_id", *order, "old", F.col("new_status").alias("new"))
    )


def status_dwell_times(enriched_state: DataFrame, changes: DataFrame) -> DataFrame:
    """How often and how long the claims of each provider stay in each status.

    A stay lasts from one change of status to the next; the first starts with the
    submission. Its length is the time at its end minus the time at its start, so
    every change adds its time to the status it ends and takes it from the one it
    starts. What the open stays took is given back, and no row needs its successor.
    """
    seconds = F.unix_seconds("event_ts")
    entry = lambda status, time, begun, ended, still: F.struct(
        status.alias("status"), time.alias("seconds"), F.lit(begun).alias("stays"), F.lit(ended).alias("ended"), F.lit(still).alias("open")
    )
    claims = enriched_state.select("claim_id", "provider_id", F.unix_seconds("submitted_ts").alias("_submitted"))
    moved = changes.select("claim_id", F.inline(F.array(entry(F.col("new"), -seconds, 1, 0, 0), entry(F.col("old"), seconds, 0, 1, 0))))
    last = changes.groupBy("claim_id").agg(F.max(F.struct("event_ts", "log_offset", "log_partition", "new")).alias("_last"))
    start = F.coalesce(F.unix_seconds("_last.event_ts"), "_submitted")
    current = F.coalesce("_last.new", F.lit("submitted"))
    still = claims.join(last, "claim_id", "left").select(
        "provider_id", F.inline(F.array(entry(F.lit("submitted"), -F.col("_submitted"), 1, 0, 0), entry(current, start, 0, 0, 1)))
    )
    totals = (
        moved.join(claims.select("claim_id", "provider_id"), "claim_id").select(*still.columns).union(still)
        .groupBy("provider_id", "status")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("stays", "open", "ended", "seconds")])
    )
    return totals.where("stays > 0").select(
        "provider_id", "status", "stays", F.col("open").alias("open_stays"),
        (F.try_divide(F.col("seconds").cast("double"), F.col("ended").cast("double")) / 3600).alias("mean_hours"),
    )


def provider_denial_patterns(enriched_state: DataFrame) -> DataFrame:
    """Denial rate per provider and procedure beside that of all other providers for the procedure.

    The others' figures are the procedure's totals minus the provider's own, so no
    provider is compared with another one directly.
    """
    denied = F.count_if(F.col("current_status") == "denied")
    own = (
        enriched_state.where(F.col("current_status").isin(*DECIDED_STATUSES))
        .groupBy("provider_id", F.trim("procedure_code").alias("procedure_code"))
        .agg(F.count("*").alias("decided_claims"), denied.alias("denied_claims"))
    )
    totals = own.groupBy(F.col("procedure_code").alias("_code")).agg(
        F.sum("decided_claims").alias("_decided"), F.sum("denied_claims").alias("_denied")
    )
    peers, peers_denied = F.col("_decided") - F.col("decided_claims"), F.col("_denied") - F.col("denied_claims")
    return own.join(totals, F.col("procedure_code").eqNullSafe(F.col("_code"))).select(
        "provider_id", "procedure_code", "decided_claims", "denied_claims",
        (F.col("denied_claims") / F.col("decided_claims")).alias("denial_rate"),
        peers.alias("peer_decided_claims"), F.try_divide(peers_denied, peers).alias("peer_denial_rate"),
    )


def provider_pattern_alerts(scores_state: DataFrame, outcomes: DataFrame) -> DataFrame:
    """An alert, in the fields of the alert contract, for every provider of high or critical risk.

    ``claim_id`` names the claim behind the provider's last activity; of several in
    the same second, the greatest id.
    """
    flagged = scores_state.where(F.col("provider_id").isNotNull() & F.col("risk_level").isin(*PATTERN_LEVELS))
    latest = (
        outcomes.join(flagged.select("provider_id"), "provider_id", "left_semi")
        .groupBy("provider_id")
        .agg(F.max(F.struct(F.unix_seconds("activity_ts").alias("at"), "claim_id")).alias("_latest"))
    )
    message = F.concat(
        F.lit("Provider "), F.col("provider_id"), F.lit(": "), F.col("denied_claims"), F.lit(" denied, "), F.col("stale_claims"),
        F.lit(" open and "), F.col("missing_document_claims"), F.lit(" undocumented of "), F.col("total_claims"), F.lit(" claims"),
    )
    return flagged.join(latest, "provider_id").select(
        F.concat(F.lit(PATTERN_ID_PREFIX), F.col("provider_id")).alias("alert_id"),
        F.col("_latest.claim_id").alias("claim_id"), "provider_id", F.lit(PATTERN_TYPE).alias("alert_type"),
        F.col("risk_level").alias("severity"), message.alias("message"), utc_text("activity_ts").alias("event_time"),
    )


def payments_once(payment_records: DataFrame) -> DataFrame:
    """Payments as payment_id, claim_id, paid_amount: the first record of each id, and every record without one."""
    record = F.struct("log_offset", "log_partition")
    return (
        distinct_records(payment_records, ["payment_id", "claim_id", "paid_amount"])
        .groupBy("payment_id", F.when(F.col("payment_id").isNull(), record).alias("_record"))
        .agg(F.min(F.struct("log_offset", "log_partition", "claim_id", "paid_amount")).alias("_first"))
        .select("payment_id", "_first.claim_id", "_first.paid_amount")
    )


def unmatched_payments(payments: DataFrame, enriched_state: DataFrame) -> DataFrame:
    """Payments whose claim was never submitted."""
    return payments.join(enriched_state.select("claim_id"), "claim_id", "left_anti").select(*payments.columns)


def payment_reconciliation(payments: DataFrame, enriched_state: DataFrame) -> DataFrame:
    """Billed, paid, unpaid and overpaid amounts per provider and month of submission.

    Payments are added up per claim first, so a claim paid twice is billed once.
    Approved or paid claims without a payment are unpaid. A NULL amount counts as 0.
    """
    zero = F.lit(0.0)
    # Amounts are in cents; rounding leaves no trace of the order in which tasks add them up.
    total = lambda amounts: F.round(F.sum(amounts), 4)
    per_claim = payments.groupBy("claim_id").agg(F.sum(F.coalesce("paid_amount", zero)).alias("_paid"))
    amount = F.coalesce("amount", zero)
    unpaid = F.col("_paid").isNull() & F.col("current_status").isin("approved", "paid")
    return (
        enriched_state.join(per_claim, "claim_id", "left")
        .groupBy("provider_id", F.trunc("submitted_ts", "month").alias("month"))
        .agg(
            F.count("*").alias("claims"),
            total(amount).alias("billed_amount"),
            F.count("_paid").alias("paid_claims"),
            total(F.coalesce("_paid", zero)).alias("paid_amount"),
            F.count_if(unpaid).alias("unpaid_claims"),
            total(F.when(unpaid, amount).otherwise(zero)).alias("unpaid_amount"),
            total(F.greatest(F.coalesce(F.col("_paid") - amount, zero), zero)).alias("overpaid_amount"),
        )
    )


def member_claim_frequency(enriched_state: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Claims and distinct providers per member and month of submission, with outliers flagged.

    A member is flagged when their claims or their providers lie more than
    ``deviations`` standard deviations above the mean of all members billed in
    that month. Both lines are the same for the whole month, so whoever has at
    least the figures of a flagged member is flagged too. Sums of whole numbers
    set the lines, which makes them independent of the order of addition.
    """
    claims = enriched_state.where("claim_id is not null and member_id is not null")
    members = claims.groupBy("member_id", F.trunc("submitted_ts", "month").alias("month")).agg(
        F.count("*").alias("claims"), F.countDistinct("provider_id").alias("providers")
    )

    def line(name: str):
        mean = F.sum(name) / F.count("*")
        return mean + deviations * F.sqrt(F.greatest(F.sum(F.col(name) * F.col(name)) / F.count("*") - mean * mean, F.lit(0.0)))

    lines = members.groupBy("month").agg(line("claims").alias("_claims"), line("providers").alias("_providers"))
    return members.join(lines, "month").select(
        "member_id", "month", "claims", "providers",
        ((F.col("claims") > F.col("_claims")) | (F.col("providers") > F.col("_providers"))).alias("flagged"),
    )


def document_turnaround(enriched_state: DataFrame, document_records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of hours from submission to first document, per provider and type.

    Both times count in whole seconds. Hours are negative when the document came before the claim. Ranks are off by
    at most ``1 / accuracy`` of the group, which is summarised before the shuffle.
    Claims without a document of a type, and documents of unknown claims, do not count.
    """
    first = document_records.groupBy("claim_id", "document_type").agg(F.min("uploaded_ts").alias("_first"))
    hours = (F.unix_seconds("_first") - F.unix_seconds("submitted_ts")) / 3600
    return (
        enriched_state.select("claim_id", "provider_id", "submitted_ts")
        .join(first, "claim_id")
        .groupBy("provider_id", "document_type")
        .agg(F.count("*").alias("documented_claims"), F.percentile_approx(hours, [0.5, 0.9], accuracy).alias("_q"))
        .select("provider_id", "document_type", "documented_claims", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))
    )
