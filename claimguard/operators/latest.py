"""Latest record per key.

A key's latest record is the one with the greatest ordering tuple. The pick is a
plain ``groupBy(key).agg(max(struct(order..., values...)))``: the aggregation is
computed partially on every map task before the shuffle, so one hot key sends at
most one row per map task across the network, and replayed copies of a record
cannot change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimguard.functions.times import utc_text


def latest_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    ``order`` columns must be non-NULL for a deterministic pick; ties in the whole
    tuple can only come from copies of one record.
    """
    packed = F.max(F.struct(*[F.col(c) for c in list(order) + list(values)])).alias("_latest")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in list(order) + list(values)]
    )


def latest_status_state(status_records: DataFrame) -> DataFrame:
    """Newest transition per claim by parsed event time, ties by offset then partition.

    Columns: claim_id, event_ts, log_offset, log_partition, new_status, reason.
    Transitions are not validated: old_status is ignored.
    """
    return latest_by(
        status_records,
        ["claim_id"],
        ["event_ts", "log_offset", "log_partition"],
        ["new_status", "reason"],
    )


def latest_profile_state(profile_records: DataFrame) -> DataFrame:
    """Newest profile version per provider by parsed event time, ties by offset then partition.

    Columns: provider_id, event_ts, log_offset, log_partition, specialty, region, risk_tier.
    """
    return latest_by(
        profile_records,
        ["provider_id"],
        ["event_ts", "log_offset", "log_partition"],
        ["specialty", "region", "risk_tier"],
    )


def latest_status(status_records: DataFrame) -> DataFrame:
    """Public form: claim_id, new_status, reason, event_time (UTC text)."""
    s = latest_status_state(status_records)
    return s.select("claim_id", "new_status", "reason", utc_text("event_ts").alias("event_time"))


def latest_profile(profile_records: DataFrame) -> DataFrame:
    """Public form: provider_id, specialty, region, risk_tier, event_time (UTC text)."""
    p = latest_profile_state(profile_records)
    return p.select(
        "provider_id", "specialty", "region", "risk_tier", utc_text("event_ts").alias("event_time")
    )
