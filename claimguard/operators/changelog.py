"""Keyed changelogs: diffs between snapshots and snapshots from changelogs.

A changelog row is ``key``, ``op`` ('upsert' or 'delete') and ``value`` (the
new row as a struct, NULL for a delete, i.e. a tombstone). Last write wins per
key; the key is repeated inside the value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed(df: DataFrame, key_col: str) -> DataFrame:
    """``key`` first, then every output column (the key repeated in the row)."""
    return df.select(F.col(key_col).cast("string").alias("key"), *df.columns)


def diff(before: DataFrame, after: DataFrame, key_col: str) -> DataFrame:
    """Changes turning ``before`` into ``after``, both one row per ``key_col``.

    New or changed rows (all columns compared, NULL equal to NULL) are upserts,
    vanished keys are deletes; unchanged keys give no row. A full outer join on
    the key, so both sides shuffle once on the key.
    """
    cols = after.columns
    b = before.select(F.col(key_col).alias("key"), F.struct(*[F.col(c) for c in cols]).alias("_b"))
    a = after.select(F.col(key_col).alias("key"), F.struct(*[F.col(c) for c in cols]).alias("_a"))
    j = b.join(a, "key", "full_outer").where(~F.col("_b").eqNullSafe(F.col("_a")))
    return j.select(
        F.col("key").cast("string").alias("key"),
        F.when(F.col("_a").isNull(), F.lit("delete")).otherwise(F.lit("upsert")).alias("op"),
        F.col("_a").alias("value"),
    )


def latest_changes(changes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Last change per key by ``order`` (e.g. batch id); deletes kept as tombstones."""
    packed = F.max(F.struct(*[F.col(c) for c in order], F.col("op"), F.col("value"))).alias("_m")
    return changes.groupBy("key").agg(packed).select(
        "key", F.col("_m.op").alias("op"), F.col("_m.value").alias("value")
    )


def snapshot(changes: DataFrame, order: Sequence[str], drop_deletes: bool = True) -> DataFrame:
    """Current table from a changelog: latest change per key, tombstoned keys removed.

    With ``drop_deletes=False`` tombstones are discarded *before* the latest
    pick, which reproduces a reader that ignores deletes.
    """
    if not drop_deletes:
        live = changes.where(F.col("op") == "upsert")
        return latest_changes(live, order).select("value.*")
    last = latest_changes(changes, order)
    return last.where(F.col("op") == "upsert").select("value.*")
