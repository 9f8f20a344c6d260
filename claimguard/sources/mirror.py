"""Relational mirror of a keyed output (the alert table) over JDBC.

The mirror holds one row per key. A sync applies a changelog to it: the latest
change per key wins, upserts replace the row, tombstones delete it, and
columns that appear in the changes are added. The merge is DataFrame work;
the database sees one plain JDBC read and one overwrite of the merged rows,
which were first written to the shared folder so the overwrite never reads
the table it replaces. Replaying the same changes leaves the table unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from claimguard.operators.changelog import latest_changes
from claimguard.session import run_dir


def apply_changes(current: DataFrame | None, changes: DataFrame, key_col: str, order: list[str]) -> DataFrame:
    """The mirror's rows after applying ``changes`` (key, op, value, order columns).

    Rows whose key has any change are replaced by the latest change (or removed
    by a tombstone); other rows stay. New value columns are added, absent ones
    kept as NULL.
    """
    last = latest_changes(changes, order)
    upserts = last.where(F.col("op") == "upsert").select("value.*")
    if current is None:
        return upserts
    kept = current.join(last.select(F.col("key").alias(key_col)), key_col, "left_anti")
    return kept.unionByName(upserts, allowMissingColumns=True)


def read_mirror(spark: SparkSession, url: str, table: str, properties: dict) -> DataFrame | None:
    try:
        return spark.read.jdbc(url, table, properties=properties)
    except AnalysisException:
        return None
    except Exception as e:  # a missing table surfaces as a driver SQL error
        if "exist" in str(e).lower() or "not found" in str(e).lower():
            return None
        raise


def sync_mirror(
    spark: SparkSession,
    changes: DataFrame,
    url: str,
    table: str,
    properties: dict,
    key_col: str = "alert_id",
    order: list[str] | None = None,
) -> DataFrame:
    """Create the table if absent, add new columns, upsert by key and delete on tombstones."""
    current = read_mirror(spark, url, table, properties)
    merged = apply_changes(current, changes, key_col, order or ["batch_id"])
    staged = os.path.join(run_dir(spark, "mirror"), "rows")
    merged.write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged)
    rows.write.jdbc(url, table, mode="overwrite", properties=properties)
    return rows
