"""Micro-batch sinks: per-batch folders that a replay overwrites, plus commit markers.

Every micro-batch writes its rows under ``batch_id=N``; rerunning batch N
(after a failure or a restart from the checkpoint) overwrites exactly that
folder, so replays are harmless. A batch is visible to readers once its
commit marker exists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

BATCH_COLUMN = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH_COLUMN}={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def commit(spark: SparkSession, root: str, batch_id: int) -> None:
    """Mark batch ``batch_id`` complete (written after all its outputs)."""
    spark.createDataFrame([(1,)], "done int").write.mode("overwrite").json(
        batch_path(os.path.join(root, "_commits"), batch_id)
    )


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All batch folders under ``root`` with their ``batch_id`` column."""
    full = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, IntegerType(), True)])
    return spark.read.schema(full).parquet(root)


def committed(spark: SparkSession, out: str, df: DataFrame) -> DataFrame:
    """Rows of committed batches only (a semi join with the commit markers)."""
    marks = spark.read.schema(f"done int, {BATCH_COLUMN} int").json(os.path.join(out, "_commits"))
    return df.join(F.broadcast(marks.select(BATCH_COLUMN).distinct()), BATCH_COLUMN, "left_semi")
