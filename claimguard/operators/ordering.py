"""Global row positions without moving a whole table into one task.

``with_position`` numbers the rows of a DataFrame 1, 2, ... in a total order.
Rows are range-partitioned on the order columns and sorted within each
partition; the tagged result is written once to the shared folder so partition
ids and row ids are fixed (re-running a lost task cannot renumber rows); the
per-partition row counts (one row per partition, a size known in advance) give
each partition its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimguard.session import run_dir


#: Rows that one task sorts or holds at a time.
ROWS_PER_TASK = 250_000


def tasks_for(stored: DataFrame) -> int:
    """How many tasks get about ROWS_PER_TASK rows of a stored table each; at least one per core."""
    return max(stored.sparkSession.sparkContext.defaultParallelism, -(-stored.count() // ROWS_PER_TASK))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Prepend an int column ``name``: 1 for the first row in ``order``.

    ``order`` must be a total order (end it with a unique key) so positions are
    deterministic.
    """
    spark = df.sparkSession
    path = run_dir(spark, "positions")
    (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
        .write.parquet(path)
    )
    tagged = spark.read.parquet(path)
    counts = tagged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")
    )
    # One row per partition: the window below spans only as many rows as partitions.
    offsets = counts.withColumn(
        "_start",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_pid", "_start", "_first")
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_start") + F.col("_rid") - F.col("_first") + 1).cast("int")
    )
    return out.select(name, *df.columns)


def top_n_with_position(
    df: DataFrame, order: Sequence[Column], n: int, name: str = "position"
) -> DataFrame:
    """The first ``n`` rows in ``order`` numbered from 1 (a bounded top-k)."""
    top = df.orderBy(*order).limit(n)
    # At most n rows reach this window.
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        name, *df.columns
    )


def range_slices(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Split rows into ordered slices: range-partitioned on ``order`` and tagged ``_pid``.

    Rows equal in ``order`` share a slice, and a key holding many rows spans
    several consecutive slices instead of one task. The tagging is written once
    to the shared folder so slice ids stay fixed if a task is re-run. Per-key
    sequence logic then runs per (slice, key) and takes a carry from the key's
    earlier slices (one summary row per slice and key).

    The first column of ``order`` is (the first part of) that key. The rows come
    back dealt by slice and key over as many tasks as the table needs, so what a
    task sorts does not grow with the table.
    """
    spark = df.sparkSession
    path = run_dir(spark, "slices")
    df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    sliced = spark.read.parquet(path)
    return sliced.repartition(tasks_for(sliced), F.col("_pid"), order[0])
