"""Session settings the library relies on, and where it may write work files."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_LOCAL_DIRS: dict[str, str] = {}


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event times arrive as ISO-8601 text in mixed zones; every output time is UTC
    text, so parsing and formatting must not depend on the machine's zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). Only in
    local mode, where the driver and executors share one file system, is a
    folder created when the setting is absent.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if base:
        return base
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder reachable by all executors"
        )
    # The setting cannot change at runtime, so the local folder is kept per application.
    app = sc.applicationId
    if app not in _LOCAL_DIRS:
        _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="claimguard-")
        sc.setCheckpointDir(_LOCAL_DIRS[app])
    return _LOCAL_DIRS[app]


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark)
    return os.path.join(base, f"{job}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, which cuts its lineage."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
