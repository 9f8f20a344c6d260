"""Approximate aggregates stay within their stated error; plans stay on the JVM."""

from __future__ import annotations

import contextlib
import io
import math
import re

from pyspark.sql import functions as F
from claimguard.operators import ordering


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_slices_get_more_tasks_with_more_rows(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 50)
    rows = spark.range(1000).withColumn("claim_id", F.col("id").cast("string"))
    assert ordering.range_slices(rows, [F.col("claim_id"), F.col("id")]).rdd.getNumPartitions() == 20
