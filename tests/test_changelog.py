"""Changelog round trip: before + changes = after, and reruns write the same changes."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from claimguard.plans import outputs
from claimguard.plans.views import RiskViews
from claimguard.sources import landings as L
from claimguard.sources.contracts import RECORD_CONTRACTS
from claimguard.sources.mirror import apply_changes

from .conftest import rows_of


def test_changes_turn_before_into_after(spark, small_dir):
    out = tempfile.mkdtemp(prefix="changelog-")
    summary = outputs.output_changelog(spark, small_dir, out=out)
    assert summary.where(~F.col("op").isin("upsert", "delete")).count() == 0
    assert os.path.isdir(os.path.join(out, "_complete"))
    before = RiskViews.read(spark, small_dir)
    add = {
        c.landing: L.read_landing(spark, os.path.join(out, "wire", "valid", c.landing), c)
        for c in RECORD_CONTRACTS
    }
    after = RiskViews(outputs.with_wire_records(before.landings, add))
    for name, key, prop in outputs.OUTPUTS:
        changes = spark.read.parquet(os.path.join(out, "changes", name)).withColumn("seq", F.lit(1))
        rebuilt = apply_changes(getattr(before, prop), changes, key, ["seq"])
        target = getattr(after, prop)
        assert rows_of(rebuilt.select(*target.columns)) == rows_of(target), name
    # Unchanged keys give no change row.
    enriched_keys = {r.key for r in summary.where(F.col("output") == "enriched").collect()}
    assert len(enriched_keys) < after.enriched.count()


def test_rerun_writes_the_same_changes(spark, small_dir):
    out = tempfile.mkdtemp(prefix="changelog-rerun-")
    first = rows_of(outputs.output_changelog(spark, small_dir, out=out))
    second = rows_of(outputs.output_changelog(spark, small_dir, out=out))
    assert first == second


def test_batch_outputs_are_keyed_and_rerunnable(spark, small_dir):
    out = tempfile.mkdtemp(prefix="batch-out-")
    a = rows_of(outputs.risk_outputs_batch(spark, small_dir, out=out))
    b = rows_of(outputs.risk_outputs_batch(spark, small_dir, out=out))
    assert a == b
    for name, key, _ in outputs.OUTPUTS:
        df = spark.read.parquet(os.path.join(out, name))
        assert df.columns[0] == "key"
        assert df.where(F.col("key") != F.col(key)).count() == 0
        assert df.select("key").distinct().count() == df.count()
