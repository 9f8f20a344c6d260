"""Streams equal batch: any split into micro-batches, restarts and replays."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimguard.plans import streams, wire
from claimguard.plans import reports as reports_module
from claimguard.plans.views import RiskViews
from claimguard.streaming.engine import tagged_union
from claimguard.sources import landings as L
from claimguard.sources.contracts import BY_LANDING

from .conftest import rows_of
from .scenario import write_landings

LANDINGS = list(streams.ALL_LANDINGS)


def split_copy(src: str, dst: str, parts: int, names=LANDINGS, keep=None) -> None:
    """Copy landings into folders of ``parts`` files each, in log order."""
    for name in names:
        t = pq.read_table(os.path.join(src, f"{name}.parquet"))
        t = t.take(pc.sort_indices(t, sort_keys=[("log_time", "ascending"), ("log_offset", "ascending")]))
        d = os.path.join(dst, f"{name}.parquet")
        os.makedirs(d, exist_ok=True)
        n = t.num_rows
        for i in range(parts):
            if keep is not None and i not in keep:
                continue
            chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
            pq.write_table(chunk, os.path.join(d, f"part-{i:05d}.parquet"))


def batch_outputs(spark, folder):
    v = RiskViews.read(spark, folder)
    return {"enriched": v.enriched, "alerts": v.alerts, "breaches": v.breaches, "scores": v.scores}


def assert_same(a, b):
    assert rows_of(a) == rows_of(b.select(*a.columns))


@pytest.fixture(scope="module")
def split_dir(small_dir):
    d = tempfile.mkdtemp(prefix="split-")
    split_copy(small_dir, d, 3)
    return d


def test_stream_snapshots_equal_batch_over_splits(spark, split_dir):
    out = tempfile.mkdtemp(prefix="stream-")
    engine = streams.run_risk_stream(spark, split_dir, out=out, max_files=1, compact_every=None)
    commits = spark.read.json(os.path.join(out, "_commits")).select("batch_id").distinct().count()
    assert commits >= 3
    for name, df in batch_outputs(spark, split_dir).items():
        assert_same(df, engine.current(spark, name))


def test_compacted_history_gives_the_same_snapshots(spark, small_dir):
    src = tempfile.mkdtemp(prefix="compact-src-")
    split_copy(small_dir, src, 5)
    out = tempfile.mkdtemp(prefix="compact-")
    engine = streams.run_risk_stream(spark, src, out=out, max_files=1, compact_every=2)
    assert engine.latest_base(spark, 10) == 4
    for name, df in batch_outputs(spark, src).items():
        assert_same(df, engine.current(spark, name))


def test_restart_resumes_without_loss_or_duplicates(spark, small_dir):
    src = tempfile.mkdtemp(prefix="restart-src-")
    split_copy(small_dir, src, 3, keep={0, 1})
    out = tempfile.mkdtemp(prefix="restart-")
    streams.run_risk_stream(spark, src, out=out, max_files=1, compact_every=1)
    split_copy(small_dir, src, 3, keep={2})
    engine = streams.run_risk_stream(spark, src, out=out, max_files=1, compact_every=1)
    for name, df in batch_outputs(spark, src).items():
        assert_same(df, engine.current(spark, name))


def test_replaying_a_batch_changes_nothing(spark, split_dir):
    out = tempfile.mkdtemp(prefix="replay-")
    engine = streams.run_risk_stream(spark, split_dir, out=out, max_files=1, compact_every=1)
    before = {n: rows_of(engine.current(spark, n)) for n in ("alerts", "scores")}
    last = spark.read.json(os.path.join(out, "_commits")).agg(F.max("batch_id")).first()[0]
    # Rebuild the last micro-batch's input from the rows recorded for it (copied
    # aside first, since the replay rewrites that folder) and run it again.
    copy = tempfile.mkdtemp(prefix="replay-input-")
    frames = {}
    for name in LANDINGS:
        schema = L.landing_schema(BY_LANDING[name])
        spark.read.schema(schema).parquet(
            os.path.join(engine.hist_root(name), f"batch_id={last}")
        ).write.mode("overwrite").parquet(os.path.join(copy, name))
        frames[name] = spark.read.schema(schema).parquet(os.path.join(copy, name))
    engine.process(tagged_union(frames), last)
    after = {n: rows_of(engine.current(spark, n)) for n in ("alerts", "scores")}
    assert before == after


def test_reopened_claim_raises_same_alert_key(spark):
    from .scenario import status, sub

    src = tempfile.mkdtemp(prefix="reopen-")
    write_landings(src, [
        {"claim_submitted": [sub("R1", "PX", "medium", -50)]},
        {"claim_status_updated": [status("R1", "submitted", "denied", -40)]},
        {"claim_status_updated": [status("R1", "denied", "pending_review", -30)]},
    ])
    out = tempfile.mkdtemp(prefix="reopen-out-")
    engine = streams.run_risk_stream(spark, src, out=out, max_files=1)
    ops = [(r.batch_id, r.op) for r in engine.changes(spark, "alerts").orderBy("batch_id").collect()]
    assert ops == [(0, "upsert"), (1, "delete"), (2, "upsert")]
    bops = [(r.batch_id, r.op) for r in engine.changes(spark, "breaches").orderBy("batch_id").collect()]
    assert bops == [(0, "upsert"), (1, "delete"), (2, "upsert")]
    keys = {r.key for r in engine.changes(spark, "alerts").collect()}
    assert keys == {"ALT-MISSING-DOC-R1"}


def test_late_status_never_wins_in_stream(spark):
    from .scenario import status, sub

    src = tempfile.mkdtemp(prefix="late-")
    write_landings(src, [
        {"claim_submitted": [sub("L1", "PX", "high", -50)],
         "claim_status_updated": [status("L1", "pending_review", "approved", -10)]},
        {"claim_status_updated": [status("L1", "submitted", "pending_review", -40, log_minute=-5)]},
    ])
    out = tempfile.mkdtemp(prefix="late-out-")
    got = streams.stream_enriched(spark, src, out=out, max_files=1).collect()
    assert [(r.claim_id, r.current_status) for r in got] == [("L1", "approved")]


def test_wire_stream_equals_batch_ingest(spark, small_dir):
    src = tempfile.mkdtemp(prefix="wire-split-")
    split_copy(small_dir, src, 3, names=["wire_log"])
    got = streams.stream_wire_ingest(spark, src, max_files=1)
    want = wire.raw_topic_ingest(spark, small_dir)
    assert got.count() == want.count()
    assert rows_of(got) == rows_of(want)


def test_stream_equals_batch_on_odd_rows(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="odd-split-")
    split_copy(odd_dir, src, 4)
    out = tempfile.mkdtemp(prefix="odd-stream-")
    engine = streams.run_risk_stream(spark, src, out=out, max_files=1, compact_every=2)
    for name, df in batch_outputs(spark, odd_dir).items():
        assert_same(df, engine.current(spark, name))


def test_stream_reports_publish_whole_refreshes(spark, split_dir):
    out = tempfile.mkdtemp(prefix="reports-")
    kpis = streams.stream_reports(spark, split_dir, out=out, max_files=1).first()
    marks = spark.read.json(os.path.join(out, "reports", "_published"))
    assert marks.count() == marks.select("folder").distinct().count() > 1
    current = marks.orderBy(F.desc("batch_id")).first()["folder"]
    for name in ("alert_feed", "provider_leaderboard", "claim_details", "kpis"):
        assert os.path.isdir(os.path.join(current, name))
    batch = reports_module.dashboard_refresh(spark, split_dir).first()
    assert kpis == batch
