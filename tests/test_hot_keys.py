"""A claim holding most of the rows is split across tasks and still answered exactly."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from claimguard.operators.ordering import range_slices
from claimguard.sources import landings as L
from claimguard.sources.contracts import STATUS

from .scenario import T0, landing_table

STATUSES = ["submitted", "pending_review", "approved", "denied", "paid"]


@pytest.fixture
def sliced_session(spark):
    keys = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


def _records():
    # Made-up status history: claim HOT has 400 transitions arriving out of order.
    rng = random.Random(7)
    recs = []
    for i in range(400):
        ev = T0 + dt.timedelta(minutes=rng.randint(0, 5000))
        lt = ev + dt.timedelta(minutes=rng.choice([0, 0, 1, 30, 3000]))
        recs.append(({
            "claim_id": "HOT", "old_status": rng.choice(STATUSES), "new_status": rng.choice(STATUSES),
            "reason": "r", "event_time": ev.strftime("%Y-%m-%dT%H:%M:%SZ"),
        }, lt))
    for c in range(20):
        ev = T0 + dt.timedelta(minutes=c)
        recs.append(({"claim_id": f"C{c}", "old_status": "submitted", "new_status": "pending_review",
                      "reason": "r", "event_time": ev.strftime("%Y-%m-%dT%H:%M:%SZ")}, ev))
    recs.sort(key=lambda r: r[1])
    return recs


def test_hot_claim_lifecycle_is_exact(sliced_session):
    from claimguard.operators.lifecycle import alert_lifecycle
    from claimguard.sources.contracts import DOCUMENT, SUBMITTED

    from .scenario import doc, status, sub

    spark = sliced_session
    # Made-up history: claim HOT opens and closes 150 times, then gets a document.
    subs = [sub("HOT", "P1", "high", -1000)]
    stats = []
    for i in range(300):
        new = "pending_review" if i % 2 == 0 else "denied"
        old = "denied" if i % 2 == 0 else "pending_review"
        stats.append(status("HOT", old, new, -999 + i))
    docs = [doc("D1", "HOT", -500)]
    folder = tempfile.mkdtemp(prefix="hot-life-")
    for name, recs in (("claim_submitted", subs), ("claim_status_updated", stats),
                       ("claim_document_uploaded", docs)):
        pq.write_table(landing_table(name, recs), os.path.join(folder, f"{name}.parquet"))
    got = alert_lifecycle(
        L.submission_records(L.read_landing(spark, f"{folder}/claim_submitted.parquet", SUBMITTED)),
        L.status_records(L.read_landing(spark, f"{folder}/claim_status_updated.parquet", STATUS)),
        L.document_records(L.read_landing(spark, f"{folder}/claim_document_uploaded.parquet", DOCUMENT)),
    ).collect()
    # Brute force: replay in arrival order.
    events = [(r[1], 0, i, None) for i, r in enumerate(subs)]
    events += [(r[1], 1, i, (r[0]["event_time"], i, r[0]["new_status"])) for i, r in enumerate(stats)]
    events += [(r[1], 2, i, None) for i, r in enumerate(docs)]
    events.sort(key=lambda e: (e[0], e[1], e[2]))
    has_sub = has_doc = False
    latest = None
    prev = False
    raised = 0
    for t, table, _, st in events:
        has_sub |= table == 0
        has_doc |= table == 2
        if st is not None and (latest is None or st > latest):
            latest = st
        now = has_sub and (latest[2] if latest else "submitted") in ("submitted", "pending_review") and not has_doc
        raised += int(now and not prev)
        prev = now
    assert len(got) == 1
    assert (got[0].raised_count, got[0].is_open) == (raised, prev)
    assert raised > 50
