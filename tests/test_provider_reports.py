"""Provider reports on a hand-made scenario, the laws they keep, and published outputs read back."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimguard.operators import providers
from claimguard.operators.reports import claim_details
from claimguard.plans import  outputs, reports
from claimguard.plans import providers as jobs
from claimguard.plans.views import RiskViews
from .scenario import at, doc, profile, status, sub, write_landings

DAY = 24 * 60


def pay(payment, claim, amount, minute=0):
    return ({"payment_id": payment, "claim_id": claim, "paid_amount": amount, "paid_at": at(minute).strftime("%Y-%m-%dT%H:%M:%SZ")}, at(minute))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Made-up claims: K1 is denied, reopened and documented; K2 is denied; K3 and K4 stay open; K5 is paid."""
    path = str(tmp_path_factory.mktemp("claims"))
    write_landings(path, [{
        "claim_submitted": [
            sub("K1", "PA", "high", 0), sub("K2", "PB", "low", 0), sub("K3", "PA", "low", 30), sub("K4", None, "low", 0), sub("K5", "PB", "low", 0, amount=None),
        ],
        "claim_status_updated": [
            status("K1", "submitted", "submitted", 30), status("K1", "submitted", "denied", 60),
            status("K1", "denied", "pending_review", DAY), status("K2", "submitted", "denied", 120),
            status("K5", "submitted", "paid", 60), status("GONE", "submitted", "denied", 5),
        ],
        "claim_document_uploaded": [doc("D1", "K1", 2 * DAY)],
        "provider_profile_updated": [profile("PA", "low", 0)],
        "claim_payment_processed": [
            pay("Y1", "K2", 70.0), pay("Y1", "K2", 70.0), pay("Y2", "K2", 50.0), pay(None, "K3", None), pay(None, "K3", 10.0), pay("Y3", "GONE", 5.0),
        ],
    }])
    return path


def test_dwell_times(spark, folder):
    got = {(r.provider_id, r.status): (r.stays, r.open_stays, r.mean_hours) for r in jobs.status_dwell_times(spark, folder).collect()}
    assert got == {
        ("PA", "submitted"): (2, 1, 1.0), ("PA", "denied"): (1, 0, 23.0), ("PA", "pending_review"): (1, 1, None),
        ("PB", "submitted"): (2, 0, 1.5), ("PB", "denied"): (1, 1, None), ("PB", "paid"): (1, 1, None),
        (None, "submitted"): (1, 1, None),
    }


def test_denial_patterns(spark, folder):
    got = {r.provider_id: tuple(r)[1:] for r in jobs.provider_denial_patterns(spark, folder).collect()}
    assert got == {"PB": ("P1", 2, 1, 0.5, 0, None)}


def test_reconciliation_and_unmatched_payments(spark, folder, tmp_path):
    got = {r.provider_id: tuple(r)[1:] for r in jobs.payment_reconciliation(spark, folder, out=str(tmp_path)).collect()}
    month = dt.date(2024, 1, 1)
    assert got == {
        "PA": (month, 2, 200.0, 1, 10.0, 0, 0.0, 0.0), "PB": (month, 2, 100.0, 1, 120.0, 1, 0.0, 20.0), None: (month, 1, 100.0, 0, 0.0, 0, 0.0, 0.0),
    }
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/unmatched_payments").collect()] == [("Y3", "GONE", 5.0)]


def test_pattern_alert_names_the_claim_behind_the_last_activity(spark, tmp_path):
    write_landings(str(tmp_path), [{
        "claim_submitted": [sub(c, "PX", "low", 0) for c in ("A", "C", "B")] + [sub("Z", "PY", "low", 0)],
        "claim_status_updated": [status(c, "submitted", "denied", m) for c, m in (("A", 9), ("C", 5), ("B", 9))],
    }])
    (alert,) = jobs.provider_pattern_alerts(spark, str(tmp_path)).collect()
    assert (alert.alert_id, alert.claim_id, alert.severity) == ("ALT-PROVIDER-PATTERN-PX", "B", "high")
    assert alert.event_time == "2024-01-01T12:09:00Z" and "PX" in alert.message


def test_long_status_history_spans_slices(spark):
    """One claim with 3,000 changes of status, over many partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        records = spark.range(3000).selectExpr(
            "'K' as claim_id", "timestamp_seconds(id div 3) as event_ts", "id as log_offset", "0 as log_partition",
            "element_at(array('paid', 'paid', 'denied'), int(id % 3 + 1)) as new_status",
        )
        changes = providers.status_changes(records)
        assert Counter((r.old, r.new) for r in changes.collect()) == {("submitted", "paid"): 1, ("paid", "denied"): 1000, ("denied", "paid"): 999}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_published_outputs_rebuild_the_tables(spark, request, data, tmp_path):
    source = request.getfixturevalue(data)
    records = outputs.output_topic_records(spark, source, out=str(tmp_path)).collect()
    assert len({(r.topic, r.batch_no, r.key) for r in records}) == len(records)
    current: dict[str, dict] = {name: {} for name, _, _ in outputs.OUTPUTS}
    for r in sorted(records, key=lambda r: r.batch_no):
        current[r.topic].pop(r.key, None)
        if r.value is not None:
            value = bytes(r.value)
            assert value[0] == 0 and int.from_bytes(value[1:5], "big") == outputs.OUTPUT_SCHEMA_NUMBERS[r.topic]
            row = json.loads(value[5:])
            assert row.pop("key") == r.key
            current[r.topic][r.key] = row
    # The tables computed afresh over the landings and the day's valid records.
    valid = {
        c.landing: outputs.L.read_landing(spark, f"{tmp_path}/wire/valid/{c.landing}", c) for c in outputs.RECORD_CONTRACTS
    }
    after = RiskViews(outputs.with_wire_records(RiskViews.read(spark, source).landings, valid))
    for name, key, prop in outputs.OUTPUTS:
        expected = {str(r[key]): r.asDict() for r in getattr(after, prop).collect() if r[key] is not None}
        assert current[name] == expected


def test_order_ignores_hidden_fractions_of_a_second(spark):
    rows = spark.createDataFrame(
        [("B", "2024-01-01 10:00:00.9"), ("A", "2024-01-01 10:00:00.1"), ("C", "2024-01-01 10:00:01")], "claim_id string, t string"
    )
    blank = {c: F.lit(None).cast("string") for c in ("provider_id", "priority", "current_status", "provider_risk_tier", "max_severity", "submitted_at")}
    counts = rows.withColumns({**blank, "alert_count": F.lit(0), "breach_count": F.lit(0), "submitted_ts": F.col("t").cast("timestamp")})
    assert [r.claim_id for r in claim_details(counts).orderBy("position").collect()] == ["C", "A", "B"]


def test_members_billed_unusually_often_or_by_many_providers_are_flagged(spark):
    month = dt.datetime(2024, 2, 10)
    # Made-up members: M0 to M29 have one claim each, OFTEN has nine with one provider, MANY has nine with nine.
    rows = [(f"C{i}", f"M{i}", "P0", month) for i in range(30)]
    rows += [(f"O{i}", "OFTEN", "P0", month) for i in range(9)] + [(f"N{i}", "MANY", f"P{i}", month) for i in range(9)]
    rows += [("X1", None, "P0", month), (None, "M1", "P0", month), ("Y1", "M0", None, dt.datetime(2024, 3, 31, 23))]
    claims = spark.createDataFrame(rows, "claim_id string, member_id string, provider_id string, submitted_ts timestamp")
    got = {(r.member_id, r.month): (r.claims, r.providers, r.flagged) for r in providers.member_claim_frequency(claims).collect()}
    february = dt.date(2024, 2, 1)
    assert len(got) == 33
    assert got["OFTEN", february] == (9, 1, True) and got["MANY", february] == (9, 9, True)
    assert got["M1", february] == (1, 1, False) and got["M0", dt.date(2024, 3, 1)] == (1, 0, False)


def test_document_turnaround(spark):
    start = dt.datetime(2024, 2, 10)
    after = lambda hours: start + dt.timedelta(hours=hours)
    claims = spark.createDataFrame(
        [(f"C{i}", "PA", start) for i in range(5)] + [("D", None, start), ("E", "PA", start)],
        "claim_id string, provider_id string, submitted_ts timestamp",
    )
    # The second upload of a type, and the document of an unknown claim, change nothing.
    uploads = [(f"C{i}", "invoice", after(i - 1)) for i in range(5)] + [("C0", "invoice", after(90)), ("D", None, after(2)), ("GONE", "invoice", after(1))]
    documents = spark.createDataFrame(uploads, "claim_id string, document_type string, uploaded_ts timestamp")
    got = {tuple(r) for r in providers.document_turnaround(claims, documents).collect()}
    assert got == {("PA", "invoice", 5, 1.0, 3.0), (None, None, 1, 2.0, 2.0)}
