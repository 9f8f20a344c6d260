"""Mirror merge: upserts replace, tombstones delete, new columns appear, replays are idempotent."""

from __future__ import annotations

from claimguard.sources.mirror import apply_changes

from .conftest import rows_of


def _changes(spark, rows):
    return spark.createDataFrame(
        rows,
        "key string, op string, value struct<alert_id:string,severity:string,note:string>, batch_id int",
    )


def test_apply_changes(spark):
    current = spark.createDataFrame(
        [("A1", "high"), ("A2", "critical"), ("A3", "high")], "alert_id string, severity string"
    )
    changes = _changes(spark, [
        ("A1", "upsert", ("A1", "critical", "raised again"), 1),
        ("A2", "delete", None, 1),
        ("A4", "upsert", ("A4", "high", None), 1),
        ("A4", "delete", None, 2),
        ("A5", "upsert", ("A5", "high", "new"), 2),
    ])
    out = apply_changes(current, changes, "alert_id", ["batch_id"])
    assert set(out.columns) == {"alert_id", "severity", "note"}
    want = {("A1", "critical", "raised again"), ("A3", "high", None), ("A5", "high", "new")}
    got = {(r.alert_id, r.severity, r.note) for r in out.collect()}
    assert got == want
    again = apply_changes(out, changes, "alert_id", ["batch_id"])
    assert rows_of(again.select(*out.columns)) == rows_of(out)


def test_first_sync_creates_rows(spark):
    changes = _changes(spark, [("A1", "upsert", ("A1", "high", None), 0)])
    out = apply_changes(None, changes, "alert_id", ["batch_id"])
    assert [r.alert_id for r in out.collect()] == ["A1"]


def test_public_records_hides_metadata_and_nan(spark):
    from claimguard.operators.reports import public_records

    df = spark.createDataFrame(
        [("a", float("nan"), 1), ("b", 2.0, 2)], "name string, score double, _offset int"
    )
    out = public_records(df)
    assert out.columns == ["name", "score"]
    assert {r.name: r.score for r in out.collect()} == {"a": None, "b": 2.0}
    assert [r.name for r in public_records(df, limit=1).collect()] == ["a"]


def test_latest_by_key_honours_or_ignores_deletes(spark):
    import datetime as dt

    from claimguard.sources.wire import WIRE_SCHEMA, latest_by_key

    t = dt.datetime(2024, 6, 30, tzinfo=dt.timezone.utc)
    frame = bytes([0, 0, 0, 0, 106])
    # Made-up log: an alert upserted, then deleted; another upserted twice.
    rows = [
        (b"A1", frame + b'{"alert_id": "A1", "v": 1}', "claim-alert", 0, 1, t),
        (b"A1", None, "claim-alert", 0, 2, t),
        (b"A2", frame + b'{"alert_id": "A2", "v": 1}', "claim-alert", 0, 3, t),
        (b"A2", frame + b'{"alert_id": "A2", "v": 2}', "claim-alert", 0, 4, t),
        (b"A2", frame + b'{"alert_id": "A2", "v": 2}', "claim-alert", 0, 4, t),
    ]
    wire = spark.createDataFrame(rows, WIRE_SCHEMA)
    honoured = {r.key: r.log_offset for r in latest_by_key(wire).collect()}
    assert honoured == {"A2": 4}
    ignored = {r.key: r.log_offset for r in latest_by_key(wire, honour_deletes=False).collect()}
    assert ignored == {"A1": 1, "A2": 4}
