"""Wire and outbox checks against a plain-Python statement of the record contracts."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimguard.functions.json_checks import parse_body
from claimguard.plans import wire
from claimguard.sources.contracts import BY_TOPIC, RECORD_CONTRACTS
from claimguard.sources.landings import status_records

TIME = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-](\d{2}):(\d{2}))$"
)


def is_time(s) -> bool:
    m = TIME.match(s) if isinstance(s, str) else None
    if not m:
        return False
    y, mo, d, h, mi, se = (int(m.group(i)) for i in range(1, 7))
    try:
        dt.datetime(y, mo, d, h, mi, se)
    except ValueError:
        return False
    if m.group(8) != "Z":
        oh, om = int(m.group(9)), int(m.group(10))
        if om > 59 or oh > 18 or (oh == 18 and om > 0):
            return False
    return True


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def load(text):
    """The JSON value, or raise when the text is not JSON (repeated keys count as invalid)."""
    return json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_reject_constant)


def breaks_contract(obj: dict, contract) -> bool:
    if set(obj) != set(contract.fields):
        return True
    for f in contract.fields:
        v = obj[f]
        if v is None:
            return True
        if f in contract.numbers:
            if isinstance(v, bool) or not isinstance(v, (int, float)):
                return True
        elif not isinstance(v, str):
            return True
        if f in contract.enums and v not in contract.enums[f]:
            return True
        if f in contract.times and not is_time(v):
            return True
    return False


def wire_verdict(row) -> str:
    v = row["record_value"]
    if v is None or len(v) < 6 or v[0] != 0:
        return "dropped"
    try:
        obj = load(v[5:].decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "dropped"
    if not isinstance(obj, dict):
        return "dropped"
    c = BY_TOPIC.get(row["topic"])
    if c is None or c not in RECORD_CONTRACTS:
        return "rejected"
    return "rejected" if breaks_contract(obj, c) else "valid"


def outbox_valid(row) -> bool:
    c = BY_TOPIC.get(row["topic"])
    if c is None:
        return False
    try:
        obj = load(row["body"].strip())
    except ValueError:
        return False
    return isinstance(obj, dict) and not breaks_contract(obj, c)


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_wire_verdicts(spark, folder):
    rows = pq.read_table(f"{folder}/wire_log.parquet").to_pylist()
    want = {}
    for r in rows:
        want[(r["topic"], r["log_partition"], r["log_offset"])] = wire_verdict(r)
    got = wire.raw_topic_ingest(spark, folder).collect()
    assert len(got) == len(want)
    assert {(g.topic, g.log_partition, g.log_offset): g.verdict for g in got} == want
    assert all((g.reason is None) == (g.verdict == "valid") for g in got)
    assert all(g.reason != "" for g in got)


def test_outbox_contract_check(spark, folder):
    rows = pq.read_table(f"{folder}/outbox_events.parquet").to_pylist()
    got = {r.event_id: (r.valid, r.reason) for r in wire.contract_check(spark, folder).collect()}
    assert {k: v[0] for k, v in got.items()} == {r["event_id"]: outbox_valid(r) for r in rows}
    assert all((reason is None) == valid for valid, reason in got.values())


def test_publish_round_trip(spark, folder):
    rows = {r["event_id"]: r for r in pq.read_table(f"{folder}/outbox_events.parquet").to_pylist()}
    numbers = defaultdict(set)
    for p in wire.publish_keyed(spark, folder).collect():
        src = rows[p.event_id]
        value = bytes(p.value)
        assert value[0] == 0
        numbers[p.topic].add(int.from_bytes(value[1:5], "big"))
        obj = json.loads(value[5:].decode("utf-8"))
        assert obj == json.loads(src["body"])
        assert p.key == obj[BY_TOPIC[p.topic].key_field]
    assert all(len(v) == 1 for v in numbers.values())
    assert len({next(iter(v)) for v in numbers.values()}) == len(numbers)


def test_delivery_counts(spark, folder):
    rows = pq.read_table(f"{folder}/outbox_events.parquet").to_pylist()
    per = Counter((r["topic"], r["batch_no"]) for r in rows if outbox_valid(r))
    want, running = {}, Counter()
    for topic, batch in sorted(per):
        running[topic] += per[(topic, batch)]
        want[(topic, batch)] = (per[(topic, batch)], running[topic])
    got = {(r.topic, r.batch_no): (r.records, r.delivered_total)
           for r in wire.event_publish(spark, folder).collect()}
    assert got == want


def test_typed_scan_of_submissions(spark, folder):
    rows = pq.read_table(f"{folder}/wire_log.parquet").to_pylist()
    want = {}
    for r in rows:
        v = r["record_value"]
        if r["topic"] != "claim-submitted" or v is None or len(v) < 6 or v[0] != 0:
            continue
        try:
            obj = load(v[5:].decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(obj, dict):
            continue
        c = BY_TOPIC["claim-submitted"]
        typed = {}
        for f in c.fields:
            x = obj.get(f)
            if f in c.numbers:
                typed[f] = float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None
            else:
                typed[f] = x if isinstance(x, str) else None
        want[(r["log_partition"], r["log_offset"])] = typed
    got = {
        (g.log_partition, g.log_offset): g.payload.asDict()
        for g in wire.typed_scan(spark, folder, topic="claim-submitted").collect()
    }
    assert got == want


def test_only_one_json_value_is_accepted(spark):
    # Made-up bodies: one object, then the same object with something behind it.
    good = ['{"a": 1}', ' {"a": "x]"} ', "[1]", '"t"']
    bad = ['{"a": 1} zz', '{"a": 1}{"a": 1}', '{"a": 1}}', '{"a": 1}]', '{"a": 1},{"b": 2}', '{"a": 1},"end"', '{"a": 1}],["end"', "", "{"]
    df = spark.createDataFrame([(t,) for t in good + bad], "body string")
    parsed = df.select("body", parse_body(F.col("body")).isNotNull().alias("ok")).collect()
    assert {r.body for r in parsed if r.ok} == set(good)
