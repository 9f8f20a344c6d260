"""The hand-made scenario: expected outputs worked out from the rules by hand."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from claimguard.plans import reports

from .scenario import scenario_batches, text, write_landings


@pytest.fixture(scope="module")
def scenario_dir():
    d = tempfile.mkdtemp(prefix="scenario-")
    write_landings(d, scenario_batches())
    return d


def test_kpis_feed_and_claim_table(spark, scenario_dir):
    k = reports.dashboard_refresh(spark, scenario_dir).collect()[0]
    assert (k.active_claims, k.high_risk_claims, k.sla_breaches, k.flagged_providers) == (6, 2, 2, 0)
    feed = reports.alert_feed(spark, scenario_dir).orderBy("position").collect()
    assert [r.claim_id for r in feed] == ["K5", "K5", "K2", "K2"]
    assert [r.position for r in feed] == [1, 2, 3, 4]
    table = reports.claim_details(spark, scenario_dir).orderBy("position").collect()
    assert [r.claim_id for r in table] == ["K5", "K2", "K4", "K6", "K3", "K1"]
    assert {r.claim_id: r.max_severity for r in table}["K1"] == "none"


def test_leaderboard_order(spark, scenario_dir):
    board = reports.provider_leaderboard(spark, scenario_dir).orderBy("position").collect()
    assert [r.provider_id for r in board] == ["PC", "PD", "PA", "PB"]
