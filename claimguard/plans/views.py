"""The rule views over one set of landings, each built once.

``RiskViews`` wires the operators together the way the rules depend on each
other. Every property is a lazy DataFrame built on first use and then shared,
so a job that needs enriched claims, alerts and scores plans the common
subtrees from the same objects (and Spark can reuse their exchanges).
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import cached_property

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession

from claimguard.functions.scoring import DEFAULT_RULE, ScoreRule
from claimguard.operators import documents, enrich, latest, rules
from claimguard.session import ensure_utc
from claimguard.sources import landings as L


class RiskViews:
    def __init__(self, lands: L.Landings, rule: ScoreRule = DEFAULT_RULE):
        self.landings = lands
        self.rule = rule

    @classmethod
    def read(cls, spark: SparkSession, folder: str, rule: ScoreRule = DEFAULT_RULE) -> "RiskViews":
        ensure_utc(spark)
        return cls(L.Landings.read(spark, folder), rule)

    # typed records
    @cached_property
    def submission_records(self) -> DataFrame:
        return L.submission_records(self.landings.submissions)

    @cached_property
    def status_records(self) -> DataFrame:
        return L.status_records(self.landings.statuses)

    @cached_property
    def document_records(self) -> DataFrame:
        return L.document_records(self.landings.documents)

    @cached_property
    def profile_records(self) -> DataFrame:
        return L.profile_records(self.landings.profiles)

    @cached_property
    def payment_records(self) -> DataFrame:
        return L.payment_records(self.landings.payments)

    # state
    @cached_property
    def status_state(self) -> DataFrame:
        return latest.latest_status_state(self.status_records)

    @cached_property
    def profile_state(self) -> DataFrame:
        return latest.latest_profile_state(self.profile_records)

    @cached_property
    def document_summary_state(self) -> DataFrame:
        return documents.document_summary_state(self.document_records)

    @cached_property
    def documented(self) -> DataFrame:
        return documents.documented_claims(self.document_records)

    @cached_property
    def enriched_state(self) -> DataFrame:
        return enrich.enriched_state(self.submission_records, self.status_state, self.profile_state)

    @cached_property
    def alerts_state(self) -> DataFrame:
        return rules.missing_document_alerts_state(self.enriched_state, self.documented)

    @cached_property
    def breaches_state(self) -> DataFrame:
        return rules.sla_breaches_state(self.enriched_state)

    @cached_property
    def outcomes(self) -> DataFrame:
        return rules.claim_outcomes(self.submission_records, self.status_state, self.documented)

    @cached_property
    def scores_state(self) -> DataFrame:
        return rules.provider_risk_scores_state(self.outcomes, self.profile_state, self.rule)

    @contextmanager
    def shared_state(self):
        """Persist the state several outputs share (memory, spilling to disk) while
        the outputs are written, so it is computed once; released afterwards."""
        frames = [self.status_state, self.profile_state, self.documented, self.enriched_state]
        for df in frames:
            df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield self
        finally:
            for df in frames:
                df.unpersist()

    # public outputs
    @property
    def enriched(self) -> DataFrame:
        return enrich.enriched_public(self.enriched_state)

    @property
    def alerts(self) -> DataFrame:
        return rules.alerts_public(self.alerts_state)

    @property
    def breaches(self) -> DataFrame:
        return rules.breaches_public(self.breaches_state)

    @property
    def scores(self) -> DataFrame:
        return rules.scores_public(self.scores_state)
