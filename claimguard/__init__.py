"""claimguard: healthcare claims-risk analytics on Spark.

The library validates claim, document, status, provider and payment events,
enriches each claim with its latest status and provider profile, raises and
withdraws missing-document alerts and SLA breaches, scores providers, and
publishes the results as keyed changelogs, a relational alert table and reports.
The same rule functions run over batch tables and inside Structured Streaming
micro-batches.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
