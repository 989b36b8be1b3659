"""ferryline: Spark jobs that move JSON event messages from tables and log topics
through a subscription relay into warehouse tables, plus the reports that keep
that path honest (relay reconciliation, consumer lag, log health, profile merges).

Every transform is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code runs as a batch job or inside Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
