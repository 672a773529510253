"""jobtrail: job-event feeds projected into dependable tables on Spark.

Two at-least-once feeds (job events and log chunks) become a deduplicated
event ledger, run and job lifecycle state, per-host outcome summaries, a
log-chunk index and a policy-routed notification outbox with retries. The
same DataFrame operators serve batch jobs and Structured Streaming.
"""

__version__ = "0.1.0"
