"""Additive rollups: per-host outcome counts and projection counters.

All are grouped aggregations with partial (map-side) aggregation, so hot
keys are combined before the shuffle and merged batches equal one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.functions import TERMINAL_STATES, diagnostic_outcome
from jobtrail.functions.expressions import HOST_OUTCOMES

SUMMARY_KEY = ["unified_job_id", "host_id"]


def with_outcome(events: DataFrame) -> DataFrame:
    """Adds ``outcome``: the diagnostic's outcome text, null without a diagnostic."""
    return events.withColumn("outcome", diagnostic_outcome(F.col("diagnostic")))


def host_summary(events: DataFrame) -> DataFrame:
    """Counts of the five task outcomes and the latest outcome time per (job, host).

    ``events`` are new events with ``unified_job_id``, ``host_id`` and
    ``outcome`` (see ``with_outcome``). An event counts only with a resolved
    host and one of the five outcome texts, exactly; others create no row and
    do not move ``last_event_at``.
    """
    counting = events.where(F.col("host_id").isNotNull()
                            & F.col("outcome").isin(*HOST_OUTCOMES))
    counts = [F.count_if(F.col("outcome") == name).alias(name) for name in HOST_OUTCOMES]
    return counting.groupBy(*SUMMARY_KEY).agg(*counts, F.max("timestamp").alias("last_event_at"))


def host_summary_by_name(events: DataFrame, inventories: DataFrame, lookup: DataFrame) -> DataFrame:
    """The same as ``host_summary``, for new events that still name their host.

    Events are counted per job and host name first, and only the counts are joined to
    ``inventories`` and ``lookup`` (see ``ingest.template_inventories`` and ``ingest.host_lookup``).
    A name that most events carry is thus one row per job when it is looked up.
    """
    named = events.where((F.col("host") != F.lit("")) & F.col("outcome").isin(*HOST_OUTCOMES))
    counts = [F.count_if(F.col("outcome") == name).alias(name) for name in HOST_OUTCOMES]
    per_name = (named.groupBy("unified_job_id", "unified_job_template_id", F.col("host").alias("name"))
                .agg(*counts, F.max("timestamp").alias("last_event_at")))
    found = per_name.join(inventories, "unified_job_template_id").join(lookup, ["inventories", "name"])
    return found.groupBy(*SUMMARY_KEY).agg(
        *[F.sum(name).cast("bigint").alias(name) for name in HOST_OUTCOMES],
        F.max("last_event_at").alias("last_event_at"))


def merge_host_summary(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Stored counts plus a batch's counts, keeping the later time; a missing side adds 0."""
    both = stored.select(*SUMMARY_KEY, *HOST_OUTCOMES, "last_event_at").unionByName(
        delta.select(*SUMMARY_KEY, *HOST_OUTCOMES, "last_event_at"))
    return both.groupBy(*SUMMARY_KEY).agg(
        *[F.sum(name).cast("bigint").alias(name) for name in HOST_OUTCOMES],
        F.max("last_event_at").alias("last_event_at"))


def events_projected(new_events: DataFrame) -> DataFrame:
    """One row: the number of new events."""
    return new_events.agg(F.count(F.lit(1)).alias("events_projected"))


def terminal_transitions(transitions: DataFrame) -> DataFrame:
    """Accepted final run transitions counted by resulting status."""
    counted = F.col("accepted") & F.col("to_state").isin(*TERMINAL_STATES)
    if "override" in transitions.columns:
        counted = counted & ~F.col("override")
    return (transitions.where(counted)
            .groupBy(F.col("to_state").alias("status"))
            .agg(F.count(F.lit(1)).alias("transitions")))
