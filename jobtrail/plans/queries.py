"""Every query of the projection as a function of ``(spark, location)``.

``location`` is a folder holding the stored tables as ``<name>.parquet``.
Each function returns a lazy DataFrame with the query's columns; nothing is
collected. Queries that need a clock take ``as_of`` (default: the time the
stored outbox snapshot describes).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtrail import sources
from jobtrail.operators import ingest, lifecycle, manifest, outbox, reports, summaries
from jobtrail.operators.ordering import global_rank
from jobtrail.plans.chunks import chunk_store, index_batch, next_batch
from jobtrail.plans.projection import (
    DEFAULT_AS_OF,
    Projection,
    ProjectionOutput,
    project_batch,
    projection_store,
)
from jobtrail.session import scratch_folder
from jobtrail.sources.tables import Tables, table_path

RUN = "execution_run_id"


def _projection(spark: SparkSession, location: str, **kwargs) -> Projection:
    return Projection.of_feed(Tables(spark, location), **kwargs)


# Sources -------------------------------------------------------------------

def read_job_events(spark: SparkSession, location: str) -> DataFrame:
    """Valid job-event feed rows with lower-case run ids."""
    return sources.read_job_events(spark, table_path(location, "job_event_feed"))


def validate_event_feed(spark: SparkSession, location: str) -> DataFrame:
    """Job-event feed rows that cannot be projected, with reason."""
    return sources.validate_event_feed(spark, table_path(location, "job_event_feed"))


def read_log_chunks(spark: SparkSession, location: str) -> DataFrame:
    """Valid log-chunk feed rows with lower-case run ids."""
    return sources.read_log_chunks(spark, table_path(location, "log_chunk_feed"))


def validate_log_chunks(spark: SparkSession, location: str) -> DataFrame:
    """Log-chunk feed rows that cannot be indexed, with reason."""
    return sources.validate_log_chunks(spark, table_path(location, "log_chunk_feed"))


def read_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """The run state table exactly as stored."""
    return Tables(spark, location).execution_runs


# Ingest --------------------------------------------------------------------

def resolve_job(spark: SparkSession, location: str) -> DataFrame:
    """Valid events of known runs with the run's job id."""
    return _projection(spark, location).resolved.select("arrival", RUN, "seq", "unified_job_id")


def unresolved_events(spark: SparkSession, location: str) -> DataFrame:
    """Valid events of runs not registered yet, held back."""
    return _projection(spark, location).held_back.select("arrival", RUN, "seq", "event_type")


def dedup_events(spark: SparkSession, location: str) -> DataFrame:
    """New events: the first arrival of each (run, seq) of known runs."""
    p = _projection(spark, location)
    return ingest.whole_events(p.events, p.placed).select(
        "arrival", RUN, "seq", "event_type", "timestamp", "host", "task_name", "play_name",
        "stdout_snippet", "event_data", "diagnostic")


def event_payload(spark: SparkSession, location: str) -> DataFrame:
    """The stored payload of each new event."""
    p = _projection(spark, location)
    return ingest.whole_events(ingest.event_payload(p.events), p.placed).select(RUN, "seq", "event_data")


def resolve_host(spark: SparkSession, location: str) -> DataFrame:
    """Each new event's inventory host id, null when it cannot be found."""
    return _projection(spark, location).hosted.select(
        RUN, "seq", "unified_job_id", "host", "host_id")


def event_ledger(spark: SparkSession, location: str) -> DataFrame:
    """The ten-column event ledger of new events."""
    return _projection(spark, location).ledger


def log_chunk_index(spark: SparkSession, location: str) -> DataFrame:
    """First-arrival pointer per (run, seq) of the chunk feed."""
    return ingest.log_chunk_index(read_log_chunks(spark, location))


def log_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Byte range of each indexed chunk in its run's log."""
    return manifest.log_manifest(log_chunk_index(spark, location))


def events_projected(spark: SparkSession, location: str) -> DataFrame:
    """Number of new events."""
    return summaries.events_projected(_projection(spark, location).new_events)


# Lifecycle -----------------------------------------------------------------

def lifecycle_events(spark: SparkSession, location: str) -> DataFrame:
    """New lifecycle events with target states and final flag."""
    return _projection(spark, location).lifecycle


def run_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Accepted or rejected, per new lifecycle event in arrival order."""
    return _projection(spark, location).transitions.where(~F.col("override")).select(
        RUN, "seq", "arrival", "event_type", "from_state", "to_state", "accepted")


def run_state(spark: SparkSession, location: str) -> DataFrame:
    """Each run's state, start, finish and cursor after the whole feed."""
    return _projection(spark, location).run_state


def job_status(spark: SparkSession, location: str) -> DataFrame:
    """Each job's status, start and finish after the accepted transitions."""
    return _projection(spark, location).job_status.select(
        "id", "status", "started_at", "finished_at")


def event_cursor(spark: SparkSession, location: str) -> DataFrame:
    """Each run's highest projected event number."""
    p = _projection(spark, location)
    return lifecycle.event_cursor(p.runs, p.events)


def terminal_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Accepted final run transitions by status."""
    return summaries.terminal_transitions(_projection(spark, location).transitions)


def host_summary(spark: SparkSession, location: str) -> DataFrame:
    """Outcome counts and latest outcome time per (job, host)."""
    return _projection(spark, location).host_summary


# Routing -------------------------------------------------------------------

def notification_occurrences(spark: SparkSession, location: str) -> DataFrame:
    """Accepted transitions that notify, with occurrence id."""
    return _projection(spark, location).occurrences


def job_resources(spark: SparkSession, location: str) -> DataFrame:
    """Each job's template and inventory-source resources with subject."""
    return _projection(spark, location).resources


def match_policies(spark: SparkSession, location: str) -> DataFrame:
    """Every (occurrence, team-less policy) match with a live target."""
    return _projection(spark, location).matches


def enqueue_deliveries(spark: SparkSession, location: str,
                       as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """New pending outbox rows for matches not in the outbox yet."""
    return _projection(spark, location, as_of=as_of).enqueued


# Outbox --------------------------------------------------------------------

def delivery_messages(spark: SparkSession, location: str) -> DataFrame:
    """The notification message of each outbox row."""
    rows = outbox.delivery_messages(Tables(spark, location).notification_deliveries)
    return rows.select("idempotency_key", "job_id", "job_name", "event",
                       F.col("status_verb").alias("status"), "kind", "message")


def resolve_targets(spark: SparkSession, location: str) -> DataFrame:
    """Each outbox row's current target type and whether it can be used."""
    t = Tables(spark, location)
    return outbox.resolve_targets(t.notification_deliveries, t.notification_templates).select(
        "idempotency_key", "notification_template_id", "current_type", "available")


def due_deliveries(spark: SparkSession, location: str, as_of: dt.datetime | str = DEFAULT_AS_OF,
                   limit: int | None = None) -> DataFrame:
    """Outbox rows due at ``as_of``, ranked by (due_at, idempotency_key)."""
    due = outbox.due_rows(Tables(spark, location).notification_deliveries, as_of).select(
        "idempotency_key", "status", "due_at")
    order = [F.col("due_at").asc(), F.col("idempotency_key").asc()]
    if limit is not None:
        top = due.orderBy(*order).limit(limit)
        return top.withColumn("due_rank", F.row_number().over(Window.orderBy(*order))
                              .cast("bigint"))
    return global_rank(due, order, "due_rank")


def begin_attempts(spark: SparkSession, location: str,
                   as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Due rows claimed at ``as_of``: expired leases recorded, exhausted ones failed."""
    due = outbox.due_rows(Tables(spark, location).notification_deliveries, as_of)
    return outbox.begin_attempts(due, as_of).select(
        "idempotency_key", "status", "attempt_count", "max_attempts", "failure_code",
        "failure_reason", "first_attempt_at", "last_attempt_at", "lease_expires_at",
        "failed_at", "updated_at", "lease_expired")


def expired_leases(spark: SparkSession, location: str,
                   as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Sending rows whose lease ran out at ``as_of``."""
    return reports.expired_leases(Tables(spark, location).notification_deliveries, as_of)


def due_backlog_by_target(spark: SparkSession, location: str,
                          as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Due rows per target with the oldest due time and availability."""
    t = Tables(spark, location)
    due = outbox.resolve_targets(outbox.due_rows(t.notification_deliveries, as_of),
                                 t.notification_templates)
    return reports.due_backlog_by_target(due)


def outbox_status_counts(spark: SparkSession, location: str) -> DataFrame:
    """Outbox rows per target and status with attempts spent."""
    return reports.outbox_status_counts(Tables(spark, location).notification_deliveries)


def stale_target_copies(spark: SparkSession, location: str) -> DataFrame:
    """Outbox rows whose copied target disagrees with the current one."""
    t = Tables(spark, location)
    return reports.stale_target_copies(t.notification_deliveries, t.notification_templates)


def delivery_latency_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate enqueue-to-delivery latency quantiles per target type."""
    return reports.delivery_latency_quantiles(Tables(spark, location).notification_deliveries)


# Reports -------------------------------------------------------------------

def conflicting_terminal_events(spark: SparkSession, location: str) -> DataFrame:
    """Runs that reported more than one kind of ending."""
    p = _projection(spark, location)
    return reports.conflicting_terminal_events(p.lifecycle, p.transitions)


def order_sensitive_runs(spark: SparkSession, location: str) -> DataFrame:
    """Runs whose final state depends on arrival versus seq order."""
    p = _projection(spark, location)
    by_arrival = lifecycle.final_states(p.runs, p.transitions, "arrival")
    by_seq = lifecycle.final_states(
        p.runs, lifecycle.run_transitions(p.lifecycle, p.runs, order_by="seq"), "seq")
    return reports.order_sensitive_runs(by_arrival, by_seq)


def redelivery_report(spark: SparkSession, location: str) -> DataFrame:
    """Per run: redeliveries and copies that disagree with the first arrival."""
    p = _projection(spark, location)
    return reports.redelivery_report(reports.with_digest(p.events), p.runs)


def seq_gap_report(spark: SparkSession, location: str) -> DataFrame:
    """Per run: seq range received and numbers missing inside it."""
    return reports.seq_gap_report(_projection(spark, location).new_events)


def open_runs(spark: SparkSession, location: str) -> DataFrame:
    """Runs not final after the feed, with their last sign of life."""
    p = _projection(spark, location)
    return reports.open_runs(p.run_state, p.new_events)


def job_run_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Per job: runs by final state next to the job status."""
    p = _projection(spark, location)
    return reports.job_run_rollup(p.run_state, p.job_status)


def host_outcome_ranking(spark: SparkSession, location: str, k: int = 20) -> DataFrame:
    """The k hosts with the most failed and unreachable outcomes."""
    p = _projection(spark, location)
    return reports.host_outcome_ranking(p.host_summary, p.tables.hosts, k)


def unmatched_hosts(spark: SparkSession, location: str) -> DataFrame:
    """Reported host names that matched no inventory host, with reason."""
    p = _projection(spark, location)
    return reports.unmatched_hosts(p.hosted, p.jobs, p.tables.job_templates)


def chunk_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Per run: indexed log output and missing chunk numbers."""
    return reports.chunk_coverage(log_chunk_index(spark, location))


def orphan_chunks(spark: SparkSession, location: str) -> DataFrame:
    """Indexed chunks of runs missing from the run table."""
    return reports.orphan_chunks(log_chunk_index(spark, location),
                                 Tables(spark, location).execution_runs)


def unresolved_run_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Per unknown run: the events held back."""
    return reports.unresolved_run_backlog(_projection(spark, location).held_back)


def daily_run_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Per UTC day and final state: runs finished and their jobs."""
    return reports.daily_run_outcomes(_projection(spark, location).run_state)


def policy_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Per policy: occurrences matched and distinct jobs."""
    p = _projection(spark, location)
    return reports.policy_coverage(p.matches, p.tables.notification_policies)


def late_events_after_end(spark: SparkSession, location: str) -> DataFrame:
    """Per ended run: new events that arrived after its accepted ending."""
    p = _projection(spark, location)
    return reports.late_events_after_end(p.transitions, p.new_events)


def run_duration_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate run duration quantiles per job template."""
    p = _projection(spark, location)
    return reports.run_duration_quantiles(p.run_state, p.jobs, p.tables.job_templates)


def distinct_hosts_per_template(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct hosts each job template touched."""
    p = _projection(spark, location)
    return reports.distinct_hosts_per_template(p.hosted, p.jobs, p.tables.job_templates)


# Batch jobs ----------------------------------------------------------------

def project_event_feed(spark: SparkSession, location: str, output: str | None = None,
                       as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Run the batch projection of the whole feed into ``output``; returns the ledger.

    ``output`` defaults to a new folder under the shared checkpoint folder.
    Running again on the same ``output`` adds a batch that changes nothing.
    """
    tables = Tables(spark, location)
    store = projection_store(spark, output or scratch_folder(spark, "projection"))
    last = store.last_committed()
    project_batch(store, tables, tables.job_event_feed, 0 if last is None else last + 1, as_of)
    return ProjectionOutput(store, tables).ledger()


def index_log_chunks(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Run the batch chunk-index job into ``output``; returns the whole index."""
    store = chunk_store(spark, output or scratch_folder(spark, "chunk-index"))
    index_batch(store, Tables(spark, location).log_chunk_feed, next_batch(store))
    return store.read_appended("chunk_index")


def template_outcome_rates(spark: SparkSession, location: str) -> DataFrame:
    """Finished runs per job template by final state, with the share that did not succeed."""
    p = _projection(spark, location)
    return reports.template_outcome_rates(p.run_state, p.jobs, p.tables.job_templates)
