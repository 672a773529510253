"""The job-event projection as one lazy plan over a feed and the stored tables.

``Projection`` wires the operators together; each attribute is a DataFrame
that Spark computes only when an action needs it, so a report pays only for
the part of the plan it reads. ``project_batch`` runs the projection as a
committed batch job that writes every output table together.
"""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrail import schemas
from jobtrail.operators import ingest, lifecycle, routing, summaries
from jobtrail.plans.store import BatchStore, overlay
from jobtrail.sources.feeds import split_valid
from jobtrail.sources.tables import Tables

# Default clock of the enqueue and delivery jobs: the time the stored outbox
# snapshot describes. Live callers pass the current time.
DEFAULT_AS_OF = "2026-11-01T00:00:00Z"

# New events as the projection stores them: the ten ledger columns, plus the
# arrival position and the diagnostic outcome that later batches derive from.
STAGED_EVENTS = T.StructType(
    schemas.JOB_EVENTS.fields
    + [T.StructField("arrival", T.LongType()), T.StructField("outcome", T.StringType())])

TRANSITIONS = T.StructType([
    T.StructField("execution_run_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("arrival", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("from_state", T.StringType()),
    T.StructField("to_state", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("terminal", T.BooleanType()),
    T.StructField("override", T.BooleanType()),
    T.StructField("job_to_state", T.StringType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("effect", T.LongType()),
])

# Keys of projected events. A batch only looks into the buckets of its own runs.
KEY_BUCKETS = 64
SEEN_KEYS = T.StructType([
    T.StructField("execution_run_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("bucket", T.IntegerType()),
])

# What the commit marker of a batch says about the feed rows that it consumed.
BATCH_FACTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("first_arrival", T.LongType()),
    T.StructField("last_arrival", T.LongType()),
    T.StructField("events_projected", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
])

VALID_EVENTS = schemas.JOB_EVENT_FEED

# Counters a batch publishes: events projected, and accepted final transitions by status.
METRICS = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("value", T.LongType()),
])

# Tables of a projection store and their schemas.
PROJECTION_TABLES = {
    "ledger": STAGED_EVENTS,
    "seen_keys": SEEN_KEYS,
    "transitions": TRANSITIONS,
    "quarantine": schemas.QUARANTINE,
    "held_back": VALID_EVENTS,
    "execution_runs": schemas.EXECUTION_RUNS,
    "unified_jobs": schemas.UNIFIED_JOBS,
    "job_host_summaries": schemas.JOB_HOST_SUMMARIES,
    "outbox_added": schemas.NOTIFICATION_DELIVERIES,
    "metrics": METRICS,
}


class Projection:
    """Every derived table of one projection step, as lazy DataFrames.

    ``events`` are valid feed rows (run ids lower-cased); ``runs`` and
    ``jobs`` are the current run and job tables; ``seen_keys`` holds the
    (run, seq) keys projected before, and ``outbox_keys`` the idempotency keys
    already in the outbox; ``overrides`` are optional reconciler verdicts
    (see ``lifecycle.run_transitions``).
    """

    def __init__(self, events: DataFrame, tables: Tables, runs: DataFrame | None = None,
                 jobs: DataFrame | None = None, seen_keys: DataFrame | None = None,
                 outbox_keys: DataFrame | None = None,
                 as_of: dt.datetime | str | Column = DEFAULT_AS_OF,
                 max_attempts: int = routing.DEFAULT_MAX_ATTEMPTS,
                 overrides: DataFrame | None = None):
        self.events = events
        self.overrides = overrides
        self.tables = tables
        self.runs = runs if runs is not None else tables.execution_runs
        self.jobs = jobs if jobs is not None else tables.unified_jobs
        self.seen_keys = seen_keys
        self._outbox_keys = outbox_keys
        self.as_of = as_of
        self.max_attempts = max_attempts

    @classmethod
    def of_feed(cls, tables: Tables, **kwargs) -> "Projection":
        """The projection of a location's whole job-event feed onto its stored tables."""
        valid, _ = split_valid(tables.job_event_feed)
        return cls(valid, tables, **kwargs)

    # Ingest --------------------------------------------------------------------

    @cached_property
    def resolved(self) -> DataFrame:
        """All valid rows of known runs (copies kept), with the run's job id."""
        return ingest.resolve_job(self.events, self.runs)

    @cached_property
    def held_back(self) -> DataFrame:
        """Valid rows of runs not registered yet, kept for the next batch."""
        return ingest.unresolved_events(self.events, self.runs)

    @cached_property
    def new_events(self) -> DataFrame:
        """First arrivals of keys never projected before, of known runs, with job id."""
        first = ingest.dedup_events(self.events, self.seen_keys)
        return ingest.resolve_job(first, self.runs, self.jobs)

    @cached_property
    def placed(self) -> DataFrame:
        """New events without their texts, with job id, job template and diagnostic outcome."""
        # The outcome is read from the diagnostic first, so that no JSON text is shuffled.
        narrow = summaries.with_outcome(self.events).select(
            "execution_run_id", "seq", "arrival", "timestamp", "host", "outcome")
        return ingest.resolve_job(ingest.dedup_events(narrow, self.seen_keys), self.runs, self.jobs)

    @cached_property
    def hosted(self) -> DataFrame:
        """``placed`` with host id."""
        return ingest.resolve_host(self.placed, self.jobs, self.tables.job_templates, self.tables.hosts)

    @cached_property
    def enriched(self) -> DataFrame:
        """New events with host id, job template, stored payload and diagnostic outcome."""
        return ingest.whole_events(ingest.event_payload(summaries.with_outcome(self.events)), self.hosted)

    @cached_property
    def ledger(self) -> DataFrame:
        return ingest.event_ledger(self.enriched)

    @cached_property
    def staged(self) -> DataFrame:
        """New events as stored: ledger columns plus arrival and outcome."""
        return self.enriched.select(
            *[F.col("timestamp").alias("created_at") if c == "created_at" else F.col(c)
              for c in schemas.JOB_EVENTS.fieldNames()], "arrival", "outcome")

    # Lifecycle -----------------------------------------------------------------

    @cached_property
    def lifecycle(self) -> DataFrame:
        return lifecycle.lifecycle_events(self.new_events)

    @cached_property
    def transitions(self) -> DataFrame:
        return lifecycle.run_transitions(self.lifecycle, self.runs, overrides=self.overrides)

    @cached_property
    def run_summary(self) -> DataFrame:
        """What the new events do to each run, one row per run."""
        return lifecycle.run_summary(ingest.dedup_events(self.events, self.seen_keys))

    @cached_property
    def run_state(self) -> DataFrame:
        if self.overrides is not None:
            return lifecycle.run_state(self.runs, self.transitions, self.events)
        return lifecycle.summarized_run_state(self.runs, self.run_summary)

    @cached_property
    def job_status(self) -> DataFrame:
        moves = (self.transitions if self.overrides is not None
                 else lifecycle.summarized_transitions(self.runs, self.run_summary))
        return lifecycle.job_status(self.jobs, self.runs, moves)

    @cached_property
    def host_summary(self) -> DataFrame:
        templates = self.tables.job_templates
        return summaries.host_summary_by_name(
            self.placed, ingest.template_inventories(templates), ingest.host_lookup(templates, self.tables.hosts))

    # Routing -------------------------------------------------------------------

    @cached_property
    def occurrences(self) -> DataFrame:
        return routing.notification_occurrences(self.transitions, self.runs)

    @cached_property
    def resources(self) -> DataFrame:
        t = self.tables
        return routing.job_resources(self.jobs, t.job_templates, t.inventory_sources,
                                     t.inventories, t.organizations)

    def _matches(self, occurrences: DataFrame, parts: int | None = None) -> DataFrame:
        return routing.match_policies(occurrences, self.resources,
                                      self.tables.notification_policies,
                                      self.tables.notification_templates, parts)

    @cached_property
    def matches(self) -> DataFrame:
        return self._matches(self.occurrences)

    @cached_property
    def outbox_keys(self) -> DataFrame:
        """Idempotency keys already in the outbox (read only when enqueueing)."""
        if self._outbox_keys is not None:
            return self._outbox_keys
        return self.tables.notification_deliveries.select("idempotency_key")

    @cached_property
    def enqueued(self) -> DataFrame:
        occurrences = routing.with_stored_keys(self.occurrences, self.outbox_keys)
        parts = int(occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return routing.enqueue_deliveries(self._matches(occurrences, parts), None, self.as_of,
                                          self.max_attempts)


class StagedProjection(Projection):
    """A projection whose new events were already written (``staged``) and read back.

    Deriving every other table from the stored rows keeps the batch's tables
    consistent with its ledger and cuts the lineage of the dedup step.
    """

    def __init__(self, staged: DataFrame, base: Projection):
        super().__init__(base.events, base.tables, base.runs, base.jobs, base.seen_keys,
                         base._outbox_keys, base.as_of, base.max_attempts, base.overrides)
        self._staged = staged

    @cached_property
    def new_events(self) -> DataFrame:
        return self._staged.withColumnRenamed("created_at", "timestamp")

    @cached_property
    def enriched(self) -> DataFrame:
        return self.new_events

    @cached_property
    def staged(self) -> DataFrame:
        return self._staged

    @cached_property
    def run_state(self) -> DataFrame:
        return lifecycle.run_state(self.runs, self.transitions, self.new_events)

    @cached_property
    def job_status(self) -> DataFrame:
        return lifecycle.job_status(self.jobs, self.runs, self.transitions)

    @cached_property
    def host_summary(self) -> DataFrame:
        return summaries.host_summary(self.enriched)


def current_tables(store: BatchStore, tables: Tables, batch: int | None):
    """Run and job tables as of committed ``batch``.

    Runs are the stored ones over the source's. Of a job only status, start and finish are
    kept from batch to batch; its other columns are edited elsewhere and read anew.
    """
    if batch is None:
        return tables.execution_runs, tables.unified_jobs
    source = tables.unified_jobs
    kept = store.read_snapshot("unified_jobs", batch).select(
        "id", F.struct("status", "started_at", "finished_at").alias("kept"))
    columns = [F.when(F.col("kept").isNotNull(), F.col(f"kept.{c}")).otherwise(F.col(c)).alias(c)
               if c in ("status", "started_at", "finished_at") else F.col(c) for c in source.columns]
    return (overlay(store.read_snapshot("execution_runs", batch), tables.execution_runs),
            source.join(kept.hint("merge"), "id", "left").select(*columns))


def _bucket(run: str = "execution_run_id") -> Column:
    return F.pmod(F.xxhash64(run), F.lit(KEY_BUCKETS)).cast("int")


def seen_keys(store: BatchStore, events: DataFrame, upto: int) -> DataFrame:
    """Keys projected up to batch ``upto`` that ``events`` could repeat.

    Stored keys lie in a bounded number of buckets by run; only those of the runs in
    ``events`` are read.
    """
    touched = [row[0] for row in events.select(_bucket()).distinct().collect()]
    return (store.read_appended("seen_keys", upto).where(F.col("bucket").isin(touched))
            .select("execution_run_id", "seq"))


def project_batch(store: BatchStore, tables: Tables, feed: DataFrame, batch: int,
                  as_of: dt.datetime | str | Column = DEFAULT_AS_OF,
                  max_attempts: int = routing.DEFAULT_MAX_ATTEMPTS,
                  overrides: DataFrame | None = None,
                  registrations: DataFrame | None = None, facts: dict | None = None) -> bool:
    """Project raw feed rows as batch ``batch`` of ``store``; False if it was committed before.

    Reads the last committed batch (or the source tables for the first one),
    retries the events held back so far, applies the batch's reconciler
    ``overrides`` if any, and writes ledger, transitions,
    quarantine, run state, job status, host summaries, outbox additions and
    the held-back set, then commits them together.

    With ``registrations`` (``execution_run_id, arrival``), only runs among them are known
    yet. Events that arrived earlier take effect at the registration, and verdicts given
    earlier are ignored for good. ``facts`` are added to the commit marker.
    """
    started = time.monotonic()
    if store.is_committed(batch):
        return False
    previous = store.last_committed()
    if previous is not None and previous > batch:
        raise ValueError(f"batch {batch} is older than committed batch {previous}")
    valid, quarantined = split_valid(feed)
    held = store.read_snapshot("held_back", previous) if previous is not None else None
    events = valid if held is None else held.unionByName(valid.select(*held.columns))
    runs, jobs = current_tables(store, tables, previous)
    known = runs
    if registrations is not None:
        known = runs.join(registrations.select(F.col("execution_run_id").alias("id")).hint("merge"), "id", "left_semi")
        if overrides is not None:
            registered = registrations.select("execution_run_id", F.col("arrival").alias("_registered"))
            overrides = (overrides.join(registered.hint("merge"), "execution_run_id")
                         .where("arrival >= _registered").drop("_registered"))
    seen = seen_keys(store, events, previous) if previous is not None else None
    # Deliveries of earlier batches cannot recur: their keys name events that were seen.
    outbox_keys = tables.notification_deliveries.select("idempotency_key")
    base = Projection(events, tables, known, jobs, seen, outbox_keys, as_of, max_attempts,
                      overrides)

    staged = store.write("ledger", batch, base.staged)
    step = StagedProjection(staged, base)
    if registrations is not None:
        step.transitions = lifecycle.take_effect(step.transitions, registrations)
    step.transitions = store.write("transitions", batch, step.transitions)
    # Only runs, jobs and (job, host) pairs this batch touched are recomputed;
    # the new snapshots are the stored ones with those rows replaced.
    touched_runs = (step.new_events.select("execution_run_id")
                    .unionByName(step.transitions.select("execution_run_id")).distinct()
                    .withColumnRenamed("execution_run_id", "id"))
    runs_touched = runs.join(touched_runs.hint("merge"), "id", "left_semi")
    jobs_touched = jobs.join(
        runs_touched.select(F.col("unified_job_id").alias("id")).distinct().hint("merge"), "id", "left_semi")
    run_rows = overlay(lifecycle.run_state(runs_touched, step.transitions, step.new_events), runs)
    job_rows = overlay(lifecycle.job_status(jobs_touched, runs_touched, step.transitions), jobs)
    stored_summary = (store.read_snapshot("job_host_summaries", previous)
                      if previous is not None else None)
    delta = step.host_summary
    summary = delta
    if stored_summary is not None:
        hit = stored_summary.join(delta.select(*summaries.SUMMARY_KEY).hint("merge"), summaries.SUMMARY_KEY,
                                  "left_semi")
        summary = overlay(summaries.merge_host_summary(hit, delta), stored_summary,
                          summaries.SUMMARY_KEY)
    # The remaining tables depend only on the written ledger and transitions;
    # they are independent Spark jobs, submitted together.
    counters = summaries.events_projected(staged).select(
        F.lit("events_projected").alias("metric"), F.lit(None).cast("string").alias("status"),
        F.col("events_projected").alias("value")).unionByName(
        summaries.terminal_transitions(step.transitions).select(
            F.lit("terminal_transitions").alias("metric"), "status",
            F.col("transitions").alias("value")))
    writes = {"quarantine": quarantined, "held_back": step.held_back, "metrics": counters,
              "execution_runs": run_rows, "unified_jobs": job_rows,
              "job_host_summaries": summary, "outbox_added": step.enqueued}
    keys = staged.select("execution_run_id", "seq", _bucket().alias("bucket")).repartition("bucket")
    with ThreadPoolExecutor(max_workers=len(writes) + 3) as pool:
        arrivals = pool.submit(feed.agg(F.min("arrival"), F.max("arrival")).first)
        projected = pool.submit(staged.count)
        done = [pool.submit(store.write, "seen_keys", batch, keys, "bucket")]
        done += [pool.submit(store.write, name, batch, df) for name, df in writes.items()]
        for write in done:
            write.result()
    first, last = arrivals.result()
    store.commit(batch, {"first_arrival": first, "last_arrival": last,
                         "events_projected": projected.result(),
                         "seconds": time.monotonic() - started, **(facts or {})})
    return True


class ProjectionOutput:
    """Readers of the tables a projection store holds after its last committed batch."""

    def __init__(self, store: BatchStore, tables: Tables):
        self.store = store
        self.tables = tables

    def ledger(self) -> DataFrame:
        return self.store.read_appended("ledger").select(*schemas.JOB_EVENTS.fieldNames())

    def transitions(self) -> DataFrame:
        return self.store.read_appended("transitions")

    def quarantine(self) -> DataFrame:
        return self.store.read_appended("quarantine")

    def held_back(self) -> DataFrame:
        held = self.store.read_snapshot("held_back")
        return held if held is not None else self.store.empty("held_back")

    def run_state(self) -> DataFrame:
        runs, _ = current_tables(self.store, self.tables, self.store.last_committed())
        return runs

    def job_status(self) -> DataFrame:
        _, jobs = current_tables(self.store, self.tables, self.store.last_committed())
        return jobs

    def host_summary(self) -> DataFrame:
        summary = self.store.read_snapshot("job_host_summaries")
        return summary if summary is not None else self.store.empty("job_host_summaries")

    def metrics(self) -> DataFrame:
        """Counters summed over every committed batch, exact across restarts."""
        return (self.store.read_appended("metrics").groupBy("metric", "status")
                .agg(F.sum("value").cast("bigint").alias("value")))

    def lag(self) -> DataFrame:
        """Per batch that consumed feed rows: their arrival range, events projected and seconds."""
        return self.store.facts(BATCH_FACTS).where("first_arrival IS NOT NULL")

    def outbox_added(self) -> DataFrame:
        return self.store.read_appended("outbox_added")

    def outbox(self) -> DataFrame:
        return self.tables.notification_deliveries.unionByName(self.outbox_added())


def projection_store(spark: SparkSession, root: str) -> BatchStore:
    return BatchStore(spark, root, PROJECTION_TABLES)
