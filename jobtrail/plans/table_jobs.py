"""Jobs that keep one table of the projection each, for users who need no other.

Every job writes its rows as a committed batch of a store under ``output`` (default: a new
folder under the shared checkpoint folder) and returns what the store then holds. Running a
batch again changes nothing. A later batch, with the next part of the feed at ``location``,
goes on from the tables that the last one left. ``project_event_feed`` writes all tables together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail import schemas
from jobtrail.functions import as_timestamp
from jobtrail.operators import ingest
from jobtrail.operators import outbox as ob
from jobtrail.plans import delivery
from jobtrail.plans.chunks import chunk_store
from jobtrail.plans.projection import DEFAULT_AS_OF, Projection, projection_store
from jobtrail.plans.store import BatchStore, overlay
from jobtrail.session import scratch_folder
from jobtrail.sources.feeds import split_valid
from jobtrail.sources.tables import Tables

KEY = ["execution_run_id", "seq"]


def _events(spark: SparkSession, output: str | None) -> BatchStore:
    return projection_store(spark, output or scratch_folder(spark, "events"))


def _chunks(spark: SparkSession, output: str | None) -> BatchStore:
    return chunk_store(spark, output or scratch_folder(spark, "chunks"))


def store_event_quarantine(spark: SparkSession, location: str, output: str | None = None,
                           batch: int = 0) -> DataFrame:
    """Set aside job-event feed rows that cannot be projected, with reason."""
    store = _events(spark, output)
    store.write_batch(batch, {"quarantine": split_valid(Tables(spark, location).job_event_feed)[1]})
    return store.read_appended("quarantine")


def store_chunk_quarantine(spark: SparkSession, location: str, output: str | None = None,
                           batch: int = 0) -> DataFrame:
    """Set aside log-chunk feed rows that cannot be indexed, with reason."""
    store = _chunks(spark, output)
    store.write_batch(batch, {"quarantine": split_valid(Tables(spark, location).log_chunk_feed)[1]})
    return store.read_appended("quarantine")


def store_chunk_index(spark: SparkSession, location: str, output: str | None = None,
                      batch: int = 0) -> DataFrame:
    """Append a pointer for every log chunk that the index does not hold yet."""
    store = _chunks(spark, output)
    valid, _ = split_valid(Tables(spark, location).log_chunk_feed)
    seen = store.read_appended("chunk_index").select(*KEY) if store.committed_batches() else None
    store.write_batch(batch, {"chunk_index": ingest.log_chunk_index(valid, seen)})
    return store.read_appended("chunk_index")


def store_held_back_events(spark: SparkSession, location: str, output: str | None = None,
                           batch: int = 0) -> DataFrame:
    """Keep events whose run is not registered, those of earlier batches included."""
    store, tables = _events(spark, output), Tables(spark, location)
    events, _ = split_valid(tables.job_event_feed)
    held = store.read_snapshot("held_back")
    if held is not None:
        events = held.unionByName(events)
    store.write_batch(batch, {"held_back": ingest.unresolved_events(events, tables.execution_runs)})
    return store.read_snapshot("held_back").select("arrival", *KEY, "event_type")


def store_event_ledger(spark: SparkSession, location: str, output: str | None = None,
                       batch: int = 0) -> DataFrame:
    """Append every event that the ledger does not hold yet."""
    store = _events(spark, output)
    seen = store.read_appended("ledger").select(*KEY) if store.committed_batches() else None
    store.write_batch(batch, {"ledger": Projection.of_feed(Tables(spark, location), seen_keys=seen).staged})
    return store.read_appended("ledger").select(*schemas.JOB_EVENTS.fieldNames())


def store_run_state(spark: SparkSession, location: str, output: str | None = None,
                    batch: int = 0) -> DataFrame:
    """Write each run's state, start, finish and cursor after the feed."""
    store, tables = _events(spark, output), Tables(spark, location)
    runs = overlay(store.read_snapshot("execution_runs"), tables.execution_runs)
    store.write_batch(batch, {"execution_runs": Projection.of_feed(tables, runs=runs).run_state})
    return store.read_snapshot("execution_runs")


def store_job_status(spark: SparkSession, location: str, output: str | None = None,
                     batch: int = 0) -> DataFrame:
    """Write each job's status, start and finish after the feed, with the runs they follow from."""
    store, tables = _events(spark, output), Tables(spark, location)
    runs = overlay(store.read_snapshot("execution_runs"), tables.execution_runs)
    jobs = overlay(store.read_snapshot("unified_jobs"), tables.unified_jobs)
    after = Projection.of_feed(tables, runs=runs, jobs=jobs)
    store.write_batch(batch, {"unified_jobs": after.job_status, "execution_runs": after.run_state})
    return store.read_snapshot("unified_jobs").select("id", "status", "started_at", "finished_at")


def store_deliveries(spark: SparkSession, location: str, output: str | None = None, batch: int = 0,
                     as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Append pending deliveries to the outbox, committed with the transitions that caused them."""
    store, tables = _events(spark, output), Tables(spark, location)
    if not store.is_committed(batch):
        keys = tables.notification_deliveries.select(ob.KEY).unionByName(
            store.read_appended("outbox_added").select(ob.KEY))
        step = Projection.of_feed(tables, outbox_keys=keys, as_of=as_of)
        # Deliveries follow from the transitions as stored; nobody sees either before the commit.
        step.transitions = store.write("transitions", batch, step.transitions)
        store.write_batch(batch, {"outbox_added": step.enqueued})
    return store.read_appended("outbox_added")


def store_attempts(spark: SparkSession, location: str, output: str | None = None,
                   as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Claim due deliveries and store them before any send, with an attempt for each expired lease."""
    tables = Tables(spark, location)
    due = ob.due_rows(tables.notification_deliveries, as_of)
    claimed, _ = delivery.claim_with_history(due, as_timestamp(as_of), output or scratch_folder(spark, "claims"),
                                             tables.notification_delivery_attempts)
    return claimed.select(
        ob.KEY, "status", "attempt_count", "max_attempts", "failure_code", "failure_reason", "first_attempt_at",
        "last_attempt_at", "lease_expires_at", "failed_at", "updated_at", "lease_expired")
