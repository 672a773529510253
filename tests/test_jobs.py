"""Laws of the committed batch jobs: replays change nothing, any arrival-ordered split
of the feed equals one batch, held-back events are projected once their run exists."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobtrail import schemas
from jobtrail.plans import queries
from jobtrail.plans.chunks import chunk_store, index_batch
from jobtrail.plans.projection import (
    ProjectionOutput,
    current_tables,
    project_batch,
    projection_store,
    seen_keys,
)
from jobtrail.sources.feeds import split_valid
from jobtrail.sources.tables import Tables
from tests.compare import _norm


def rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def job_cols(df):
    return df.select("id", "status", "started_at", "finished_at")


def cuts(spark, location, parts):
    if parts == 1:
        return []
    arrivals = Tables(spark, location).job_event_feed.select("arrival")
    qs = arrivals.approxQuantile("arrival", [i / parts for i in range(1, parts)], 0.0)
    return sorted({int(q) for q in qs})


def project_in_batches(spark, location, root, bounds):
    tables = Tables(spark, location)
    store = projection_store(spark, root)
    feed = tables.job_event_feed
    edges = [None, *bounds, None]
    for batch, (lo, hi) in enumerate(zip(edges, edges[1:])):
        part = feed
        if lo is not None:
            part = part.where(F.col("arrival") >= lo)
        if hi is not None:
            part = part.where(F.col("arrival") < hi)
        assert project_batch(store, Tables(spark, location), part, batch)
    return ProjectionOutput(store, tables)


@pytest.mark.parametrize("parts", [1, 3])
def test_batches_equal_single_pass(spark, odd, scratch, parts):
    out = project_in_batches(spark, odd, scratch, cuts(spark, odd, parts))
    assert rows(out.ledger()) == rows(queries.event_ledger(spark, odd))
    assert rows(out.run_state()) == rows(queries.run_state(spark, odd))
    assert rows(job_cols(out.job_status())) == rows(queries.job_status(spark, odd))
    assert rows(out.host_summary()) == rows(queries.host_summary(spark, odd))
    assert rows(out.outbox_added()) == rows(queries.enqueue_deliveries(spark, odd))
    assert rows(out.quarantine()) == rows(queries.validate_event_feed(spark, odd))


def test_replaying_the_feed_changes_nothing(spark, odd, scratch):
    first = rows(queries.project_event_feed(spark, odd, output=scratch))
    again = queries.project_event_feed(spark, odd, output=scratch)
    out = ProjectionOutput(projection_store(spark, scratch), Tables(spark, odd))
    assert rows(again) == first
    assert out.store.committed_batches() == [0, 1]
    assert out.store.read_snapshot("ledger", 1).count() == 0
    assert rows(out.run_state()) == rows(queries.run_state(spark, odd))
    assert out.outbox_added().count() == queries.enqueue_deliveries(spark, odd).count()


def test_committed_batch_is_not_written_twice(spark, odd, scratch):
    tables = Tables(spark, odd)
    store = projection_store(spark, scratch)
    assert project_batch(store, tables, tables.job_event_feed, 0)
    assert not project_batch(store, tables, tables.job_event_feed, 0)
    assert store.committed_batches() == [0]


def test_unfinished_batch_is_invisible_and_overwritten(spark, odd, scratch):
    tables = Tables(spark, odd)
    store = projection_store(spark, scratch)
    half = tables.job_event_feed.where(F.col("arrival") < cuts(spark, odd, 2)[0])
    assert project_batch(store, tables, half, 0)
    # A batch that died after writing part of its tables: ledger rows but no commit.
    store.write("ledger", 1, ProjectionOutput(store, tables).store.read_appended("ledger"))
    assert ProjectionOutput(store, tables).ledger().count() == store.read_appended("ledger").count()
    rest = tables.job_event_feed.where(F.col("arrival") >= cuts(spark, odd, 2)[0])
    assert project_batch(store, Tables(spark, odd), rest, 1)
    out = ProjectionOutput(store, tables)
    assert rows(out.ledger()) == rows(queries.event_ledger(spark, odd))
    assert rows(out.run_state()) == rows(queries.run_state(spark, odd))


def test_held_back_events_are_projected_on_retry(spark, odd, scratch):
    early = Tables(spark, odd)
    early.execution_runs = early.execution_runs.where(~F.col("id").rlike("^[0-7]"))
    store = projection_store(spark, scratch)
    project_batch(store, early, early.job_event_feed, 0)
    held = store.read_snapshot("held_back", 0)
    assert held.count() > 0
    full = Tables(spark, odd)
    project_batch(store, full, spark.createDataFrame([], schemas.JOB_EVENT_FEED), 1)
    out = ProjectionOutput(store, full)
    assert rows(out.run_state()) == rows(queries.run_state(spark, odd))
    assert rows(out.ledger()) == rows(queries.event_ledger(spark, odd))
    assert rows(out.host_summary()) == rows(queries.host_summary(spark, odd))
    assert rows(out.outbox_added()) == rows(queries.enqueue_deliveries(spark, odd))
    expected_held = queries.unresolved_events(spark, odd).count()
    assert out.held_back().count() == expected_held


def test_chunk_index_job_laws(spark, odd, scratch):
    feed = Tables(spark, odd).log_chunk_feed
    store = chunk_store(spark, scratch)
    middle = feed.approxQuantile("arrival", [0.5], 0.0)[0]
    index_batch(store, feed.where(F.col("arrival") < middle), 0)
    index_batch(store, feed.where(F.col("arrival") >= middle), 1)
    index_batch(store, feed, 2)
    assert rows(store.read_appended("chunk_index")) == rows(queries.log_chunk_index(spark, odd))
    assert rows(queries.index_log_chunks(spark, odd)) == rows(queries.log_chunk_index(spark, odd))


def test_edits_of_jobs_between_batches_are_seen(spark, odd, scratch):
    """Only the status and times that the projection decides outlive a batch."""
    store, tables = projection_store(spark, scratch), Tables(spark, odd)
    assert project_batch(store, tables, tables.job_event_feed, 0)
    projected = rows(job_cols(ProjectionOutput(store, tables).job_status()))
    edited = Tables(spark, odd)
    edited.unified_jobs = tables.unified_jobs.withColumn("name", F.lit("renamed")).withColumn("status", F.lit("pending"))
    _, jobs = current_tables(store, edited, 0)
    assert jobs.columns == tables.unified_jobs.columns
    assert jobs.where("name != 'renamed'").count() == 0
    assert rows(job_cols(jobs)) == projected


def test_only_buckets_of_the_runs_in_a_batch_are_read(spark, odd, scratch):
    tables = Tables(spark, odd)
    store = projection_store(spark, scratch)
    project_batch(store, tables, tables.job_event_feed, 0)
    one_run = tables.job_event_feed.where("seq IS NOT NULL").limit(1)
    keys = seen_keys(store, split_valid(one_run)[0], 0)
    every_file, read = store.read_appended("seen_keys").inputFiles(), {r[0] for r in keys.select(F.input_file_name()).distinct().collect()}
    assert len(every_file) > 20 and len(read) == 1
    plan = keys._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_lag_covers_the_feed_and_survives_a_restart(spark, odd, scratch):
    out = project_in_batches(spark, odd, scratch, cuts(spark, odd, 3))
    lag = out.lag().orderBy("batch_id").collect()
    feed = out.tables.job_event_feed.agg(F.min("arrival"), F.max("arrival")).first()
    assert (lag[0].first_arrival, lag[-1].last_arrival) == tuple(feed) and len(lag) == 3
    assert all(a.last_arrival <= b.first_arrival for a, b in zip(lag, lag[1:])) and all(r.seconds > 0 for r in lag)
    assert sum(r.events_projected for r in lag) == queries.events_projected(spark, odd).first()[0]
    # A replayed batch keeps its row, and one without feed rows adds none.
    assert not project_batch(out.store, out.tables, out.tables.job_event_feed, 2)
    project_batch(out.store, out.tables, out.tables.job_event_feed.limit(0), 3)
    again = ProjectionOutput(projection_store(spark, scratch), out.tables)
    assert again.lag().orderBy("batch_id").collect() == lag
