"""Hand-sized cases of the projection and outbox rules, on rows the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from jobtrail import schemas
from jobtrail.functions import json_integer_field, retry_delay_seconds
from jobtrail.functions.expressions import is_uuid
from jobtrail.operators import ingest, lifecycle, outbox, routing
from jobtrail.plans.projection import Projection
from jobtrail.sources.feeds import split_valid

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
RUN = "6f1c7a8e-0000-4000-8000-00000000000a"


def ts(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def runs_df(spark, rows):
    return spark.createDataFrame(rows, schemas.EXECUTION_RUNS)


def feed_df(spark, rows):
    full = [{f: r.get(f) for f in schemas.JOB_EVENT_FEED.fieldNames()} for r in rows]
    return spark.createDataFrame(full, schemas.JOB_EVENT_FEED)


@pytest.mark.parametrize("current,event,after,accepted", [
    ("pending", "JOB_STARTED", "running", True),
    ("running", "JOB_STARTED", "running", False),
    ("running", "TASK_OK", "running", None),
    ("running", "JOB_COMPLETED", "successful", True),
    ("running", "JOB_FAILED", "failed", True),
    ("running", "JOB_CANCELED", "canceled", True),
    ("successful", "JOB_STARTED", "successful", False),
    ("successful", "JOB_FAILED", "successful", False),
    ("failed", "JOB_COMPLETED", "failed", False),
    ("canceled", "JOB_COMPLETED", "canceled", False),
    ("lost", "JOB_COMPLETED", "successful", True),
    ("reconciling", "JOB_FAILED", "failed", True),
])
def test_single_transition(spark, current, event, after, accepted):
    runs = runs_df(spark, [(RUN, 1, current, 0, None, None)])
    events = feed_df(spark, [dict(arrival=1, execution_run_id=RUN, seq=1, event_type=event,
                                  timestamp=ts(1))])
    new = ingest.resolve_job(ingest.dedup_events(events), runs)
    transitions = lifecycle.run_transitions(lifecycle.lifecycle_events(new), runs).collect()
    if accepted is None:
        assert transitions == []
    else:
        assert [(t.from_state, t.to_state, t.accepted) for t in transitions] == [
            (current, lifecycle.LIFECYCLE_RUN_STATES[event], accepted)]
    state = lifecycle.run_state(runs, lifecycle.run_transitions(
        lifecycle.lifecycle_events(new), runs), new).first().state
    assert state == after


def test_replay_and_disorder(spark):
    """Start, the same start again, completion, a late start and a failure, in that order."""
    runs = runs_df(spark, [(RUN, 7, "pending", 0, None, None)])
    jobs = spark.createDataFrame([(7, None, "job", "pending", "{}", None, None)],
                                 schemas.UNIFIED_JOBS)
    events = feed_df(spark, [
        dict(arrival=1, execution_run_id=RUN, seq=1, event_type="JOB_STARTED", timestamp=ts(1)),
        dict(arrival=2, execution_run_id=RUN, seq=1, event_type="JOB_STARTED", timestamp=ts(1)),
        dict(arrival=3, execution_run_id=RUN, seq=5, event_type="JOB_COMPLETED", timestamp=ts(5)),
        dict(arrival=4, execution_run_id=RUN, seq=2, event_type="JOB_STARTED", timestamp=ts(2)),
        dict(arrival=5, execution_run_id=RUN.upper(), seq=6, event_type="JOB_FAILED",
             timestamp=ts(6)),
    ])
    valid, _ = split_valid(events)
    new = ingest.resolve_job(ingest.dedup_events(valid), runs)
    assert new.count() == 4
    tr = lifecycle.run_transitions(lifecycle.lifecycle_events(new), runs)
    run = lifecycle.run_state(runs, tr, new).first()
    assert (run.state, run.last_event_seq, run.started_at, run.finished_at) == (
        "successful", 6, ts(1).replace(tzinfo=None), ts(5).replace(tzinfo=None))
    job = lifecycle.job_status(jobs, runs, tr).first()
    assert job.status == "successful"


def test_completion_only_starts_and_finishes_at_once(spark):
    runs = runs_df(spark, [(RUN, 7, "pending", 0, None, None)])
    events = feed_df(spark, [dict(arrival=1, execution_run_id=RUN, seq=3,
                                  event_type="JOB_COMPLETED", timestamp=ts(9))])
    new = ingest.resolve_job(ingest.dedup_events(events), runs)
    run = lifecycle.run_state(runs, lifecycle.run_transitions(
        lifecycle.lifecycle_events(new), runs), new).first()
    assert run.started_at == run.finished_at == ts(9).replace(tzinfo=None)


def test_first_arrival_wins_over_a_differing_copy(spark):
    events = feed_df(spark, [
        dict(arrival=2, execution_run_id=RUN, seq=1, event_type="JOB_FAILED"),
        dict(arrival=1, execution_run_id=RUN, seq=1, event_type="TASK_OK"),
    ])
    assert [r.event_type for r in ingest.dedup_events(events).collect()] == ["TASK_OK"]


def test_run_id_validation(spark):
    ids = [RUN, RUN.upper(), "{" + RUN + "}", RUN + " ", RUN + "\n", "", None, "run-1"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    assert [r.ok for r in df.select(is_uuid(F.col("id")).alias("ok")).collect()] == [
        True, True, False, False, False, False, False, False]


def test_backoff_is_bounded_exponential(spark):
    attempts = [1, 2, 3, 7, 10, 0, -4, 31, 33, 2_000_000_000]
    df = spark.createDataFrame([(a,) for a in attempts], "n int")
    got = [r.d for r in df.select(retry_delay_seconds(F.col("n")).alias("d")).collect()]
    assert got == [5, 10, 20, 300, 300, 5, 5, 300, 300, 300]


def test_verbs_kinds_and_message_shape(spark):
    events = ["started", "success", "error", "approval", "timeout", "approved", "denied",
              "custom"]
    rows = [dict(idempotency_key=f"k{i}", subject_id=10, subject_name="Deploy application",
                 event=e, subject_kind="job" if i % 2 else "inventory sync")
            for i, e in enumerate(events)]
    df = spark.createDataFrame([{f: r.get(f) for f in schemas.NOTIFICATION_DELIVERIES.fieldNames()}
                                for r in rows], schemas.NOTIFICATION_DELIVERIES)
    got = {r.idempotency_key: r for r in outbox.delivery_messages(df).collect()}
    verbs = [got[f"k{i}"].status_verb for i in range(len(events))]
    assert verbs == ["started", "succeeded", "failed", "needs approval", "timed out",
                     "approved", "denied", "custom"]
    assert got["k1"].kind is None and '"kind"' not in got["k1"].message
    assert got["k0"].kind == "inventory sync" and '"kind":"inventory sync"' in got["k0"].message


def test_untyped_errors_are_redacted(spark):
    results = spark.createDataFrame(
        [("a", 1, "untyped", None, None, None), ("b", 1, "typed", "endpoint_gone", "gone", False),
         ("c", 2, "typed", "http_status_429", "slow down", True), ("d", 1, "none", None, None, None)],
        outbox.SEND_RESULT_SCHEMA)
    got = {r.idempotency_key: r for r in outbox.classify_outcomes(results).collect()}
    assert (got["a"].outcome, got["a"].failure_code, got["a"].failure_reason, got["a"].retryable) \
        == ("transient_failure", "unclassified_failure", "notification delivery failed", True)
    assert (got["b"].outcome, got["b"].retryable) == ("permanent_failure", False)
    assert (got["c"].outcome, got["c"].retryable) == ("transient_failure", True)
    assert (got["d"].outcome, got["d"].failure_code, got["d"].retryable) == ("delivered", None,
                                                                              False)


def test_inventory_source_must_be_a_json_integer(spark):
    args = ['{"inventory_source_id":7}', '{"inventory_source_id":"7"}',
            '{"inventory_source_id":7.5}', '{"inventory_source_id":7.0}', '{"other":7}',
            'not json', '[{"inventory_source_id":7}]', None,
            '{"inventory_source_id":7} trailing', '{"inventory_source_id":7},{"inventory_source_id":8}',
            ' {"inventory_source_id":7} ']
    df = spark.createDataFrame([(a,) for a in args], "a string")
    got = [r.v for r in df.select(json_integer_field(F.col("a"), "inventory_source_id")
                                  .alias("v")).collect()]
    assert got == [7, *[None] * 9, 7]


def test_job_matching_both_policy_kinds(spark):
    """A templated job whose arguments also name a source: two resources, two deliveries."""
    long_name = "Ω" * 300
    jobs = spark.createDataFrame([(1, 50, long_name, "pending", '{"inventory_source_id":3}',
                                   None, None)], schemas.UNIFIED_JOBS)
    templates = spark.createDataFrame([(9, 1, "t", "p.yml", 50, 1)], schemas.JOB_TEMPLATES)
    sources = spark.createDataFrame([(3, 1, "cloud")], schemas.INVENTORY_SOURCES)
    inventories = spark.createDataFrame([(1, 99, "inv")], schemas.INVENTORIES)
    orgs = spark.createDataFrame([(2, "other")], schemas.ORGANIZATIONS)
    resources = {(r.resource_type, r.resource_id): r for r in routing.job_resources(
        jobs, templates, sources, inventories, orgs).collect()}
    assert len(resources[("job_template", 9)].subject_name) == 255
    assert resources[("inventory_source", 3)].subject_name is None
    occurrences = spark.createDataFrame([(RUN, 4, 1, "success", f"{RUN}:4")],
                                        "execution_run_id string, seq bigint, "
                                        "unified_job_id bigint, event string, occurrence_id string")
    policies = spark.createDataFrame(
        [(1, 5, None, 0, "job_template", 9, "success"), (2, 5, None, 0, "inventory_source", 3,
                                                         "success"),
         (3, 5, 8, 0, "job_template", 9, "success"), (4, 5, None, 6, "job_template", 9, "success"),
         (5, 5, None, 0, "job_template", 9, "error")], schemas.NOTIFICATION_POLICIES)
    targets = spark.createDataFrame([(0, 5, "hook", "webhook", "{}")],
                                    schemas.NOTIFICATION_TEMPLATES)
    matches = routing.match_policies(occurrences, routing.job_resources(
        jobs, templates, sources, inventories, orgs), policies, targets)
    assert sorted(r.policy_id for r in matches.collect()) == [1, 2]
    enq = routing.enqueue_deliveries(matches, None, T0).collect()
    assert sorted(r.idempotency_key for r in enq) == [
        f"job-event:{RUN}:4:policy:1", f"job-event:{RUN}:4:policy:2"]


def test_unknown_run_is_held_back_then_projected(spark):
    runs = runs_df(spark, [])
    events = feed_df(spark, [dict(arrival=1, execution_run_id=RUN, seq=1,
                                  event_type="JOB_STARTED")])
    assert ingest.unresolved_events(events, runs).count() == 1
    assert ingest.resolve_job(events, runs).count() == 0


def test_host_lookup_prefers_lowest_id_and_exact_names(spark):
    jobs = spark.createDataFrame([(1, 50, "j", "pending", "{}", None, None)],
                                 schemas.UNIFIED_JOBS)
    templates = spark.createDataFrame([(9, 1, "t", "p.yml", 50, 1)], schemas.JOB_TEMPLATES)
    hosts = spark.createDataFrame([(20, 1, "web"), (11, 1, "web"), (12, 2, "db")],
                                  schemas.HOSTS)
    events = spark.createDataFrame(
        [Row(execution_run_id=RUN, seq=i, unified_job_id=1, host=h)
         for i, h in enumerate(["web", "Web", "web ", "", None, "db"])])
    got = [r.host_id for r in ingest.resolve_host(events, jobs, templates, hosts)
           .orderBy("seq").collect()]
    assert got == [11, None, None, None, None, None]


def test_projection_class_wires_operators(spark, odd):
    from jobtrail.sources.tables import Tables
    p = Projection.of_feed(Tables(spark, odd))
    assert p.ledger.columns == schemas.JOB_EVENTS.fieldNames()
    assert p.new_events.count() == p.ledger.count()


def _override_case(spark, feed_rows, verdicts, run_state="running", job_state="running"):
    runs = runs_df(spark, [(RUN, 7, run_state, 0, None, None)])
    jobs = spark.createDataFrame([(7, None, "job", job_state, "{}", None, None)],
                                 schemas.UNIFIED_JOBS)
    events = feed_df(spark, feed_rows)
    overrides = spark.createDataFrame(verdicts, schemas.STATE_OVERRIDES)
    new = ingest.resolve_job(ingest.dedup_events(events), runs)
    tr = lifecycle.run_transitions(lifecycle.lifecycle_events(new), runs, overrides=overrides)
    return (tr, lifecycle.run_state(runs, tr, new).first(),
            lifecycle.job_status(jobs, runs, tr).first())


def test_lost_verdict_then_new_start_revives_the_run(spark):
    tr, run, job = _override_case(
        spark,
        [dict(arrival=3, execution_run_id=RUN, seq=2, event_type="JOB_STARTED", timestamp=ts(3))],
        [(1, RUN.upper(), "lost", "error", ts(1))])
    assert run.state == "running"
    assert run.finished_at == ts(1).replace(tzinfo=None)
    assert job.status == "running"
    assert [(r.override, r.accepted) for r in tr.orderBy("arrival").collect()] == [
        (True, True), (False, True)]
    from jobtrail.operators import summaries
    assert summaries.terminal_transitions(tr).count() == 0


def test_verdict_after_the_ending_changes_nothing(spark):
    tr, run, job = _override_case(
        spark,
        [dict(arrival=1, execution_run_id=RUN, seq=5, event_type="JOB_COMPLETED",
              timestamp=ts(5))],
        [(2, RUN, "lost", "error", ts(9))])
    assert (run.state, run.finished_at) == ("successful", ts(5).replace(tzinfo=None))
    assert job.status == "successful"
    notify = routing.notification_occurrences(tr, runs_df(spark, [(RUN, 7, "running", 0, None,
                                                                  None)]))
    assert [r.event for r in notify.collect()] == ["success"]


def test_job_verdict_applies_without_a_run_state(spark):
    _, run, job = _override_case(spark, [], [(1, RUN, None, "error", None)])
    assert run.state == "running" and job.status == "error"


def test_state_before_an_event_after_the_ending_is_the_final_state(spark):
    """Stored successful, then a start and a failure: both rejected, both from successful.
    Open run: completion, then a failure and a start, both from successful."""
    events = [dict(arrival=1, execution_run_id=RUN, seq=1, event_type="JOB_STARTED"),
              dict(arrival=2, execution_run_id=RUN, seq=2, event_type="JOB_FAILED")]
    runs = runs_df(spark, [(RUN, 7, "successful", 0, None, None)])
    new = ingest.resolve_job(ingest.dedup_events(feed_df(spark, events)), runs)
    got = lifecycle.run_transitions(lifecycle.lifecycle_events(new), runs).orderBy("arrival")
    assert [(r.from_state, r.accepted) for r in got.collect()] == [
        ("successful", False), ("successful", False)]
    events = [dict(arrival=1, execution_run_id=RUN, seq=1, event_type="JOB_COMPLETED"),
              dict(arrival=2, execution_run_id=RUN, seq=2, event_type="JOB_FAILED"),
              dict(arrival=3, execution_run_id=RUN, seq=3, event_type="JOB_STARTED")]
    runs = runs_df(spark, [(RUN, 7, "running", 0, None, None)])
    new = ingest.resolve_job(ingest.dedup_events(feed_df(spark, events)), runs)
    got = lifecycle.run_transitions(lifecycle.lifecycle_events(new), runs).orderBy("arrival")
    assert [(r.from_state, r.to_state, r.accepted) for r in got.collect()] == [
        ("running", "successful", True), ("successful", "failed", False),
        ("successful", "running", False)]
