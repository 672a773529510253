"""Joins and comparisons that must hold when the tables grow with the feed."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from jobtrail.operators import ingest, reports, routing
from jobtrail.operators import outbox as ob
from jobtrail.plans.projection import Projection
from jobtrail.plans.store import overlay
from jobtrail.sources.tables import Tables
from tests.test_plans import plan_of


def shuffles_of(df, column: str) -> int:
    """How many exchanges of the plan move ``column``."""
    moved = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[([^\n]*)\]", plan_of(df))
    return sum(f"{column}#" in columns for columns in moved)


def test_event_texts_are_shuffled_once(spark, sf001):
    """Jobs, templates and hosts are looked up for narrow rows, which are then joined to the texts."""
    assert shuffles_of(Projection.of_feed(Tables(spark, sf001)).staged, "stdout_snippet") == 1


def test_event_texts_are_sorted_once(spark, sf001):
    """Texts go to their shuffle unsorted; only first arrivals are sorted, to tell copies apart."""
    plan = plan_of(Projection.of_feed(Tables(spark, sf001)).staged)
    assert len(re.findall(r"\(\d+\) Sort\nInput \[\d+\]: \[[^\n]*stdout_snippet#", plan)) == 1


def test_matches_are_not_shuffled(spark, sf001):
    """Many policies can match one occurrence, so stored keys are looked up before they do."""
    assert shuffles_of(Projection.of_feed(Tables(spark, sf001)).enqueued, "policy_id") == 0


def test_stored_keys_are_found_by_occurrence(spark):
    """Made-up keys, one of them of another kind of occurrence."""
    outbox = spark.sql("SELECT * FROM VALUES ('job-event:r:1:policy:7'), ('job-event:r:1:policy:8'), "
                       "('workflow-approval:r:2:policy:7') AS t(idempotency_key)")
    occurrences = spark.sql("SELECT * FROM VALUES ('r:1'), ('r:2') AS t(occurrence_id)")
    found = {r.occurrence_id: r.stored_keys for r in routing.with_stored_keys(occurrences, outbox).collect()}
    assert sorted(found["r:1"]) == ["job-event:r:1:policy:7", "job-event:r:1:policy:8"] and found["r:2"] is None


def test_send_tasks_are_bounded(spark):
    """Every task reports to Spark's driver, so their number must not follow the messages."""
    claimed = spark.range(300).selectExpr("string(id) AS idempotency_key", "1 AS attempt_count", "'' AS current_type",
                                          "'' AS config", "'' AS message")
    assert ob.dispatch_deliveries(claimed, print, per_task=1).rdd.getNumPartitions() == ob.MOST_SEND_TASKS


def test_events_of_unknown_runs_are_found_in_place(spark):
    """Made-up events: two of a run that is not registered, one of a known run."""
    events = spark.sql("SELECT * FROM VALUES ('a', 1, 'x'), ('b', 1, 'y'), ('b', 2, 'z') AS t(execution_run_id, seq, text)")
    held = ingest.unresolved_events(events.repartition(3), spark.sql("SELECT 'a' AS id"))
    assert sorted(r.text for r in held.collect()) == ["y", "z"]
    assert "BroadcastHashJoin" in plan_of(held, "simple")


def test_hosts_are_listed_once_for_templates_that_share_an_inventory(spark):
    """The lookup grows with the hosts, not with hosts times templates."""
    templates = spark.range(50).selectExpr("id AS unified_job_template_id", "1L AS inventory_id")
    both = spark.sql("SELECT 7L AS unified_job_template_id, 2L AS inventory_id")
    hosts = spark.range(40).selectExpr("id + 100 AS id", "id % 2 + 1 AS inventory_id", "concat('h', id div 2) AS name")
    assert ingest.host_lookup(templates, hosts).count() == 20
    events = spark.sql("SELECT * FROM VALUES (1L, 7L, 'h3'), (2L, 8L, 'h3') AS t(seq, unified_job_template_id, host)")
    only_second = hosts.where("inventory_id = 2 OR name <> 'h3'")
    found = ingest.resolve_host(events, None, templates.unionByName(both), only_second)
    assert {r.seq: r.host_id for r in found.collect()} == {1: 107, 2: None}


def test_joins_of_growing_tables_stay_off_the_driver(spark):
    """Tables that grow with the feed are joined by a shuffle; a broadcast would collect them first."""
    outbox = spark.range(9).select(*[F.col("id").cast("string").alias(c) for c in ob.OUTBOX_COLUMNS])
    events = spark.range(9).selectExpr("string(id) AS execution_run_id", "id AS seq")
    runs = spark.range(9).selectExpr("string(id) AS id", "id AS unified_job_id")
    changed = ob.replace_rows(outbox, outbox.where("status = '3'"))
    run_jobs = ingest.resolve_job(events, runs)
    for df in (changed, run_jobs, overlay(runs.where("id < '5'"), runs)):
        assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()


def test_redelivery_report_counts_versions(spark):
    """Made-up copies: one equal, one of another type, one with null in place of a text."""
    run, other = "a" * 8, "b" * 8
    columns = "arrival long, execution_run_id string, seq long, event_type string, timestamp timestamp, host string, " \
              "task_name string, play_name string, stdout_snippet string, event_data string, diagnostic string"
    row = (run, 1, "TASK_OK", None, "web", "t", "p", "", "{}", None)
    events = spark.createDataFrame(
        [(5, *row), (6, *row), (7, run, 1, "STDOUT", *row[3:]), (8, *row[:7], None, *row[8:]), (5, *row),
         (9, run, 2, *row[2:]), (4, other, 1, *row[2:])], columns)
    runs = spark.createDataFrame([(run,), ("c",)], "id string")
    report = reports.redelivery_report(reports.with_digest(events), runs)
    assert [tuple(r) for r in report.collect()] == [(run, 6, 2, 4, 2, 1)]
    assert reports.with_digest(events).columns == ["execution_run_id", "seq", "arrival", "event_type", "digest"]
