"""Jobs that keep one table: stored rows equal the reference SQL, and replays add nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobtrail.operators import ingest
from jobtrail.plans import queries, table_jobs
from jobtrail.plans.projection import Projection
from jobtrail.plans.reference_sql import REFERENCE_SQL
from jobtrail.sources.tables import Tables
from tests.compare import assert_same, spark_rows

JOBS = {
    "validate_event_feed": table_jobs.store_event_quarantine,
    "validate_log_chunks": table_jobs.store_chunk_quarantine,
    "unresolved_events": table_jobs.store_held_back_events,
    "event_ledger": table_jobs.store_event_ledger,
    "log_chunk_index": table_jobs.store_chunk_index,
    "run_state": table_jobs.store_run_state,
    "job_status": table_jobs.store_job_status,
    "enqueue_deliveries": table_jobs.store_deliveries,
}


@pytest.mark.parametrize("name", JOBS)
def test_stored_rows_equal_reference_and_replay_adds_nothing(spark, sf001, scratch, name):
    first = JOBS[name](spark, sf001, scratch)
    count = assert_same(first, sf001, REFERENCE_SQL[name])
    assert JOBS[name](spark, sf001, scratch).count() == count
    if name in ("event_ledger", "log_chunk_index", "run_state", "job_status", "enqueue_deliveries"):
        # The whole feed again, as a batch of its own.
        assert_same(JOBS[name](spark, sf001, scratch, batch=1), sf001, REFERENCE_SQL[name])


def test_held_back_events_wait_for_the_next_batch(spark, sf001, scratch):
    count = table_jobs.store_held_back_events(spark, sf001, scratch).count()
    assert count > 0
    assert table_jobs.store_held_back_events(spark, sf001, scratch, batch=1).count() == 2 * count


def test_claims_and_expired_attempts_are_stored(spark, sf001, scratch):
    assert_same(table_jobs.store_attempts(spark, sf001, scratch), sf001, REFERENCE_SQL["begin_attempts"])
    expired = spark.read.parquet(f"{scratch}/claimed").where("lease_expired").select("idempotency_key")
    history = Tables(spark, sf001).notification_delivery_attempts
    attempts = spark.read.parquet(f"{scratch}/attempts")
    key = ["idempotency_key", "attempt_number"]
    assert expired.count() > 0
    assert attempts.join(history, key, "left_semi").count() == 0
    known = attempts.select("idempotency_key").unionByName(history.select("idempotency_key"))
    assert expired.join(known, "idempotency_key", "left_anti").count() == 0


def test_summary_of_a_run_gives_the_same_as_its_transitions(spark, odd):
    from jobtrail.operators import lifecycle, summaries
    p = Projection.of_feed(Tables(spark, odd))
    assert spark_rows(p.run_state) == spark_rows(lifecycle.run_state(p.runs, p.transitions, p.events))
    assert spark_rows(p.job_status) == spark_rows(lifecycle.job_status(p.jobs, p.runs, p.transitions))
    assert spark_rows(p.host_summary) == spark_rows(summaries.host_summary(p.enriched))


def test_run_state_reads_the_feed_once(spark, sf001):
    plan = queries.run_state(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("job_event_feed.parquet") == 1


def test_events_of_one_host_name_are_spread_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        events = spark.range(8000).selectExpr("id AS seq", "'web' AS host", "7L AS unified_job_template_id", "1L AS unified_job_id")
        templates = spark.sql("SELECT 7L AS unified_job_template_id, 3L AS inventory_id")
        hosts = spark.sql("SELECT 3L AS inventory_id, 'web' AS name, 9L AS id")
        found = ingest.resolve_host(events, None, templates, hosts)
        per_task = found.groupBy(F.spark_partition_id().alias("task")).agg(
            F.count(F.lit(1)).alias("n"), F.min("host_id").alias("host_id")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r.n for r in per_task) == 8000 and {r.host_id for r in per_task} == {9}
    assert max(r.n for r in per_task) < 4500
