"""Operational reports over the projection's tables.

Each report is an aggregation over whole tables; the only limit is the top-k
of ``host_outcome_ranking``, where the limit is the report itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions import LIFECYCLE_RUN_STATES, TERMINAL_STATES, as_timestamp, is_terminal, utc_day
from jobtrail.operators.ingest import EVENT_KEY

RUN = "execution_run_id"
TERMINAL_EVENTS = ("JOB_COMPLETED", "JOB_FAILED", "JOB_CANCELED")
COMPARED_COLUMNS = ("event_type", "timestamp", "host", "task_name", "play_name",
                    "stdout_snippet", "event_data", "diagnostic")


def _seconds_between(start: Column, end: Column) -> Column:
    return ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)).cast("double")


def job_template_of_jobs(jobs: DataFrame, job_templates: DataFrame) -> DataFrame:
    """``job_id -> job_template_id`` (lowest id when several templates share the link)."""
    links = (job_templates.where(F.col("unified_job_template_id").isNotNull())
             .groupBy("unified_job_template_id").agg(F.min("id").alias("job_template_id")))
    return (jobs.select(F.col("id").alias("job_id"), "unified_job_template_id")
            .join(links, "unified_job_template_id", "left")
            .select("job_id", "job_template_id"))


def conflicting_terminal_events(lifecycle: DataFrame, transitions: DataFrame) -> DataFrame:
    """Runs whose new events report two or more kinds of ending, and which one won."""
    terminal = lifecycle.where(F.col("event_type").isin(*TERMINAL_EVENTS))
    kinds = (terminal.groupBy(RUN)
             .agg(F.array_sort(F.collect_set("event_type")).alias("terminal_types"))
             .where(F.size("terminal_types") >= 2))
    outcome = (transitions.where(F.col("event_type").isin(*TERMINAL_EVENTS)).groupBy(RUN).agg(
        F.max(F.when(F.col("accepted"), F.struct("event_type", "seq"))).alias("_won"),
        F.count_if(~F.col("accepted")).alias("rejected_terminals")))
    return (kinds.join(outcome, RUN, "left")
            .select(RUN, "terminal_types", F.col("_won.event_type").alias("winner"),
                    F.col("_won.seq").alias("winner_seq"),
                    F.coalesce("rejected_terminals", F.lit(0)).cast("bigint")
                    .alias("rejected_terminals")))


def order_sensitive_runs(by_arrival: DataFrame, by_seq: DataFrame) -> DataFrame:
    """Runs whose final state differs between arrival order and ``seq`` order."""
    return (by_arrival.select("id", F.col("state").alias("state_by_arrival"))
            .join(by_seq.select("id", F.col("state").alias("state_by_seq")), "id")
            .where(~F.col("state_by_arrival").eqNullSafe(F.col("state_by_seq"))))


def with_digest(events: DataFrame) -> DataFrame:
    """Key, arrival and type of each event, and a ``digest`` of all compared columns.

    Each value is written with its length, and null as ``-``, so rows that differ have
    different texts under the SHA-256 digest.
    """
    texts = [F.unix_micros(c).cast("string") if c == "timestamp" else F.col(c) for c in COMPARED_COLUMNS]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return events.select(*EVENT_KEY, "arrival", "event_type", F.unhex(F.sha2(F.concat(*parts), 256)).alias("digest"))


def redelivery_report(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Per known run: feed rows, new events, redeliveries, and copies that disagree.

    ``events`` are valid events as ``with_digest`` gives them. Equal copies of a key are counted
    before the shuffle, and only its different versions are then put in order of arrival.
    """
    versions = events.groupBy(*EVENT_KEY, "event_type", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min("arrival").alias("arrival"))
    of_key = Window.partitionBy(*EVENT_KEY).orderBy("arrival")
    ranked = versions.select(RUN, "copies", (F.row_number().over(of_key) == 1).alias("first"),
                             (~F.col("event_type").eqNullSafe(F.first("event_type").over(of_key))).alias("type_differs"))
    per_run = ranked.groupBy(RUN).agg(
        F.sum("copies").alias("feed_rows"), F.count_if("first").alias("new_events"),
        F.sum(F.when(F.col("first"), 0).otherwise(F.col("copies"))).alias("changed_copies"),
        F.sum(F.when(F.col("type_differs"), F.col("copies")).otherwise(0)).alias("type_changes"))
    return (per_run.join(runs.select(F.col("id").alias(RUN)).hint("merge"), RUN, "left_semi")
            .select(RUN, "feed_rows", "new_events",
                    (F.col("feed_rows") - F.col("new_events")).alias("redeliveries"),
                    "changed_copies", "type_changes"))


def seq_gap_report(new_events: DataFrame) -> DataFrame:
    """Per run: new events, the seq range received, and how many numbers in it never arrived."""
    return (new_events.groupBy(RUN)
            .agg(F.count(F.lit(1)).alias("events"), F.min("seq").alias("min_seq"),
                 F.max("seq").alias("max_seq"))
            .withColumn("missing", F.col("max_seq") - F.col("min_seq") + 1 - F.col("events")))


def open_runs(run_state: DataFrame, new_events: DataFrame) -> DataFrame:
    """Runs not in a final state, with their latest new event time."""
    last_seen = new_events.groupBy(RUN).agg(F.max("timestamp").alias("last_event_at"))
    return (run_state.where(~is_terminal(F.col("state")))
            .join(last_seen, run_state["id"] == last_seen[RUN], "left")
            .select("id", "unified_job_id", "state", "last_event_seq", "started_at",
                    "last_event_at"))


def job_run_rollup(run_state: DataFrame, job_status: DataFrame) -> DataFrame:
    """Per job owning runs: runs by final state next to the job's status."""
    counts = run_state.groupBy("unified_job_id").agg(
        F.count(F.lit(1)).alias("runs"),
        *[F.count_if(F.col("state") == s).alias(s) for s in TERMINAL_STATES],
        F.count_if(~is_terminal(F.col("state"))).alias("open"))
    status = job_status.select(F.col("id").alias("unified_job_id"), "status")
    return counts.join(status, "unified_job_id", "left")


def host_outcome_ranking(host_summary: DataFrame, hosts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hosts with the most failed plus unreachable outcomes, ties by host id.

    Per-host totals are a partial aggregation; the ordered limit keeps at
    most ``k`` rows per task, so only ``k`` rows are ranked at the end.
    """
    totals = host_summary.groupBy("host_id").agg(
        F.sum("failed").cast("bigint").alias("failed"),
        F.sum("unreachable").cast("bigint").alias("unreachable"),
        F.count(F.lit(1)).alias("jobs")).withColumn("bad", F.col("failed") + F.col("unreachable"))
    top = totals.orderBy(F.col("bad").desc(), F.col("host_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("bad").desc(), F.col("host_id").asc())).cast("int"))
    return (ranked.join(hosts.select(F.col("id").alias("host_id"), "name", "inventory_id"),
                        "host_id", "left")
            .select("rank", "host_id", "name", "inventory_id", "failed", "unreachable", "bad",
                    "jobs"))


def unmatched_hosts(resolved_hosts: DataFrame, jobs: DataFrame,
                    job_templates: DataFrame) -> DataFrame:
    """Reported host names that matched no inventory host, per job, with the reason."""
    named = (F.col("host").isNotNull() & (F.col("host") != F.lit(""))
             & F.col("host_id").isNull())
    counts = (resolved_hosts.where(named).groupBy("unified_job_id", "host")
              .agg(F.count(F.lit(1)).alias("events")))
    links = (job_templates.where(F.col("unified_job_template_id").isNotNull())
             .groupBy("unified_job_template_id")
             .agg(F.count_if(F.col("inventory_id").isNotNull()).alias("_with_inventory")))
    why = (jobs.select(F.col("id").alias("unified_job_id"), "unified_job_template_id")
           .join(links, "unified_job_template_id", "left")
           .select("unified_job_id",
                   F.when(F.col("_with_inventory").isNull(), F.lit("no_template"))
                   .when(F.col("_with_inventory") == 0, F.lit("no_inventory"))
                   .otherwise(F.lit("no_host")).alias("reason")))
    return (counts.join(why, "unified_job_id", "left")
            .select("unified_job_id", "host", "events",
                    F.coalesce("reason", F.lit("no_template")).alias("reason")))


def chunk_coverage(chunk_index: DataFrame) -> DataFrame:
    """Per run in the chunk index: chunks, bytes, seq range, missing numbers and time span."""
    return (chunk_index.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("chunks"), F.sum("byte_length").alias("total_bytes"),
        F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
        .withColumn("missing", F.col("max_seq") - F.col("min_seq") + 1 - F.col("chunks"))
        .select(RUN, "chunks", "total_bytes", "min_seq", "max_seq", "missing", "first_at",
                "last_at"))


def orphan_chunks(chunk_index: DataFrame, runs: DataFrame) -> DataFrame:
    """Indexed chunks of runs the run table does not hold."""
    return (chunk_index.join(runs.select(F.col("id").alias(RUN)), RUN, "left_anti")
            .groupBy(RUN).agg(F.count(F.lit(1)).alias("chunks"),
                              F.sum("byte_length").alias("total_bytes")))


def unresolved_run_backlog(held_back: DataFrame) -> DataFrame:
    """Per unknown run: held rows, distinct seqs, lifecycle rows and arrival span.

    Rows are first combined per (run, seq), which spreads a hot run over many
    tasks, and then per run with partial aggregation.
    """
    per_key = held_back.groupBy(RUN, "seq").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("event_type").isin(*LIFECYCLE_RUN_STATES)).alias("_lifecycle"),
        F.min("arrival").alias("_first"), F.max("arrival").alias("_last"))
    return per_key.groupBy(RUN).agg(
        F.sum("_rows").cast("bigint").alias("held_rows"),
        F.count("seq").alias("distinct_seqs"),
        F.sum("_lifecycle").cast("bigint").alias("lifecycle_rows"),
        F.min("_first").alias("first_arrival"), F.max("_last").alias("last_arrival"))


def daily_run_outcomes(run_state: DataFrame) -> DataFrame:
    """Per UTC day and final state: runs that finished and their distinct jobs.

    Each (day, state) group is large, so runs are first combined per job, then
    per group; no group's distinct jobs meet in one task.
    """
    finished = run_state.where(is_terminal(F.col("state")) & F.col("finished_at").isNotNull())
    per_job = (finished.groupBy(utc_day(F.col("finished_at")).alias("day"), "state",
                                "unified_job_id")
               .agg(F.count(F.lit(1)).alias("_runs")))
    return per_job.groupBy("day", "state").agg(
        F.sum("_runs").cast("bigint").alias("runs"), F.count("unified_job_id").alias("jobs"))


def policy_coverage(matches: DataFrame, policies: DataFrame) -> DataFrame:
    """Per policy: occurrences matched and distinct jobs among them; zero when it never fires."""
    per_job = matches.groupBy("policy_id", "unified_job_id").agg(F.count(F.lit(1)).alias("_n"))
    fired = per_job.groupBy("policy_id").agg(
        F.sum("_n").cast("bigint").alias("matches"), F.count("unified_job_id").alias("jobs"))
    return (policies.select(F.col("id").alias("policy_id"), "resource_type", "event")
            .join(fired, "policy_id", "left")
            .select("policy_id", "resource_type", "event",
                    F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
                    F.coalesce("jobs", F.lit(0)).cast("bigint").alias("jobs")))


def stale_target_copies(outbox: DataFrame, targets: DataFrame) -> DataFrame:
    """Outbox rows whose copied target name or type disagrees with the target, or whose target is gone."""
    current = targets.select(F.col("id").alias("notification_template_id"),
                             F.col("name").alias("current_name"),
                             F.col("notification_type").alias("current_type"),
                             F.lit(True).alias("_exists"))
    joined = outbox.join(current, "notification_template_id", "left")
    missing = F.col("_exists").isNull()
    changed = (~F.col("target_name").eqNullSafe(F.col("current_name"))
               | ~F.col("target_type").eqNullSafe(F.col("current_type")))
    return (joined.where(missing | changed)
            .select("idempotency_key", "status", "notification_template_id", "target_name",
                    "target_type", "current_name", "current_type",
                    F.when(missing, F.lit("missing")).otherwise(F.lit("changed")).alias("reason")))


def expired_leases(outbox: DataFrame, as_of: dt.datetime | str | Column) -> DataFrame:
    """Sending rows whose lease has run out at ``as_of``, and whether attempts are left."""
    now = as_timestamp(as_of)
    return (outbox.where((F.col("status") == "sending") & (F.col("lease_expires_at") <= now))
            .select("idempotency_key", "attempt_count", "max_attempts", "last_attempt_at",
                    "lease_expires_at",
                    (F.col("attempt_count") >= F.col("max_attempts")).alias("exhausted")))


def due_backlog_by_target(due_with_targets: DataFrame) -> DataFrame:
    """Per target: due rows, the oldest due time and whether the target can be used."""
    return due_with_targets.groupBy("notification_template_id").agg(
        F.count(F.lit(1)).alias("due_rows"), F.min("due_at").alias("oldest_due_at"),
        F.bool_and("available").alias("available"))


def outbox_status_counts(outbox: DataFrame) -> DataFrame:
    """Per target and status: rows, attempts spent and the most attempts of one row."""
    return outbox.groupBy("notification_template_id", "status").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("attempt_count").cast("bigint").alias("attempts"),
        F.max("attempt_count").alias("max_attempt_count"))


def late_events_after_end(transitions: DataFrame, new_events: DataFrame) -> DataFrame:
    """Per ended run: new events that arrived after its accepted ending."""
    ends = (transitions.where(F.col("accepted") & F.col("terminal") & ~F.col("override"))
            .select(RUN, F.col("event_type").alias("ended_with"),
                    F.col("arrival").alias("_end_arrival")))
    late = new_events.join(ends, RUN).where(F.col("arrival") > F.col("_end_arrival"))
    return late.groupBy(RUN, "ended_with").agg(
        F.count(F.lit(1)).alias("late_events"),
        F.count_if(F.col("event_type").isin(*LIFECYCLE_RUN_STATES)).alias("late_lifecycle"),
        F.max("arrival").alias("last_late_arrival"))


def run_duration_quantiles(run_state: DataFrame, jobs: DataFrame, job_templates: DataFrame,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 duration of finished runs per job template."""
    finished = run_state.where(is_terminal(F.col("state")) & F.col("started_at").isNotNull()
                               & F.col("finished_at").isNotNull())
    durations = (finished.select(F.col("unified_job_id").alias("job_id"),
                                 _seconds_between(F.col("started_at"), F.col("finished_at"))
                                 .alias("duration_s"))
                 .join(job_template_of_jobs(jobs, job_templates), "job_id", "left"))
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return (durations.groupBy("job_template_id")
            .agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
            .select("job_template_id", "runs", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def delivery_latency_quantiles(outbox: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p95 seconds from enqueue to delivery per copied target type."""
    delivered = outbox.where((F.col("status") == "delivered") & F.col("created_at").isNotNull()
                             & F.col("delivered_at").isNotNull())
    q = F.percentile_approx(_seconds_between(F.col("created_at"), F.col("delivered_at")),
                            [0.5, 0.95], accuracy)
    return (delivered.groupBy("target_type")
            .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q"))
            .select("target_type", "deliveries", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95")))


def distinct_hosts_per_template(resolved_hosts: DataFrame, jobs: DataFrame,
                                job_templates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per job template: events with a resolved host and an estimate of distinct hosts.

    The estimate is a HyperLogLog++ sketch merged across partitions, capped by
    the exact event count.
    """
    hosted = (resolved_hosts.where(F.col("host_id").isNotNull())
              .select(F.col("unified_job_id").alias("job_id"), "host_id")
              .join(job_template_of_jobs(jobs, job_templates), "job_id", "left"))
    return (hosted.groupBy("job_template_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("host_id", rsd).alias("_estimate"))
            .select("job_template_id", "events",
                    F.least(F.col("_estimate"), F.col("events")).cast("double")
                    .alias("hosts_estimate")))


def template_outcome_rates(run_state: DataFrame, jobs: DataFrame,
                           job_templates: DataFrame) -> DataFrame:
    """Per job template: finished runs by final state and the share that did not succeed.

    Runs count when their state is final; the template is that of the run's job
    (null when the job has none). Counts are partial aggregations per template.
    """
    finished = (run_state.where(is_terminal(F.col("state")))
                .select(F.col("unified_job_id").alias("job_id"), "state")
                .join(job_template_of_jobs(jobs, job_templates), "job_id", "left"))
    counts = finished.groupBy("job_template_id").agg(
        F.count(F.lit(1)).alias("runs"),
        *[F.count_if(F.col("state") == s).alias(s) for s in TERMINAL_STATES])
    return counts.withColumn(
        "failure_rate",
        ((F.col("failed") + F.col("canceled")) / F.col("runs")).cast("double"))
