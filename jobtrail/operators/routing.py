"""Notification routing: occurrences, resources, policy matches and enqueue.

A policy names a resource (a job template or an inventory source) and an
event. Matching is written as an equi-join on ``(event, resource_type,
resource_id)``: each job is first expanded to one row per resource it has,
so no disjunctive join condition ever reaches the planner.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.functions import NOTIFY_EVENTS, as_timestamp, json_integer_field

SUBJECT_NAME_LIMIT = 255
DEFAULT_MAX_ATTEMPTS = 5


def _notify_event(event_type: Column) -> Column:
    expr = None
    for name, event in NOTIFY_EVENTS.items():
        expr = (F.when(event_type == name, F.lit(event)) if expr is None
                else expr.when(event_type == name, F.lit(event)))
    return expr


def notification_occurrences(transitions: DataFrame, runs: DataFrame) -> DataFrame:
    """Accepted start, success and failure transitions as occurrences ``<run>:<seq>``.

    Cancellations and rejected events raise nothing. A run of a job that is
    already final through another run still raises its occurrence.
    """
    accepted = transitions.where(F.col("accepted") & F.col("event_type").isin(*NOTIFY_EVENTS))
    return (accepted.join(runs.select(F.col("id").alias("execution_run_id"), "unified_job_id").hint("merge"),
                          "execution_run_id")
            .select("execution_run_id", "seq", "unified_job_id",
                    _notify_event(F.col("event_type")).alias("event"),
                    F.concat(F.col("execution_run_id"), F.lit(":"),
                             F.col("seq").cast("string")).alias("occurrence_id")))


def job_resources(jobs: DataFrame, job_templates: DataFrame, inventory_sources: DataFrame,
                  inventories: DataFrame, organizations: DataFrame) -> DataFrame:
    """One row per resource a job has: its job templates and its inventory source.

    A source counts only when ``job_args.inventory_source_id`` is a plain JSON
    integer naming an existing source. Subject names are cut to 255 characters.
    """
    templates = (jobs.join(job_templates.select(F.col("id").alias("_template_id"),
                                                "unified_job_template_id"),
                           "unified_job_template_id")
                 .select(F.col("id").alias("job_id"),
                         F.lit("job_template").alias("resource_type"),
                         F.col("_template_id").alias("resource_id"),
                         F.col("name").alias("subject_name"),
                         F.lit("job").alias("subject_kind")))
    source_id = json_integer_field(F.col("job_args"), "inventory_source_id")
    wanted = (jobs.select(F.col("id").alias("job_id"), source_id.alias("_source_id"))
              .where(F.col("_source_id").isNotNull()))
    sources = (inventory_sources.select(F.col("id").alias("_source_id"),
                                        F.col("name").alias("_source_name"),
                                        F.col("inventory_id").alias("_inventory_id"))
               .join(inventories.select(F.col("id").alias("_inventory_id"),
                                        F.col("organization_id").alias("_org_id")),
                     "_inventory_id", "left")
               .join(organizations.select(F.col("id").alias("_org_id"),
                                          F.col("name").alias("_org_name")),
                     "_org_id", "left"))
    source_rows = (wanted.join(sources, "_source_id")
                   .select("job_id",
                           F.lit("inventory_source").alias("resource_type"),
                           F.col("_source_id").alias("resource_id"),
                           F.concat(F.col("_org_name"), F.lit(" / "), F.col("_source_name"))
                           .alias("subject_name"),
                           F.lit("inventory sync").alias("subject_kind")))
    return (templates.unionByName(source_rows)
            .withColumn("subject_name", F.left(F.col("subject_name"), F.lit(SUBJECT_NAME_LIMIT))))


def with_stored_keys(occurrences: DataFrame, outbox: DataFrame) -> DataFrame:
    """Adds ``stored_keys``: the idempotency keys that the outbox holds for the occurrence, or null.

    One occurrence can match very many policies. Looked up here, stored keys cost one
    shuffle of the occurrences and none of their matches.
    """
    occurrence = F.regexp_extract("idempotency_key", r"(?s)\Ajob-event:(.*):policy:", 1)
    stored = (outbox.select(occurrence.alias("occurrence_id"), "idempotency_key")
              .where(F.col("occurrence_id") != F.lit(""))
              .groupBy("occurrence_id").agg(F.collect_list("idempotency_key").alias("stored_keys")))
    return occurrences.join(stored.hint("merge"), "occurrence_id", "left")


def match_policies(occurrences: DataFrame, resources: DataFrame, policies: DataFrame,
                   targets: DataFrame, parts: int | None = None) -> DataFrame:
    """Every (occurrence, policy) pair where a team-less policy names one of the
    job's resources for that event and its target still exists.

    ``stored_keys`` of the occurrences are passed on (see ``with_stored_keys``). With ``parts``,
    occurrences are dealt over as many tasks before policies multiply them.
    """
    open_policies = (policies.where(F.col("team_id").isNull())
                     .select(F.col("id").alias("policy_id"), "organization_id", "team_id",
                             "notification_template_id", "resource_type", "resource_id", "event"))
    live = open_policies.join(
        targets.select(F.col("id").alias("notification_template_id"),
                       F.col("name").alias("target_name"),
                       F.col("notification_type").alias("target_type")),
        "notification_template_id")
    by_resource = occurrences.join(resources.withColumnRenamed("job_id", "unified_job_id").hint("merge"),
                                   "unified_job_id")
    if parts is not None:
        by_resource = by_resource.repartition(parts, "occurrence_id")
    stored = [c for c in occurrences.columns if c == "stored_keys"]
    return (by_resource.join(live, ["event", "resource_type", "resource_id"])
            .select("occurrence_id", "unified_job_id", "policy_id", "organization_id", "team_id",
                    "notification_template_id", "target_name", "target_type", "resource_type",
                    "resource_id", "event", "subject_name", "subject_kind", *stored))


def idempotency_key(occurrence_id: Column, policy_id: Column) -> Column:
    return F.concat(F.lit("job-event:"), occurrence_id, F.lit(":policy:"),
                    policy_id.cast("string"))


def enqueue_deliveries(matches: DataFrame, outbox: DataFrame | None,
                       as_of: dt.datetime | str | Column,
                       max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """New pending outbox rows for matches whose idempotency key is not stored yet.

    Stored are the keys of ``outbox``, and those that the matches bring as ``stored_keys``.
    """
    now = as_timestamp(as_of)
    rows = matches.withColumn("idempotency_key",
                              idempotency_key(F.col("occurrence_id"), F.col("policy_id")))
    if "stored_keys" in matches.columns:
        known = F.array_contains("stored_keys", F.col("idempotency_key"))
        rows = rows.where(~F.coalesce(known, F.lit(False)))
    if outbox is not None:
        rows = rows.join(outbox.select("idempotency_key").hint("merge"), "idempotency_key", "left_anti")
    null_ts = F.lit(None).cast("timestamp")
    null_s = F.lit(None).cast("string")
    return rows.select(
        "idempotency_key", "organization_id", "team_id",
        F.col("policy_id").alias("notification_policy_id"), "notification_template_id",
        "target_name", "target_type", "resource_type", "resource_id", "event",
        F.lit("job_event").alias("occurrence_type"), "occurrence_id",
        F.col("unified_job_id").alias("subject_id"), "subject_name", "subject_kind",
        F.lit("pending").alias("status"), F.lit(0).cast("int").alias("attempt_count"),
        F.lit(max_attempts).cast("int").alias("max_attempts"),
        null_s.alias("failure_code"), null_s.alias("failure_reason"),
        now.alias("next_attempt_at"), null_ts.alias("first_attempt_at"),
        null_ts.alias("last_attempt_at"), null_ts.alias("lease_expires_at"),
        null_ts.alias("delivered_at"), null_ts.alias("failed_at"),
        now.alias("updated_at"), now.alias("created_at"))
