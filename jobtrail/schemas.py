"""Explicit schemas of every table the projection reads or writes.

Nothing is ever inferred: feeds and snapshots are read with these types, so a
malformed file fails loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Input streams -------------------------------------------------------------

JOB_EVENT_FEED = _struct(
    ("arrival", L),
    ("execution_run_id", S),
    ("seq", L),
    ("event_type", S),
    ("timestamp", TS),
    ("unified_job_id", L),
    ("host", S),
    ("task_name", S),
    ("play_name", S),
    ("stdout_snippet", S),
    ("event_data", S),
    ("diagnostic", S),
)

LOG_CHUNK_FEED = _struct(
    ("arrival", L),
    ("execution_run_id", S),
    ("seq", L),
    ("storage_key", S),
    ("byte_length", L),
    ("timestamp", TS),
)

# A reconciler's provisional verdicts on runs that went silent.
RECONCILER_VERDICTS = _struct(
    ("arrival", L),
    ("execution_run_id", S),
    ("run_state", S),
    ("job_status", S),
    ("timestamp", TS),
)

# When each run became known, in the event feed's order of arrival.
RUN_REGISTRATIONS = _struct(
    ("execution_run_id", S),
    ("arrival", L),
)

# Verdicts as the state machine takes them (runs marked lost, jobs marked error).
STATE_OVERRIDES = _struct(
    ("arrival", L),
    ("execution_run_id", S),
    ("state", S),
    ("job_status", S),
    ("finished_at", TS),
)

# State and dimension tables ------------------------------------------------

EXECUTION_RUNS = _struct(
    ("id", S),
    ("unified_job_id", L),
    ("state", S),
    ("last_event_seq", L),
    ("started_at", TS),
    ("finished_at", TS),
)

UNIFIED_JOBS = _struct(
    ("id", L),
    ("unified_job_template_id", L),
    ("name", S),
    ("status", S),
    ("job_args", S),
    ("started_at", TS),
    ("finished_at", TS),
)

JOB_TEMPLATES = _struct(
    ("id", L),
    ("organization_id", L),
    ("name", S),
    ("playbook", S),
    ("unified_job_template_id", L),
    ("inventory_id", L),
)

HOSTS = _struct(("id", L), ("inventory_id", L), ("name", S))
INVENTORIES = _struct(("id", L), ("organization_id", L), ("name", S))
INVENTORY_SOURCES = _struct(("id", L), ("inventory_id", L), ("name", S))
ORGANIZATIONS = _struct(("id", L), ("name", S))

NOTIFICATION_TEMPLATES = _struct(
    ("id", L),
    ("organization_id", L),
    ("name", S),
    ("notification_type", S),
    ("config", S),
)

NOTIFICATION_POLICIES = _struct(
    ("id", L),
    ("organization_id", L),
    ("team_id", L),
    ("notification_template_id", L),
    ("resource_type", S),
    ("resource_id", L),
    ("event", S),
)

# Columns fixed when an outbox row is enqueued.
DELIVERY_ENQUEUE_COLUMNS = [
    "idempotency_key",
    "organization_id",
    "team_id",
    "notification_policy_id",
    "notification_template_id",
    "target_name",
    "target_type",
    "resource_type",
    "resource_id",
    "event",
    "occurrence_type",
    "occurrence_id",
    "subject_id",
    "subject_name",
    "subject_kind",
]

# Columns moved by the delivery worker.
DELIVERY_RETRY_COLUMNS = [
    "status",
    "attempt_count",
    "max_attempts",
    "failure_code",
    "failure_reason",
    "next_attempt_at",
    "first_attempt_at",
    "last_attempt_at",
    "lease_expires_at",
    "delivered_at",
    "failed_at",
    "updated_at",
    "created_at",
]

NOTIFICATION_DELIVERIES = _struct(
    ("idempotency_key", S),
    ("organization_id", L),
    ("team_id", L),
    ("notification_policy_id", L),
    ("notification_template_id", L),
    ("target_name", S),
    ("target_type", S),
    ("resource_type", S),
    ("resource_id", L),
    ("event", S),
    ("occurrence_type", S),
    ("occurrence_id", S),
    ("subject_id", L),
    ("subject_name", S),
    ("subject_kind", S),
    ("status", S),
    ("attempt_count", I),
    ("max_attempts", I),
    ("failure_code", S),
    ("failure_reason", S),
    ("next_attempt_at", TS),
    ("first_attempt_at", TS),
    ("last_attempt_at", TS),
    ("lease_expires_at", TS),
    ("delivered_at", TS),
    ("failed_at", TS),
    ("updated_at", TS),
    ("created_at", TS),
)

# Output tables -------------------------------------------------------------

JOB_EVENTS = _struct(
    ("unified_job_id", L),
    ("execution_run_id", S),
    ("seq", L),
    ("event_type", S),
    ("host_id", L),
    ("task_name", S),
    ("play_name", S),
    ("event_data", S),
    ("stdout_snippet", S),
    ("created_at", TS),
)

JOB_OUTPUT_CHUNKS = _struct(
    ("execution_run_id", S),
    ("seq", L),
    ("storage_key", S),
    ("byte_length", L),
    ("created_at", TS),
)

JOB_HOST_SUMMARIES = _struct(
    ("unified_job_id", L),
    ("host_id", L),
    ("changed", L),
    ("failed", L),
    ("ok", L),
    ("skipped", L),
    ("unreachable", L),
    ("last_event_at", TS),
)

NOTIFICATION_DELIVERY_ATTEMPTS = _struct(
    ("idempotency_key", S),
    ("attempt_number", I),
    ("outcome", S),
    ("failure_code", S),
    ("failure_reason", S),
    ("started_at", TS),
    ("finished_at", TS),
)

QUARANTINE = _struct(("arrival", L), ("execution_run_id", S), ("seq", L), ("reason", S))

# Every table stored under a location as ``<location>/<name>.parquet``.
TABLES: dict[str, T.StructType] = {
    "job_event_feed": JOB_EVENT_FEED,
    "log_chunk_feed": LOG_CHUNK_FEED,
    "run_registrations": RUN_REGISTRATIONS,
    "reconciler_verdicts": RECONCILER_VERDICTS,
    "execution_runs": EXECUTION_RUNS,
    "unified_jobs": UNIFIED_JOBS,
    "job_templates": JOB_TEMPLATES,
    "hosts": HOSTS,
    "inventories": INVENTORIES,
    "inventory_sources": INVENTORY_SOURCES,
    "organizations": ORGANIZATIONS,
    "notification_templates": NOTIFICATION_TEMPLATES,
    "notification_policies": NOTIFICATION_POLICIES,
    "notification_deliveries": NOTIFICATION_DELIVERIES,
    "notification_delivery_attempts": NOTIFICATION_DELIVERY_ATTEMPTS,
}
