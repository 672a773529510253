"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``*_SQL`` constant is a complete statement over the stored tables,
registered as views under their own names. Tests compare the Spark query of
the same name with it. The shared stages below are plain SQL text joined in
front of each statement.
"""

from __future__ import annotations

# Valid feed rows with lower-case run ids, and the quarantine.
_VALID_EVENTS = """
valid AS (
  SELECT * REPLACE (lower(execution_run_id) AS execution_run_id)
  FROM job_event_feed
  WHERE coalesce(regexp_full_match(execution_run_id,
          '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false)
    AND seq IS NOT NULL
)"""

# Valid rows of known runs, with the run's job id; new events are their first arrivals.
_NEW_EVENTS = _VALID_EVENTS + """,
known AS (
  SELECT v.* REPLACE (r.unified_job_id AS unified_job_id)
  FROM valid v JOIN execution_runs r ON r.id = v.execution_run_id
),
new_events AS (
  SELECT * FROM known
  QUALIFY row_number() OVER (PARTITION BY execution_run_id, seq ORDER BY arrival) = 1
)"""

# Lifecycle rows and the acceptance rule over them, in arrival order per run.
_TRANSITIONS = _NEW_EVENTS + """,
lifecycle AS (
  SELECT execution_run_id, seq, arrival, event_type, "timestamp",
         CASE event_type WHEN 'JOB_STARTED' THEN 'running' WHEN 'JOB_COMPLETED' THEN 'successful'
              WHEN 'JOB_FAILED' THEN 'failed' WHEN 'JOB_CANCELED' THEN 'canceled' END AS run_state,
         event_type <> 'JOB_STARTED' AS terminal
  FROM new_events
  WHERE event_type IN ('JOB_STARTED', 'JOB_COMPLETED', 'JOB_FAILED', 'JOB_CANCELED')
),
ordered AS (
  SELECT l.*, r.state AS initial_state,
         coalesce(lag(l.run_state) OVER w, r.state) AS previous,
         first_value(CASE WHEN l.run_state IN ('successful', 'failed', 'canceled') THEN l.run_state END
                     IGNORE NULLS)
           OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS closing
  FROM lifecycle l LEFT JOIN execution_runs r ON r.id = l.execution_run_id
  WINDOW w AS (PARTITION BY l.execution_run_id ORDER BY l.arrival, l.seq)
),
transitions AS (
  SELECT execution_run_id, seq, arrival, event_type,
         CASE WHEN coalesce(initial_state IN ('successful', 'failed', 'canceled'), false)
              THEN initial_state
              WHEN closing IS NOT NULL THEN closing ELSE previous END AS from_state,
         run_state AS to_state,
         NOT (coalesce(initial_state IN ('successful', 'failed', 'canceled'), false)
              OR closing IS NOT NULL)
           AND previous IS DISTINCT FROM run_state AS accepted,
         "timestamp", terminal
  FROM ordered
)"""

_RUN_STATE = _TRANSITIONS + """,
run_rollup AS (
  SELECT execution_run_id,
         arg_max(to_state, arrival) AS state,
         arg_min("timestamp", arrival) FILTER (WHERE "timestamp" IS NOT NULL) AS first_at,
         max("timestamp") FILTER (WHERE terminal) AS final_at
  FROM transitions WHERE accepted GROUP BY execution_run_id
),
run_cursor AS (
  SELECT execution_run_id, max(seq) AS new_max FROM new_events GROUP BY execution_run_id
),
run_state AS (
  SELECT r.id, r.unified_job_id, coalesce(u.state, r.state) AS state,
         CASE WHEN r.last_event_seq IS NULL THEN c.new_max WHEN c.new_max IS NULL THEN r.last_event_seq
              ELSE greatest(r.last_event_seq, c.new_max) END AS last_event_seq,
         coalesce(r.started_at, u.first_at) AS started_at,
         coalesce(u.final_at, r.finished_at) AS finished_at
  FROM execution_runs r
  LEFT JOIN run_rollup u ON u.execution_run_id = r.id
  LEFT JOIN run_cursor c ON c.execution_run_id = r.id
)"""

_JOB_STATUS = _RUN_STATE + """,
job_owned AS (
  SELECT t.*, r.unified_job_id, j.status AS stored
  FROM transitions t JOIN execution_runs r ON r.id = t.execution_run_id
  JOIN unified_jobs j ON j.id = r.unified_job_id
  WHERE t.accepted AND NOT coalesce(j.status IN ('successful', 'failed', 'canceled'), false)
),
job_cut AS (
  SELECT unified_job_id, min((arrival, execution_run_id, seq)) AS cut
  FROM job_owned WHERE terminal GROUP BY unified_job_id
),
job_applied AS (
  SELECT o.* FROM job_owned o LEFT JOIN job_cut c USING (unified_job_id)
  WHERE c.cut IS NULL OR (o.arrival, o.execution_run_id, o.seq) <= c.cut
),
job_rollup AS (
  SELECT unified_job_id,
         arg_max(to_state, (arrival, execution_run_id, seq)) AS status,
         arg_min("timestamp", (arrival, execution_run_id, seq))
           FILTER (WHERE "timestamp" IS NOT NULL) AS first_at,
         max("timestamp") FILTER (WHERE terminal) AS final_at
  FROM job_applied GROUP BY unified_job_id
),
job_status AS (
  SELECT j.id, coalesce(u.status, j.status) AS status,
         coalesce(j.started_at, u.first_at) AS started_at,
         coalesce(u.final_at, j.finished_at) AS finished_at
  FROM unified_jobs j LEFT JOIN job_rollup u ON u.unified_job_id = j.id
)"""

_HOSTS = _NEW_EVENTS + """,
host_lookup AS (
  SELECT t.unified_job_template_id, h.name, min(h.id) AS host_id
  FROM (SELECT DISTINCT unified_job_template_id, inventory_id FROM job_templates
        WHERE unified_job_template_id IS NOT NULL AND inventory_id IS NOT NULL) t
  JOIN hosts h ON h.inventory_id = t.inventory_id
  GROUP BY t.unified_job_template_id, h.name
),
hosted AS (
  SELECT e.*, j.unified_job_template_id, l.host_id,
         CASE WHEN e.diagnostic IS NULL THEN NULL
              ELSE try(json_extract_string(e.diagnostic, '$.outcome')) END AS outcome
  FROM new_events e
  LEFT JOIN unified_jobs j ON j.id = e.unified_job_id
  LEFT JOIN host_lookup l ON l.unified_job_template_id = j.unified_job_template_id
       AND l.name = e.host AND e.host <> ''
)"""

_HOST_SUMMARY = _HOSTS + """,
host_summary AS (
  SELECT unified_job_id, host_id,
         count(*) FILTER (WHERE outcome = 'changed') AS changed,
         count(*) FILTER (WHERE outcome = 'failed') AS failed,
         count(*) FILTER (WHERE outcome = 'ok') AS ok,
         count(*) FILTER (WHERE outcome = 'skipped') AS skipped,
         count(*) FILTER (WHERE outcome = 'unreachable') AS unreachable,
         max("timestamp") AS last_event_at
  FROM hosted
  WHERE host_id IS NOT NULL AND outcome IN ('changed', 'failed', 'ok', 'skipped', 'unreachable')
  GROUP BY unified_job_id, host_id
)"""

_RESOURCES = """
job_resources AS (
  SELECT j.id AS job_id, 'job_template' AS resource_type, t.id AS resource_id,
         left(j.name, 255) AS subject_name, 'job' AS subject_kind
  FROM unified_jobs j JOIN job_templates t ON t.unified_job_template_id = j.unified_job_template_id
  UNION ALL
  SELECT j.id, 'inventory_source', s.id,
         left(o.name || ' / ' || s.name, 255), 'inventory sync'
  FROM unified_jobs j
  JOIN inventory_sources s
    ON try(json_type(j.job_args)) = 'OBJECT'
   AND try(json_type(j.job_args, '$.inventory_source_id')) IN ('UBIGINT', 'BIGINT')
   AND try(CAST(json_extract(j.job_args, '$.inventory_source_id') AS BIGINT)) = s.id
  LEFT JOIN inventories i ON i.id = s.inventory_id
  LEFT JOIN organizations o ON o.id = i.organization_id
)"""

_MATCHES = _TRANSITIONS + ",\n" + _RESOURCES + """,
occurrences AS (
  SELECT t.execution_run_id, t.seq, r.unified_job_id,
         CASE t.event_type WHEN 'JOB_STARTED' THEN 'started' WHEN 'JOB_COMPLETED' THEN 'success'
              WHEN 'JOB_FAILED' THEN 'error' END AS event,
         t.execution_run_id || ':' || CAST(t.seq AS VARCHAR) AS occurrence_id
  FROM transitions t JOIN execution_runs r ON r.id = t.execution_run_id
  WHERE t.accepted AND t.event_type IN ('JOB_STARTED', 'JOB_COMPLETED', 'JOB_FAILED')
),
matches AS (
  SELECT o.occurrence_id, o.unified_job_id, p.id AS policy_id, p.organization_id, p.team_id,
         p.notification_template_id, n.name AS target_name, n.notification_type AS target_type,
         x.resource_type, x.resource_id, o.event, x.subject_name, x.subject_kind
  FROM occurrences o
  JOIN job_resources x ON x.job_id = o.unified_job_id
  JOIN notification_policies p ON p.event = o.event AND p.team_id IS NULL
       AND p.resource_type = x.resource_type AND p.resource_id = x.resource_id
  JOIN notification_templates n ON n.id = p.notification_template_id
)"""

_AS_OF = "TIMESTAMPTZ '2026-11-01 00:00:00+00'"

_DUE = f"""
due AS (
  SELECT *, CASE WHEN status = 'sending' THEN lease_expires_at ELSE next_attempt_at END AS due_at
  FROM notification_deliveries
  WHERE (status IN ('pending', 'retrying') AND next_attempt_at <= {_AS_OF})
     OR (status = 'sending' AND lease_expires_at <= {_AS_OF})
)"""

_CHUNK_INDEX = """
chunk_index AS (
  SELECT lower(execution_run_id) AS execution_run_id, seq, storage_key, byte_length,
         "timestamp" AS created_at
  FROM log_chunk_feed
  WHERE coalesce(regexp_full_match(execution_run_id,
          '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false)
    AND seq IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(execution_run_id), seq ORDER BY arrival) = 1
)"""


def _with(stages: str, select: str) -> str:
    return f"WITH {stages.strip()}\n{select.strip()}\n"


READ_JOB_EVENTS_SQL = _with(_VALID_EVENTS, "SELECT * FROM valid")

VALIDATE_EVENT_FEED_SQL = """
SELECT arrival, execution_run_id, seq,
       CASE WHEN NOT coalesce(regexp_full_match(execution_run_id,
              '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false)
            THEN 'bad_run_id' ELSE 'null_seq' END AS reason
FROM job_event_feed
WHERE NOT coalesce(regexp_full_match(execution_run_id,
        '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false)
   OR seq IS NULL
"""

READ_LOG_CHUNKS_SQL = """
SELECT arrival, lower(execution_run_id) AS execution_run_id, seq, storage_key, byte_length, "timestamp"
FROM log_chunk_feed
WHERE coalesce(regexp_full_match(execution_run_id,
        '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false)
  AND seq IS NOT NULL
"""

VALIDATE_LOG_CHUNKS_SQL = VALIDATE_EVENT_FEED_SQL.replace("job_event_feed", "log_chunk_feed")

READ_SNAPSHOTS_SQL = "SELECT * FROM execution_runs"

RESOLVE_JOB_SQL = _with(_NEW_EVENTS, "SELECT arrival, execution_run_id, seq, unified_job_id FROM known")

UNRESOLVED_EVENTS_SQL = _with(_VALID_EVENTS, """
SELECT arrival, execution_run_id, seq, event_type FROM valid
WHERE execution_run_id NOT IN (SELECT id FROM execution_runs)""")

DEDUP_EVENTS_SQL = _with(_NEW_EVENTS, """
SELECT arrival, execution_run_id, seq, event_type, "timestamp", host, task_name, play_name,
       stdout_snippet, event_data, diagnostic FROM new_events""")

EVENT_PAYLOAD_SQL = _with(_NEW_EVENTS, """
SELECT execution_run_id, seq, coalesce(diagnostic, event_data, 'null') AS event_data FROM new_events""")

RESOLVE_HOST_SQL = _with(_HOSTS, "SELECT execution_run_id, seq, unified_job_id, host, host_id FROM hosted")

EVENT_LEDGER_SQL = _with(_HOSTS, """
SELECT unified_job_id, execution_run_id, seq, event_type, host_id, task_name, play_name,
       coalesce(diagnostic, event_data, 'null') AS event_data, stdout_snippet,
       "timestamp" AS created_at
FROM hosted""")

LIFECYCLE_EVENTS_SQL = _with(_TRANSITIONS, """
SELECT execution_run_id, seq, arrival, event_type, "timestamp", run_state, run_state AS job_state,
       terminal FROM lifecycle""")

RUN_TRANSITIONS_SQL = _with(_TRANSITIONS, """
SELECT execution_run_id, seq, arrival, event_type, from_state, to_state, accepted FROM transitions""")

RUN_STATE_SQL = _with(_RUN_STATE, "SELECT * FROM run_state")

JOB_STATUS_SQL = _with(_JOB_STATUS, "SELECT * FROM job_status")

EVENT_CURSOR_SQL = _with(_RUN_STATE, "SELECT id, last_event_seq FROM run_state")

HOST_SUMMARY_SQL = _with(_HOST_SUMMARY, "SELECT * FROM host_summary")

EVENTS_PROJECTED_SQL = _with(_NEW_EVENTS, "SELECT count(*) AS events_projected FROM new_events")

TERMINAL_TRANSITIONS_SQL = _with(_TRANSITIONS, """
SELECT to_state AS status, count(*) AS transitions FROM transitions
WHERE accepted AND to_state IN ('successful', 'failed', 'canceled') GROUP BY to_state""")

LOG_CHUNK_INDEX_SQL = _with(_CHUNK_INDEX, "SELECT * FROM chunk_index")

LOG_MANIFEST_SQL = _with(_CHUNK_INDEX, """
SELECT execution_run_id, seq, storage_key,
       CASE WHEN count(*) OVER earlier = count(byte_length) OVER earlier
            THEN coalesce(sum(byte_length) OVER earlier, 0) END AS start_byte,
       start_byte + byte_length AS end_byte,
       coalesce(lag(seq) OVER (PARTITION BY execution_run_id ORDER BY seq) < seq - 1, false) AS follows_gap
FROM chunk_index
WINDOW earlier AS (PARTITION BY execution_run_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""")

NOTIFICATION_OCCURRENCES_SQL = _with(_MATCHES, "SELECT * FROM occurrences")

JOB_RESOURCES_SQL = _with(_RESOURCES, "SELECT * FROM job_resources")

MATCH_POLICIES_SQL = _with(_MATCHES, "SELECT * FROM matches")

ENQUEUE_DELIVERIES_SQL = _with(_MATCHES, f"""
SELECT 'job-event:' || occurrence_id || ':policy:' || CAST(policy_id AS VARCHAR) AS idempotency_key,
       organization_id, team_id, policy_id AS notification_policy_id, notification_template_id,
       target_name, target_type, resource_type, resource_id, event,
       'job_event' AS occurrence_type, occurrence_id, unified_job_id AS subject_id, subject_name,
       subject_kind, 'pending' AS status, CAST(0 AS INTEGER) AS attempt_count,
       CAST(5 AS INTEGER) AS max_attempts, CAST(NULL AS VARCHAR) AS failure_code,
       CAST(NULL AS VARCHAR) AS failure_reason, {_AS_OF} AS next_attempt_at,
       CAST(NULL AS TIMESTAMPTZ) AS first_attempt_at, CAST(NULL AS TIMESTAMPTZ) AS last_attempt_at,
       CAST(NULL AS TIMESTAMPTZ) AS lease_expires_at, CAST(NULL AS TIMESTAMPTZ) AS delivered_at,
       CAST(NULL AS TIMESTAMPTZ) AS failed_at, {_AS_OF} AS updated_at, {_AS_OF} AS created_at
FROM matches
WHERE 'job-event:' || occurrence_id || ':policy:' || CAST(policy_id AS VARCHAR)
      NOT IN (SELECT idempotency_key FROM notification_deliveries)""")

DELIVERY_MESSAGES_SQL = """
WITH m AS (
  SELECT idempotency_key, subject_id AS job_id, subject_name AS job_name, event,
         CASE event WHEN 'success' THEN 'succeeded' WHEN 'error' THEN 'failed'
              WHEN 'approval' THEN 'needs approval' WHEN 'timeout' THEN 'timed out'
              ELSE event END AS status,
         CASE WHEN subject_kind = 'job' THEN NULL ELSE subject_kind END AS kind
  FROM notification_deliveries
)
SELECT *, '{' || array_to_string(list_filter([
           CASE WHEN job_id IS NOT NULL THEN '"job_id":' || CAST(job_id AS VARCHAR) END,
           CASE WHEN job_name IS NOT NULL THEN '"job_name":' || to_json(job_name) END,
           CASE WHEN event IS NOT NULL THEN '"event":' || to_json(event) END,
           CASE WHEN status IS NOT NULL THEN '"status":' || to_json(status) END,
           CASE WHEN kind IS NOT NULL THEN '"kind":' || to_json(kind) END], lambda x: x IS NOT NULL), ',')
       || '}' AS message
FROM m
"""

RESOLVE_TARGETS_SQL = """
SELECT d.idempotency_key, d.notification_template_id, t.notification_type AS current_type,
       (t.id IS NOT NULL AND t.notification_type IS NOT NULL) AS available
FROM notification_deliveries d LEFT JOIN notification_templates t ON t.id = d.notification_template_id
"""

DUE_DELIVERIES_SQL = _with(_DUE, """
SELECT idempotency_key, status, due_at,
       row_number() OVER (ORDER BY due_at, idempotency_key) AS due_rank FROM due""")

BEGIN_ATTEMPTS_SQL = _with(_DUE, f"""
SELECT idempotency_key,
       CASE WHEN x THEN 'failed' ELSE 'sending' END AS status,
       CASE WHEN x THEN attempt_count ELSE attempt_count + 1 END AS attempt_count,
       max_attempts,
       CASE WHEN x THEN 'attempts_exhausted' END AS failure_code,
       CASE WHEN x THEN 'notification delivery attempts were exhausted' END AS failure_reason,
       CASE WHEN x THEN first_attempt_at ELSE coalesce(first_attempt_at, {_AS_OF}) END AS first_attempt_at,
       CASE WHEN x THEN last_attempt_at ELSE {_AS_OF} END AS last_attempt_at,
       CASE WHEN x THEN NULL ELSE {_AS_OF} + INTERVAL 45 SECOND END AS lease_expires_at,
       CASE WHEN x THEN {_AS_OF} ELSE failed_at END AS failed_at,
       {_AS_OF} AS updated_at,
       status = 'sending' AS lease_expired
FROM (SELECT *, status = 'sending' AND attempt_count >= max_attempts AS x FROM due)""")

EXPIRED_LEASES_SQL = f"""
SELECT idempotency_key, attempt_count, max_attempts, last_attempt_at, lease_expires_at,
       attempt_count >= max_attempts AS exhausted
FROM notification_deliveries WHERE status = 'sending' AND lease_expires_at <= {_AS_OF}
"""

DUE_BACKLOG_BY_TARGET_SQL = _with(_DUE, """
SELECT d.notification_template_id, count(*) AS due_rows, min(d.due_at) AS oldest_due_at,
       bool_and(t.id IS NOT NULL AND t.notification_type IS NOT NULL) AS available
FROM due d LEFT JOIN notification_templates t ON t.id = d.notification_template_id
GROUP BY d.notification_template_id""")

OUTBOX_STATUS_COUNTS_SQL = """
SELECT notification_template_id, status, count(*) AS deliveries,
       CAST(sum(attempt_count) AS BIGINT) AS attempts, max(attempt_count) AS max_attempt_count
FROM notification_deliveries GROUP BY notification_template_id, status
"""

STALE_TARGET_COPIES_SQL = """
SELECT d.idempotency_key, d.status, d.notification_template_id, d.target_name, d.target_type,
       t.name AS current_name, t.notification_type AS current_type,
       CASE WHEN t.id IS NULL THEN 'missing' ELSE 'changed' END AS reason
FROM notification_deliveries d LEFT JOIN notification_templates t ON t.id = d.notification_template_id
WHERE t.id IS NULL OR d.target_name IS DISTINCT FROM t.name
   OR d.target_type IS DISTINCT FROM t.notification_type
"""

CONFLICTING_TERMINAL_EVENTS_SQL = _with(_TRANSITIONS, """
SELECT execution_run_id, list_sort(list(DISTINCT event_type)) AS terminal_types,
       max(CASE WHEN accepted THEN event_type END) AS winner,
       max(CASE WHEN accepted THEN seq END) AS winner_seq,
       count(*) FILTER (WHERE NOT accepted) AS rejected_terminals
FROM transitions WHERE terminal
GROUP BY execution_run_id HAVING count(DISTINCT event_type) >= 2""")

SEQ_GAP_REPORT_SQL = _with(_NEW_EVENTS, """
SELECT execution_run_id, count(*) AS events, min(seq) AS min_seq, max(seq) AS max_seq,
       max(seq) - min(seq) + 1 - count(*) AS missing
FROM new_events GROUP BY execution_run_id""")

REDELIVERY_REPORT_SQL = _with(_NEW_EVENTS, """
SELECT k.execution_run_id, count(*) AS feed_rows, n.new_events,
       count(*) - n.new_events AS redeliveries,
       count(*) FILTER (WHERE k.event_type IS DISTINCT FROM f.event_type
                           OR k."timestamp" IS DISTINCT FROM f."timestamp"
                           OR k.host IS DISTINCT FROM f.host
                           OR k.task_name IS DISTINCT FROM f.task_name
                           OR k.play_name IS DISTINCT FROM f.play_name
                           OR k.stdout_snippet IS DISTINCT FROM f.stdout_snippet
                           OR k.event_data IS DISTINCT FROM f.event_data
                           OR k.diagnostic IS DISTINCT FROM f.diagnostic) AS changed_copies,
       count(*) FILTER (WHERE k.event_type IS DISTINCT FROM f.event_type) AS type_changes
FROM known k
JOIN new_events f USING (execution_run_id, seq)
JOIN (SELECT execution_run_id, count(*) AS new_events FROM new_events GROUP BY 1) n
  USING (execution_run_id)
GROUP BY k.execution_run_id, n.new_events""")

OPEN_RUNS_SQL = _with(_RUN_STATE, """
SELECT s.id, s.unified_job_id, s.state, s.last_event_seq, s.started_at, e.last_event_at
FROM run_state s
LEFT JOIN (SELECT execution_run_id, max("timestamp") AS last_event_at FROM new_events GROUP BY 1) e
  ON e.execution_run_id = s.id
WHERE NOT coalesce(s.state IN ('successful', 'failed', 'canceled'), false)""")

JOB_RUN_ROLLUP_SQL = _with(_JOB_STATUS, """
SELECT s.unified_job_id, count(*) AS runs,
       count(*) FILTER (WHERE s.state = 'successful') AS successful,
       count(*) FILTER (WHERE s.state = 'failed') AS failed,
       count(*) FILTER (WHERE s.state = 'canceled') AS canceled,
       count(*) FILTER (WHERE NOT coalesce(s.state IN ('successful', 'failed', 'canceled'), false)) AS open,
       any_value(j.status) AS status
FROM run_state s LEFT JOIN job_status j ON j.id = s.unified_job_id
GROUP BY s.unified_job_id""")

HOST_OUTCOME_RANKING_SQL = _with(_HOST_SUMMARY, """
SELECT CAST(row_number() OVER (ORDER BY bad DESC, host_id) AS INTEGER) AS rank, t.host_id,
       h.name, h.inventory_id, t.failed, t.unreachable, t.bad, t.jobs
FROM (SELECT host_id, CAST(sum(failed) AS BIGINT) AS failed,
             CAST(sum(unreachable) AS BIGINT) AS unreachable,
             CAST(sum(failed) + sum(unreachable) AS BIGINT) AS bad, count(*) AS jobs
      FROM host_summary GROUP BY host_id) t
LEFT JOIN hosts h ON h.id = t.host_id
ORDER BY bad DESC, host_id LIMIT 20""")

UNMATCHED_HOSTS_SQL = _with(_HOSTS, """
SELECT e.unified_job_id, e.host, count(*) AS events,
       CASE WHEN any_value(l.with_inventory) IS NULL THEN 'no_template'
            WHEN any_value(l.with_inventory) = 0 THEN 'no_inventory' ELSE 'no_host' END AS reason
FROM hosted e
LEFT JOIN (SELECT unified_job_template_id, count(inventory_id) AS with_inventory
           FROM job_templates WHERE unified_job_template_id IS NOT NULL GROUP BY 1) l
  ON l.unified_job_template_id = e.unified_job_template_id
WHERE e.host IS NOT NULL AND e.host <> '' AND e.host_id IS NULL
GROUP BY e.unified_job_id, e.host""")

CHUNK_COVERAGE_SQL = _with(_CHUNK_INDEX, """
SELECT execution_run_id, count(*) AS chunks, sum(byte_length) AS total_bytes, min(seq) AS min_seq,
       max(seq) AS max_seq, max(seq) - min(seq) + 1 - count(*) AS missing,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM chunk_index GROUP BY execution_run_id""")

ORPHAN_CHUNKS_SQL = _with(_CHUNK_INDEX, """
SELECT execution_run_id, count(*) AS chunks, sum(byte_length) AS total_bytes
FROM chunk_index WHERE execution_run_id NOT IN (SELECT id FROM execution_runs)
GROUP BY execution_run_id""")

UNRESOLVED_RUN_BACKLOG_SQL = _with(_VALID_EVENTS, """
SELECT execution_run_id, count(*) AS held_rows, count(DISTINCT seq) AS distinct_seqs,
       count(*) FILTER (WHERE event_type IN ('JOB_STARTED', 'JOB_COMPLETED', 'JOB_FAILED',
                                             'JOB_CANCELED')) AS lifecycle_rows,
       min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM valid WHERE execution_run_id NOT IN (SELECT id FROM execution_runs)
GROUP BY execution_run_id""")

DAILY_RUN_OUTCOMES_SQL = _with(_RUN_STATE, """
SELECT CAST(timezone('UTC', finished_at) AS DATE) AS day, state, count(*) AS runs,
       count(DISTINCT unified_job_id) AS jobs
FROM run_state
WHERE state IN ('successful', 'failed', 'canceled') AND finished_at IS NOT NULL
GROUP BY 1, 2""")

POLICY_COVERAGE_SQL = _with(_MATCHES, """
SELECT p.id AS policy_id, p.resource_type, p.event, count(m.policy_id) AS matches,
       count(DISTINCT m.unified_job_id) AS jobs
FROM notification_policies p LEFT JOIN matches m ON m.policy_id = p.id
GROUP BY p.id, p.resource_type, p.event""")

LATE_EVENTS_AFTER_END_SQL = _with(_TRANSITIONS, """
SELECT e.execution_run_id, t.event_type AS ended_with, count(*) AS late_events,
       count(*) FILTER (WHERE e.event_type IN ('JOB_STARTED', 'JOB_COMPLETED', 'JOB_FAILED',
                                               'JOB_CANCELED')) AS late_lifecycle,
       max(e.arrival) AS last_late_arrival
FROM new_events e
JOIN transitions t ON t.execution_run_id = e.execution_run_id AND t.accepted AND t.terminal
WHERE e.arrival > t.arrival
GROUP BY e.execution_run_id, t.event_type""")

ORDER_SENSITIVE_RUNS_SQL = _with(_RUN_STATE + """,
by_seq AS (
  SELECT l.*, r.state AS initial_state,
         coalesce(lag(l.run_state) OVER w, r.state) AS from_state,
         coalesce(sum(CASE WHEN l.run_state IN ('successful', 'failed', 'canceled') THEN 1 ELSE 0 END)
                  OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier_final
  FROM lifecycle l JOIN execution_runs r ON r.id = l.execution_run_id
  WINDOW w AS (PARTITION BY l.execution_run_id ORDER BY l.seq, l.arrival)
),
seq_final AS (
  SELECT execution_run_id,
         arg_max(run_state, (seq, arrival)) FILTER (WHERE NOT (coalesce(initial_state IN ('successful', 'failed', 'canceled'), false) OR earlier_final > 0)
                 AND from_state IS DISTINCT FROM run_state) AS state,
         any_value(initial_state) AS initial_state
  FROM by_seq GROUP BY execution_run_id
)""", """
SELECT s.id, s.state AS state_by_arrival, coalesce(q.state, q.initial_state) AS state_by_seq
FROM run_state s JOIN seq_final q ON q.execution_run_id = s.id
WHERE s.state IS DISTINCT FROM coalesce(q.state, q.initial_state)""")

TEMPLATE_OUTCOME_RATES_SQL = _with(_RUN_STATE, """
SELECT l.job_template_id, count(*) AS runs,
       count(*) FILTER (WHERE s.state = 'successful') AS successful,
       count(*) FILTER (WHERE s.state = 'failed') AS failed,
       count(*) FILTER (WHERE s.state = 'canceled') AS canceled,
       CAST(count(*) FILTER (WHERE s.state IN ('failed', 'canceled')) AS DOUBLE) / count(*)
         AS failure_rate
FROM run_state s
LEFT JOIN unified_jobs j ON j.id = s.unified_job_id
LEFT JOIN (SELECT unified_job_template_id, min(id) AS job_template_id FROM job_templates
           WHERE unified_job_template_id IS NOT NULL GROUP BY 1) l
  ON l.unified_job_template_id = j.unified_job_template_id
WHERE s.state IN ('successful', 'failed', 'canceled')
GROUP BY l.job_template_id""")

# Rows the outbox gains, in the columns a stream of enqueued rows reports.
ENQUEUED_ROWS_SQL = f"""
SELECT idempotency_key, notification_policy_id, notification_template_id, event, occurrence_id,
       subject_id, subject_name, subject_kind, status
FROM ({ENQUEUE_DELIVERIES_SQL})
"""

# Events projected and accepted final transitions by status, as published counters.
PROJECTION_COUNTERS_SQL = _with(_TRANSITIONS, """
SELECT 'events_projected' AS metric, CAST(NULL AS VARCHAR) AS status, count(*) AS value
FROM new_events
UNION ALL
SELECT 'terminal_transitions', to_state, count(*) FROM transitions
WHERE accepted AND to_state IN ('successful', 'failed', 'canceled') GROUP BY to_state""")

# Statements by the name of the batch query in ``jobtrail.plans.queries`` they state.
REFERENCE_SQL = {
    name[: -len("_SQL")].lower(): value
    for name, value in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(value, str)
    and name not in ("ENQUEUED_ROWS_SQL", "PROJECTION_COUNTERS_SQL")
}
# Batch jobs whose returned table equals a single-pass query.
REFERENCE_SQL["project_event_feed"] = EVENT_LEDGER_SQL
REFERENCE_SQL["index_log_chunks"] = LOG_CHUNK_INDEX_SQL

# Streaming jobs in ``jobtrail.streaming.projection``: after the whole feed their
# tables equal the single-pass ones.
STREAMING_REFERENCE_SQL = {
}
