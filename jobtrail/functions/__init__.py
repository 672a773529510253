"""Column expressions shared by the operators; all are built-in Spark functions."""

from jobtrail.functions.expressions import (
    DELIVERY_LEASE_SECONDS,
    LIFECYCLE_RUN_STATES,
    NOTIFY_EVENTS,
    OPEN_DUE_STATUSES,
    TERMINAL_STATES,
    as_timestamp,
    diagnostic_outcome,
    is_terminal,
    is_uuid,
    json_integer_field,
    message_kind,
    notification_verb,
    plus_seconds,
    retry_delay_seconds,
    utc_day,
)

__all__ = [
    "DELIVERY_LEASE_SECONDS",
    "LIFECYCLE_RUN_STATES",
    "NOTIFY_EVENTS",
    "OPEN_DUE_STATUSES",
    "TERMINAL_STATES",
    "as_timestamp",
    "diagnostic_outcome",
    "is_terminal",
    "is_uuid",
    "json_integer_field",
    "message_kind",
    "notification_verb",
    "plus_seconds",
    "retry_delay_seconds",
    "utc_day",
]
