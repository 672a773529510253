"""Scalar column expressions of the projection and the outbox.

Each helper returns a ``Column`` made only of built-in functions, so it stays
inside whole-stage code generation wherever it is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lifecycle event types and the run (and job) state each one moves to.
LIFECYCLE_RUN_STATES = {
    "JOB_STARTED": "running",
    "JOB_COMPLETED": "successful",
    "JOB_FAILED": "failed",
    "JOB_CANCELED": "canceled",
}

# Final run and job states; every other state is open.
TERMINAL_STATES = ("successful", "failed", "canceled")

# Lifecycle event types that notify, and the notification event they raise.
NOTIFY_EVENTS = {
    "JOB_STARTED": "started",
    "JOB_COMPLETED": "success",
    "JOB_FAILED": "error",
}

# Host outcome counters of a task diagnostic.
HOST_OUTCOMES = ("changed", "failed", "ok", "skipped", "unreachable")

# Notification events and the status verb a message shows for them.
NOTIFICATION_VERBS = {
    "success": "succeeded",
    "error": "failed",
    "approval": "needs approval",
    "timeout": "timed out",
}

# Outbox statuses that wait for next_attempt_at.
OPEN_DUE_STATUSES = ("pending", "retrying")

# How long a claimed delivery stays leased to its sender.
DELIVERY_LEASE_SECONDS = 45

# Retry delay: 5 s doubling per attempt, capped at 300 s.
RETRY_BASE_SECONDS = 5
RETRY_CAP_SECONDS = 300

_HEX = "[0-9a-fA-F]"
# A UUID as five hyphen-separated hex groups, nothing before or after.
UUID_PATTERN = rf"\A{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}\z"

# Strict JSON: no single quotes, no unquoted names.
STRICT_JSON = {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false"}

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def is_uuid(col: Column) -> Column:
    """True when ``col`` is a UUID in canonical hyphenated form, any letter case."""
    return F.coalesce(col.rlike(UUID_PATTERN), F.lit(False))


def is_terminal(state: Column) -> Column:
    """True for a final state; null counts as open."""
    return F.coalesce(state.isin(*TERMINAL_STATES), F.lit(False))


def _json_field(json_text: Column, field: str, kind: str) -> Column:
    """A field of a text that is one JSON object and nothing else.

    The JSON reader ignores what follows an object. As the only element of an
    array, an object with trailing text is unreadable.
    """
    rows = F.from_json(F.concat(F.lit("["), json_text, F.lit("]")),
                       f"array<struct<`{field}`: {kind}>>", STRICT_JSON)
    return F.when(F.size(rows) == 1, F.get(rows, F.lit(0))[field])


def diagnostic_outcome(diagnostic: Column) -> Column:
    """The ``outcome`` text of a diagnostic JSON object, null when absent or unreadable."""
    return _json_field(diagnostic, "outcome", "string")


def json_integer_field(json_text: Column, field: str) -> Column:
    """An integer field of a JSON object, only when written as a plain JSON integer.

    Strings such as ``"7"``, fractions and exponents give null, because the
    JSON reader converts only integer tokens to ``bigint``.
    """
    return _json_field(json_text, field, "bigint")


def retry_delay_seconds(attempt: Column) -> Column:
    """5, 10, 20, ... seconds for attempt 1, 2, 3, ..., capped at 300; below 1 counts as 1.

    The exponent is clamped before shifting so that large attempt numbers
    cannot overflow.
    """
    n = F.least(F.greatest(attempt.cast("int"), F.lit(1)), F.lit(7))
    delay = F.lit(RETRY_BASE_SECONDS) * F.call_function("shiftleft", F.lit(1), n - F.lit(1))
    return F.least(F.lit(RETRY_CAP_SECONDS), delay)


def plus_seconds(ts: Column, seconds: Column | int) -> Column:
    """``ts`` moved forward by a whole number of seconds."""
    if not isinstance(seconds, Column):
        seconds = F.lit(seconds)
    return F.timestamp_add("SECOND", seconds, ts)


def notification_verb(event: Column) -> Column:
    """The status verb of a notification event; unknown events keep their text."""
    expr = None
    for name, verb in NOTIFICATION_VERBS.items():
        expr = (F.when(event == name, F.lit(verb)) if expr is None
                else expr.when(event == name, F.lit(verb)))
    return expr.otherwise(event)


def message_kind(subject_kind: Column) -> Column:
    """A message's ``kind``: null for plain jobs, the subject kind otherwise."""
    return F.when(subject_kind == "job", F.lit(None).cast("string")).otherwise(subject_kind)


def utc_day(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def as_timestamp(value: dt.datetime | str | Column) -> Column:
    """A timestamp column from a datetime, an ISO text or an existing column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = (value - _EPOCH) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
