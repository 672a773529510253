"""Outbox delivery bookkeeping as transformations of the whole outbox.

One delivery pass at time ``as_of`` is: select due rows, begin attempts
(expired leases first become failed attempts), resolve targets, build the
messages, send, classify the results and settle them. ``as_of`` may be a
literal time or a per-row timestamp column; rows never interact, so a column
lets one Spark job carry out many passes whose rows are disjoint.

Rows are kept whole (every outbox column) from claim to settle, so the new
outbox is the old one with the touched rows replaced by key.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrail import schemas
from jobtrail.functions import (
    DELIVERY_LEASE_SECONDS,
    OPEN_DUE_STATUSES,
    as_timestamp,
    message_kind,
    notification_verb,
    plus_seconds,
    retry_delay_seconds,
)

KEY = "idempotency_key"
OUTBOX_COLUMNS = schemas.NOTIFICATION_DELIVERIES.fieldNames()
ATTEMPT_COLUMNS = schemas.NOTIFICATION_DELIVERY_ATTEMPTS.fieldNames()
SEND_TIMEOUT_SECONDS = 30.0
SENDS_IN_FLIGHT = 16
MESSAGES_PER_TASK = 1000
# Beyond so many tasks, each gets more messages: every task reports to Spark's driver.
MOST_SEND_TASKS = 200

# Failure codes and reasons the outbox itself records.
LEASE_EXPIRED_CODE = "worker_lease_expired"
LEASE_EXPIRED_REASON = "notification worker stopped before recording an outcome"
EXHAUSTED_CODE = "attempts_exhausted"
EXHAUSTED_REASON = "notification delivery attempts were exhausted"
UNCLASSIFIED_CODE = "unclassified_failure"
UNCLASSIFIED_REASON = "notification delivery failed"
TARGET_UNAVAILABLE_CODE = "target_unavailable"
TARGET_UNAVAILABLE_REASON = "notification target is no longer available"

def _null_ts() -> Column:
    return F.lit(None).cast("timestamp")


def _null_s() -> Column:
    return F.lit(None).cast("string")


def _clock(as_of: dt.datetime | str | Column) -> Column:
    return as_timestamp(as_of)


def due_at() -> Column:
    """When a row falls due: lease expiry for ``sending``, else ``next_attempt_at``."""
    return (F.when(F.col("status") == "sending", F.col("lease_expires_at"))
            .when(F.col("status").isin(*OPEN_DUE_STATUSES), F.col("next_attempt_at")))


def due_rows(outbox: DataFrame, as_of: dt.datetime | str | Column) -> DataFrame:
    """Whole outbox rows due at ``as_of``, with ``due_at``. Null times are never due."""
    now = _clock(as_of)
    return (outbox.withColumn("due_at", due_at())
            .where(F.col("due_at").isNotNull() & (F.col("due_at") <= now)))


def begin_attempts(due: DataFrame, as_of: dt.datetime | str | Column) -> DataFrame:
    """Claim due rows: fail exhausted expired leases, mark every other row ``sending``.

    Adds ``lease_expired`` (an expired-lease attempt is recorded, see
    ``expired_lease_attempts``). Other columns are kept.
    """
    now = _clock(as_of)
    expired = F.col("status") == "sending"
    exhausted = expired & (F.col("attempt_count") >= F.col("max_attempts"))

    def pick(if_exhausted: Column, if_claimed: Column) -> Column:
        return F.when(exhausted, if_exhausted).otherwise(if_claimed)

    updates = {
        "status": pick(F.lit("failed"), F.lit("sending")),
        "attempt_count": pick(F.col("attempt_count"),
                              (F.col("attempt_count") + 1).cast("int")),
        "failure_code": pick(F.lit(EXHAUSTED_CODE), _null_s()),
        "failure_reason": pick(F.lit(EXHAUSTED_REASON), _null_s()),
        "first_attempt_at": pick(F.col("first_attempt_at"),
                                 F.coalesce(F.col("first_attempt_at"), now)),
        "last_attempt_at": pick(F.col("last_attempt_at"), now),
        "lease_expires_at": pick(_null_ts(), plus_seconds(now, DELIVERY_LEASE_SECONDS)),
        "failed_at": pick(now, F.col("failed_at")),
        "updated_at": now,
        "lease_expired": expired,
    }
    return due.withColumns(updates)


def expired_lease_attempts(due: DataFrame, as_of: dt.datetime | str | Column) -> DataFrame:
    """An attempt row, under the old attempt number, for each due row whose lease ran out."""
    now = _clock(as_of)
    return (due.where(F.col("status") == "sending")
            .select(KEY, F.col("attempt_count").alias("attempt_number"),
                    F.lit("transient_failure").alias("outcome"),
                    F.lit(LEASE_EXPIRED_CODE).alias("failure_code"),
                    F.lit(LEASE_EXPIRED_REASON).alias("failure_reason"),
                    F.coalesce(F.col("last_attempt_at"), now).alias("started_at"),
                    now.alias("finished_at")))


def resolve_targets(outbox: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds ``current_type``, ``available`` and the target's ``config`` (for the sender only).

    The copied ``target_name`` and ``target_type`` are not consulted.
    """
    current = targets.select(F.col("id").alias("notification_template_id"),
                             F.col("notification_type").alias("current_type"), "config",
                             F.lit(True).alias("_exists"))
    return (outbox.join(current, "notification_template_id", "left")
            .withColumn("available", F.coalesce(F.col("_exists"), F.lit(False))
                        & F.col("current_type").isNotNull())
            .drop("_exists"))


def delivery_messages(outbox: DataFrame) -> DataFrame:
    """Adds ``job_id``, ``job_name``, ``status_verb``, ``kind`` and the JSON ``message``.

    Keys with a null value are left out of the message.
    """
    verb = notification_verb(F.col("event"))
    kind = message_kind(F.col("subject_kind"))
    message = F.to_json(F.struct(F.col("subject_id").alias("job_id"),
                                 F.col("subject_name").alias("job_name"),
                                 F.col("event"), verb.alias("status"), kind.alias("kind")))
    return outbox.withColumns({"job_id": F.col("subject_id"), "job_name": F.col("subject_name"),
                               "status_verb": verb, "kind": kind, "message": message})


class DeliveryFailure(Exception):
    """A typed send failure: a stable ``code``, a safe ``reason`` and whether a retry may help."""

    def __init__(self, code: str, reason: str, retryable: bool):
        super().__init__(reason)
        self.code = code
        self.reason = reason
        self.retryable = retryable


# A sender gets (target type, target config, message JSON, idempotency key,
# attempt number, timeout in seconds); it returns on success and raises on
# failure, with ``DeliveryFailure`` for failures it can classify.
Sender = Callable[[str, str, str, str, int, float], None]

SEND_RESULT_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType()),
    T.StructField("attempt_number", T.IntegerType()),
    T.StructField("error_kind", T.StringType()),
    T.StructField("failure_code", T.StringType()),
    T.StructField("failure_reason", T.StringType()),
    T.StructField("retryable", T.BooleanType()),
])


def _send_batches(sender: Sender, timeout: float, in_flight: int):
    def send_one(key, attempt, target_type, config, message):
        kind, code, reason, retryable = "none", None, None, None
        try:
            sender(target_type, config, message, key, int(attempt), timeout)
        except DeliveryFailure as failure:
            kind, code, reason, retryable = ("typed", failure.code, failure.reason,
                                             bool(failure.retryable))
        except Exception:
            # The text of an untyped error may quote secrets: keep none of it.
            kind = "untyped"
        return key, int(attempt), kind, code, reason, retryable

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=in_flight) as pool:
            for batch in batches:
                rows = list(pool.map(send_one, batch[KEY], batch["attempt_count"], batch["current_type"],
                                     batch["config"], batch["message"]))
                yield pd.DataFrame(rows, columns=SEND_RESULT_SCHEMA.fieldNames()).astype(
                    {"attempt_number": "int32"})
    return send


def dispatch_deliveries(claimed: DataFrame, sender: Sender, timeout: float = SEND_TIMEOUT_SECONDS,
                        in_flight: int = SENDS_IN_FLIGHT, per_task: int = MESSAGES_PER_TASK) -> DataFrame:
    """Send each claimed row once through ``sender``; one result row per message.

    ``claimed`` holds ``sending`` rows with an available target, their
    ``current_type``, ``config`` and ``message``. It is counted first, and the messages are
    dealt by key into tasks of about ``per_task``, however small their files are, but into no
    more than ``MOST_SEND_TASKS`` or the cluster's cores. A task has
    up to ``in_flight`` sends under way at once, so that one slow target does not hold up
    the others; ``sender`` must allow calls from several threads. Every action on
    the result sends again, so callers write it once and read it back.
    """
    payload = claimed.select(KEY, "attempt_count", "current_type", "config", "message")
    most = max(MOST_SEND_TASKS, claimed.sparkSession.sparkContext.defaultParallelism)
    tasks = min(most, max(1, math.ceil(claimed.count() / per_task)))
    return payload.repartition(tasks, KEY).mapInPandas(
        _send_batches(sender, timeout, in_flight), SEND_RESULT_SCHEMA)


def classify_outcomes(results: DataFrame, unavailable: DataFrame | None = None) -> DataFrame:
    """Label send results, and unsendable rows, with an outcome, code, reason and retryability.

    Untyped errors are redacted to a fixed code and reason.
    """
    kind = F.col("error_kind")
    typed_retry = (kind == "typed") & F.coalesce(F.col("retryable"), F.lit(False))
    labelled = results.select(
        KEY, "attempt_number",
        F.when(kind == "none", F.lit("delivered"))
        .when(kind == "untyped", F.lit("transient_failure"))
        .when(typed_retry, F.lit("transient_failure"))
        .otherwise(F.lit("permanent_failure")).alias("outcome"),
        F.when(kind == "typed", F.col("failure_code"))
        .when(kind == "untyped", F.lit(UNCLASSIFIED_CODE)).alias("failure_code"),
        F.when(kind == "typed", F.col("failure_reason"))
        .when(kind == "untyped", F.lit(UNCLASSIFIED_REASON)).alias("failure_reason"),
        ((kind == "untyped") | typed_retry).alias("retryable"))
    if unavailable is None:
        return labelled
    unsendable = unavailable.select(
        KEY, F.col("attempt_count").alias("attempt_number"),
        F.lit("permanent_failure").alias("outcome"),
        F.lit(TARGET_UNAVAILABLE_CODE).alias("failure_code"),
        F.lit(TARGET_UNAVAILABLE_REASON).alias("failure_reason"),
        F.lit(False).alias("retryable"))
    return labelled.unionByName(unsendable)


def _settle_join(claimed: DataFrame, outcomes: DataFrame) -> DataFrame:
    result = outcomes.select(KEY, "attempt_number", F.col("outcome").alias("_outcome"),
                             F.col("failure_code").alias("_code"),
                             F.col("failure_reason").alias("_reason"),
                             F.col("retryable").alias("_retryable"))
    return (claimed.join(result.hint("merge"), KEY)
            .where((F.col("status") == "sending")
                   & (F.col("attempt_count") == F.col("attempt_number"))))


def settled_attempts(claimed: DataFrame, outcomes: DataFrame,
                     as_of: dt.datetime | str | Column) -> DataFrame:
    """The attempt row of every result that applies, running from the claim to ``as_of``."""
    now = _clock(as_of)
    no_code = F.col("_code").isNull() | (F.col("_code") == "")
    return _settle_join(claimed, outcomes).select(
        KEY, "attempt_number", F.col("_outcome").alias("outcome"),
        F.when(no_code, _null_s()).otherwise(F.col("_code")).alias("failure_code"),
        F.when(no_code, _null_s()).otherwise(F.col("_reason")).alias("failure_reason"),
        F.col("last_attempt_at").alias("started_at"), now.alias("finished_at"))


def settle_deliveries(claimed: DataFrame, outcomes: DataFrame,
                      as_of: dt.datetime | str | Column) -> DataFrame:
    """Whole outbox rows moved to ``delivered``, ``retrying`` or ``failed`` by their result.

    A result applies only while its row is ``sending`` under the same attempt
    number. Retries wait 5 s doubling per attempt, capped at 300 s.
    """
    now = _clock(as_of)
    n = F.col("attempt_number")
    delivered = F.col("_outcome") == "delivered"
    retry = ~delivered & F.col("_retryable") & (n < F.col("max_attempts"))
    exhausted = ~delivered & F.col("_retryable") & ~retry
    updates = {
        "status": F.when(delivered, F.lit("delivered")).when(retry, F.lit("retrying"))
        .otherwise(F.lit("failed")),
        "delivered_at": F.when(delivered, now).when(retry, F.col("delivered_at"))
        .otherwise(_null_ts()),
        "failed_at": F.when(delivered, _null_ts()).when(retry, F.col("failed_at"))
        .otherwise(now),
        "failure_code": F.when(delivered, _null_s()).when(exhausted, F.lit(EXHAUSTED_CODE))
        .otherwise(F.col("_code")),
        "failure_reason": F.when(delivered, _null_s()).when(exhausted, F.lit(EXHAUSTED_REASON))
        .otherwise(F.col("_reason")),
        "next_attempt_at": F.when(retry, plus_seconds(now, retry_delay_seconds(n)))
        .otherwise(F.col("next_attempt_at")),
        "lease_expires_at": _null_ts(),
        "updated_at": now,
    }
    return _settle_join(claimed, outcomes).withColumns(updates).select(*OUTBOX_COLUMNS)


def requeue_failed(outbox: DataFrame, targets: DataFrame, as_of: dt.datetime | str | Column) -> DataFrame:
    """Failed rows whose target can be used, as pending rows due at ``as_of``.

    Attempts are numbered on from the old ones, and ``max_attempts`` rises by as many, so
    each row gets a full set again. ``previous_code`` is the code that it had failed with.
    """
    now = _clock(as_of)
    failed = resolve_targets(outbox.where(F.col("status") == "failed"), targets).where("available")
    return failed.withColumns({
        "previous_code": F.col("failure_code"), "status": F.lit("pending"), "next_attempt_at": now,
        "max_attempts": (F.col("max_attempts") + F.col("attempt_count")).cast("int"),
        "failure_code": _null_s(), "failure_reason": _null_s(), "failed_at": _null_ts(),
        "lease_expires_at": _null_ts(), "updated_at": now,
    }).select(*OUTBOX_COLUMNS, "previous_code")


def replace_rows(outbox: DataFrame, changed: DataFrame) -> DataFrame:
    """The outbox with every row of ``changed`` replacing the stored row of the same key."""
    changed = changed.select(*OUTBOX_COLUMNS)
    return outbox.select(*OUTBOX_COLUMNS).join(changed.select(KEY).hint("merge"), KEY, "left_anti") \
        .unionByName(changed)
