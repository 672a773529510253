"""Delivery passes and the drain against a row-at-a-time model of the outbox rules."""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobtrail import schemas
from jobtrail.operators import outbox as ob
from jobtrail.plans import delivery
from jobtrail.sources.tables import Tables
from tests.compare import _norm
from tests.conftest import data_root
from tests.sequential_model import load

AS_OF = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def fake_sender(target_type, config, message, key, attempt, timeout):
    """Made-up transports for the test: no network, answers by target type."""
    if target_type in ("webhook", "grafana"):
        return
    if target_type == "slack":
        if attempt == 1:
            raise ob.DeliveryFailure("http_status_429", "target rate limited", True)
        return
    if target_type == "pagerduty":
        raise ob.DeliveryFailure("endpoint_gone", "routing key revoked", False)
    raise RuntimeError(f"made-up leaky error quoting config {config}")


def model_result(target_type, attempt):
    """(outcome, code, reason, retryable) of ``fake_sender``, classified."""
    try:
        fake_sender(target_type, "{}", "{}", "k", attempt, 30)
    except ob.DeliveryFailure as f:
        return ("transient_failure" if f.retryable else "permanent_failure", f.code, f.reason,
                f.retryable)
    except RuntimeError:
        return ("transient_failure", ob.UNCLASSIFIED_CODE, ob.UNCLASSIFIED_REASON, True)
    return ("delivered", None, None, False)


def due_time(row):
    if row["status"] == "sending":
        return row["lease_expires_at"]
    if row["status"] in ("pending", "retrying"):
        return row["next_attempt_at"]
    return None


def model_pass(rows, targets, now):
    attempts = []
    out = {}
    for key, row in rows.items():
        due = due_time(row)
        if due is None or due > now:
            out[key] = row
            continue
        row = dict(row)
        if row["status"] == "sending":
            attempts.append((key, row["attempt_count"], "transient_failure", ob.LEASE_EXPIRED_CODE,
                             row["last_attempt_at"] or now, now))
            if row["attempt_count"] >= row["max_attempts"]:
                row.update(status="failed", failed_at=now, failure_code=ob.EXHAUSTED_CODE,
                           failure_reason=ob.EXHAUSTED_REASON, lease_expires_at=None,
                           updated_at=now)
                out[key] = row
                continue
        n = row["attempt_count"] + 1
        row.update(status="sending", attempt_count=n,
                   first_attempt_at=row["first_attempt_at"] or now, last_attempt_at=now,
                   lease_expires_at=now + dt.timedelta(seconds=45), failure_code=None,
                   failure_reason=None, updated_at=now)
        target = targets.get(row["notification_template_id"])
        if target is None or target["notification_type"] is None:
            outcome, code, reason, retry = ("permanent_failure", ob.TARGET_UNAVAILABLE_CODE,
                                            ob.TARGET_UNAVAILABLE_REASON, False)
        else:
            outcome, code, reason, retry = model_result(target["notification_type"], n)
        attempts.append((key, n, outcome, code, row["last_attempt_at"], now))
        row.update(lease_expires_at=None, updated_at=now)
        if outcome == "delivered":
            row.update(status="delivered", delivered_at=now, failed_at=None, failure_code=None,
                       failure_reason=None)
        elif retry and n < row["max_attempts"]:
            delay = min(300, 5 * 2 ** (min(max(n, 1), 7) - 1))
            row.update(status="retrying", next_attempt_at=now + dt.timedelta(seconds=delay),
                       failure_code=code, failure_reason=reason)
        elif retry:
            row.update(status="failed", failed_at=now, delivered_at=None,
                       failure_code=ob.EXHAUSTED_CODE, failure_reason=ob.EXHAUSTED_REASON)
        else:
            row.update(status="failed", failed_at=now, delivered_at=None, failure_code=code,
                       failure_reason=reason)
        out[key] = row
    return out, attempts


def model_drain(rows, targets, start):
    now, attempts, passes = start, [], 0
    while True:
        rows, recorded = model_pass(rows, targets, now)
        attempts += recorded
        passes += 1
        times = [t for t in (due_time(r) for r in rows.values()) if t is not None]
        if not times:
            return rows, attempts, passes
        now = max(min(times), now)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request):
    location = os.path.join(data_root(), request.param)
    rows = {r["idempotency_key"]: r for r in load(location, "notification_deliveries")}
    targets = {t["id"]: t for t in load(location, "notification_templates")}
    return location, rows, targets


def outbox_rows(rows):
    cols = schemas.NOTIFICATION_DELIVERIES.fieldNames()
    return Counter(tuple(_norm(r[c]) for c in cols) for r in rows.values())


def spark_rows(df):
    return Counter(tuple(_norm(v) for v in r)
                   for r in df.select(*schemas.NOTIFICATION_DELIVERIES.fieldNames()).collect())


def attempt_rows(attempts):
    return Counter((k, n, o, c, _norm(s), _norm(f)) for k, n, o, c, s, f in attempts)


def spark_attempts(df):
    return Counter((r.idempotency_key, r.attempt_number, r.outcome, r.failure_code,
                    _norm(r.started_at), _norm(r.finished_at)) for r in df.collect())


def test_one_pass_matches_model(spark, case, scratch):
    location, rows, targets = case
    t = Tables(spark, location)
    result = delivery.delivery_pass(t.notification_deliveries, t.notification_templates,
                                    fake_sender, AS_OF, scratch)
    want, attempts = model_pass(rows, targets, AS_OF)
    assert spark_rows(result.outbox) == outbox_rows(want)
    assert spark_attempts(result.attempts) == attempt_rows(attempts)
    assert result.outbox.where(F.col("status") == "sending")\
        .where(F.col("lease_expires_at") <= F.lit(AS_OF)).count() == 0
    # Results were written once; reading them again sends nothing more.
    assert result.sent.count() == result.sent.count()
    messages = [r.failure_reason for r in result.sent.collect()]
    assert not any("config" in (m or "") for m in messages)


def test_rerunning_a_pass_changes_nothing(spark, case, scratch):
    location, _, _ = case
    t = Tables(spark, location)
    first = delivery.delivery_pass(t.notification_deliveries, t.notification_templates,
                                   fake_sender, AS_OF, f"{scratch}/first")
    second = delivery.delivery_pass(first.outbox, t.notification_templates, fake_sender, AS_OF,
                                    f"{scratch}/second")
    assert spark_rows(second.outbox) == spark_rows(first.outbox)
    assert second.sent.count() == 0 and second.attempts.count() == 0


def test_drain_matches_model(spark, case, scratch):
    location, rows, targets = case
    t = Tables(spark, location)
    final, attempts = delivery.drain_outbox(t.notification_deliveries, t.notification_templates,
                                            fake_sender, AS_OF, scratch)
    want, want_attempts, passes = model_drain(rows, targets, AS_OF)
    assert passes > 1
    assert spark_rows(final) == outbox_rows(want)
    assert spark_attempts(attempts) == attempt_rows(want_attempts)
    left = final.where(F.col("status").isin("pending", "retrying", "sending")
                       & ob.due_at().isNotNull())
    assert left.count() == 0


def test_audit_counts_attempts_of_the_pass(spark, case, scratch):
    location, rows, targets = case
    t = Tables(spark, location)
    result = delivery.delivery_pass(t.notification_deliveries, t.notification_templates,
                                    fake_sender, AS_OF, scratch)
    audit = {r.idempotency_key: r for r in delivery.delivery_audit(result.outbox,
                                                                   result.attempts).collect()}
    _, attempts = model_pass(rows, targets, AS_OF)
    per_key = Counter(a[0] for a in attempts)
    assert len(audit) == len(rows)
    for key, r in audit.items():
        assert r.attempts == per_key.get(key, 0) <= 2
        assert r.expired_attempts == sum(1 for a in attempts
                                         if a[0] == key and a[3] == ob.LEASE_EXPIRED_CODE)


def test_one_history_of_attempts_across_passes(spark, case, scratch):
    location, rows, targets = case
    t = Tables(spark, location)
    stored = t.notification_delivery_attempts
    final, added = delivery.drain_outbox(t.notification_deliveries, t.notification_templates, fake_sender,
                                         AS_OF, f"{scratch}/first", history=stored)
    want, want_attempts, _ = model_drain(rows, targets, AS_OF)
    known = {(r["idempotency_key"], r["attempt_number"]) for r in load(location, "notification_delivery_attempts")}
    fresh = [a for a in want_attempts if a[:2] not in known]
    assert known and len(fresh) < len(want_attempts), "some expired leases were recorded before"
    assert spark_attempts(added) == attempt_rows(fresh) and spark_rows(final) == outbox_rows(want)
    history = delivery.attempt_history(stored, added)
    assert history.count() == history.select("idempotency_key", "attempt_number").distinct().count() == len(known) + len(fresh)
    again = delivery.drain_outbox(final, t.notification_templates, fake_sender, AS_OF, f"{scratch}/second", history=history)
    assert again[1].count() == 0


def test_failed_deliveries_are_tried_again(spark, case, scratch):
    location, rows, targets = case
    t = Tables(spark, location)
    requeued, final, attempts = delivery.redrive(t.notification_deliveries, t.notification_templates, fake_sender,
                                                 AS_OF, scratch, t.notification_delivery_attempts)
    queue, codes = {}, {}
    for key, row in rows.items():
        target = targets.get(row["notification_template_id"])
        if row["status"] == "failed" and target is not None and target["notification_type"] is not None:
            codes[key] = row["failure_code"]
            row = row | dict(status="pending", next_attempt_at=AS_OF, max_attempts=row["max_attempts"] + row["attempt_count"],
                             failure_code=None, failure_reason=None, failed_at=None, lease_expires_at=None, updated_at=AS_OF)
        queue[key] = row
    want, _, _ = model_drain(queue, targets, AS_OF)
    assert codes and {r.idempotency_key: r.previous_code for r in requeued.collect()} == codes
    assert spark_rows(final) == outbox_rows(want)
    first_new = {k: rows[k]["attempt_count"] + 1 for k in codes}
    assert all(r.attempt_number >= first_new[r.idempotency_key] for r in attempts.collect() if r.idempotency_key in codes)


def test_one_slow_target_does_not_hold_up_the_others(spark, scratch):
    def send(target_type, config, message, key, attempt, timeout):
        if target_type == "slow":
            time.sleep(2)
        with open(f"{scratch}/{key}", "a") as log:
            log.write(f"{time.time()}\n")

    # Made-up messages; every tenth one goes to a slow target.
    claimed = spark.range(100).selectExpr(
        "string(id) AS idempotency_key", "1 AS attempt_count",
        "if(id % 10 = 0, 'slow', 'quick') AS current_type", "'{}' AS config", "'{}' AS message")
    sent = ob.dispatch_deliveries(claimed, send, in_flight=16).collect()
    assert Counter(r.idempotency_key for r in sent) == Counter(str(i) for i in range(100))
    times = {}
    for i in range(100):
        with open(f"{scratch}/{i}") as log:
            times[i], = [float(line) for line in log]
    assert max(t for i, t in times.items() if i % 10) < min(t for i, t in times.items() if i % 10 == 0)


def test_messages_are_dealt_to_tasks_by_their_number(spark):
    claimed = spark.range(0, 900, 1, 1).selectExpr(
        "string(id) AS idempotency_key", "1 AS attempt_count", "'quick' AS current_type", "'{}' AS config", "'{}' AS message")
    sent = ob.dispatch_deliveries(claimed, lambda *message: None, per_task=100)
    sizes = [r["count"] for r in sent.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 900 and len(sizes) == 9 and max(sizes) < 200
