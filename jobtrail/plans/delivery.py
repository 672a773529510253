"""The delivery worker as batch jobs over the whole outbox.

``delivery_pass`` is one pass at a given time: claim the due rows, store them
as ``sending`` before anything is sent, send once through the caller's sender
(results are written once and read back, so no later action sends again),
classify and settle, then write the attempt rows and the new outbox.

``drain_outbox`` repeats passes until nothing is due. Rows do not interact
(a row's fate depends on its own state, its target and its own due time), so
each row is processed at exactly the time of the pass that would have taken
it. The drain therefore runs *rounds*: one Spark job per round processes
every row with a due time at its own pass time, ``max(due_at, as_of)``. The
number of rounds is bounded by the attempts a row can make, not by the number
of distinct due times.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrail import schemas
from jobtrail.functions import as_timestamp
from jobtrail.operators import outbox as ob

CLAIMED = T.StructType(schemas.NOTIFICATION_DELIVERIES.fields + [
    T.StructField("due_at", T.TimestampType()),
    T.StructField("lease_expired", T.BooleanType()),
    T.StructField("pass_at", T.TimestampType()),
])


@dataclass
class PassResult:
    """Tables one pass (or round) wrote, read back from storage."""

    outbox: DataFrame
    attempts: DataFrame
    claimed: DataFrame
    sent: DataFrame
    outcomes: DataFrame


def _write(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    spark = df.sparkSession
    df.select(*schema.fieldNames()).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def claim(due: DataFrame, pass_at: Column, folder: str) -> DataFrame:
    """Claim ``due`` rows at ``pass_at`` and store them, before anything is sent."""
    return _write(ob.begin_attempts(due.withColumn("pass_at", pass_at), F.col("pass_at")),
                  f"{folder}/claimed", CLAIMED)


def unrecorded(attempts: DataFrame, history: DataFrame | None) -> DataFrame:
    """Attempts whose number the stored history does not hold yet for their delivery."""
    if history is None:
        return attempts
    key = [ob.KEY, "attempt_number"]
    return attempts.join(history.select(*key).hint("merge"), key, "left_anti")


def claim_with_history(due: DataFrame, pass_at: Column, folder: str,
                       history: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Store the attempts that ended with their lease, then the claims; returns claims and attempts.

    In this order, a job that stops in between leaves the leases expired, and the next one
    finds the attempts in ``history``.
    """
    attempts = _write(unrecorded(ob.expired_lease_attempts(due, pass_at), history),
                      f"{folder}/attempts", schemas.NOTIFICATION_DELIVERY_ATTEMPTS)
    return claim(due, pass_at, folder), attempts


def _settle(outbox: DataFrame, due: DataFrame, claimed: DataFrame, sent: DataFrame,
            outcomes: DataFrame, folder: str, history: DataFrame | None = None) -> PassResult:
    """Write the attempt rows and the new outbox that follow from stored claims and results.

    Claims without an outcome stay ``sending`` until their lease runs out. Attempts that
    ``history`` holds already are not written again; their deliveries move on all the same.
    """
    now = F.col("pass_at")
    settled = ob.settle_deliveries(claimed, outcomes, now)
    changed = ob.replace_rows(claimed, settled)
    # Attempt history and new outbox are independent jobs, written together.
    with ThreadPoolExecutor(max_workers=2) as pool:
        attempts = pool.submit(
            _write, unrecorded(ob.expired_lease_attempts(due, now)
                               .unionByName(ob.settled_attempts(claimed, outcomes, now)), history),
            f"{folder}/attempts", schemas.NOTIFICATION_DELIVERY_ATTEMPTS)
        new_outbox = pool.submit(_write, ob.replace_rows(outbox, changed), f"{folder}/outbox",
                                 schemas.NOTIFICATION_DELIVERIES)
        return PassResult(new_outbox.result(), attempts.result(), claimed, sent, outcomes)


def run_pass(outbox: DataFrame, targets: DataFrame, sender: ob.Sender, as_of: Column,
             due: DataFrame, folder: str, timeout: float = ob.SEND_TIMEOUT_SECONDS,
             history: DataFrame | None = None) -> PassResult:
    """Claim ``due`` rows at ``as_of``, send, settle; write everything under ``folder``."""
    claimed = claim(due, as_of, folder)
    sending = ob.resolve_targets(claimed.where(F.col("status") == "sending"), targets)
    messages = ob.delivery_messages(sending.where(F.col("available")))
    sent = _write(ob.dispatch_deliveries(messages, sender, timeout), f"{folder}/sent",
                  ob.SEND_RESULT_SCHEMA)
    outcomes = ob.classify_outcomes(sent, sending.where(~F.col("available")))
    return _settle(outbox, due.withColumn("pass_at", as_of), claimed, sent, outcomes, folder, history)


def finish_pass(outbox: DataFrame, shared: DataFrame, targets: DataFrame, folder: str,
                results_stored: bool) -> PassResult:
    """Complete a pass whose worker stopped after storing its claims; nothing is sent.

    Stored send results are settled. Without them, nobody knows what was sent: the claims
    stay ``sending``, and a later pass records the expired leases and tries again.
    ``shared`` holds the rows as they were before the pass.
    """
    spark = shared.sparkSession
    claimed = spark.read.schema(CLAIMED).parquet(f"{folder}/claimed")
    due = shared.join(claimed.select(ob.KEY, "pass_at").hint("merge"), ob.KEY)
    if results_stored:
        sent = spark.read.schema(ob.SEND_RESULT_SCHEMA).parquet(f"{folder}/sent")
        sending = ob.resolve_targets(claimed.where(F.col("status") == "sending"), targets)
        outcomes = ob.classify_outcomes(sent, sending.where(~F.col("available")))
    else:
        sent = _write(spark.createDataFrame([], ob.SEND_RESULT_SCHEMA), f"{folder}/sent",
                      ob.SEND_RESULT_SCHEMA)
        outcomes = ob.classify_outcomes(sent)
    return _settle(outbox, due, claimed, sent, outcomes, folder)


def delivery_pass(outbox: DataFrame, targets: DataFrame, sender: ob.Sender,
                  as_of: dt.datetime | str, folder: str,
                  timeout: float = ob.SEND_TIMEOUT_SECONDS) -> PassResult:
    """One delivery pass over the whole outbox at ``as_of``; tables go under ``folder``."""
    now = as_timestamp(as_of)
    due = ob.due_rows(outbox, now)
    return run_pass(outbox, targets, sender, now, due, folder, timeout)


def drain_outbox(outbox: DataFrame, targets: DataFrame, sender: ob.Sender,
                 as_of: dt.datetime | str, folder: str,
                 timeout: float = ob.SEND_TIMEOUT_SECONDS,
                 history: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Deliver until no row has a due time left; returns the final outbox and all new attempts.

    Attempts are only added where ``history``, the stored ones, has none of that number.

    Only rows with a due time take part in the rounds; delivered, failed and
    unscheduled rows are set aside once and merged back at the end, so a round
    costs the size of the active set, not of the whole outbox. Round ``r``
    writes its active rows and attempts under ``folder/round=r``; the next
    round reads them back, which also cuts the lineage. The final outbox is
    written to ``folder/outbox``.
    """
    start = as_timestamp(as_of)
    spark = outbox.sparkSession
    scheduled = ob.due_at().isNotNull()
    settled = outbox.where(~scheduled)
    active = _write(outbox.where(scheduled), f"{folder}/active",
                    schemas.NOTIFICATION_DELIVERIES)
    attempts = spark.createDataFrame([], schemas.NOTIFICATION_DELIVERY_ATTEMPTS)
    rounds = 0
    while not active.isEmpty():
        due = active.withColumn("due_at", ob.due_at())
        result = run_pass(active, targets, sender, F.greatest(F.col("due_at"), start), due,
                          f"{folder}/round={rounds}", timeout, history)
        settled = settled.unionByName(result.outbox.where(~scheduled))
        active = result.outbox.where(scheduled)
        attempts = attempts.unionByName(result.attempts)
        rounds += 1
    return _write(settled, f"{folder}/outbox", schemas.NOTIFICATION_DELIVERIES), attempts


def attempt_history(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Stored attempts, copies once, and the ones that a drain ``added``."""
    return (stored.distinct().withColumn("added", F.lit(False))
            .unionByName(added.withColumn("added", F.lit(True))))


def redrive(outbox: DataFrame, targets: DataFrame, sender: ob.Sender, as_of: dt.datetime | str,
            folder: str, history: DataFrame | None = None,
            timeout: float = ob.SEND_TIMEOUT_SECONDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Put failed deliveries with a usable target back into the outbox, and drain it.

    The requeued rows are stored before anything is sent. Returns them with their
    ``previous_code``, the final outbox and the new attempts.
    """
    schema = T.StructType([*schemas.NOTIFICATION_DELIVERIES.fields, T.StructField("previous_code", T.StringType())])
    requeued = _write(ob.requeue_failed(outbox, targets, as_of), f"{folder}/requeued", schema)
    final, attempts = drain_outbox(ob.replace_rows(outbox, requeued), targets, sender, as_of, folder,
                                   timeout, history)
    return requeued, final, attempts


def delivery_audit(outbox_after: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per outbox row after a pass: status, attempts recorded, delivered and expired ones."""
    counts = attempts.groupBy(ob.KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == "delivered").alias("delivered_attempts"),
        F.count_if(F.col("failure_code") == ob.LEASE_EXPIRED_CODE).alias("expired_attempts"))
    return (outbox_after.select(ob.KEY, "status").join(counts, ob.KEY, "left")
            .select(ob.KEY, "status",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("attempts", "delivered_attempts", "expired_attempts")]))

