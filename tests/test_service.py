"""A service that stops and starts again loses no notification and repeats none."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobtrail.operators import outbox as ob
from jobtrail.plans.projection import DEFAULT_AS_OF
from jobtrail.streaming.service import DeliveryWorker, run_service
from tests.test_delivery import fake_sender


def test_restart_after_claims(spark, sf001, scratch):
    claimed = DeliveryWorker(spark, sf001, scratch).claim(DEFAULT_AS_OF)
    waiting = {r[0] for r in claimed.where("status = 'sending'").select(ob.KEY).collect()}
    assert waiting

    run_service(spark, sf001, fake_sender, scratch).collect()
    worker = DeliveryWorker(spark, sf001, scratch)
    assert worker.outbox().where(ob.due_at().isNotNull()).isEmpty()
    attempts = worker.attempts()
    assert attempts.groupBy(ob.KEY, "attempt_number").count().where("count > 1").isEmpty()
    lost = attempts.where((F.col("failure_code") == ob.LEASE_EXPIRED_CODE)
                          & (F.col("started_at") == F.lit(DEFAULT_AS_OF).cast("timestamp")))
    assert {r[0] for r in lost.select(ob.KEY).collect()} == waiting
    delivered = attempts.where("outcome = 'delivered'").groupBy(ob.KEY).count()
    assert delivered.where("count > 1").isEmpty() and not delivered.isEmpty()

    # A finished delivery is stored by one pass only.
    stored = [spark.read.parquet(f"{scratch}/delivery/pass={n}/outbox") for n in range(worker.next)]
    finished = [{r[0] for r in rows.where(ob.due_at().isNull()).select(ob.KEY).collect()} for rows in stored]
    assert len(finished) > 1 and sum(map(len, finished)) == len(set().union(*finished))

    before, passes = worker.sent().count(), worker.next
    run_service(spark, sf001, fake_sender, scratch).collect()
    again = DeliveryWorker(spark, sf001, scratch)
    assert (again.sent().count(), again.next) == (before, passes)


def test_stored_results_are_settled_not_sent_again(spark, sf001, scratch):
    worker = DeliveryWorker(spark, sf001, scratch)
    claimed = worker.claim(DEFAULT_AS_OF).where("status = 'sending'")
    # Made-up results: every message arrived, and the worker stopped before it noted that.
    (claimed.select(ob.KEY, F.col("attempt_count").alias("attempt_number"), F.lit("none").alias("error_kind"),
                    F.lit(None).cast("string").alias("failure_code"), F.lit(None).cast("string").alias("failure_reason"),
                    F.lit(None).cast("boolean").alias("retryable"))
     .write.parquet(f"{scratch}/delivery/pass=0/sent"))
    resumed = DeliveryWorker(spark, sf001, scratch)
    assert resumed.next == 1
    after = resumed.outbox().join(claimed.select(ob.KEY), ob.KEY)
    assert after.where("status = 'sending'").isEmpty()
    assert not after.where("status = 'delivered'").isEmpty()
