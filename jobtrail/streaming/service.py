"""The service: event projection stream, chunk index stream and delivery worker at once.

The two streams run as separate streaming queries with their own checkpoints. The
delivery worker runs passes over the shared outbox while they run. Once they have
consumed what is available, it goes on until nothing is due any more, each row at its
own due time, so that retries happen too.

Everything is stored under one output folder, which belongs to one service at a time. A
service that starts on the folder of an earlier one goes on where that one stopped: the
streams after their last committed batch, the worker after its last finished pass.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail import schemas
from jobtrail.functions import as_timestamp
from jobtrail.operators import outbox as ob
from jobtrail.operators import reports
from jobtrail.plans import delivery
from jobtrail.plans.projection import DEFAULT_AS_OF, ProjectionOutput, projection_store
from jobtrail.plans.store import BatchStore, overlay
from jobtrail.session import scratch_folder
from jobtrail.sources.tables import Tables
from jobtrail.streaming.projection import start_chunk_index, start_event_projection

IDLE_SECONDS = 1.0


class DeliveryWorker:
    """Delivery passes over the shared outbox, each stored under ``root/pass=N``.

    A pass stores the rows that it delivered and those that earlier passes left scheduled. Rows
    without a due time never change again and stay where they are, so a pass costs what
    is still under way, not all that was ever sent. Stored rows take the place of the shared
    outbox's rows of the same key.
    """

    def __init__(self, spark: SparkSession, location: str, output: str):
        self.spark = spark
        self.root = f"{output}/delivery"
        self.passes = BatchStore(spark, self.root, {})
        self.tables = Tables(spark, location)
        self.projection = ProjectionOutput(projection_store(spark, f"{output}/projection"),
                                           self.tables)
        last = self.passes.last_committed()
        self.next = 0 if last is None else last + 1
        self.scheduled = (spark.createDataFrame([], schemas.NOTIFICATION_DELIVERIES) if last is None
                          else self._read(last, "outbox", schemas.NOTIFICATION_DELIVERIES).where(ob.due_at().isNotNull()))
        if self.passes.exists(f"pass={self.next}", "claimed", "_SUCCESS"):
            results = self.passes.exists(f"pass={self.next}", "sent", "_SUCCESS")
            self._finished(delivery.finish_pass(self.scheduled, self.outbox(),
                                                self.tables.notification_templates,
                                                self._folder(), results))

    def _folder(self) -> str:
        return f"{self.root}/pass={self.next}"

    def _read(self, number: int, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/pass={number}/{name}")

    def _finished(self, result: delivery.PassResult) -> None:
        self.passes.commit(self.next)
        self.scheduled = result.outbox.where(ob.due_at().isNotNull())
        self.next += 1

    def outbox(self) -> DataFrame:
        """The whole outbox as it stands now."""
        finished = self._history("outbox", schemas.NOTIFICATION_DELIVERIES).where(ob.due_at().isNull())
        return overlay(finished.unionByName(self.scheduled), self.projection.outbox(), key=ob.KEY)

    def _history(self, name: str, schema) -> DataFrame:
        paths = [f"{self.root}/pass={n}/{name}" for n in self.passes.committed_batches()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def attempts(self) -> DataFrame:
        """The attempt rows of all finished passes."""
        return self._history("attempts", schemas.NOTIFICATION_DELIVERY_ATTEMPTS)

    def sent(self) -> DataFrame:
        """One row per message that was sent, of all finished passes."""
        return self._history("sent", ob.SEND_RESULT_SCHEMA)

    def claim(self, as_of: dt.datetime | str) -> DataFrame:
        """Store the claims of the next pass at ``as_of``, without sending."""
        return delivery.claim(ob.due_rows(self.outbox(), as_of), as_timestamp(as_of), self._folder())

    def run_pass(self, due: DataFrame, pass_at: Column, sender: ob.Sender, timeout: float) -> bool:
        """Deliver ``due`` rows at ``pass_at``; false if there are none."""
        if due.isEmpty():
            return False
        self._finished(delivery.run_pass(self.scheduled, self.tables.notification_templates, sender,
                                         pass_at, due, self._folder(), timeout))
        return True


def run_service(spark: SparkSession, location: str, sender: ob.Sender,
                output: str | None = None, as_of: dt.datetime | str = DEFAULT_AS_OF,
                timeout: float = ob.SEND_TIMEOUT_SECONDS,
                deliver_from: dt.datetime | str | None = None,
                event_feed: str | None = None, chunk_feed: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Run both streams and the delivery worker over ``location``; tables go under ``output``.

    New deliveries are enqueued at ``as_of``; the first delivery pass runs at
    ``deliver_from`` (default: ``as_of``). The feeds are read from ``event_feed`` and
    ``chunk_feed`` where given, ``max_files_per_trigger`` files at a time (default: by size, see
    ``intake``); files that were written together are not in order of arrival among themselves,
    so they must be read together. Returns the outbox counts per target and status at the end.
    """
    output = output or scratch_folder(spark, "service")
    start = as_timestamp(deliver_from or as_of)
    events = start_event_projection(spark, location, f"{output}/projection", as_of, event_feed,
                                    max_files_per_trigger=max_files_per_trigger)
    chunks = start_chunk_index(spark, location, f"{output}/chunks", chunk_feed,
                               max_files_per_trigger=max_files_per_trigger)
    worker = DeliveryWorker(spark, location, output)
    while events.isActive or chunks.isActive:
        if not worker.run_pass(ob.due_rows(worker.outbox(), start), start, sender, timeout):
            time.sleep(IDLE_SECONDS)
    events.awaitTermination()
    chunks.awaitTermination()
    # The first pass takes all scheduled rows; from then on the worker holds those that are left.
    left = worker.outbox().where(ob.due_at().isNotNull())
    while worker.run_pass(left.withColumn("due_at", ob.due_at()), F.greatest(F.col("due_at"), start), sender, timeout):
        left = worker.scheduled
    return reports.outbox_status_counts(worker.outbox())
