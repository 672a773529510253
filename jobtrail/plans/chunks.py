"""The log-chunk index job: validate the chunk feed and append first-arrival pointers.

The index is an append table of a ``BatchStore``; a batch adds only the keys
no committed batch holds, so replays and re-uploads add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtrail import schemas
from jobtrail.operators import ingest
from jobtrail.plans.store import BatchStore
from jobtrail.sources.feeds import split_valid

CHUNK_TABLES = {"chunk_index": schemas.JOB_OUTPUT_CHUNKS, "quarantine": schemas.QUARANTINE}


def chunk_store(spark: SparkSession, root: str) -> BatchStore:
    return BatchStore(spark, root, CHUNK_TABLES)


def index_batch(store: BatchStore, feed: DataFrame, batch: int) -> bool:
    """Index raw chunk-feed rows as batch ``batch``; False if it was committed before."""
    if store.is_committed(batch):
        return False
    valid, quarantined = split_valid(feed)
    previous = store.last_committed()
    seen = (store.read_appended("chunk_index", previous).select("execution_run_id", "seq")
            if previous is not None else None)
    store.write("chunk_index", batch, ingest.log_chunk_index(valid, seen))
    store.write("quarantine", batch, quarantined)
    store.commit(batch)
    return True


def next_batch(store: BatchStore) -> int:
    last = store.last_committed()
    return 0 if last is None else last + 1
