"""Batch-versioned tables under one folder, committed all together or not at all.

Every batch ``N`` writes each of its tables to ``<root>/<table>/batch=N`` and
then a marker ``<root>/_commits/batch=N``. Readers use only batches up to the
last marker, so a batch that failed halfway is invisible; replaying it
overwrites its own unfinished folders. Two kinds of table are kept:

* append tables (ledger, transitions, quarantine, outbox additions): the
  union of all committed batches;
* snapshot tables (run state, job status, host summaries, held-back events):
  the copy written by the last committed batch.

Paths may be on any Hadoop file system the cluster shares.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMITS = "_commits"


class BatchStore:
    """Committed batches of a set of tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas

    # File-system helpers -----------------------------------------------------

    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _hadoop(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def committed_batches(self) -> list[int]:
        fs, path = self._hadoop(self._path(COMMITS))
        if not fs.exists(path):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch="))

    def last_committed(self) -> int | None:
        batches = self.committed_batches()
        return batches[-1] if batches else None

    def is_committed(self, batch: int) -> bool:
        fs, path = self._hadoop(self._path(COMMITS, f"batch={batch}"))
        return bool(fs.exists(path))

    def commit(self, batch: int, facts: dict | None = None) -> None:
        """Publish batch ``batch``: from now on readers see all of its tables.

        ``facts`` about the batch are kept in its marker, as one JSON object.
        """
        fs, path = self._hadoop(self._path(COMMITS, f"batch={batch}"))
        marker = fs.create(path, True)
        marker.write(json.dumps({"batch_id": batch, **(facts or {})}).encode())
        marker.close()

    def facts(self, schema: T.StructType) -> DataFrame:
        """What the markers of all committed batches say, one row per batch."""
        if not self.committed_batches():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).json(self._path(COMMITS))

    # Reading and writing -----------------------------------------------------

    def write(self, name: str, batch: int, df: DataFrame, by: str | None = None) -> DataFrame:
        """Write one table of a batch (replacing an unfinished earlier try) and read it back.

        With ``by``, each value of that column gets a folder, so that readers can skip the others.
        """
        path = self._path(name, f"batch={batch}")
        writer = df.select(*self.schemas[name].fieldNames()).write.mode("overwrite")
        (writer.partitionBy(by) if by else writer).parquet(path)
        return self.spark.read.schema(self.schemas[name]).parquet(path)

    def write_batch(self, batch: int, tables: dict[str, DataFrame]) -> bool:
        """Write ``tables`` as one batch and commit it; False if it was committed before.

        The tables are independent Spark jobs, submitted together.
        """
        if self.is_committed(batch):
            return False
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            for done in [pool.submit(self.write, name, batch, df) for name, df in tables.items()]:
                done.result()
        self.commit(batch)
        return True

    def empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schemas[name])

    def exists(self, *parts: str) -> bool:
        """Whether there is a file or folder of that name under the store's root."""
        fs, path = self._hadoop(self._path(*parts))
        return bool(fs.exists(path))

    def read_snapshot(self, name: str, batch: int | None = None) -> DataFrame | None:
        """The copy of ``name`` written by ``batch`` (default: the last committed), or None."""
        batch = self.last_committed() if batch is None else batch
        if batch is None or not self.exists(name, f"batch={batch}"):
            return None
        return self.spark.read.schema(self.schemas[name]).parquet(
            self._path(name, f"batch={batch}"))

    def read_appended(self, name: str, upto: int | None = None) -> DataFrame:
        """All committed batches of an append table, up to ``upto`` (default: all committed)."""
        batches = [b for b in self.committed_batches() if upto is None or b <= upto]
        paths = [self._path(name, f"batch={b}") for b in batches if self.exists(name, f"batch={b}")]
        if not paths:
            return self.empty(name)
        return (self.spark.read.schema(self.schemas[name]).option("basePath", self._path(name))
                .parquet(*paths).select(*self.schemas[name].fieldNames()))


def overlay(stored: DataFrame | None, source: DataFrame, key: str | list[str] = "id") -> DataFrame:
    """Rows of ``stored`` in place of the source's rows of the same key, plus the
    source's rows it does not hold (for example newly registered runs).

    Both grow with the feed, so their keys are joined by a shuffle and never pass
    through the driver.
    """
    if stored is None:
        return source
    keys = [key] if isinstance(key, str) else list(key)
    stored = stored.select(*source.columns)
    return stored.unionByName(source.join(stored.select(*keys).hint("merge"), keys, "left_anti"))

