"""Intermediate tables and bounded samples shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from jobtrail.session import scratch_folder

TEXTS_PER_BATCH = 1000
BROADCAST_ROWS = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def hand_over_few_texts(spark: SparkSession) -> None:
    """Let the session pass at most ``TEXTS_PER_BATCH`` rows at a time to Python workers, as
    texts can be long. Plans read the setting when they run, so it stays; a lower one is kept."""
    rows = int(spark.conf.get(_BATCH_SETTING))
    if not 0 < rows <= TEXTS_PER_BATCH:
        spark.conf.set(_BATCH_SETTING, str(TEXTS_PER_BATCH))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared checkpoint folder and read
    it back, so that later steps start from files that outlive a lost executor."""
    spark = df.sparkSession
    folder = scratch_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def if_few(rows: DataFrame) -> DataFrame:
    """A stored table of narrow rows, to be broadcast if a count finds at most ``BROADCAST_ROWS``.

    Texts that are joined to it then stay where they are. Beyond that, Spark shuffles both sides.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def labelled_ids(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` ids of each label, chosen by a hash of the id.

    ``rows`` holds ``doc_id`` and ``label``. The result has a proven bound, labels times
    ``per_label``, so it may be broadcast.
    """
    order = W.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    return (rows.select("doc_id", label).withColumn("place", F.row_number().over(order))
            .filter(F.col("place") <= per_label).drop("place"))
