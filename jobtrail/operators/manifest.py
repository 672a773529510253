"""Where each indexed log chunk lies within its run's log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN = "execution_run_id"


def log_manifest(index: DataFrame) -> DataFrame:
    """Byte range of every chunk in the log that its run's chunks form in order of ``seq``.

    ``start_byte`` is the length of all chunks before, null if one of them has no length;
    missing chunks add no bytes. ``follows_gap`` tells that the chunk before is missing.

    Lengths are added up in two levels. Chunks are range-partitioned by run and ``seq``
    and summed within each range; what a run has in earlier ranges is added afterwards. So a
    run of any length is spread over many tasks. Only the first run of a range can have
    begun earlier, so there are no more such rows than ranges, and they may be broadcast.
    """
    # Stored, as both levels must see the same ranges.
    ranged = (index.select(RUN, "seq", "storage_key", "byte_length").repartitionByRange(RUN, "seq")
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    totals = ranged.groupBy("_part", RUN).agg(
        F.coalesce(F.sum("byte_length"), F.lit(0)).alias("bytes"),
        F.count_if(F.col("byte_length").isNull()).alias("unknown"), F.max("seq").alias("last"))
    earlier = Window.partitionBy(RUN).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        "_part", RUN, F.sum("bytes").over(earlier).alias("_bytes"), F.sum("unknown").over(earlier).alias("_unknown"),
        F.max("last").over(earlier).alias("_last")).where(F.col("_last").isNotNull())
    inside = Window.partitionBy("_part", RUN).orderBy("seq")
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    rows = (ranged.withColumn("_sum", F.coalesce(F.sum("byte_length").over(before), F.lit(0)))
            .withColumn("_nulls", F.coalesce(F.sum(F.col("byte_length").isNull().cast("int")).over(before), F.lit(0)))
            .withColumn("_previous", F.lag("seq").over(inside))
            .join(F.broadcast(carried), ["_part", RUN], "left"))
    start = F.when(F.col("_nulls") + F.coalesce("_unknown", F.lit(0)) == 0, F.col("_sum") + F.coalesce("_bytes", F.lit(0)))
    previous = F.coalesce("_previous", "_last")
    return rows.select(RUN, "seq", "storage_key", start.alias("start_byte"), (start + F.col("byte_length")).alias("end_byte"),
                       F.coalesce(previous < F.col("seq") - 1, F.lit(False)).alias("follows_gap"))
