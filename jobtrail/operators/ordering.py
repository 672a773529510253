"""A dense global position over a total order, computed without a single-task sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ``order`` (a total order).

    Rows are range-partitioned on the order and numbered inside each range;
    each range's offset is the row count of all earlier ranges, a table of one
    row per partition that is broadcast back. The ranged rows are checkpointed
    to the shared checkpoint folder, so both uses see the same partitioning.
    """
    ranged = (df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                           .alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("bigint"))
            .drop("_part", "_local", "_offset"))
