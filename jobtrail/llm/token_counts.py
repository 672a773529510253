"""Count the tokens of every document in flat token files.

A token file is nothing but token ids of a fixed width, with a separator id after each
document; it has no index. Files are cut into blocks of equal length. Each block is
searched for separators in one array operation, and a running maximum and sum over the
blocks of a file carry the last separator and the number of documents before it across
block borders. So a file of any length is read by many tasks at once.

Two separators in a row enclose a document without tokens. Tokens after the last
separator count as a last document. An empty file has no documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def token_file_blocks(spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path``, ``begin`` and ``length`` (bytes) of every block of the files in ``folder``."""
    files = spark.read.format("binaryFile").load(folder).select("path", F.col("length").alias("size"))
    begins = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(block_bytes).cast("long")))
    blocks = files.filter("size > 0").select("path", "size", begins.alias("begin"))
    return blocks.select("path", "begin", F.least(F.lit(block_bytes), F.col("size") - F.col("begin")).cast("long").alias("length"))


def document_token_counts(spark: SparkSession, folder: str, separator: int, width: int = 2,
                          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path``, ``document`` (its number in the file), ``begin`` (first token) and ``n_tokens``.

    ``width`` is the number of bytes of a token id; ids are little-endian and unsigned.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, begin, length in zip(*(batch.column(c).to_pylist() for c in ("path", "begin", "length"))):
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    tokens = np.frombuffer(file.read_at(length, begin), f"<u{width}")
                ends = np.flatnonzero(tokens == separator) + begin // width
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([begin]), pa.array([begin // width + len(tokens)]), pa.ListArray.from_arrays([0, len(ends)], pa.array(ends, pa.int64()))],
                    ["path", "begin", "upto", "ends"])

    blocks = token_file_blocks(spark, folder, block_bytes - block_bytes % width)
    found = (blocks.repartition("path", "begin").mapInArrow(scan, "path string, begin long, upto long, ends array<long>"))
    earlier = W.partitionBy("path").orderBy("begin").rowsBetween(W.unboundedPreceding, -1)
    last_block = F.lead("begin").over(W.partitionBy("path").orderBy("begin")).isNull()
    last_end = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    stitched = found.select(
        "path", "ends", F.coalesce(F.max(last_end).over(earlier) + 1, F.lit(0)).alias("open"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("before"), F.when(last_block, F.col("upto")).alias("upto"))
    # What follows the last separator of a file is a document too, if it has any token.
    left = F.col("upto") > F.coalesce(last_end + 1, F.col("open"))
    ends = F.when(left, F.concat("ends", F.array("upto"))).otherwise(F.col("ends"))
    rows = stitched.withColumn("ends", ends).withColumn("begins", F.concat(F.array("open"), F.transform("ends", lambda e: e + 1)))
    return (rows.select("path", "before", "begins", F.posexplode("ends").alias("i", "end"))
            .select("path", (F.col("before") + F.col("i")).alias("document"), F.element_at("begins", F.col("i") + 1).alias("begin"),
                    (F.col("end") - F.element_at("begins", F.col("i") + 1)).alias("n_tokens")))
