"""The job-event and log-chunk feeds: typed reads, validation and quarantine.

Both feeds are at-least-once broker streams. A row can be projected only when
its run id is a UUID and its ``seq`` is known; every other row goes to a
quarantine table with a reason, so that nothing is lost silently. Valid rows
keep all values as given, except that the run id is lower-cased, which makes
the letter case of an id irrelevant everywhere downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobtrail import schemas
from jobtrail.functions import is_uuid

FEED_FORMATS = ("parquet", "json")


def read_feed(spark: SparkSession, path: str | list[str], schema: StructType,
              fmt: str = "parquet", streaming: bool = False,
              options: dict[str, str] | None = None) -> DataFrame:
    """Read a feed with its explicit schema, as a batch or as a stream.

    ``fmt`` is ``parquet`` or ``json`` (one JSON object per line). A stream
    over a folder picks up new files as they land; ``options`` go to the
    reader (for a stream, for example ``maxFilesPerTrigger``).
    """
    if fmt not in FEED_FORMATS:
        raise ValueError(f"unsupported feed format {fmt!r}; use one of {FEED_FORMATS}")
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(schema).options(**(options or {}))
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    return reader.format(fmt).load(path)


def invalid_reason(run_id: Column, seq: Column) -> Column:
    """Why a row with this run id and ``seq`` cannot be projected; null when it can."""
    return (F.when(~is_uuid(run_id), F.lit("bad_run_id"))
            .when(seq.isNull(), F.lit("null_seq")))


def split_valid(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a feed into valid rows (run id lower-cased) and quarantined rows.

    Both halves are narrow projections of the same scan, so splitting adds no
    shuffle. Together they hold every feed row exactly once.
    """
    reason = invalid_reason(F.col("execution_run_id"), F.col("seq"))
    valid = (feed.where(reason.isNull())
             .withColumn("execution_run_id", F.lower("execution_run_id")))
    quarantined = (feed.where(reason.isNotNull())
                   .select("arrival", "execution_run_id", "seq", reason.alias("reason")))
    return valid, quarantined


def read_job_events(spark: SparkSession, path: str, fmt: str = "parquet",
                    streaming: bool = False, options: dict[str, str] | None = None) -> DataFrame:
    """Valid job-event feed rows, with canonical lower-case run ids."""
    feed = read_feed(spark, path, schemas.JOB_EVENT_FEED, fmt, streaming, options)
    return split_valid(feed)[0]


def validate_event_feed(spark: SparkSession, path: str, fmt: str = "parquet",
                        streaming: bool = False,
                        options: dict[str, str] | None = None) -> DataFrame:
    """Job-event feed rows that cannot be projected, with their reason."""
    feed = read_feed(spark, path, schemas.JOB_EVENT_FEED, fmt, streaming, options)
    return split_valid(feed)[1]


def read_log_chunks(spark: SparkSession, path: str, fmt: str = "parquet",
                    streaming: bool = False, options: dict[str, str] | None = None) -> DataFrame:
    """Valid log-chunk feed rows, with canonical lower-case run ids."""
    feed = read_feed(spark, path, schemas.LOG_CHUNK_FEED, fmt, streaming, options)
    return split_valid(feed)[0]


def validate_log_chunks(spark: SparkSession, path: str, fmt: str = "parquet",
                        streaming: bool = False,
                        options: dict[str, str] | None = None) -> DataFrame:
    """Log-chunk feed rows that cannot be indexed, with their reason."""
    feed = read_feed(spark, path, schemas.LOG_CHUNK_FEED, fmt, streaming, options)
    return split_valid(feed)[1]
