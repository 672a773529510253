"""Stored tables, read as they are with their explicit schemas.

A location holds one ``<name>.parquet`` file or folder per table. Reading is
lazy, so a job pays only for the tables and columns its plan touches, and the
Parquet scan receives the pushed filters and the pruned column list.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from jobtrail import schemas


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One stored table, typed by its schema; nothing is filtered or renamed."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(location, name))


class Tables:
    """The tables of one location, each read on first use and then reused.

    Every attribute is a plain lazy DataFrame; re-creating a ``Tables`` re-reads
    the files, which is how a streaming job sees edits between micro-batches.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name)

    @cached_property
    def job_event_feed(self) -> DataFrame:
        return self._read("job_event_feed")

    @cached_property
    def log_chunk_feed(self) -> DataFrame:
        return self._read("log_chunk_feed")

    @cached_property
    def execution_runs(self) -> DataFrame:
        return self._read("execution_runs")

    @cached_property
    def unified_jobs(self) -> DataFrame:
        return self._read("unified_jobs")

    @cached_property
    def job_templates(self) -> DataFrame:
        return self._read("job_templates")

    @cached_property
    def hosts(self) -> DataFrame:
        return self._read("hosts")

    @cached_property
    def inventories(self) -> DataFrame:
        return self._read("inventories")

    @cached_property
    def inventory_sources(self) -> DataFrame:
        return self._read("inventory_sources")

    @cached_property
    def organizations(self) -> DataFrame:
        return self._read("organizations")

    @cached_property
    def notification_templates(self) -> DataFrame:
        return self._read("notification_templates")

    @cached_property
    def notification_policies(self) -> DataFrame:
        return self._read("notification_policies")

    @cached_property
    def notification_deliveries(self) -> DataFrame:
        return self._read("notification_deliveries")

    @cached_property
    def notification_delivery_attempts(self) -> DataFrame:
        return self._read("notification_delivery_attempts")
