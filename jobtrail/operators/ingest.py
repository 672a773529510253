"""Ingest operators: resolve runs, hold back unknown runs, deduplicate, enrich.

Inputs are valid feed rows (see ``jobtrail.sources.feeds``). Every operator
is a set-based DataFrame transformation; none collects rows to the driver.

Deduplication rule: for each ``(execution_run_id, seq)`` the row with the
least ``arrival`` wins, with no time limit. Rows equal in ``arrival`` are
identical copies, so any of them may stand for the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EVENT_KEY = ["execution_run_id", "seq"]

# Parts into which the events of one host name are split when hosts are looked up.
HOST_SALTS = 8

# Unknown runs that are broadcast at most (a few megabytes of ids).
FEW_RUNS = 100_000


def _run_jobs(runs: DataFrame) -> DataFrame:
    return runs.select(F.col("id").alias("execution_run_id"), "unified_job_id")


def resolve_job(events: DataFrame, runs: DataFrame, jobs: DataFrame | None = None) -> DataFrame:
    """Events of known runs, with the job id stored for the run.

    The client-supplied ``unified_job_id`` is replaced. With ``jobs``, the
    job's ``unified_job_template_id`` is attached in the same join: runs are
    joined to jobs first (one row per run), so the event stream is shuffled
    once, by run, rather than again by job. The run table grows with volume,
    so it is never broadcast, which would take it through the driver; the join
    hashes the run side, so that the events need no sort.
    """
    per_run = _run_jobs(runs)
    if jobs is not None:
        per_run = per_run.join(
            jobs.select(F.col("id").alias("unified_job_id"), "unified_job_template_id").hint("merge"),
            "unified_job_id", "left")
    return events.drop("unified_job_id").join(per_run.hint("shuffle_hash"), "execution_run_id", "inner")


def unresolved_events(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Events whose run is not registered: held back for a later retry, never marked seen.

    The unknown runs are found first and counted. Up to ``FEW_RUNS`` of them are broadcast, so
    that whole events stay where they are; beyond that, events are shuffled by run.
    """
    unknown = events.select("execution_run_id").distinct().join(
        runs.select(F.col("id").alias("execution_run_id")).hint("merge"), "execution_run_id", "left_anti")
    few = unknown.limit(FEW_RUNS + 1).count() <= FEW_RUNS
    return events.join(unknown.hint("broadcast" if few else "shuffle_hash"), "execution_run_id", "left_semi")


def first_arrivals(rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """The least-``arrival`` row of every key.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a key repeated millions of times ships one row per map task.
    """
    key = key or EVENT_KEY
    first = Window.partitionBy(*key).orderBy(F.col("arrival").asc())
    return (rows.withColumn("_first", F.row_number().over(first))
            .where(F.col("_first") == 1).drop("_first"))


def drop_seen(rows: DataFrame, seen_keys: DataFrame | None, key: list[str] | None = None) -> DataFrame:
    """Rows whose key is not among ``seen_keys`` (the stored ledger or index)."""
    if seen_keys is None:
        return rows
    key = key or EVENT_KEY
    return rows.join(seen_keys.select(*key).hint("merge"), key, "left_anti")


def dedup_events(events: DataFrame, seen_keys: DataFrame | None = None) -> DataFrame:
    """New events: the first arrival of each (run, seq) not projected before."""
    return first_arrivals(drop_seen(events, seen_keys))


def whole_events(events: DataFrame, found: DataFrame) -> DataFrame:
    """The new events ``found`` with all columns of ``events``.

    ``found`` holds new events without their texts, and what was looked up for them. Lookups by
    run, job or host move only such narrow rows; the texts are shuffled once, by event key and
    arrival. The join hashes the narrow rows, so texts need no sort before that shuffle, and
    later arrivals are gone before copies of equal arrival are told apart.
    """
    place = [*EVENT_KEY, "arrival"]
    added = [c for c in found.columns if c == "unified_job_id" or c not in events.columns]
    return first_arrivals(events.drop("unified_job_id").join(
        found.select(*place, *added).hint("shuffle_hash"), place), place)


def event_payload(events: DataFrame) -> DataFrame:
    """Sets ``event_data`` to the stored payload: the diagnostic when present,
    else the event's own data, else the JSON text ``null``. Texts pass unchanged."""
    return events.withColumn(
        "event_data", F.coalesce(F.col("diagnostic"), F.col("event_data"), F.lit("null")))


def template_inventories(job_templates: DataFrame) -> DataFrame:
    """``unified_job_template_id -> inventories``: the ids of its templates' inventories, sorted."""
    return (job_templates
            .where(F.col("unified_job_template_id").isNotNull() & F.col("inventory_id").isNotNull())
            .groupBy("unified_job_template_id")
            .agg(F.array_sort(F.collect_set("inventory_id")).alias("inventories")))


def host_lookup(job_templates: DataFrame, hosts: DataFrame) -> DataFrame:
    """``(inventories, name) -> host_id`` for the inventories that templates use together.

    Many templates share an inventory, and its hosts are listed once for all of them.
    Duplicate names resolve to the lowest host id, so the lookup never multiplies events.
    """
    together = template_inventories(job_templates).select("inventories").distinct()
    return (together.select("inventories", F.explode("inventories").alias("inventory_id"))
            .join(hosts.select("inventory_id", "name", F.col("id").alias("host_id")), "inventory_id")
            .groupBy("inventories", "name")
            .agg(F.min("host_id").alias("host_id")))


def resolve_host(events: DataFrame, jobs: DataFrame, job_templates: DataFrame,
                 hosts: DataFrame) -> DataFrame:
    """Adds ``host_id``: the host of the job's inventory named exactly ``host``.

    Null when the name is null or empty, the job or its template is missing,
    the template has no inventory, or no host has that name. Uses the events'
    ``unified_job_template_id`` when present (see ``resolve_job``), else adds
    it from ``jobs``.

    Events with one host name, or with none, may be most of the feed. They are dealt over
    ``HOST_SALTS`` parts by ``seq``, and each part gets a copy of the lookup.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(HOST_SALTS - 1)))
    lookup = host_lookup(job_templates, hosts).withColumn("_part", salts)
    with_template = events
    if "unified_job_template_id" not in events.columns:
        job_template = jobs.select(F.col("id").alias("unified_job_id"), "unified_job_template_id")
        with_template = events.join(job_template, "unified_job_id", "left")
    placed = with_template.join(template_inventories(job_templates), "unified_job_template_id", "left")
    named = F.col("host").isNotNull() & (F.col("host") != F.lit(""))
    part = F.pmod(F.hash(placed["seq"]), F.lit(HOST_SALTS))
    cond = ((placed["inventories"] == lookup["inventories"])
            & (placed["host"] == lookup["name"]) & (part == lookup["_part"]) & named)
    return placed.join(lookup, cond, "left").select(*[placed[c] for c in with_template.columns], "host_id")


def event_ledger(enriched: DataFrame) -> DataFrame:
    """The ten ledger columns of enriched new events (job, payload and host resolved)."""
    return enriched.select(
        "unified_job_id", "execution_run_id", "seq", "event_type", "host_id", "task_name",
        "play_name", "event_data", "stdout_snippet", F.col("timestamp").alias("created_at"))


def log_chunk_index(chunks: DataFrame, indexed_keys: DataFrame | None = None) -> DataFrame:
    """First-arrival pointer per (run, seq) not yet indexed; re-uploads change nothing.

    Chunks need no run lookup, and log bytes are never read.
    """
    first = first_arrivals(drop_seen(chunks, indexed_keys))
    return first.select("execution_run_id", "seq", "storage_key", "byte_length",
                        F.col("timestamp").alias("created_at"))
