"""A hot run holding a third of the feed and a key copied thousands of times, with
adaptive skew splitting forced on: results must equal the row-at-a-time model."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobtrail import schemas
from jobtrail.plans import queries
from tests.compare import _norm
from tests.sequential_model import project

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
TYPES = ["TASK_OK", "TASK_RESULT", "JOB_STARTED", "JOB_COMPLETED", "JOB_FAILED", "STDOUT"]


def run_id(i: int) -> str:
    return str(uuid.UUID(int=0xABC0000 + i))


def build_tables(folder: str) -> None:
    """Invented feed: run 0 is hot, key (run 0, seq 1) is copied 2,000 times."""
    feed = []
    arrival = 0

    def add(run, seq, kind, host, outcome):
        nonlocal arrival
        arrival += 1
        diagnostic = None if outcome is None else f'{{"outcome":"{outcome}"}}'
        feed.append(dict(arrival=arrival, execution_run_id=run, seq=seq, event_type=kind,
                         timestamp=T0 + dt.timedelta(seconds=arrival), unified_job_id=None,
                         host=host, task_name="t", play_name="p", stdout_snippet="x",
                         event_data="{}", diagnostic=diagnostic))

    for i in range(2000):
        add(run_id(0), 1, "JOB_STARTED" if i % 3 else "TASK_OK", "web", "ok")
    for seq in range(2, 3000):
        kind = TYPES[seq % len(TYPES)] if seq % 97 else "JOB_COMPLETED"
        add(run_id(0), seq, kind, ["web", "db", None][seq % 3], ["ok", "failed", "changed"][seq % 3])
    for r in range(1, 60):
        for seq in range(1, 60):
            add(run_id(r).upper() if r % 5 == 0 else run_id(r), seq, TYPES[(r + seq) % 6],
                "web", "skipped" if seq % 2 else None)
    runs = [dict(id=run_id(r), unified_job_id=r % 20, state=["pending", "running", "lost"][r % 3],
                 last_event_seq=0, started_at=None, finished_at=None) for r in range(60)]
    jobs = [dict(id=j, unified_job_template_id=j % 3, name=f"job {j}", status="pending",
                 job_args="{}", started_at=None, finished_at=None) for j in range(20)]
    templates = [dict(id=10 + t, organization_id=1, name=f"t{t}", playbook="p.yml",
                      unified_job_template_id=t, inventory_id=t % 2) for t in range(3)]
    hosts = [dict(id=h, inventory_id=h % 2, name=["web", "db"][h // 2 % 2]) for h in range(8)]
    for name, rows in [("job_event_feed", feed), ("execution_runs", runs),
                       ("unified_jobs", jobs), ("job_templates", templates), ("hosts", hosts)]:
        schema = schemas.TABLES[name]
        arrow = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
        pq.write_table(pa.Table.from_pylist(rows, schema=arrow),
                       os.path.join(folder, f"{name}.parquet"))


def _arrow_type(dtype):
    name = dtype.typeName()
    return {"string": pa.string(), "long": pa.int64(), "integer": pa.int32(),
            "timestamp": pa.timestamp("us", tz="UTC")}[name]


def rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


@pytest.fixture
def skewed(spark, scratch):
    build_tables(scratch)
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield scratch
    for k, v in before.items():
        spark.conf.set(k, v)


def test_hot_run_and_hot_copies_match_model(spark, skewed):
    runs, jobs, summary, ledger, _ = project(skewed)
    assert rows(queries.run_state(spark, skewed)) == Counter(
        tuple(_norm(r[c]) for c in ("id", "unified_job_id", "state", "last_event_seq",
                                    "started_at", "finished_at")) for r in runs.values())
    assert rows(queries.job_status(spark, skewed)) == Counter(
        tuple(_norm(j[c]) for c in ("id", "status", "started_at", "finished_at"))
        for j in jobs.values())
    assert rows(queries.host_summary(spark, skewed)) == Counter(
        tuple(_norm(v) for v in (job, host, s["changed"], s["failed"], s["ok"], s["skipped"],
                                 s["unreachable"], s["last"])) for (job, host), s in summary.items())
    assert queries.event_ledger(spark, skewed).count() == len(ledger)


def test_log_of_one_huge_run_is_spread_over_tasks(spark):
    chunks = spark.range(0, 20_000).selectExpr(
        "if(id % 50 = 0, 'b', 'a') AS execution_run_id", "id * if(id > 15000, 3, 1) AS seq", "string(id) AS storage_key",
        "if(id = 19000, null, id % 7) AS byte_length")
    from jobtrail.operators.manifest import log_manifest
    found = log_manifest(chunks.repartition(8))
    expected = {}
    for run in "ab":
        at, last = 0, None
        for r in chunks.where(f"execution_run_id = '{run}'").orderBy("seq").collect():
            end = None if at is None or r.byte_length is None else at + r.byte_length
            expected[run, r.seq] = (at, end, last is not None and last < r.seq - 1)
            at, last = end, r.seq
    assert {(r.execution_run_id, r.seq): (r.start_byte, r.end_byte, r.follows_gap) for r in found.collect()} == expected
