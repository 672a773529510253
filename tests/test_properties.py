"""Random small feeds and stored states: the Spark projection equals the sequential model,
and cutting the feed into arrival-ordered batches changes nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from jobtrail import schemas
from jobtrail.plans import queries
from jobtrail.plans.projection import ProjectionOutput, project_batch, projection_store
from jobtrail.sources.tables import Tables
from tests.compare import _norm
from tests.sequential_model import project

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
STATES = ["pending", "running", "lost", "reconciling", "successful", "failed", "canceled"]
TYPES = ["JOB_STARTED", "JOB_COMPLETED", "JOB_FAILED", "JOB_CANCELED", "TASK_OK", "job_started"]
RUNS = [str(uuid.UUID(int=0xFEED0000 + i)) for i in range(4)]

feed_row = st.fixed_dictionaries({
    "run": st.integers(0, 4),
    "upper": st.booleans(),
    "seq": st.one_of(st.none(), st.integers(1, 6)),
    "event_type": st.sampled_from(TYPES),
    "ts": st.one_of(st.none(), st.integers(0, 50)),
})


def _arrow(schema):
    kinds = {"string": pa.string(), "long": pa.int64(), "integer": pa.int32(),
             "timestamp": pa.timestamp("us", tz="UTC")}
    return pa.schema([pa.field(f.name, kinds[f.dataType.typeName()]) for f in schema.fields])


def write_case(folder, feed, initial, job_states):
    rows = []
    for i, r in enumerate(feed):
        rid = RUNS[r["run"]] if r["run"] < len(RUNS) else "not-a-run"
        rows.append(dict(arrival=feed[i]["arrival"], execution_run_id=rid.upper() if r["upper"]
                         else rid, seq=r["seq"], event_type=r["event_type"],
                         timestamp=None if r["ts"] is None else T0 + dt.timedelta(seconds=r["ts"]),
                         unified_job_id=None, host=None, task_name=None, play_name=None,
                         stdout_snippet=None, event_data=None, diagnostic=None))
    tables = {
        "job_event_feed": rows,
        "execution_runs": [dict(id=RUNS[i], unified_job_id=i % 2, state=initial[i],
                                last_event_seq=0, started_at=None, finished_at=None)
                           for i in range(len(RUNS) - 1)],
        "unified_jobs": [dict(id=j, unified_job_template_id=None, name="j", status=job_states[j],
                              job_args="{}", started_at=None, finished_at=None) for j in range(2)],
    }
    for name in schemas.TABLES:
        tables.setdefault(name, [])
    for name, data in tables.items():
        schema = _arrow(schemas.TABLES[name])
        pq.write_table(pa.Table.from_pylist(data, schema=schema),
                       os.path.join(folder, f"{name}.parquet"))


def rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(feed=st.lists(feed_row, min_size=1, max_size=14),
       order=st.randoms(use_true_random=False),
       copies=st.lists(st.integers(0, 13), max_size=4),
       initial=st.lists(st.sampled_from(STATES), min_size=3, max_size=3),
       job_states=st.lists(st.sampled_from(["pending", "error", "successful"]), min_size=2,
                           max_size=2))
def test_projection_equals_model(spark, feed, order, copies, initial, job_states):
    feed = [dict(r) for r in feed]
    feed += [dict(feed[c % len(feed)]) for c in copies]
    order.shuffle(feed)
    seen = {}
    for i, r in enumerate(feed):
        # Identical copies share an arrival position; other rows get their own.
        key = tuple(sorted(r.items()))
        r["arrival"] = seen.setdefault(key, 1000 + i)
    folder = tempfile.mkdtemp(prefix="run-")
    write_case(folder, feed, initial, job_states)
    runs, jobs, _, ledger, _ = project(folder)
    want_runs = Counter(tuple(_norm(r[c]) for c in ("id", "unified_job_id", "state",
                                                    "last_event_seq", "started_at",
                                                    "finished_at")) for r in runs.values())
    want_jobs = Counter(tuple(_norm(j[c]) for c in ("id", "status", "started_at", "finished_at"))
                        for j in jobs.values())
    assert rows(queries.run_state(spark, folder)) == want_runs
    assert rows(queries.job_status(spark, folder)) == want_jobs
    assert queries.event_ledger(spark, folder).count() == len(ledger)

    # The same feed in two arrival-ordered batches.
    tables = Tables(spark, folder)
    store = projection_store(spark, os.path.join(folder, "store"))
    arrivals = sorted(r["arrival"] for r in feed)
    cut = arrivals[len(arrivals) // 2]
    project_batch(store, tables, tables.job_event_feed.where(f"arrival < {cut}"), 0)
    project_batch(store, Tables(spark, folder), tables.job_event_feed.where(f"arrival >= {cut}"), 1)
    out = ProjectionOutput(store, tables)
    assert rows(out.run_state()) == want_runs
    assert rows(out.job_status().select("id", "status", "started_at", "finished_at")) == want_jobs
    assert out.ledger().count() == len(ledger)
