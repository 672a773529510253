"""The set-based projection against a row-at-a-time model of the same rules."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from jobtrail.plans import queries
from tests.compare import _norm
from tests.conftest import data_root
from tests.sequential_model import project


def _rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark):
    location = os.path.join(data_root(), request.param)
    return location, project(location)


def test_run_state_matches_model(spark, case):
    location, (runs, _, _, _, _) = case
    want = Counter(tuple(_norm(r[c]) for c in ("id", "unified_job_id", "state", "last_event_seq",
                                              "started_at", "finished_at"))
                   for r in runs.values())
    assert _rows(queries.run_state(spark, location)) == want


def test_job_status_matches_model(spark, case):
    location, (_, jobs, _, _, _) = case
    want = Counter(tuple(_norm(j[c]) for c in ("id", "status", "started_at", "finished_at"))
                   for j in jobs.values())
    assert _rows(queries.job_status(spark, location)) == want


def test_host_summary_matches_model(spark, case):
    location, (_, _, summary, _, _) = case
    want = Counter(tuple(_norm(v) for v in (job, host, s["changed"], s["failed"], s["ok"],
                                            s["skipped"], s["unreachable"], s["last"]))
                   for (job, host), s in summary.items())
    assert _rows(queries.host_summary(spark, location)) == want


def test_ledger_keys_and_hosts_match_model(spark, case):
    location, (_, _, _, ledger, _) = case
    want = Counter((r["execution_run_id"], r["seq"], r["unified_job_id"], r["host_id"])
                   for r in ledger)
    got = _rows(queries.event_ledger(spark, location)
                .select("execution_run_id", "seq", "unified_job_id", "host_id"))
    assert got == want


def test_terminal_transitions_match_model(spark, case):
    location, (_, _, _, _, finals) = case
    want = Counter((status, n) for status, n in Counter(finals.values()).items())
    assert _rows(queries.terminal_transitions(spark, location)) == want
