"""A row-at-a-time model of the projection, written for tests only.

It walks the feed in arrival order and applies each rule step by step, one
message after the other, so that the set-based Spark operators can be
checked against something built in a completely different way.
"""

from __future__ import annotations

import json
import os
import re

import pandas as pd

UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
STATES = {"JOB_STARTED": "running", "JOB_COMPLETED": "successful", "JOB_FAILED": "failed",
          "JOB_CANCELED": "canceled"}
FINAL = {"successful", "failed", "canceled"}
OUTCOMES = ("changed", "failed", "ok", "skipped", "unreachable")


def _v(x):
    return None if x is None or x is pd.NaT or (isinstance(x, float) and x != x) or x is pd.NA else x


def load(location: str, name: str) -> list[dict]:
    df = pd.read_parquet(os.path.join(location, f"{name}.parquet"))
    return [{k: _v(v) for k, v in rec.items()} for rec in df.astype(object).to_dict("records")]


def outcome_of(diagnostic):
    if diagnostic is None:
        return None
    try:
        doc = json.loads(diagnostic)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    value = doc.get("outcome")
    return value if isinstance(value, str) else None


def project(location: str, feed: list[dict] | None = None, registrations: list[dict] = (),
            verdicts: list[dict] = ()):
    """All rows in the order of their effect: events at their arrival or, if later, when their run
    is registered; verdicts at their arrival, after events at the same place."""
    registered = {r["execution_run_id"]: r["arrival"] for r in registrations}
    feed = load(location, "job_event_feed") if feed is None else feed
    runs = {r["id"]: dict(r) for r in load(location, "execution_runs")}
    jobs = {j["id"]: dict(j) for j in load(location, "unified_jobs")}
    templates = load(location, "job_templates")
    hosts = load(location, "hosts")

    def host_id(job_id, name):
        job = jobs.get(job_id)
        if job is None or not name:
            return None
        inventories = {t["inventory_id"] for t in templates
                       if t["unified_job_template_id"] is not None
                       and t["unified_job_template_id"] == job["unified_job_template_id"]
                       and t["inventory_id"] is not None}
        ids = [h["id"] for h in hosts if h["inventory_id"] in inventories and h["name"] == name]
        return min(ids) if ids else None

    seen = set()
    ledger = []
    summary = {}
    accepted_final = {}

    def place(row):
        late = "run_state" not in row and registered.get((row["execution_run_id"] or "").lower())
        return max(row["arrival"], late or row["arrival"]), "run_state" in row, row["arrival"]

    for row in sorted([*feed, *verdicts], key=place):
        rid = row["execution_run_id"]
        if "run_state" in row:
            run = runs.get(rid.lower())
            if (run is None or run["state"] in FINAL or row["run_state"] not in ("lost", "reconciling")
                    or registered.get(rid.lower(), row["arrival"]) > row["arrival"]):
                continue
            run["state"] = row["run_state"]
            if row["run_state"] == "lost" and row["timestamp"] is not None:
                run["finished_at"] = row["timestamp"]
            job = jobs.get(run["unified_job_id"])
            if row["job_status"] == "error" and job is not None and job["status"] not in FINAL:
                job["status"] = "error"
            continue
        if rid is None or not UUID.fullmatch(rid) or row["seq"] is None:
            continue
        rid = rid.lower()
        run = runs.get(rid)
        if run is None:
            continue
        key = (rid, row["seq"])
        if key in seen:
            continue
        seen.add(key)
        job_id = run["unified_job_id"]
        hid = host_id(job_id, row["host"])
        ledger.append({"execution_run_id": rid, "seq": row["seq"], "unified_job_id": job_id,
                       "host_id": hid, "arrival": row["arrival"]})
        cursor = run["last_event_seq"]
        run["last_event_seq"] = row["seq"] if cursor is None else max(cursor, row["seq"])
        outcome = outcome_of(row["diagnostic"])
        if hid is not None and outcome in OUTCOMES:
            s = summary.setdefault((job_id, hid), {o: 0 for o in OUTCOMES} | {"last": None})
            s[outcome] += 1
            ts = row["timestamp"]
            if ts is not None and (s["last"] is None or ts > s["last"]):
                s["last"] = ts
        target = STATES.get(row["event_type"])
        if target is None:
            continue
        ts = row["timestamp"]
        if run["state"] in FINAL or run["state"] == target:
            continue
        run["state"] = target
        if run["started_at"] is None and ts is not None:
            run["started_at"] = ts
        if target in FINAL:
            accepted_final[rid] = target
            if ts is not None:
                run["finished_at"] = ts
        job = jobs.get(job_id)
        if job is None or job["status"] in FINAL:
            continue
        job["status"] = target
        if job["started_at"] is None and ts is not None:
            job["started_at"] = ts
        if target in FINAL and ts is not None:
            job["finished_at"] = ts
    return runs, jobs, summary, ledger, accepted_final
