"""Broker messages: read whole or set aside, in batch and as a stream. All messages are made up for the tests."""

from __future__ import annotations

import json
import os

from jobtrail.sources.messages import UNREADABLE, split_messages

RUN = "0F8FAD5B-d9cb-469f-a165-70867728950e"
EVENT = {"execution_run_id": RUN, "seq": 3, "event_type": "TASK_RESULT", "timestamp": "2026-10-02T03:15:07.639857Z",
         "unified_job_id": 1 << 60, "host": 'a "q" \\ é 🙂', "stdout_snippet": "\u001b[0m\t\r\n\u0000 x", "event_data": {"b": [1, {"c": None}], "a": 0.10000000000000000555},
         "diagnostic": "plain {text}"}


def read(spark, values):
    rows = [(i, v if isinstance(v, bytes) else v.encode()) for i, v in enumerate(values)]
    valid, quarantined = split_messages(spark.createDataFrame(rows, "arrival long, value binary"))
    return {r.arrival: r for r in valid.collect()}, {r.arrival: r for r in quarantined.collect()}


def test_whole_messages(spark):
    text = json.dumps(EVENT)
    spaced = json.dumps({"unknown": [{}], **dict(reversed(EVENT.items())), "task_name": None}, indent=2, ensure_ascii=False)
    valid, quarantined = read(spark, [text, spaced, f"  {text} \n", json.dumps({"execution_run_id": RUN, "seq": 0})])
    assert not quarantined and len(valid) == 4
    for i in range(3):
        row = valid[i]
        assert (row.execution_run_id, row.seq, row.unified_job_id, row.timestamp.microsecond) == (RUN.lower(), 3, 1 << 60, 639857)
        assert (row.host, row.stdout_snippet, row.diagnostic, row.task_name) == (EVENT["host"], EVENT["stdout_snippet"], "plain {text}", None)
        assert json.loads(row.event_data) == EVENT["event_data"]
    assert valid[3].event_type is None


def test_broken_messages_are_never_partly_read(spark):
    text = json.dumps(EVENT)
    broken = [text[:i] for i in range(0, len(text))]
    broken += [text + "}", text + " {}", text + "] x", text + "} x", text + "," + text, "[" + text + "]", "null", "1", '"{}"', text.replace('"', "'"),
               text.encode()[:-1] + b"\xff}", json.dumps(EVENT | {"seq": "x"}), json.dumps(EVENT | {"seq": 1.5}), json.dumps(EVENT | {"timestamp": "soon"})]
    valid, quarantined = read(spark, broken)
    assert not valid and len(quarantined) == len(broken) and {r.reason for r in quarantined.values()} == {UNREADABLE}
    assert quarantined[50].value == text[:50]


def test_invalid_events_and_null_values(spark):
    valid, quarantined = split_messages(spark.createDataFrame(
        [(1, None), (2, json.dumps(EVENT | {"execution_run_id": "x"})), (3, "{}"), (4, json.dumps(EVENT | {"seq": None}))], "arrival long, value string"))
    assert valid.count() == 0
    assert {r.arrival: r.reason for r in quarantined.collect()} == {1: UNREADABLE, 2: "bad_run_id", 3: "bad_run_id", 4: "null_seq"}


def test_each_message_is_parsed_at_most_twice(spark):
    valid, quarantined = split_messages(spark.createDataFrame([(1, json.dumps(EVENT))], "arrival long, value string"))
    for rows in (valid, quarantined):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert 1 <= plan.count("from_json") <= 2


def test_stream_gives_the_same_rows(spark, scratch):
    folder, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    messages = spark.createDataFrame([(i, json.dumps(EVENT | {"seq": i})[:400 if i % 3 else 30]) for i in range(30)], "arrival long, value string")
    messages.repartition(3).write.parquet(folder)
    stream = split_messages(spark.readStream.schema(messages.schema).parquet(folder))[0]
    stream.writeStream.format("parquet").trigger(availableNow=True).option("checkpointLocation", f"{scratch}/c").start(out).awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, split_messages(messages)[0].collect()))
