"""Shape of the physical plans: pruned scans, partial limits before shuffles, no
single-task sorts over growing tables."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from jobtrail.operators.ordering import global_rank
from jobtrail.plans import queries


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def feed_read_schemas(plan: str) -> list[str]:
    return [m.group(1) for m in re.finditer(r"ReadSchema: (struct<[^\n]*>)", plan)
            if "arrival" in m.group(1)]


def test_run_state_reads_only_the_feed_columns_it_needs(spark, sf001):
    plan = plan_of(queries.run_state(spark, sf001))
    schemas = feed_read_schemas(plan)
    assert schemas
    for schema in schemas:
        assert "stdout_snippet" not in schema and "event_data" not in schema


def test_dedup_limits_each_key_before_the_shuffle(spark, sf001):
    plan = plan_of(queries.dedup_events(spark, sf001), "simple")
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert plan.index("Final") < plan.index("Exchange hashpartitioning") < plan.index("Partial")


def test_cursor_needs_no_window(spark, sf001):
    plan = plan_of(queries.event_cursor(spark, sf001))
    assert "Window" not in plan
    assert "partial_max" in plan


def test_global_rank_is_dense_and_ordered_across_partitions(spark):
    df = spark.range(0, 5000, 1, 13).selectExpr("id", "(id * 7919) % 5000 AS k",
                                                 "CAST(id % 17 AS STRING) AS g")
    ranked = global_rank(df, [F.col("g").asc(), F.col("k").asc()], "rank")
    got = [(r.g, r.k, r.rank) for r in ranked.orderBy("rank").collect()]
    assert [r for _, _, r in got] == list(range(1, 5001))
    assert [(g, k) for g, k, _ in got] == sorted((g, k) for g, k, _ in got)


def test_policy_match_is_an_equi_join_on_three_keys(spark, sf001):
    plan = plan_of(queries.match_policies(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert re.search(r"HashJoin[^\n]*\n[^\n]*Left keys \[3\]", plan) or \
        re.search(r"Left keys \[3\]", plan)


def test_transitions_need_no_ordered_window(spark, sf001):
    plan = plan_of(queries.run_transitions(spark, sf001), "simple")
    assert "lag(" not in plan and "first(" not in plan and "last(" not in plan
    assert "partial_min" in plan
