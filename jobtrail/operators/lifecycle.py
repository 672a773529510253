"""Run and job lifecycle: a monotonic state machine applied set-wise.

Arrival order decides state, never ``seq`` or event time. Per run, over its
new lifecycle events in arrival order::

    previous = coalesce(lag(to_state), initial_state)
    closed   = initial_state is final OR an earlier event targets a final state
    accepted = NOT closed AND previous <> to_state

Once closed, the state before an event is the final state the run closed in.

Without reconciler verdicts this needs no window at all (see
``_closed_form_transitions``); with them, a per-run window over lifecycle rows
and verdicts applies the rule row by row. The bulk of the feed never reaches
either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions import LIFECYCLE_RUN_STATES, is_terminal

RUN = "execution_run_id"


def _lifecycle_state(event_type: Column) -> Column:
    expr = None
    for name, state in LIFECYCLE_RUN_STATES.items():
        expr = (F.when(event_type == name, F.lit(state)) if expr is None
                else expr.when(event_type == name, F.lit(state)))
    return expr


def lifecycle_events(new_events: DataFrame) -> DataFrame:
    """New events of the four lifecycle types, with target run and job state and a final flag."""
    state = _lifecycle_state(F.col("event_type"))
    return (new_events.where(F.col("event_type").isin(*LIFECYCLE_RUN_STATES))
            .select(RUN, "seq", "arrival", "event_type", "timestamp",
                    state.alias("run_state"), state.alias("job_state"),
                    (F.col("event_type") != F.lit("JOB_STARTED")).alias("terminal")))


# States that a reconciler may give a run that went silent.
PROVISIONAL_STATES = ("lost", "reconciling")


def verdict_overrides(verdicts: DataFrame) -> DataFrame:
    """Reconciler verdicts in the form that ``run_transitions`` takes as ``overrides``.

    Only the exact states ``lost`` and ``reconciling`` count. A lost run ended at the time of
    the verdict; of job states, only ``error`` is passed on.
    """
    return verdicts.where(F.col("run_state").isin(*PROVISIONAL_STATES)).select(
        "arrival", F.lower(RUN).alias(RUN), F.col("run_state").alias("state"),
        F.when(F.col("job_status") == "error", F.col("job_status")).alias("job_status"),
        F.when(F.col("run_state") == "lost", F.col("timestamp")).alias("finished_at"))


def take_effect(transitions: DataFrame, registrations: DataFrame) -> DataFrame:
    """Set ``effect``: a transition takes effect at its arrival, or when its run is registered
    if that is later. ``registrations`` holds ``execution_run_id`` and ``arrival``."""
    known = registrations.groupBy(RUN).agg(F.min("arrival").alias("_registered"))
    return transitions.join(known.hint("merge"), RUN, "left").withColumn(
        "effect", F.greatest("arrival", "_registered")).drop("_registered")


def run_transitions(lifecycle: DataFrame, runs: DataFrame, order_by: str = "arrival",
                    overrides: DataFrame | None = None) -> DataFrame:
    """Accept or reject each lifecycle event against the run's current state.

    ``order_by`` is ``arrival`` (the projection's rule); ``seq`` gives the
    what-if ordering used to find order-sensitive runs. ``overrides`` are
    verdicts of a reconciler (``arrival, execution_run_id, state, job_status,
    finished_at``); they join the same arrival order and move an open run like
    an event, but never notify and never count as transitions. At an equal
    arrival the event comes first. Verdicts on unknown runs are left out. Output rows
    carry ``override``, ``job_to_state`` and the verdict's ``finished_at``,
    plus ``timestamp`` and ``terminal`` for the state rollups, and ``effect``, the place in
    the order of arrival at which the row takes effect.
    """
    tie = "seq" if order_by == "arrival" else "arrival"
    rows = lifecycle.select(RUN, "seq", "arrival", "event_type", "timestamp", "run_state",
                            F.col("job_state").alias("job_to_state"), "terminal",
                            F.lit(False).alias("override"),
                            F.lit(None).cast("timestamp").alias("finished_at"))
    if overrides is not None:
        rows = rows.unionByName(overrides.select(
            F.lower(RUN).alias(RUN), F.lit(None).cast("bigint").alias("seq"), "arrival",
            F.lit(None).cast("string").alias("event_type"),
            F.lit(None).cast("timestamp").alias("timestamp"),
            F.col("state").alias("run_state"), F.col("job_status").alias("job_to_state"),
            is_terminal(F.col("state")).alias("terminal"), F.lit(True).alias("override"),
            "finished_at"))
    initial = runs.select(F.col("id").alias(RUN), F.col("state").alias("_initial"))
    rows = rows.join(initial.hint("merge"), RUN, "left").where(~F.col("override") | F.col("_initial").isNotNull())
    if overrides is None:
        return _closed_form_transitions(rows, order_by, tie)
    ordered = Window.partitionBy(RUN).orderBy(F.col(order_by), F.col("override"), F.col(tie))
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    previous = F.coalesce(F.last("run_state", ignorenulls=True).over(before), F.col("_initial"))
    final_target = F.when(is_terminal(F.col("run_state")), F.col("run_state"))
    closing = F.first(final_target, ignorenulls=True).over(before)
    stored_final = is_terminal(F.col("_initial"))
    closed = stored_final | closing.isNotNull()
    # A verdict counts on any open run, also when it repeats the state.
    accepted = (~closed & F.col("run_state").isNotNull()
                & (F.col("override") | ~previous.eqNullSafe(F.col("run_state"))))
    # Once closed, the state before any later event is the state the run closed in.
    from_state = (F.when(stored_final, F.col("_initial")).when(closing.isNotNull(), closing)
                  .otherwise(previous))
    return rows.select(
        RUN, "seq", "arrival", "event_type", from_state.alias("from_state"),
        F.col("run_state").alias("to_state"), accepted.alias("accepted"),
        "timestamp", "terminal", "override", "job_to_state", "finished_at",
        F.col("arrival").alias("effect"))


def _closed_form_transitions(rows: DataFrame, order_by: str, tie: str) -> DataFrame:
    """The acceptance rule without a window, for lifecycle rows only.

    Before a run's first final-target event every lifecycle target is
    ``running``, so only the first row can move the run to running, the first
    final row closes it, and every later row is rejected. Two per-run partial
    aggregates (first position, closing row) joined back to the rows decide
    each row, so a run with a huge number of lifecycle events is combined
    map-side and split by adaptive skew handling instead of sorted in one task.
    """
    position = F.struct(F.col(order_by).alias("a"), F.col(tie).alias("b"))
    per_run = rows.groupBy(RUN).agg(
        F.min(position).alias("_first"),
        F.min(F.when(F.col("terminal"), F.struct(position.alias("p"),
                                                 F.col("run_state").alias("s")))).alias("_cut"))
    joined = rows.join(per_run.hint("merge"), RUN)
    stored_final = is_terminal(F.col("_initial"))
    after_cut = F.col("_cut").isNotNull() & (position > F.col("_cut.p"))
    from_state = (F.when(stored_final, F.col("_initial"))
                  .when(after_cut, F.col("_cut.s"))
                  .when(position == F.col("_first"), F.col("_initial"))
                  .otherwise(F.lit(LIFECYCLE_RUN_STATES["JOB_STARTED"])))
    accepted = ~stored_final & ~after_cut & ~from_state.eqNullSafe(F.col("run_state"))
    return joined.select(
        RUN, "seq", "arrival", "event_type", from_state.alias("from_state"),
        F.col("run_state").alias("to_state"), accepted.alias("accepted"),
        "timestamp", "terminal", "override", "job_to_state", "finished_at",
        F.col("arrival").alias("effect"))


def highest_seq(events: DataFrame) -> DataFrame:
    """Per run: the greatest ``seq`` among ``events``.

    Copies share their key's ``seq``, so this is the same over all valid rows
    as over first arrivals alone, and keys projected in earlier batches are
    already below the stored cursor. The maximum is a partial aggregation,
    combined map-side, so it needs no deduplication and no wide shuffle.
    """
    return events.groupBy(RUN).agg(F.max("seq").alias("_new_max"))


def event_cursor(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Per stored run: the greatest of the stored cursor and every event's seq."""
    highest = highest_seq(events)
    return (runs.join(highest.hint("merge"), runs["id"] == highest[RUN], "left")
            .select(runs["id"], F.greatest(runs["last_event_seq"], F.col("_new_max"))
                    .alias("last_event_seq")))


def _rollup(applied: DataFrame, key: str, order: list[str], finish: Column) -> DataFrame:
    """Last state, first timestamp and last finish time of applied rows per ``key``."""
    position = F.struct(*[F.col(c) for c in order])
    return applied.groupBy(key).agg(
        F.max(F.struct(position.alias("p"), F.col("to_state").alias("s")))["s"].alias("_state"),
        F.min(F.when(F.col("timestamp").isNotNull(),
                     F.struct(position.alias("p"), F.col("timestamp").alias("t"))))["t"]
        .alias("_first_at"),
        F.max(F.when(finish.isNotNull(), F.struct(position.alias("p"), finish.alias("f"))))["f"]
        .alias("_final_at"),
    )


def run_state(runs: DataFrame, transitions: DataFrame, events: DataFrame) -> DataFrame:
    """Each stored run's state, start, finish and cursor after the new events.

    ``started_at`` keeps a stored value, else takes the earliest-arriving
    accepted transition with a timestamp; an accepted final event sets
    ``finished_at``; runs without new events keep every stored value.
    ``events`` raise the cursor (new events, or all valid rows of the batch).
    Both per-run rollups are joined to each other first, so the run table is
    joined once.
    """
    finish = (F.when(F.col("override"), F.col("finished_at"))
              .when(F.col("terminal"), F.col("timestamp")))
    rolled = _rollup(transitions.where(F.col("accepted")), RUN, ["arrival", "override", "seq"],
                     finish)
    per_run = highest_seq(events).join(rolled, RUN, "full")
    return (runs.join(per_run.hint("merge"), runs["id"] == per_run[RUN], "left")
            .select(
                "id", "unified_job_id",
                F.coalesce("_state", "state").alias("state"),
                F.greatest(F.col("last_event_seq"), F.col("_new_max")).alias("last_event_seq"),
                F.coalesce("started_at", "_first_at").alias("started_at"),
                F.coalesce("_final_at", "finished_at").alias("finished_at")))


def job_status(jobs: DataFrame, runs: DataFrame, transitions: DataFrame) -> DataFrame:
    """Every job row with status, start and finish moved by the accepted transitions of its runs.

    Transitions apply in the order of their effect until the job is final, so the first
    final transition to take effect wins. A reconciler verdict with a job status
    applies the same way while its run is open; it never sets the job's times. The cut is found with an aggregate (the
    least final position per job) rather than a window, so a job with very
    many transitions is still combined map-side.
    """
    order = ["effect", "override", "arrival", RUN, "seq"]
    position = F.struct(*[F.col(c) for c in order])
    for_jobs = (transitions
                .where((F.col("accepted") & ~F.col("override"))
                       | (F.col("override") & F.col("job_to_state").isNotNull()
                          & ~is_terminal(F.col("from_state"))))
                .withColumn("to_state", F.col("job_to_state"))
                .withColumn("terminal", is_terminal(F.col("job_to_state"))))
    if "unified_job_id" not in for_jobs.columns:
        for_jobs = for_jobs.join(runs.select(F.col("id").alias(RUN), "unified_job_id").hint("merge"), RUN)
    owned = (for_jobs
             .join(jobs.select(F.col("id").alias("unified_job_id"),
                               F.col("status").alias("_stored")).hint("merge"), "unified_job_id")
             .where(~is_terminal(F.col("_stored"))))
    cut = (owned.where(F.col("terminal")).groupBy("unified_job_id")
           .agg(F.min(position).alias("_cut")))
    applied = (owned.join(cut.hint("merge"), "unified_job_id", "left")
               .where(F.col("_cut").isNull() | (position <= F.col("_cut"))))
    finish = F.when(~F.col("override") & F.col("terminal"), F.col("timestamp"))
    rolled = _rollup(applied, "unified_job_id", order, finish)
    moved = {"status": F.coalesce("_state", "status"),
             "started_at": F.coalesce("started_at", "_first_at"),
             "finished_at": F.coalesce("_final_at", "finished_at")}
    return (jobs.join(rolled.hint("merge"), jobs["id"] == rolled["unified_job_id"], "left")
            .select(*[moved.get(c, F.col(c)).alias(c) for c in jobs.columns]))


def run_summary(new_events: DataFrame) -> DataFrame:
    """One row per run that says all its new events do to it: the highest ``seq``, the
    ``first`` lifecycle event and the first ``ending``.

    Without reconciler verdicts no other event can move a run: before the first ending all
    lifecycle events target ``running``, and after it the run is closed. The parts are
    minima and maxima, so they are combined map-side and summaries of batches can be merged.
    """
    state = _lifecycle_state(F.col("event_type"))
    step = F.struct("arrival", "seq", state.alias("state"), "timestamp")
    return new_events.groupBy(RUN).agg(
        F.max("seq").alias("_new_max"),
        F.min(F.when(state.isNotNull(), step)).alias("first"),
        F.min(F.when(is_terminal(state), step)).alias("ending"))


def summarized_run_state(runs: DataFrame, summary: DataFrame) -> DataFrame:
    """``run_state`` from one row per run (see ``run_summary``) instead of its transitions."""
    is_open = ~is_terminal(F.col("state"))
    moved = ~F.col("state").eqNullSafe(F.col("first.state"))
    ended_at = F.when(is_open, F.col("ending.timestamp"))
    return (runs.join(summary.hint("merge"), runs["id"] == summary[RUN], "left")
            .select(
                "id", "unified_job_id",
                F.when(is_open, F.coalesce("ending.state", "first.state", "state"))
                .otherwise(F.col("state")).alias("state"),
                F.greatest("last_event_seq", "_new_max").alias("last_event_seq"),
                F.coalesce("started_at", F.when(is_open & moved, F.col("first.timestamp")), ended_at)
                .alias("started_at"),
                F.coalesce(ended_at, "finished_at").alias("finished_at")))


def summarized_transitions(runs: DataFrame, summary: DataFrame) -> DataFrame:
    """The accepted transitions, at most two per run, with the run's job: what ``job_status`` needs."""
    first, ending = F.col("first"), F.col("ending")
    moved = first.isNotNull() & ~F.col("state").eqNullSafe(first["state"])
    # When the first lifecycle event is the ending, it is one transition.
    steps = F.array(F.when(moved & ~first.eqNullSafe(ending), first), ending)
    return (summary.where(first.isNotNull())
            .join(runs.where(~is_terminal(F.col("state")))
                  .select(F.col("id").alias(RUN), "unified_job_id", "state"), RUN)
            .select(RUN, "unified_job_id", F.col("state").alias("from_state"),
                    F.explode(F.array_compact(steps)).alias("step"))
            .select(RUN, "unified_job_id", "from_state", "step.seq", "step.arrival", "step.timestamp",
                    F.col("step.state").alias("job_to_state"), F.lit(True).alias("accepted"),
                    F.lit(False).alias("override"), F.col("step.arrival").alias("effect")))


def final_states(runs: DataFrame, transitions: DataFrame, order_by: str = "arrival") -> DataFrame:
    """Per run with lifecycle events: the state after its accepted transitions."""
    tie = "seq" if order_by == "arrival" else "arrival"
    last = (transitions.where(F.col("accepted")).groupBy(RUN)
            .agg(F.max(F.struct(order_by, tie, "to_state"))["to_state"].alias("_state")))
    touched = transitions.select(RUN).distinct()
    return (touched.join(runs.select(F.col("id").alias(RUN), "state"), RUN)
            .join(last, RUN, "left")
            .select(F.col(RUN).alias("id"), F.coalesce("_state", "state").alias("state")))
