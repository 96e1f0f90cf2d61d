"""Job outcomes from recorded submit output and driver status polls.

Tables: ``runs(run_id, master, deploy_mode, return_code, submitted_at)``,
``lines(run_id, line_no, line)`` and
``polls(run_id, poll_no, line_no, line, return_code)``.

Everything order-dependent is expressed as an aggregate over ``line_no`` or
``poll_no`` ("last non-null by line_no" is ``max_by`` with the order nulled
where the value is NULL), so results do not depend on arrival order, copies
of a row change nothing, and a run with very many lines is still combined
map-side before its single group is formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger.functions import joblogs as L
from dayledger.operators.scans import running_aggregates
from dayledger.session import materialize


def last_by(value: Column, order: Column) -> Column:
    """Value at the highest order among rows where value is non-null."""
    return F.max_by(value, F.when(value.isNotNull(), order))


def first_by(value: Column, order: Column) -> Column:
    """Value at the lowest order among rows where value is non-null."""
    return F.min_by(value, F.when(value.isNotNull(), order))


def run_mode_labels(runs: DataFrame) -> DataFrame:
    """Each submission with the mode that decides which log patterns apply."""
    return runs.select("run_id", "master", "deploy_mode", L.run_mode(F.col("master"), F.col("deploy_mode")).alias("mode"))


def line_ids(lines: DataFrame) -> DataFrame:
    """Per run: last application id, last driver pod, last exit code and
    first driver id found in its submit output."""
    line, order = F.col("line"), F.col("line_no")
    return lines.groupBy("run_id").agg(
        last_by(L.application_id(line), order).alias("application_id"),
        last_by(L.driver_pod(line), order).alias("driver_pod"),
        last_by(L.exit_code(line), order).alias("exit_code"),
        first_by(L.driver_id(line), order).alias("driver_id"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def run_log_ids(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Every run with the ids its output holds, whatever its mode."""
    ids = line_ids(lines)
    return runs.select("run_id").join(ids, "run_id", "left").select(
        "run_id", "application_id", "driver_pod", "exit_code", "driver_id"
    )


def driver_state_lines(polls: DataFrame) -> DataFrame:
    """The driver state parsed from every status line that reports one."""
    line = F.col("line")
    return polls.where(L.is_state_line(line)).select(
        "run_id", "poll_no", "line_no", L.driver_state(line).alias("state")
    )


def poll_summary(polls: DataFrame) -> DataFrame:
    """One row per (run_id, poll_no): the state its last state line reports
    (NULL if none) and whether the poll failed (any non-zero return code)."""
    line = F.col("line")
    state = F.when(L.is_state_line(line), L.driver_state(line))
    return polls.groupBy("run_id", "poll_no").agg(
        last_by(state, F.col("line_no")).alias("poll_state"),
        F.max(F.when(F.col("return_code") != 0, 1).otherwise(0)).alias("failed"),
    )


def stop_polls(summary: DataFrame) -> DataFrame:
    """Per run: the poll where tracking stops (NULL if it never stops) and
    the last recorded poll.

    Found by aggregation, not by scanning polls in order: the carried state
    first becomes terminal exactly at the first poll that reports a
    terminal state, and the failure limit is reached at the 11th failed
    poll. ``row_number() <= 11`` lets Spark keep at most 11 failed polls
    per run in each partition before the shuffle.
    """
    per_run = summary.groupBy("run_id").agg(
        F.min(F.when(L.is_terminal(F.col("poll_state")), F.col("poll_no"))).alias("first_terminal"),
        F.max("poll_no").alias("last_poll"),
    )
    order = Window.partitionBy("run_id").orderBy("poll_no")
    nth_failed = (
        summary.where(F.col("failed") == 1)
        .withColumn("_k", F.row_number().over(order))
        .where(F.col("_k") <= L.MAX_FAILED_POLLS)
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("poll_no").alias("_at"))
        .where(F.col("_n") == L.MAX_FAILED_POLLS)
        .select("run_id", F.col("_at").alias("limit_poll"))
    )
    return per_run.join(nth_failed, "run_id", "left").select(
        "run_id", F.least("first_terminal", "limit_poll").alias("stop_poll"), "last_poll"
    )


def poll_state_timeline(polls: DataFrame) -> DataFrame:
    """Per run and poll: the state carried forward from SUBMITTED and the
    running count of failed polls, up to and including the poll where
    tracking stops (a terminal state, or the 11th failed poll)."""
    return timeline_from_summary(poll_summary(polls))


def timeline_from_summary(summary: DataFrame) -> DataFrame:
    """The timeline from per-poll summaries ``(run_id, poll_no, poll_state, failed)``."""
    running = running_aggregates(
        summary,
        ["run_id"],
        "poll_no",
        [("carried", "last", "poll_state"), ("failed_polls", "sum", "failed")],
    )
    stops = stop_polls(summary).select("run_id", "stop_poll")
    cut = running.join(stops, "run_id", "left").where(
        F.col("stop_poll").isNull() | (F.col("poll_no") <= F.col("stop_poll"))
    )
    return cut.select(
        "run_id",
        "poll_no",
        F.coalesce("carried", F.lit(L.INITIAL_STATE)).alias("state"),
        F.col("failed_polls").cast("int").alias("failed_polls"),
    )


def tracking_from_summary(summary: DataFrame) -> DataFrame:
    """State and failed-poll count at the poll where tracking ended (the
    stop poll, or the last recorded poll): one aggregate over the polls up
    to that point."""
    ends = stop_polls(summary).select("run_id", F.coalesce("stop_poll", "last_poll").alias("end_poll"))
    upto = summary.join(ends, "run_id").where(F.col("poll_no") <= F.col("end_poll"))
    return upto.groupBy("run_id").agg(
        F.coalesce(last_by(F.col("poll_state"), F.col("poll_no")), F.lit(L.INITIAL_STATE)).alias("end_state"),
        F.sum("failed").cast("int").alias("end_failed"),
    )


def verdict(mode: Column, return_code: Column, exit_code: Column, driver_id: Column,
            state: Column, failed_polls: Column, tracked: Column) -> Column:
    """First that holds: submit_failed, pod_failed, no_driver_id, poll_failed,
    driver_failed, running, succeeded."""
    terminal = L.is_terminal(state)
    return (
        F.when(return_code != 0, "submit_failed")
        .when((mode == "kubernetes") & (exit_code.isNull() | (exit_code != 0)), "pod_failed")
        .when((mode == "standalone_cluster") & driver_id.isNull(), "no_driver_id")
        .when(tracked & (failed_polls >= L.MAX_FAILED_POLLS), "poll_failed")
        .when(tracked & terminal & (state != "FINISHED"), "driver_failed")
        .when(tracked & ~terminal, "running")
        .otherwise("succeeded")
    )


def outcomes_from(runs: DataFrame, ids: DataFrame, tracking: DataFrame) -> DataFrame:
    """Assemble outcome rows from per-run ids and per-run tracking results."""
    mode = L.run_mode(F.col("master"), F.col("deploy_mode"))
    base = runs.select("run_id", "return_code", "submitted_at", mode.alias("mode"))
    joined = base.join(ids, "run_id", "left").join(tracking, "run_id", "left")
    m = F.col("mode")
    tracked = (m == "standalone_cluster") & F.col("driver_id").isNotNull() & (F.col("return_code") == 0)
    state = F.when(tracked, F.coalesce("end_state", F.lit(L.INITIAL_STATE)))
    failed = F.when(tracked, F.coalesce("end_failed", F.lit(0))).cast("int")
    shaped = joined.select(
        "run_id",
        "mode",
        "return_code",
        "submitted_at",
        F.when(m == "yarn_cluster", F.col("application_id")).alias("application_id"),
        F.when(m == "kubernetes", F.col("driver_pod")).alias("driver_pod"),
        F.when(m == "kubernetes", F.col("exit_code")).alias("exit_code"),
        F.when(m == "standalone_cluster", F.col("driver_id")).alias("driver_id"),
        state.alias("driver_state"),
        failed.alias("failed_polls"),
        tracked.alias("tracked"),
    )
    return shaped.withColumn(
        "verdict",
        verdict(
            F.col("mode"), F.col("return_code"), F.col("exit_code"), F.col("driver_id"),
            F.col("driver_state"), F.col("failed_polls"), F.col("tracked"),
        ),
    )


OUTCOME_COLUMNS = [
    "run_id", "mode", "application_id", "driver_pod", "exit_code",
    "driver_id", "driver_state", "failed_polls", "verdict",
]


def job_run_outcomes(
    runs: DataFrame,
    lines: DataFrame,
    polls: DataFrame | None = None,
    keep: list[str] | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Outcome rows; pass ``summary`` (per-poll summaries) instead of raw
    ``polls`` when they are already computed."""
    polled = summary if summary is not None else poll_summary(polls)
    out = outcomes_from(runs, line_ids(lines), tracking_from_summary(polled))
    return out.select(*OUTCOME_COLUMNS, *(keep or []))


def run_verdict_by_day(outcomes: DataFrame) -> DataFrame:
    """Runs per submission day, mode and verdict."""
    return outcomes.groupBy(
        F.col("submitted_at").cast("date").alias("day"), "mode", "verdict"
    ).agg(F.count(F.lit(1)).alias("runs"))


def poll_failure_stats(polls: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Per run: recorded polls, failed polls and the longest run of failed
    polls in poll_no order (gaps in poll_no do not break a run).

    A failed poll belongs to the streak that starts after the latest
    non-failed poll before it, found with a running maximum.
    """
    polled = summary if summary is not None else poll_summary(polls)
    summary = polled.select(
        "run_id", "poll_no", "failed", F.when(F.col("failed") == 0, F.col("poll_no")).alias("ok_poll")
    )
    running = running_aggregates(summary, ["run_id"], "poll_no", [("last_ok", "max", "ok_poll")])
    streaks = (
        running.where(F.col("failed") == 1)
        .groupBy("run_id", F.coalesce("last_ok", F.lit(-1)).alias("streak"))
        .agg(F.count(F.lit(1)).alias("length"))
        .groupBy("run_id")
        .agg(F.max("length").alias("longest"))
    )
    totals = summary.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("polls"), F.sum("failed").cast("long").alias("failed")
    )
    return totals.join(streaks, "run_id", "left").select(
        "run_id", "polls", "failed", F.coalesce("longest", F.lit(0)).cast("int").alias("longest_streak")
    )


def exit_code_distribution(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Kubernetes runs per logged exit code (NULL when never logged)."""
    mode = L.run_mode(F.col("master"), F.col("deploy_mode"))
    k8s = runs.where(mode == "kubernetes").select("run_id", "return_code")
    ids = line_ids(lines).select("run_id", "exit_code")
    joined = k8s.join(ids, "run_id", "left")
    return joined.groupBy("exit_code").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("return_code") != 0, 1)).alias("submit_failed"),
    )


def runs_without_logs(runs: DataFrame, lines: DataFrame, polls: DataFrame) -> DataFrame:
    """Runs without submit output, or tracked standalone runs without polls."""
    ids = line_ids(lines).select("run_id", "driver_id", F.lit(True).alias("has_lines"))
    polled = polls.select("run_id").distinct().withColumn("has_polls", F.lit(True))
    mode = L.run_mode(F.col("master"), F.col("deploy_mode"))
    joined = runs.select("run_id", "return_code", mode.alias("mode")).join(ids, "run_id", "left").join(
        polled, "run_id", "left"
    )
    problem = F.when(F.col("has_lines").isNull(), "no_lines").when(
        (F.col("mode") == "standalone_cluster")
        & (F.col("return_code") == 0)
        & F.col("driver_id").isNotNull()
        & F.col("has_polls").isNull(),
        "no_polls",
    )
    return joined.select("run_id", "mode", problem.alias("problem")).where(F.col("problem").isNotNull())


def message_of(line: Column) -> Column:
    """What a line says, without what differs from run to run: its first part that isn't
    blank, with ``#`` for every stretch of letters and digits that holds a digit. NULL
    for a blank line."""
    first = F.regexp_extract(line, r"^[ \t-\r]*([^\r\n]*)", 1)
    message = F.regexp_replace(F.rtrim(first, F.lit(" \t\v\f")), "[A-Za-z]*[0-9][A-Za-z0-9]*", "#")
    return F.nullif(message, F.lit(""))


def failure_messages(outcomes: DataFrame, lines: DataFrame) -> DataFrame:
    """Per message in the output of finished runs: how many runs have it, how many of
    those failed, and ``lift``, how much more often they did than runs on the whole.

    A message counts once a run; copies are dropped before the lines are shuffled."""
    finished = outcomes.where(F.col("verdict") != "running").select("run_id", (F.col("verdict") != "succeeded").alias("failed"))
    finished = materialize(finished)
    share = finished.agg(F.avg(F.col("failed").cast("double"))).first()[0]
    messages = lines.select("run_id", message_of(F.col("line")).alias("message")).where(F.col("message").isNotNull()).distinct()
    found = messages.join(finished, "run_id").groupBy("message").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("failed").alias("failed_runs")
    )
    return found.withColumn("lift", F.try_divide(F.col("failed_runs") / F.col("runs"), F.lit(share).cast("double")))


def failed_runs_last_lines(outcomes: DataFrame, lines: DataFrame, n: int = 3) -> DataFrame:
    """The last ``n`` distinct submit-output lines of every failed run."""
    failed = outcomes.where(~F.col("verdict").isin("succeeded", "running")).select("run_id", "verdict")
    distinct_lines = lines.join(failed.select("run_id"), "run_id", "left_semi").groupBy(
        "run_id", "line_no"
    ).agg(F.first("line").alias("line"))
    w = Window.partitionBy("run_id").orderBy(F.col("line_no").desc())
    last = distinct_lines.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    return last.join(failed, "run_id").select("run_id", "verdict", "line_no", "line")
