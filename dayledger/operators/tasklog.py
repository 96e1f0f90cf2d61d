"""Scheduler audit log analytics.

Rows: ``(id, dttm, dag_id, task_id, event, execution_date, owner, extra)``.
A task attempt logs ``running`` and then ``success``, ``failed`` or
``up_for_retry``; days are UTC calendar days of ``dttm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayledger.functions.dates import seconds_between, timestamp_day
from dayledger.operators.scans import next_in_order

END_EVENTS = ["success", "failed"]
# A log row counts as late when it arrives this many days after its run day.
LATE_AFTER_DAYS = 2
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000
# Events that say where a task stands, and those after which it isn't done.
TASK_EVENTS = ["running", "success", "failed", "up_for_retry", "skipped", "clear"]
OPEN_EVENTS = ["running", "up_for_retry", "clear"]


def event_counts_by_day(log: DataFrame) -> DataFrame:
    """Log events per UTC day, DAG and event."""
    return log.groupBy(timestamp_day("dttm").alias("day"), "dag_id", "event").agg(
        F.count(F.lit(1)).alias("events")
    )


def failure_rates(log: DataFrame) -> DataFrame:
    """Finished attempts, failures and failure rate per DAG task."""
    ended = log.where(F.col("task_id").isNotNull() & F.col("event").isin(*END_EVENTS))
    agg = ended.groupBy("dag_id", "task_id").agg(
        F.count(F.lit(1)).alias("finished"),
        F.count(F.when(F.col("event") == "failed", 1)).alias("failures"),
    )
    return agg.withColumn("failure_rate", F.col("failures") / F.col("finished"))


def attempt_durations(log: DataFrame) -> DataFrame:
    """Pair each ``running`` row with the ``success``/``failed`` row that
    directly follows it for the same (dag_id, task_id, execution_date)."""
    rows = log.where(
        F.col("task_id").isNotNull()
        & F.col("execution_date").isNotNull()
        & F.col("event").isin("running", *END_EVENTS)
    ).select("id", "dttm", "dag_id", "task_id", "event", "execution_date")
    # The next row of the same task run; a run logged very many times is
    # split by day of the log time rather than ordered in one task.
    nxt = next_in_order(
        rows, ["dag_id", "task_id", "execution_date"], ["dttm", "id"], F.to_date("dttm"), ["event", "dttm"]
    )
    ended = nxt.where((F.col("event") == "running") & F.col("next_event").isin(*END_EVENTS))
    return ended.select(
        F.col("id").alias("start_id"),
        "dag_id",
        "task_id",
        "execution_date",
        F.col("dttm").alias("started"),
        F.col("next_dttm").alias("ended"),
        F.col("next_event").alias("outcome"),
        seconds_between("dttm", "next_dttm").alias("seconds"),
    )


def backfill_lag(log: DataFrame) -> DataFrame:
    """Per DAG: events with a run day, late ones, and the largest lag in whole days."""
    rows = log.where(F.col("execution_date").isNotNull())
    lag = F.unix_micros(F.col("dttm").cast("timestamp")) - F.unix_micros(F.col("execution_date").cast("timestamp"))
    return (
        rows.select("dag_id", lag.alias("lag"))
        .groupBy("dag_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("lag") > LATE_AFTER_DAYS * MICROS_PER_DAY, 1)).alias("late"),
            F.floor(F.max("lag") / F.lit(MICROS_PER_DAY)).cast("long").alias("max_lag_days"),
        )
    )


def daily_failed_names(log: DataFrame) -> DataFrame:
    """Per day with failures: how many, and ``dag.task`` names in id order."""
    failed = log.where(F.col("event") == "failed").select(
        timestamp_day("dttm").alias("day"),
        "id",
        F.when(F.col("task_id").isNull(), F.col("dag_id"))
        .otherwise(F.concat_ws(".", "dag_id", "task_id"))
        .alias("name"),
    )
    return failed.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.expr("listagg(name, ' & ') WITHIN GROUP (ORDER BY id)").alias("names"),
    )


def retry_chains(log: DataFrame) -> DataFrame:
    """Per task run (dag_id, task_id, execution_date) that started: attempts,
    retries, whether it ever succeeded, and the time from its first start to
    its last recorded end."""
    rows = log.where(F.col("task_id").isNotNull() & F.col("execution_date").isNotNull())
    ends = ["success", "failed", "up_for_retry"]
    agg = rows.groupBy("dag_id", "task_id", "execution_date").agg(
        F.count(F.when(F.col("event") == "running", 1)).alias("attempts"),
        F.count(F.when(F.col("event") == "up_for_retry", 1)).alias("retries"),
        F.max(F.col("event") == "success").alias("succeeded"),
        F.min(F.when(F.col("event") == "running", F.col("dttm"))).alias("first_start"),
        F.max(F.when(F.col("event").isin(*ends), F.col("dttm"))).alias("last_end"),
    ).where(F.col("attempts") > 0)
    return agg.select(
        "dag_id", "task_id", "execution_date", "attempts", "retries", "succeeded", "first_start", "last_end",
        F.when(F.col("last_end") >= F.col("first_start"), seconds_between("first_start", "last_end")).alias("total_seconds"),
    )


def concurrency_by_day(attempts: DataFrame, limit: int) -> DataFrame:
    """How many attempts (``started``, ``ended``) run at once, per UTC day in which one runs.

    An attempt runs from its start up to but excluding its end. ``peak`` is the
    largest number at one moment of the day, ``peak_at`` the earliest such moment
    (midnight if carried over), and ``seconds_at_limit`` how long ``limit`` or more ran.

    Starts and ends are first summed per moment, then per minute and per day. The
    number running at any moment is the sum over earlier days, earlier minutes of the
    day and earlier moments of the minute, so no task orders more than one minute, one
    day's minutes or the list of days.
    """
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    spans = attempts.select(micros("started").alias("from"), micros("ended").alias("to")).where(F.col("from") < F.col("to"))
    changes = spans.select(
        F.explode(F.array(F.struct(F.col("from").alias("at"), F.lit(1).alias("change")),
                          F.struct(F.col("to").alias("at"), F.lit(-1).alias("change")))).alias("c")
    ).select("c.*")
    # Every midnight is a moment too: what runs then counts for the new day.
    day_of = lambda c: F.floor(F.col(c) / F.lit(MICROS_PER_DAY))
    days = spans.agg(F.min(day_of("from")).alias("first"), F.max(day_of("to")).alias("last")).where("first IS NOT NULL")
    midnights = days.select(F.explode(F.sequence("first", "last")).alias("day"))
    midnights = midnights.select((F.col("day") * MICROS_PER_DAY).alias("at"), F.lit(0).alias("change"))
    moments = (
        changes.unionByName(midnights)
        .groupBy("at")
        .agg(F.sum("change").alias("change"))
        .select("at", "change", day_of("at").alias("day"), F.floor(F.col("at") / F.lit(MICROS_PER_MINUTE)).alias("minute"))
    )

    earlier = lambda window: F.coalesce(F.sum("change").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    minutes = moments.groupBy("day", "minute").agg(F.sum("change").alias("change"))
    # One row a day.
    carried = minutes.groupBy("day").agg(F.sum("change").alias("change"))
    carried = carried.select("day", earlier(Window.orderBy("day")).alias("before_day"))
    minutes = minutes.select("day", "minute", earlier(Window.partitionBy("day").orderBy("minute")).alias("before_minute"))
    within = F.sum("change").over(Window.partitionBy("day", "minute").orderBy("at"))
    running = (
        moments.withColumn("within", within)
        .join(minutes, ["day", "minute"])
        .join(carried, "day")
        .select("day", "at", "change", (F.col("before_day") + F.col("before_minute") + F.col("within")).alias("running"))
    )

    # Time at the limit: the moments that leave it less those that reach it.
    now, before = F.col("running") >= limit, F.col("running") - F.col("change") >= limit
    into_day = F.col("at") - F.col("day") * MICROS_PER_DAY
    passed = F.when(before & ~now, into_day).when(now & ~before, -into_day).otherwise(0)
    daily = running.groupBy("day").agg(
        F.min(F.struct(-F.col("running"), F.col("at"))).alias("top"),
        F.sum(passed).alias("passed"),
        F.max_by(F.when(now, MICROS_PER_DAY).otherwise(0), "at").alias("rest"),
    )
    return daily.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        (-F.col("top.col1")).alias("peak"),
        F.timestamp_micros("top.at").cast("timestamp_ntz").alias("peak_at"),
        ((F.col("passed") + F.col("rest")) / 1e6).alias("seconds_at_limit"),
    ).where(F.col("peak") > 0)


def dag_run_outcomes(log: DataFrame, timeout_minutes: int) -> DataFrame:
    """One row per DAG run (``dag_id``, ``execution_date``): its state, its tasks, when it
    started and finished, and whether that took longer than the timeout.

    A task stands where its last event says, so one that failed and then succeeded is
    not a failed task. A run with open tasks is unfinished, and its time counts up to
    the latest row of the log."""
    rows = log.where(F.col("task_id").isNotNull() & F.col("execution_date").isNotNull() & F.col("event").isin(*TASK_EVENTS))
    tasks = rows.groupBy("dag_id", "execution_date", "task_id").agg(
        F.max_by("event", F.struct("dttm", "id")).alias("last_event"),
        F.min(F.when(F.col("event") == "running", F.col("dttm"))).alias("started"),
        F.max("dttm").alias("last"),
    )
    runs = tasks.groupBy("dag_id", "execution_date").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("last_event") == "failed").alias("failed_tasks"),
        F.max(F.col("last_event").isin(*OPEN_EVENTS)).alias("open"),
        F.min("started").alias("started"),
        F.max("last").alias("last"),
    )
    latest = F.lit(log.agg(F.max("dttm")).first()[0]).cast("timestamp_ntz")
    until = F.when(F.col("open"), latest).otherwise(F.col("last"))
    minutes = (F.unix_micros(until.cast("timestamp")) - F.unix_micros(F.col("started").cast("timestamp"))) / F.lit(MICROS_PER_MINUTE)
    return runs.select(
        "dag_id",
        "execution_date",
        F.when(F.col("open"), "unfinished").when(F.col("failed_tasks") > 0, "failed").otherwise("success").alias("state"),
        "tasks",
        "failed_tasks",
        "started",
        F.when(~F.col("open"), F.col("last")).alias("finished"),
        (minutes > timeout_minutes).alias("timed_out"),
    )
