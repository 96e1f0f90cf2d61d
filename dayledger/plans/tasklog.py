"""Scheduler log reports over the task_log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayledger.operators import tasklog as ops
from dayledger.session import use_utc
from dayledger.sources.tables import load


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, tables_dir, "task_log")


def task_event_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log events per day, DAG and event type."""
    return ops.event_counts_by_day(_log(spark, tables_dir))


def task_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished attempts, failures and failure rate per DAG task."""
    return ops.failure_rates(_log(spark, tables_dir))


def task_attempt_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each task attempt that ends, with start, end, outcome and duration."""
    return ops.attempt_durations(_log(spark, tables_dir))


def backfill_lag_by_dag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per DAG, events, late events (over two days) and the largest lag in days."""
    return ops.backfill_lag(_log(spark, tables_dir))


def daily_task_event_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, failed task events and the failed tasks in log order."""
    return ops.daily_failed_names(_log(spark, tables_dir))


def task_retry_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task run: attempts, retries, success and time from first start to last end."""
    return ops.retry_chains(_log(spark, tables_dir))


def task_concurrency_by_day(spark: SparkSession, tables_dir: str, limit: int = 32) -> DataFrame:
    """Per day, the most task attempts that ran at once, when, and the seconds that
    ``limit`` (the scheduler's number of parallel tasks) or more ran."""
    return ops.concurrency_by_day(ops.attempt_durations(_log(spark, tables_dir)), limit)


def dag_run_outcomes(spark: SparkSession, tables_dir: str, timeout_minutes: int = 60) -> DataFrame:
    """State, tasks and times of every DAG run, and whether it overran its timeout."""
    return ops.dag_run_outcomes(_log(spark, tables_dir), timeout_minutes)


# Reference SQL (DuckDB dialect) over the tables registered as views.

TASK_EVENT_COUNTS_BY_DAY_SQL = """
SELECT CAST(dttm AS DATE) AS day, dag_id, event, count(*) AS events FROM task_log GROUP BY ALL
"""

TASK_FAILURE_RATES_SQL = """
SELECT dag_id, task_id, count(*) AS finished, count(*) FILTER (WHERE event = 'failed') AS failures,
       count(*) FILTER (WHERE event = 'failed') / count(*) AS failure_rate
FROM task_log WHERE task_id IS NOT NULL AND event IN ('success', 'failed') GROUP BY ALL
"""

TASK_ATTEMPT_DURATIONS_SQL = """
WITH rows AS (
  SELECT id, dttm, dag_id, task_id, event, execution_date,
         lead(event) OVER w AS next_event, lead(dttm) OVER w AS next_dttm
  FROM task_log
  WHERE task_id IS NOT NULL AND execution_date IS NOT NULL AND event IN ('running', 'success', 'failed')
  WINDOW w AS (PARTITION BY dag_id, task_id, execution_date ORDER BY dttm, id)
)
SELECT id AS start_id, dag_id, task_id, execution_date, dttm AS started, next_dttm AS ended,
       next_event AS outcome, CAST(floor(date_diff('microsecond', dttm, next_dttm) / 1000000) AS BIGINT) AS seconds
FROM rows WHERE event = 'running' AND next_event IN ('success', 'failed')
"""

BACKFILL_LAG_BY_DAG_SQL = """
SELECT dag_id, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(dttm) - epoch_us(execution_date) > 2 * 86400000000) AS late,
       CAST(floor(max(epoch_us(dttm) - epoch_us(execution_date)) / 86400000000) AS BIGINT) AS max_lag_days
FROM task_log WHERE execution_date IS NOT NULL GROUP BY dag_id
"""

DAILY_TASK_EVENT_NAMES_SQL = """
SELECT CAST(dttm AS DATE) AS day, count(*) AS n,
       string_agg(CASE WHEN task_id IS NULL THEN dag_id ELSE dag_id || '.' || task_id END, ' & ' ORDER BY id) AS names
FROM task_log WHERE event = 'failed' GROUP BY 1
"""

TASK_LOG_EVENT_STREAM_SQL = """
SELECT date_trunc('hour', dttm) AS window_start, event, count(*) AS events FROM task_log GROUP BY ALL
"""

TASK_LOG_COPY_SQL = "SELECT id, dttm, dag_id, task_id, event, execution_date, owner, extra FROM task_log"

TASK_RETRY_CHAINS_SQL = """
WITH agg AS (
  SELECT dag_id, task_id, execution_date,
         count(*) FILTER (WHERE event = 'running') AS attempts,
         count(*) FILTER (WHERE event = 'up_for_retry') AS retries,
         bool_or(event = 'success') AS succeeded,
         min(dttm) FILTER (WHERE event = 'running') AS first_start,
         max(dttm) FILTER (WHERE event IN ('success', 'failed', 'up_for_retry')) AS last_end
  FROM task_log WHERE task_id IS NOT NULL AND execution_date IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN last_end >= first_start
               THEN CAST(floor(date_diff('microsecond', first_start, last_end) / 1000000) AS BIGINT) END AS total_seconds
FROM agg WHERE attempts > 0
"""

TASK_CONCURRENCY_BY_DAY_SQL = f"""
WITH spans AS (
  SELECT started, ended FROM ({TASK_ATTEMPT_DURATIONS_SQL}) WHERE started < ended
), changes AS (
  SELECT started AS moment, 1 AS change FROM spans
  UNION ALL SELECT ended, -1 FROM spans
  UNION ALL SELECT unnest(generate_series(min(date_trunc('day', started)), max(ended), INTERVAL 1 DAY)), 0 FROM spans
), moments AS (
  SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS running,
         coalesce(lead(moment) OVER (ORDER BY moment), moment) AS next_moment
  FROM changes GROUP BY moment
)
SELECT CAST(moment AS DATE) AS day, CAST(max(running) AS BIGINT) AS peak,
       arg_min(moment, (-running, moment)) AS peak_at,
       coalesce(sum(date_diff('microsecond', moment, next_moment)) FILTER (WHERE running >= 32), 0) / 1e6 AS seconds_at_limit
FROM moments GROUP BY 1 HAVING max(running) > 0
"""

DAG_RUN_OUTCOMES_SQL = """
WITH events AS (
  SELECT *, row_number() OVER (PARTITION BY dag_id, execution_date, task_id ORDER BY dttm DESC, id DESC) AS back
  FROM task_log WHERE task_id IS NOT NULL AND execution_date IS NOT NULL
    AND event IN ('running', 'success', 'failed', 'up_for_retry', 'skipped', 'clear')
), runs AS (
  SELECT dag_id, execution_date, count(*) FILTER (WHERE back = 1) AS tasks,
         count(*) FILTER (WHERE back = 1 AND event = 'failed') AS failed_tasks,
         count(*) FILTER (WHERE back = 1 AND event IN ('running', 'up_for_retry', 'clear')) > 0 AS unfinished,
         min(dttm) FILTER (WHERE event = 'running') AS started, max(dttm) AS last
  FROM events GROUP BY 1, 2
)
SELECT dag_id, execution_date,
       CASE WHEN unfinished THEN 'unfinished' WHEN failed_tasks > 0 THEN 'failed' ELSE 'success' END AS state,
       tasks, failed_tasks, started, CASE WHEN NOT unfinished THEN last END AS finished,
       CASE WHEN unfinished THEN (SELECT max(dttm) FROM task_log) ELSE last END - started > INTERVAL 60 MINUTES AS timed_out
FROM runs
"""
