"""Job outcome reports over the recorded submit and poll tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayledger.operators import joblogs as ops
from dayledger.session import materialize, use_utc
from dayledger.sources.tables import load


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    use_utc(spark)
    return (
        load(spark, tables_dir, "submit_runs"),
        load(spark, tables_dir, "submit_lines"),
        load(spark, tables_dir, "status_polls"),
    )


def _poll_summary(polls: DataFrame) -> DataFrame:
    """Per-poll summaries, computed once: every later step reads them."""
    return materialize(ops.poll_summary(polls))


def job_run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome row per submission: mode, ids, exit code, driver state, verdict."""
    runs, lines, polls = _tables(spark, tables_dir)
    return ops.job_run_outcomes(runs, lines, summary=_poll_summary(polls))


def run_mode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which log patterns apply to each submission."""
    runs, _, _ = _tables(spark, tables_dir)
    return ops.run_mode_labels(runs)


def run_log_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application id, driver pod, exit code and driver id found in each run's output."""
    runs, lines, _ = _tables(spark, tables_dir)
    return ops.run_log_ids(runs, lines)


def driver_state_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The driver state parsed out of every status-poll line that reports one."""
    _, _, polls = _tables(spark, tables_dir)
    return ops.driver_state_lines(polls)


def poll_state_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and poll, the state carried forward and failed polls so far, up to where tracking stops."""
    _, _, polls = _tables(spark, tables_dir)
    return ops.timeline_from_summary(_poll_summary(polls))


def poll_failure_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, recorded and failed polls and the longest run of failed polls."""
    _, _, polls = _tables(spark, tables_dir)
    return ops.poll_failure_stats(polls, summary=_poll_summary(polls))


def run_verdict_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs per submission day, mode and verdict."""
    runs, lines, polls = _tables(spark, tables_dir)
    outcomes = ops.job_run_outcomes(runs, lines, keep=["submitted_at"], summary=_poll_summary(polls))
    return ops.run_verdict_by_day(outcomes)


def exit_code_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kubernetes runs per logged exit code, never-logged included."""
    runs, lines, _ = _tables(spark, tables_dir)
    return ops.exit_code_distribution(runs, lines)


def runs_without_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs with no submit output, or tracked standalone runs with no polls."""
    runs, lines, polls = _tables(spark, tables_dir)
    return ops.runs_without_logs(runs, lines, polls)


def failure_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages in submit output, and how much more often than others the runs with each failed."""
    runs, lines, polls = _tables(spark, tables_dir)
    return ops.failure_messages(ops.job_run_outcomes(runs, lines, polls), lines)


def failed_runs_last_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last three submit-output lines of every failed run."""
    runs, lines, polls = _tables(spark, tables_dir)
    outcomes = ops.job_run_outcomes(runs, lines, summary=_poll_summary(polls))
    return ops.failed_runs_last_lines(outcomes, lines)


# Reference SQL (DuckDB dialect) over the tables registered as views.

_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

RUN_MODE_SQL = """
CASE WHEN coalesce(master, 'yarn') LIKE '%yarn%' AND deploy_mode IS NOT DISTINCT FROM 'cluster' THEN 'yarn_cluster'
     WHEN coalesce(master, 'yarn') LIKE '%k8s%' THEN 'kubernetes'
     WHEN coalesce(master, 'yarn') LIKE '%spark://%' AND deploy_mode IS NOT DISTINCT FROM 'cluster' THEN 'standalone_cluster'
     ELSE 'other' END
"""

RUN_MODE_LABELS_SQL = f"SELECT run_id, master, deploy_mode, {RUN_MODE_SQL} AS mode FROM submit_runs"

STATE_SQL = (
    f"trim(replace(replace(string_split(trim(line, {_SPACE}), ' : ')[2], ',', ''), '\"', ''), {_SPACE})"
)

DRIVER_STATE_LINES_SQL = f"""
SELECT run_id, poll_no, line_no, {STATE_SQL} AS state FROM status_polls WHERE contains(line, 'driverState')
"""

_IDS_CTE = """
ids AS (
  SELECT run_id,
    arg_max(nullif(regexp_extract(line, 'application[0-9_]+'), ''), line_no)
      FILTER (WHERE regexp_extract(line, 'application[0-9_]+') <> '') AS application_id,
    arg_max(regexp_extract(line, 'pod name: (.+?-[a-z0-9]+-driver)', 1), line_no)
      FILTER (WHERE regexp_extract(line, 'pod name: (.+?-[a-z0-9]+-driver)', 1) <> '') AS driver_pod,
    arg_max(TRY_CAST(regexp_extract(line, 'Exit code: ([0-9]+)', 1) AS INTEGER), line_no)
      FILTER (WHERE TRY_CAST(regexp_extract(line, 'Exit code: ([0-9]+)', 1) AS INTEGER) IS NOT NULL) AS exit_code,
    arg_min(regexp_extract(line, 'driver-[0-9-]+'), line_no)
      FILTER (WHERE regexp_extract(line, 'driver-[0-9-]+') <> '') AS driver_id
  FROM submit_lines GROUP BY run_id
)
"""

RUN_LOG_IDS_SQL = f"""
WITH {_IDS_CTE}
SELECT r.run_id, application_id, driver_pod, exit_code, driver_id
FROM submit_runs r LEFT JOIN ids USING (run_id)
"""

_POLLS_CTE = f"""
poll_summary AS (
  SELECT run_id, poll_no,
    arg_max({STATE_SQL}, line_no) FILTER (WHERE contains(line, 'driverState') AND {STATE_SQL} IS NOT NULL) AS poll_state,
    max(CASE WHEN return_code <> 0 THEN 1 ELSE 0 END) AS failed
  FROM status_polls GROUP BY run_id, poll_no
), timeline_all AS (
  SELECT run_id, poll_no,
    coalesce(last_value(poll_state IGNORE NULLS) OVER w, 'SUBMITTED') AS state,
    CAST(sum(failed) OVER w AS INTEGER) AS failed_polls
  FROM poll_summary
  WINDOW w AS (PARTITION BY run_id ORDER BY poll_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), stops AS (
  SELECT run_id, min(poll_no) AS stop_poll FROM timeline_all
  WHERE state IN ('FINISHED', 'UNKNOWN', 'KILLED', 'FAILED', 'ERROR') OR failed_polls >= 11
  GROUP BY run_id
), timeline AS (
  SELECT t.run_id, t.poll_no, t.state, t.failed_polls FROM timeline_all t LEFT JOIN stops s USING (run_id)
  WHERE s.stop_poll IS NULL OR t.poll_no <= s.stop_poll
), tracking AS (
  SELECT run_id, arg_max(state, poll_no) AS end_state, arg_max(failed_polls, poll_no) AS end_failed
  FROM timeline GROUP BY run_id
)
"""

POLL_STATE_TIMELINE_SQL = f"WITH {_POLLS_CTE} SELECT run_id, poll_no, state, failed_polls FROM timeline"

_OUTCOMES_CTE = f"""
{_IDS_CTE}, {_POLLS_CTE}, base AS (
  SELECT r.run_id, r.return_code, r.submitted_at, {RUN_MODE_SQL} AS mode,
         ids.application_id, ids.driver_pod, ids.exit_code, ids.driver_id, t.end_state, t.end_failed
  FROM submit_runs r LEFT JOIN ids USING (run_id) LEFT JOIN tracking t USING (run_id)
), shaped AS (
  SELECT run_id, mode, return_code, submitted_at,
    CASE WHEN mode = 'yarn_cluster' THEN application_id END AS application_id,
    CASE WHEN mode = 'kubernetes' THEN driver_pod END AS driver_pod,
    CASE WHEN mode = 'kubernetes' THEN exit_code END AS exit_code,
    CASE WHEN mode = 'standalone_cluster' THEN driver_id END AS driver_id,
    (mode = 'standalone_cluster' AND driver_id IS NOT NULL AND return_code = 0) AS tracked,
    end_state, end_failed
  FROM base
), outcomes AS (
  SELECT run_id, mode, application_id, driver_pod, exit_code, driver_id,
    CASE WHEN tracked THEN coalesce(end_state, 'SUBMITTED') END AS driver_state,
    CASE WHEN tracked THEN coalesce(end_failed, 0) END AS failed_polls,
    tracked, return_code, submitted_at
  FROM shaped
), verdicts AS (
  SELECT *,
    CASE WHEN return_code <> 0 THEN 'submit_failed'
         WHEN mode = 'kubernetes' AND (exit_code IS NULL OR exit_code <> 0) THEN 'pod_failed'
         WHEN mode = 'standalone_cluster' AND driver_id IS NULL THEN 'no_driver_id'
         WHEN tracked AND failed_polls >= 11 THEN 'poll_failed'
         WHEN tracked AND driver_state IN ('FINISHED', 'UNKNOWN', 'KILLED', 'FAILED', 'ERROR')
              AND driver_state <> 'FINISHED' THEN 'driver_failed'
         WHEN tracked AND driver_state NOT IN ('FINISHED', 'UNKNOWN', 'KILLED', 'FAILED', 'ERROR') THEN 'running'
         ELSE 'succeeded' END AS verdict
  FROM outcomes
)
"""

JOB_RUN_OUTCOMES_SQL = f"""
WITH {_OUTCOMES_CTE}
SELECT run_id, mode, application_id, driver_pod, exit_code, driver_id, driver_state,
       CAST(failed_polls AS INTEGER) AS failed_polls, verdict
FROM verdicts
"""

RUN_VERDICT_BY_DAY_SQL = f"""
WITH {_OUTCOMES_CTE}
SELECT CAST(submitted_at AS DATE) AS day, mode, verdict, count(*) AS runs FROM verdicts GROUP BY ALL
"""

FAILED_RUNS_LAST_LINES_SQL = f"""
WITH {_OUTCOMES_CTE}, failed AS (
  SELECT run_id, verdict FROM verdicts WHERE verdict NOT IN ('succeeded', 'running')
), distinct_lines AS (
  SELECT run_id, line_no, any_value(line) AS line FROM submit_lines WHERE run_id IN (SELECT run_id FROM failed)
  GROUP BY run_id, line_no
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC) AS r FROM distinct_lines
)
SELECT run_id, verdict, line_no, line FROM ranked JOIN failed USING (run_id) WHERE r <= 3
"""

POLL_FAILURE_STATS_SQL = """
WITH polls AS (
  SELECT run_id, poll_no, max(CASE WHEN return_code <> 0 THEN 1 ELSE 0 END) AS failed
  FROM status_polls GROUP BY run_id, poll_no
), islands AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY poll_no)
          - row_number() OVER (PARTITION BY run_id, failed ORDER BY poll_no) AS island
  FROM polls
), streaks AS (
  SELECT run_id, max(n) AS longest FROM (
    SELECT run_id, island, count(*) AS n FROM islands WHERE failed = 1 GROUP BY run_id, island
  ) GROUP BY run_id
)
SELECT p.run_id, count(*) AS polls, CAST(sum(failed) AS BIGINT) AS failed,
       CAST(coalesce(any_value(s.longest), 0) AS INTEGER) AS longest_streak
FROM polls p LEFT JOIN streaks s USING (run_id) GROUP BY p.run_id
"""

EXIT_CODE_DISTRIBUTION_SQL = f"""
WITH {_IDS_CTE}
SELECT ids.exit_code, count(*) AS runs, count(*) FILTER (WHERE r.return_code <> 0) AS submit_failed
FROM submit_runs r LEFT JOIN ids USING (run_id)
WHERE {RUN_MODE_SQL} = 'kubernetes'
GROUP BY ids.exit_code
"""

RUNS_WITHOUT_LOGS_SQL = f"""
WITH {_IDS_CTE}
SELECT r.run_id, {RUN_MODE_SQL} AS mode,
  CASE WHEN r.run_id NOT IN (SELECT run_id FROM submit_lines) THEN 'no_lines' ELSE 'no_polls' END AS problem
FROM submit_runs r LEFT JOIN ids USING (run_id)
WHERE r.run_id NOT IN (SELECT run_id FROM submit_lines)
   OR ({RUN_MODE_SQL} = 'standalone_cluster' AND r.return_code = 0 AND ids.driver_id IS NOT NULL
       AND r.run_id NOT IN (SELECT run_id FROM status_polls))
"""

FAILURE_MESSAGES_SQL = f"""
WITH counted AS (
  SELECT run_id, verdict <> 'succeeded' AS failed FROM ({JOB_RUN_OUTCOMES_SQL}) WHERE verdict <> 'running'
), messages AS (
  SELECT DISTINCT run_id, regexp_replace(
    trim(regexp_extract(line, '^[ \\t-\\r]*([^\\r\\n]*)', 1), ' ' || chr(9) || chr(11) || chr(12)),
    '[A-Za-z]*[0-9][A-Za-z0-9]*', '#', 'g') AS message
  FROM submit_lines
)
SELECT message, count(*) AS runs, count(*) FILTER (WHERE failed) AS failed_runs,
       count(*) FILTER (WHERE failed) / count(*)
         / nullif((SELECT count(*) FILTER (WHERE failed) / count(*) FROM counted), 0) AS lift
FROM messages JOIN counted USING (run_id) WHERE message <> '' GROUP BY 1
"""
