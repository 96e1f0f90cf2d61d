"""Job outcomes updated as submit output and poll lines stream in.

Both line streams become one stream of what single lines say about a run: an id, an
exit code, a driver state, or that a poll failed. A stateful aggregation keeps, per
run, the first or last id of each kind by line number and the set of its polls'
states and failures, so lines may arrive in any order and more than once.

Each micro-batch gets the whole summary of the runs it touched from that state,
works out their outcomes and appends them to a changelog. So a batch reads only the
state of its own runs, however many batches came before. :func:`read_outcomes`
returns the latest outcome per run, with runs that never logged anything filled in
from the runs table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.functions import joblogs as L
from dayledger.operators import joblogs as ops
from dayledger.session import materialize, use_utc
from dayledger.sources.schemas import STATUS_POLLS, SUBMIT_LINES
from dayledger.streaming.runner import changelog_batch, read_latest, read_stream, run_available, use_rocksdb_state

IDS = {
    "application_id": L.application_id,
    "driver_pod": L.driver_pod,
    "exit_code": L.exit_code,
    "driver_id": L.driver_id,
}


def line_events(lines: DataFrame, polls: DataFrame) -> DataFrame:
    """What each line says, leaving out lines that say nothing: the ids in submit
    output, and a poll's state or failure."""
    line = F.col("line")
    found = lines.select("run_id", "line_no", *[match(line).alias(name) for name, match in IDS.items()])
    found = found.where(" OR ".join(f"{name} IS NOT NULL" for name in IDS))
    state = F.when(L.is_state_line(line), L.driver_state(line))
    # A failure is the same on all lines of its poll, so it is kept once.
    poll = F.struct("poll_no", F.when(state.isNotNull(), F.col("line_no")).alias("line_no"), state.alias("state"),
                    F.when(F.col("return_code") != 0, 1).otherwise(0).alias("failed"))
    polled = polls.select("run_id", poll.alias("poll")).where("poll.state IS NOT NULL OR poll.failed = 1")
    return found.unionByName(polled, allowMissingColumns=True)


def summarize(events: DataFrame) -> DataFrame:
    """One row per run: its ids, and the states and failures of its polls."""
    order = F.col("line_no")
    return events.groupBy("run_id").agg(
        *[(ops.first_by if name == "driver_id" else ops.last_by)(F.col(name), order).alias(name) for name in IDS],
        F.collect_set("poll").alias("polls"),
    )


def outcomes_from_summaries(runs: DataFrame, summaries: DataFrame) -> DataFrame:
    """Outcome rows from the summaries of :func:`summarize` and the runs table."""
    polls = summaries.select("run_id", F.explode("polls").alias("p")).select("run_id", "p.*")
    polls = polls.groupBy("run_id", "poll_no").agg(
        ops.last_by(F.col("state"), F.col("line_no")).alias("poll_state"), F.max("failed").alias("failed")
    )
    tracking = ops.tracking_from_summary(polls)
    return ops.outcomes_from(runs, summaries.drop("polls"), tracking).select(*ops.OUTCOME_COLUMNS)


def run_outcomes_stream(
    spark: SparkSession,
    runs: DataFrame,
    lines_source: str,
    polls_source: str,
    output: str,
    checkpoint: str,
    max_files: int | None = None,
) -> str:
    """Process lines added since the last run; append the new outcomes of
    the runs they touch (read them with :func:`read_outcomes`)."""
    use_utc(spark)
    use_rocksdb_state(spark)
    lines = read_stream(spark, lines_source, SUBMIT_LINES, max_files=max_files)
    polls = read_stream(spark, polls_source, STATUS_POLLS, max_files=max_files)
    append = changelog_batch(output, ["run_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch is read several times, but its state must be updated once. A cached
        # batch isn't enough: joins of it with itself read the stream's state again.
        changed = materialize(batch)
        touched = runs.join(changed.select("run_id"), "run_id", "left_semi")
        append(outcomes_from_summaries(touched, changed), batch_id)

    summaries = summarize(line_events(lines, polls))
    writer = summaries.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    run_available(writer.foreachBatch(write))
    return output


def read_outcomes(spark: SparkSession, runs: DataFrame, output: str) -> DataFrame:
    """Current outcome of every run: the latest computed outcome, or for a
    run whose lines said nothing so far, its outcome from no lines."""
    latest = read_latest(spark, output, ["run_id"], ops.OUTCOME_COLUMNS)
    nothing = summarize(line_events(spark.createDataFrame([], SUBMIT_LINES), spark.createDataFrame([], STATUS_POLLS)))
    if latest is None:
        return outcomes_from_summaries(runs, nothing)
    quiet = runs.join(latest.select("run_id"), "run_id", "left_anti")
    return latest.unionByName(outcomes_from_summaries(quiet, nothing))
