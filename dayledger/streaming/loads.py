"""Continuous typed JSON load.

Each micro-batch of raw sale lines is judged once. Accepted rows are appended to
the typed catalog table, the same that batch loads append to, and rejects with
their reason to a quarantine table. A run can stop after a batch was appended and
before the checkpoint says so; the batch is then repeated under the same name and
takes the place of what was appended, so every line is loaded or rejected exactly
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.operators import conform
from dayledger.session import use_utc
from dayledger.sources.catalog import append_once
from dayledger.sources.schemas import SALE_LINES
from dayledger.streaming.runner import read_stream, run_available


def _load_batch(dataset: str, table: str, quarantine: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # The query's id is kept in its checkpoint, so it outlives restarts.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        load_id = f"{query}-{batch_id}"
        judged = conform.judge_lines(batch).persist()
        try:
            append_once(conform.accepted_records(judged), dataset, table, load_id)
            rejects = judged.where(F.col("reason").isNotNull())
            append_once(rejects.select("line_id", "source_file", "line_no", "line", "reason"), dataset, quarantine, load_id)
        finally:
            judged.unpersist()

    return write


def run_typed_load_stream(
    spark: SparkSession, source: str, dataset: str, table: str, quarantine: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Judge lines added since the last run; append accepted rows to ``dataset.table``
    and rejects to ``dataset.quarantine``."""
    use_utc(spark)
    lines = read_stream(spark, source, SALE_LINES, max_files=max_files)
    load = _load_batch(dataset, table, quarantine)
    run_available(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load))
