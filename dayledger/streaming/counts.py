"""Windowed streaming counts.

* Daily sale counts with a watermark on sale time: a day's count is
  emitted once the watermark passes the end of the day, and sales arriving
  after that are dropped, so state stays bounded by the watermark delay.
* Hourly scheduler-log event counts with no watermark: nothing is dropped
  for arriving late; every micro-batch appends the windows it changed to a
  changelog, and the current counts are the latest row per window and event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.session import use_utc
from dayledger.sources.schemas import SALES, TASK_LOG
from dayledger.streaming.runner import changelog_batch, read_latest, read_stream, run_available, use_rocksdb_state


def daily_sales_counts(sales: DataFrame, delay: str) -> DataFrame:
    """Sales per UTC sale day, closed by a watermark of ``delay`` on sale time."""
    timed = sales.where(F.col("transfer_date").isNotNull()).select(
        F.timestamp_seconds("transfer_date").alias("sold_at")
    )
    counted = timed.withWatermark("sold_at", delay).groupBy(F.window("sold_at", "1 day")).agg(
        F.count(F.lit(1)).alias("sales")
    )
    return counted.select(F.col("window.start").cast("date").alias("sale_day"), "sales")


def run_daily_sales_counts(
    spark: SparkSession, source: str, output: str, checkpoint: str, delay: str = "7 days", max_files: int | None = 1
) -> str:
    """Append the days closed since the last run to the Parquet table at ``output``."""
    use_utc(spark)
    use_rocksdb_state(spark)
    counts = daily_sales_counts(read_stream(spark, source, SALES, max_files=max_files), delay)
    writer = counts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    run_available(writer.option("path", output))
    return output


def hourly_event_counts(log: DataFrame) -> DataFrame:
    """Log events per hour window and event type."""
    counted = log.groupBy(F.window("dttm", "1 hour"), "event").agg(F.count(F.lit(1)).alias("events"))
    return counted.select(F.col("window.start").alias("window_start"), "event", "events")


def run_hourly_event_counts(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int | None = None
) -> str:
    """Process log rows added since the last run and rewrite the hourly counts."""
    use_utc(spark)
    use_rocksdb_state(spark)
    counts = hourly_event_counts(read_stream(spark, source, TASK_LOG, max_files=max_files))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    run_available(writer.foreachBatch(changelog_batch(output, ["window_start", "event"])))
    return output


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current hourly counts from the changelog."""
    return read_latest(spark, output, ["window_start", "event"], ["window_start", "event", "events"])
