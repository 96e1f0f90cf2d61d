"""Incremental feed digest: each run judges only landings added since the
previous run and appends one digest row per landing to a Parquet table.

A re-landed day appears once per landing; readers take the latest
``fetched_at`` per (feed, ds). The file sink commits each micro-batch
exactly once, so restarts never repeat or lose a landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.functions.dates import string_to_date
from dayledger.operators.feeds import judge
from dayledger.session import use_utc
from dayledger.sources.schemas import LANDINGS
from dayledger.streaming.runner import read_stream

COLUMNS = ["landing_id", "feed", "ds", "fetched_at", "n", "names", "message", "status"]


def digest_landings(landings: DataFrame) -> DataFrame:
    """Digest row of each landing, judged from its own body."""
    judged = judge(landings, location=F.col("url"))
    return judged.select(
        "landing_id", "feed", string_to_date("ds").alias("ds"), "fetched_at", "n", "names", "message", "status"
    )


def run_incremental_digest(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files: int | None = None,
    table: str | None = None,
) -> str:
    """Append the digest of landings added since the last run to the Parquet
    table at ``output`` (registered in the catalog as ``table`` when given)."""
    use_utc(spark)
    stream = digest_landings(read_stream(spark, source, LANDINGS, max_files=max_files))
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .outputMode("append")
    )
    query = writer.trigger(availableNow=True)
    started = query.toTable(table) if table is not None else query.start()
    started.awaitTermination()
    if started.exception() is not None:
        raise started.exception()
    return output


def current_digest(spark: SparkSession, output: str) -> DataFrame:
    """Latest digest row per (feed, ds) from the appended table."""
    rows = spark.read.parquet(output)
    latest = rows.groupBy("feed", "ds").agg(F.max_by(F.struct(*COLUMNS), F.struct("fetched_at", "landing_id")).alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in COLUMNS])
