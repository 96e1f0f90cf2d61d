"""Date-partitioned landing of raw feed responses.

Each response body is stored as one text file under
``<root>/feed=<feed>/ds=<YYYY-MM-DD>/``. Writes use dynamic partition
overwrite, so landing a day again replaces that day only and leaves every
other day's folder as it was.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayledger.session import parallelism, session_settings
from dayledger.sources.files import is_missing_path

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType(), True),
        T.StructField("feed", T.StringType(), True),
        T.StructField("ds", T.StringType(), True),
    ]
)


def land_documents(responses: DataFrame, root: str) -> None:
    """Store ``body`` of each (feed, ds) row as that day's document.

    At most one row per (feed, ds) is expected; rows are hash-partitioned on
    the day so one task writes each day's single file. The work here is
    one file per day, not bytes, so the number of write tasks is set to the
    cluster's parallelism rather than left to byte-based coalescing (which
    would give every file to a single task).
    """
    docs = responses.select(
        F.col("body").alias("value"), "feed", F.col("ds").cast("string").alias("ds")
    )
    tasks = parallelism(responses.sparkSession)
    (
        docs.repartition(tasks, "feed", "ds")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed", "ds")
        .text(root)
    )


def _listing(spark: SparkSession):
    """Settings for listing a landing root. There is a folder for each day, and by
    default each would be listed by a task of its own."""
    return session_settings(spark, {LISTING_TASKS: str(4 * parallelism(spark))})


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed document: feed, ds (text), location, body."""
    try:
        with _listing(spark):
            df = spark.read.schema(DOCUMENT_SCHEMA).text(root, wholetext=True)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], "feed string, ds string, location string, body string")
    return df.select(
        "feed", "ds", F.col("_metadata.file_path").alias("location"), F.col("value").alias("body")
    )


def landed_days(spark: SparkSession, root: str) -> DataFrame:
    """(feed, ds as date) of every landed document, listing files only.

    The binary-file source reads no file content when only the path and
    partition columns are selected.
    """
    schema = "path string, modificationTime timestamp, length long, content binary, feed string, ds string"
    try:
        with _listing(spark):
            files = spark.read.format("binaryFile").schema(schema).load(root)
        return files.select("feed", F.col("ds").cast("date").alias("ds")).distinct()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], "feed string, ds date")
