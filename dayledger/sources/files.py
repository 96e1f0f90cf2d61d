"""File sources and sinks: JSON lines, text, Parquet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dayledger.operators.broadcast import broadcast_if_small
from dayledger.session import materialize


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because there is nothing at its path."""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_json_lines(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """JSON lines; with a schema no inference pass is run over the input."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_records(
    spark: SparkSession, path: str, schema: StructType, input_format: str = "json"
) -> DataFrame:
    """Records in JSON lines or Parquet, conformed to ``schema``'s columns."""
    if input_format == "json":
        return read_json_lines(spark, path, schema)
    df = spark.read.format(input_format).load(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line: ``value``, the ``source_file`` it came from, the ``part`` of
    the file (its first byte) that one task read, and ``line_id``, which is unique and
    rises within a part. Store the rows before :func:`number_lines` numbers them."""
    df = spark.read.text(path, lineSep="\n")
    return df.select(
        F.monotonically_increasing_id().alias("line_id"),
        df["_metadata.file_path"].alias("source_file"),
        df["_metadata.file_block_start"].alias("part"),
        "value",
    )


def number_lines(stored: DataFrame) -> DataFrame:
    """Add ``line_no``, each line's number in its file from 1.

    Large files are read by many tasks, and none of them knows how many lines come
    before its part. So lines are counted per part, and a part's lines are numbered from
    the sum of the parts before it. The parts of one file are read in any order."""
    parts = stored.groupBy("source_file", "part").agg(F.min("line_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("source_file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_file", "part", "_first", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"))
    parts = materialize(parts)
    numbered = stored.join(broadcast_if_small(parts, parts.count()), ["source_file", "part"])
    line_no = (F.col("_before") + F.col("line_id") - F.col("_first") + 1).alias("line_no")
    return numbered.select(*stored.columns, line_no)


def parquet_overwrite(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Replace a folder with Parquet (codec ``none`` for an uncompressed copy)."""
    writer = df.write.mode("overwrite")
    if compression is not None:
        writer = writer.option("compression", compression)
    writer.parquet(path)


def parquet_partition_overwrite(
    df: DataFrame, path: str, partition_cols: list[str], covers: Column | None = None
) -> None:
    """Write Parquet partitioned by ``partition_cols``, replacing only the
    partitions present in ``df`` and leaving all other partitions untouched.

    ``covers`` is a condition on the partition columns (as text) that says which
    partitions ``df`` is the whole of. Those that exist but get no rows are
    emptied.

    The rebalance hint lets adaptive execution size the write tasks: small
    partitions are merged, and a partition value holding a large share of
    the rows is split over several tasks (several files in its folder)
    instead of landing in one task.
    """
    before = set() if covers is None else _partition_files(df.sparkSession, path, partition_cols, covers)
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
    if before:
        # A partition that got rows has new files only.
        stale = before & _partition_files(df.sparkSession, path, partition_cols, covers)
        empty = df.sparkSession.createDataFrame([], df.drop(*partition_cols).schema)
        for folder in sorted({file.rsplit("/", 1)[0] for file in stale}):
            empty.write.mode("overwrite").parquet(folder)


def _partition_files(spark: SparkSession, path: str, partition_cols: list[str], covers: Column) -> set[str]:
    """Files of the partitions that meet a condition; only lists them."""
    columns = "path string, modificationTime timestamp, length long, content binary"
    schema = ", ".join([columns, *[f"`{c}` string" for c in partition_cols]])
    try:
        files = spark.read.format("binaryFile").schema(schema).load(path)
    except AnalysisException as error:
        if is_missing_path(error):
            return set()
        raise
    return {row["path"] for row in files.where(covers).select(F.col("path")).collect()}
