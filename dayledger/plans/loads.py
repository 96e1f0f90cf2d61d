"""Typed JSON load: raw sale lines into a typed 16-column table.

Accepted lines are appended to ``dataset.table`` (created when absent);
rejected lines go, with their file, line number and reason, to a reject
location. Without a reject location any reject fails the load before anything is
appended. A second load of the same input appends its rows again. INPUT is a file
or folder of JSON lines, and a report of what became of each file's lines can be
written too::

    spark-submit -m dayledger.plans.loads INPUT DATASET TABLE [REJECT_PATH [REPORT_PATH]]
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.functions.json import strip_space
from dayledger.operators import conform
from dayledger.session import build_session, remove_folder, use_utc, work_path
from dayledger.sources import schemas
from dayledger.sources.catalog import read_table, table_create_append
from dayledger.sources.files import number_lines, read_text_lines
from dayledger.sources.tables import load, table_path


class RejectedLinesError(ValueError):
    """Lines were rejected and no reject location was given."""


def read_lines(spark: SparkSession, input_path: str, input_format: str = "parquet") -> DataFrame:
    """Sale lines: a table ``(line_id, source_file, line_no, line)`` in Parquet, or plain
    text files, whose lines are numbered once they are stored."""
    if input_format == "text":
        return read_text_lines(spark, input_path).withColumnRenamed("value", "line")
    df = spark.read.format(input_format).load(input_path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schemas.SALE_LINES.fields])


def typed_json_load(
    spark: SparkSession,
    input_path: str,
    dataset: str,
    table: str,
    reject_path: str | None = None,
    input_format: str = "parquet",
    table_location: str | None = None,
    report_path: str | None = None,
) -> str:
    """Load, set rejects aside, append; returns the table's name.

    The lines are judged once and written to a work folder, so the reject
    check, the reject output, the report and the append all read the same judged
    rows. The folder is removed at the end. Rejects and report are appended to what
    their paths hold.
    """
    use_utc(spark)
    judged = conform.judge_lines(read_lines(spark, input_path, input_format))
    staged = work_path(spark, "typed_json_load")
    # Stage the raw line and its reason only; the stripped text is cheap to
    # recompute and would double the staged bytes.
    judged.drop("_text").write.parquet(staged)
    try:
        lines = spark.read.parquet(staged)
        rejected = F.col("reason").isNotNull()
        if reject_path is None and not lines.where(rejected).isEmpty():
            raise RejectedLinesError("lines were rejected and no reject location was given")
        if reject_path is not None or report_path is not None:
            numbered = number_lines(lines) if input_format == "text" else lines
        if reject_path is not None:
            rejects = numbered.where(rejected).select("line_id", "source_file", "line_no", "line", "reason")
            rejects.write.mode("append").parquet(reject_path)
        if report_path is not None:
            conform.load_report(numbered).write.mode("append").parquet(report_path)
        accepted = conform.accepted_records(lines.withColumn("_text", strip_space(F.col("line"))))
        return table_create_append(accepted, dataset, table, table_location)
    finally:
        remove_folder(spark, staged)


def load_report_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw sale lines into a fresh typed table and report, per delivered
    file, how many lines were loaded or rejected, and why."""
    base = work_path(spark, "load_report_by_file")
    typed_json_load(
        spark,
        table_path(tables_dir, "price_paid_lines"),
        "dayledger_loads",
        "report_" + base.rsplit("/", 1)[-1],
        reject_path=f"{base}/rejects",
        table_location=f"{base}/table",
        report_path=f"{base}/report",
    )
    return spark.read.parquet(f"{base}/report")


def json_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw sale line the typed load rejects, with the reason."""
    use_utc(spark)
    judged = conform.judge_lines(load(spark, tables_dir, "price_paid_lines"))
    return conform.rejected_lines(judged)


def typed_json_load_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw sale lines table into a fresh typed table and return it."""
    base = work_path(spark, "typed_json_load_table")
    name = typed_json_load(
        spark,
        table_path(tables_dir, "price_paid_lines"),
        "dayledger_loads",
        "sales_" + base.rsplit("/", 1)[-1],
        reject_path=f"{base}/rejects",
        table_location=f"{base}/table",
    )
    dataset, table = [p.strip("`") for p in name.split(".")]
    return read_table(spark, dataset, table)


def main(argv: list[str]) -> None:
    """Command-line entry point; the input is JSON lines."""
    if not 3 <= len(argv) <= 5:
        raise SystemExit("usage: INPUT DATASET TABLE [REJECT_PATH [REPORT_PATH]]")
    path, dataset, table, reject, report = [*argv, None, None][:5]
    spark = build_session("typed_json_load")
    typed_json_load(spark, path, dataset, table, reject, input_format="text", report_path=report)


if __name__ == "__main__":
    main(sys.argv[1:])

