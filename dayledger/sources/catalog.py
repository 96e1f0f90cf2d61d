"""Catalog tables: create if absent, then append.

Tables are read with the folders inside theirs. So besides files appended by batch
jobs, a table can hold a folder per load of a job that may repeat its last load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# The table option that makes readers take files of nested folders too.
NESTED = "recursiveFileLookup"


def qualified(dataset: str, table: str) -> str:
    """Quoted ``dataset.table`` name."""
    return f"`{dataset}`.`{table}`"


def table_create_append(df: DataFrame, dataset: str, table: str, location: str | None = None) -> str:
    """Append ``df`` to ``dataset.table``, creating the dataset and the table
    when they do not exist. With ``location`` the table's files live there
    (an external table on shared storage)."""
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{dataset}`")
    writer = df.write.mode("append").format("parquet").option(NESTED, "true")
    if location is not None:
        writer = writer.option("path", location)
    name = qualified(dataset, table)
    writer.saveAsTable(name)
    return name


def append_once(df: DataFrame, dataset: str, table: str, load_id: str, location: str | None = None) -> str:
    """Like :func:`table_create_append`, but a repeated load with the same ``load_id``
    takes the place of the earlier one, whether that was finished or not."""
    spark, name = df.sparkSession, qualified(dataset, table)
    if not spark.catalog.tableExists(name):
        table_create_append(df.limit(0), dataset, table, location)
    about = {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    if f"{NESTED}=true" not in about.get("Storage Properties", ""):
        spark.sql(f"ALTER TABLE {name} SET SERDEPROPERTIES ('{NESTED}' = 'true')")
    df.write.mode("overwrite").parquet(f"{about['Location']}/load={load_id}")
    spark.catalog.refreshTable(name)
    return name


def read_table(spark: SparkSession, dataset: str, table: str) -> DataFrame:
    """Read a catalog table."""
    return spark.table(qualified(dataset, table))
