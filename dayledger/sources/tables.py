"""Named Parquet tables in one folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.sources.schemas import TABLE_SCHEMAS

# Identical rows that are numbered at once.
_BLOCK = 10_000
# Stand between values and for NULL in a row key.
_BETWEEN, _NULL = "\x1f", "\x1e"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared column order and types.

    Only the declared columns are selected, so Parquet column pruning and
    filter pushdown apply to whatever the caller uses downstream.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def load_with_row_key(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Some columns of a table (default: all), plus ``_row_key``: a checksum of all the
    row's values and its number among identical rows, so a row keeps its key however
    the table is split into files. Only the checksum and the wanted columns are
    shuffled. Identical rows are counted before that, and numbered in blocks, so that
    no array holds all of a very common row."""
    df = load(spark, tables_dir, name)
    columns = columns or df.columns
    # Engines write doubles differently as text, but not decimals.
    plain = [F.col(c).try_cast("decimal(38,6)") if kind == "double" else F.col(c) for c, kind in df.dtypes]
    values = [F.coalesce(value.cast("string"), F.lit(_NULL)) for value in plain]
    keyed = df.select(*columns, F.md5(F.concat_ws(_BETWEEN, *values)).alias("_checksum"))
    counted = keyed.groupBy("_checksum", *columns).agg(F.count(F.lit(1)).alias("_n"))
    blocks = counted.withColumn("_first", F.explode(F.expr(f"sequence(1L, _n, {_BLOCK}L)")))
    numbered = blocks.withColumn("_number", F.explode(F.expr(f"sequence(_first, least(_n, _first + {_BLOCK - 1}L))")))
    return numbered.select(*columns, F.concat_ws(_BETWEEN, "_checksum", F.col("_number").cast("string")).alias("_row_key"))
