"""Current state of each sale from addition, change and delete records.

Per transaction: any delete record removes the sale; otherwise a change
record wins over the addition. Each batch is reduced with one aggregation
per transaction (combined map-side, so a transaction delivered very many
times is never gathered whole) and appended to the state table. The reduced
rows keep deletions and which kind of record won, and reading combines them by
the same rule. So the order and the split of deliveries don't matter, and
applying a batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.sources.committed import commit_folder, committed_folders, write_folder
from dayledger.sources.schemas import SALE_FIELDS, SALES

# Which record wins when a transaction has no delete record.
STATUS_PRIORITY = {"C": 2, "A": 1}
DELETE_STATUS = "D"


def reduce_batch(batch: DataFrame) -> DataFrame:
    """One row per transaction: ``deleted`` and the winning ``row`` (if any).

    Ties between differing rows of one status are broken by the row's own
    values, so the choice is deterministic.
    """
    priority = F.when(F.col("record_status") == "C", STATUS_PRIORITY["C"]).when(
        F.col("record_status") == "A", STATUS_PRIORITY["A"]
    )
    candidate = F.when(priority.isNotNull(), F.struct(priority.alias("_priority"), *[F.col(c) for c in SALE_FIELDS]))
    return (
        batch.where(F.col("transaction").isNotNull())
        .groupBy("transaction")
        .agg(
            F.max(F.coalesce(F.col("record_status") == DELETE_STATUS, F.lit(False))).alias("deleted"),
            F.max(candidate).alias("row"),
        )
    )


def combine(reduced: DataFrame) -> DataFrame:
    """One reduced row per transaction from those of several batches."""
    return reduced.groupBy("transaction").agg(F.max("deleted").alias("deleted"), F.max("row").alias("row"))


def _reduced(spark: SparkSession, folders: list[str]) -> DataFrame:
    return combine(spark.read.parquet(*folders))


def read_state(spark: SparkSession, root: str) -> DataFrame:
    """The current sales (empty before the first batch)."""
    folders = committed_folders(spark, root)
    if not folders:
        return spark.createDataFrame([], SALES)
    current = _reduced(spark, folders).where(~F.col("deleted") & F.col("row").isNotNull())
    return current.select(*[F.col(f"row.{c}").alias(c) for c in SALE_FIELDS])


def upsert(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Add a batch of records to the state table at ``root``. Only the reduced
    batch is written; an unfinished write is never read."""
    commit_folder(spark, root, write_folder(reduce_batch(batch), root))


def compact(spark: SparkSession, root: str) -> None:
    """Combine all batches so far into one folder, so that reads stay fast.
    Run it now and then, but not while another compaction runs."""
    folders = committed_folders(spark, root)
    if len(folders) > 1:
        commit_folder(spark, root, write_folder(_reduced(spark, folders), root), replaces=folders)
