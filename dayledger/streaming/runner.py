"""Starting a stream that processes what is available and then stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dayledger.sources.committed import commit_folder, committed_folders, write_folder

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark) -> None:
    """Keep streaming state in RocksDB (off-heap, incremental checkpoints)
    unless the session already names a state store. The choice is recorded
    in each query's checkpoint, so restarts keep using the same store."""
    current = spark.conf.get(STATE_STORE_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)


def run_available(writer, timeout_s: float | None = None) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` with ``availableNow`` and wait."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def read_stream(spark, path: str, schema, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """A file stream of ``path`` with a declared schema."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(path)


#: A changelog's batches are combined after this many of them.
COMPACT_AFTER = 20


def changelog_batch(path: str, keys: list[str], compact_after: int = COMPACT_AFTER):
    """A ``foreachBatch`` function for update-mode aggregations: each batch appends the
    groups it changed to the log at ``path``, and readers take the latest row of each
    group with :func:`read_latest`. A repeated batch adds the same rows once more, which
    changes nothing. Now and then all batches are combined, so what readers read
    depends on the number of groups and not on that of batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commit_folder(spark, path, write_folder(batch.withColumn("batch_id", F.lit(batch_id)), path))
        folders = committed_folders(spark, path)
        if len(folders) >= compact_after:
            latest = _latest(spark.read.parquet(*folders), keys)
            commit_folder(spark, path, write_folder(latest, path), replaces=folders)

    return write


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v")).select(*keys, "_v.*")


def read_latest(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame | None:
    """Current value of each group in a changelog written by :func:`changelog_batch`;
    None before the first batch."""
    folders = committed_folders(spark, path)
    return _latest(spark.read.parquet(*folders), keys).select(*columns) if folders else None
