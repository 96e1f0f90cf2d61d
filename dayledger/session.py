"""Session settings and the shared work folder.

Every job works in UTC: sale days, month starts and hour windows are UTC
calendar units whatever the cluster's default time zone is.

Jobs that must materialise intermediate results (landed documents, streaming
checkpoints, written tables read back) put them under the shared folder the
cluster names in ``spark.checkpoint.dir``. The folder is read from the
session; it is never replaced by a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on; returns the session."""
    for key, value in UTC_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "dayledger") -> SparkSession:
    """Session for command-line entry points (``spark-submit``)."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in UTC_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session."""
    try:
        context = spark.sparkContext
        folder = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir", None)
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) expose settings only.
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return folder.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/dayledger/{name}/{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder. Only for work folders that the same run has written."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in
    the shared checkpoint folder.

    Used for intermediates read several times by one job: Spark does not
    always reuse identical shuffles, and a checkpoint on shared storage also
    survives the loss of the executors that computed it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply runtime settings for one step, then restore the previous values."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield spark
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def parallelism(spark: SparkSession) -> int:
    """The cluster's default parallelism (shuffle partitions when unknown)."""
    try:
        return max(1, spark.sparkContext.defaultParallelism)
    except Exception:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
