"""Session helpers: shared work folders and temporary settings."""

from __future__ import annotations

from dayledger.session import parallelism, session_settings, shared_dir, work_path


def test_work_paths_live_under_the_shared_folder(spark):
    root = shared_dir(spark)
    first, second = work_path(spark, "job"), work_path(spark, "job")
    assert first.startswith(root + "/dayledger/job/") and second.startswith(root + "/dayledger/job/")
    assert first != second


def test_settings_are_restored(spark):
    key, other = "spark.sql.parquet.aggregatePushdown", "spark.sql.shuffle.partitions"
    before = spark.conf.get(other)
    with session_settings(spark, {key: "true", other: "3"}):
        assert spark.conf.get(key) == "true" and spark.conf.get(other) == "3"
    assert spark.conf.get(other) == before
    assert spark.conf.get(key, "false") in ("false", None)


def test_parallelism_is_positive(spark):
    assert parallelism(spark) >= 1
