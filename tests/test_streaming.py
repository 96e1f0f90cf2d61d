"""Streaming jobs: results equal the batch jobs, and restarts neither
repeat nor lose input. Input arrives as several files between runs."""

from __future__ import annotations

import os
import uuid

import pytest

from pyspark.sql import functions as F

from dayledger.operators import joblogs as batch_joblogs
from dayledger.operators import conform, pricing
from dayledger.operators import feeds as feed_ops
from dayledger.plans import loads as batch_load
from dayledger.streaming import counts, digest, joblogs, loads, pricing as stream_pricing
from dayledger.sources.tables import load
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]


def _deliver(df, folder, parts=3):
    """Append ``df`` to ``folder`` in ``parts`` files, yielding after each."""
    ordered = df.withColumn("_n", F.monotonically_increasing_id()).cache()
    bounds = ordered.agg(F.min("_n"), F.max("_n")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) / parts
    for k in range(parts):
        a, b = lo + round(step * k), lo + round(step * (k + 1))
        ordered.where((F.col("_n") >= a) & (F.col("_n") < b)).drop("_n").coalesce(1).write.mode("append").parquet(folder)
        yield k
    ordered.unpersist()


@pytest.mark.parametrize("scale", SCALES)
def test_incremental_digest_each_landing_once(spark, scratch, scale):
    landings = load(spark, data_dir(scale), "launch_landings")
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    for _ in _deliver(landings, src):
        digest.run_incremental_digest(spark, src, out, ckpt)
    digest.run_incremental_digest(spark, src, out, ckpt)
    got = spark.read.parquet(out)
    assert got.count() == landings.count()
    assert got.select("landing_id").distinct().count() == landings.count()
    expected = digest.digest_landings(landings)
    assert_same_rows(spark_rows(got.select(*digest.COLUMNS)), spark_rows(expected.select(*digest.COLUMNS)), "digest")
    current = digest.current_digest(spark, out)
    latest = {(r["feed"], str(r["ds"])): r["landing_id"] for r in feed_ops.current_landings(landings).collect()}
    assert {(r["feed"], str(r["ds"])): r["landing_id"] for r in current.collect()} == latest


@pytest.mark.parametrize("scale", SCALES)
def test_typed_load_stream_equals_one_load(spark, scratch, scale, monkeypatch):
    lines = load(spark, data_dir(scale), "price_paid_lines")
    src, ckpt = (os.path.join(scratch, n) for n in ("src", "ckpt"))
    table = f"lines_{uuid.uuid4().hex}"
    run = lambda: loads.run_typed_load_stream(spark, src, "stream_loads", table, f"{table}_rejects", ckpt)
    append = loads.append_once

    def stop_after_append(df, dataset, name, load_id):
        append(df, dataset, name, load_id)
        raise RuntimeError("stopped between append and checkpoint")

    for part in _deliver(lines, src):
        if part == 1:
            monkeypatch.setattr(loads, "append_once", stop_after_append)
            with pytest.raises(Exception, match="stopped between"):
                run()
            monkeypatch.setattr(loads, "append_once", append)
        run()
    run()
    judged = conform.judge_lines(lines)
    accepted = spark_rows(conform.accepted_records(judged))
    assert_same_rows(spark_rows(spark.table(f"stream_loads.{table}")), accepted, "rows")
    rejects = spark.table(f"stream_loads.{table}_rejects").select("line_id", "source_file", "line_no", "reason")
    assert_same_rows(spark_rows(rejects), spark_rows(conform.rejected_lines(judged)), "rejects")
    # Batch loads append to the same table.
    batch_load.typed_json_load(spark, src, "stream_loads", table, reject_path=os.path.join(scratch, "rejects"))
    assert spark.table(f"stream_loads.{table}").count() == 2 * len(accepted)


@pytest.mark.parametrize("scale", SCALES)
def test_price_stream_equals_batch(spark, scratch, scale):
    tables = data_dir(scale)
    sales, docs = load(spark, tables, "price_paid"), load(spark, tables, "rate_docs")
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    for _ in _deliver(sales, src):
        stream_pricing.run_price_statistics_stream(spark, src, docs, out, ckpt)
    got = stream_pricing.read_statistics(spark, out)
    assert_same_rows(spark_rows(got), spark_rows(pricing.price_statistics(sales, docs, "EUR")), "prices")


@pytest.mark.parametrize("scale", SCALES)
def test_outcome_stream_equals_batch_in_any_order(spark, scratch, scale):
    tables = data_dir(scale)
    runs, lines, polls = (load(spark, tables, t) for t in ("submit_runs", "submit_lines", "status_polls"))
    shuffled_lines = lines.orderBy(F.rand(3))
    shuffled_polls = polls.orderBy(F.rand(4))
    lsrc, psrc, out, ckpt = (os.path.join(scratch, n) for n in ("l", "p", "out", "ckpt"))
    for _ in zip(_deliver(shuffled_lines, lsrc), _deliver(shuffled_polls, psrc)):
        joblogs.run_outcomes_stream(spark, runs, lsrc, psrc, out, ckpt)
    joblogs.run_outcomes_stream(spark, runs, lsrc, psrc, out, ckpt)
    expected = batch_joblogs.job_run_outcomes(runs, lines, polls)
    assert_same_rows(spark_rows(joblogs.read_outcomes(spark, runs, out)), spark_rows(expected), "outcomes")


def test_outcomes_dont_read_the_state_again(spark, scratch, monkeypatch):
    tables = data_dir("sf0.001")
    runs, lines, polls = (load(spark, tables, t) for t in ("submit_runs", "submit_lines", "status_polls"))
    lsrc, psrc, out, ckpt = (os.path.join(scratch, n) for n in ("l", "p", "out", "ckpt"))
    lines.write.parquet(lsrc)
    polls.write.parquet(psrc)
    outcomes, sources = joblogs.outcomes_from_summaries, []

    def noted(touched, summaries):
        sources.append(summaries._jdf.queryExecution().toRdd().toDebugString())
        return outcomes(touched, summaries)

    monkeypatch.setattr(joblogs, "outcomes_from_summaries", noted)
    joblogs.run_outcomes_stream(spark, runs, lsrc, psrc, out, ckpt)
    assert sources and not any("StateStore" in source for source in sources)


@pytest.mark.parametrize("scale", SCALES)
def test_hourly_counts_keep_late_rows(spark, scratch, scale):
    log = load(spark, data_dir(scale), "task_log")
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    for _ in _deliver(log.orderBy(F.rand(5)), src):
        counts.run_hourly_event_counts(spark, src, out, ckpt)
    got = counts.read_hourly_counts(spark, out)
    assert got.agg(F.sum("events")).first()[0] == log.count()
    assert_same_rows(spark_rows(got), spark_rows(counts.hourly_event_counts(log)), "hourly")


def test_watermark_closes_days_and_drops_late_sales(spark, scratch):
    rows = [(1704067200.0 + 3600 * h,) for h in range(0, 24 * 10, 6)]  # ten days, four sales a day
    late = [(1704067200.0 + 3600,)]  # a sale for the first day arriving after the others
    from dayledger.sources.schemas import SALES

    def frame(values):
        return spark.createDataFrame([tuple(v if f.name == "transfer_date" else None for f in SALES.fields) for (v,) in values], SALES)

    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    frame(rows).coalesce(1).write.mode("append").parquet(src)
    counts.run_daily_sales_counts(spark, src, out, ckpt, delay="2 days")
    frame(late).coalesce(1).write.mode("append").parquet(src)
    counts.run_daily_sales_counts(spark, src, out, ckpt, delay="2 days")
    got = {str(r["sale_day"]): r["sales"] for r in spark.read.parquet(out).collect()}
    assert got["2024-01-01"] == 4
    assert all(v == 4 for v in got.values())
