"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import re

from dayledger.plans import joblogs, pricing, sales, steps
from tests.conftest import data_dir

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rate_side_is_broadcast_and_sales_scan_is_pruned(spark):
    plan = _plan(pricing.price_statistics_table(spark, data_dir("sf0.001")))
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "price_paid" in line)
    read = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert sorted(c.split(":")[0] for c in read.split(",")) == ["city", "county", "district", "price", "transfer_date"]


def test_day_filter_reaches_the_scan(spark):
    plan = _plan(steps.day_window_filter(spark, data_dir("sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "GreaterThanOrEqual(ds,2024-12-01)" in scan and "LessThan(ds,2025-01-01)" in scan


def test_no_python_in_table_jobs(spark):
    tables = data_dir("sf0.001")
    for df in [
        pricing.price_statistics_table(spark, tables),
        sales.median_price_by_district(spark, tables),
        sales.sampled_share(spark, tables),
        joblogs.job_run_outcomes(spark, tables),
        joblogs.poll_failure_stats(spark, tables),
    ]:
        assert not PYTHON_NODES.search(_plan(df))


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = _plan(sales.top_districts_by_mean_price(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_repeat_sales_are_paired_without_a_join(spark):
    plan = _plan(sales.repeat_sales(spark, data_dir("sf0.001")))
    # One shuffle drops copies, one pairs the sales of a day and one links the days.
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 3


def test_no_python_in_json_and_feed_steps(spark):
    from dayledger.operators import conform
    from dayledger.operators import feeds as feed_ops
    from dayledger.sources.tables import load

    tables = data_dir("sf0.001")
    judged = conform.judge_lines(load(spark, tables, "price_paid_lines"))
    current = feed_ops.current_landings(load(spark, tables, "launch_landings"))
    for df in [
        conform.rejected_lines(judged),
        conform.accepted_records(judged),
        feed_ops.launch_items(current),
        feed_ops.landing_status_audit(load(spark, tables, "launch_landings")),
        steps.window_template(spark, tables),
    ]:
        assert not PYTHON_NODES.search(_plan(df))
