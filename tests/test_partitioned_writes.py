"""Partitioned writes: reruns replace only the partitions they write."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import functions as F

from dayledger.plans import pricing, sales
from dayledger.sources.tables import load
from tests.conftest import data_dir


def _digests(root: str) -> dict[str, str]:
    out = {}
    for folder in sorted(os.listdir(root)):
        path = os.path.join(root, folder)
        if os.path.isdir(path):
            h = hashlib.sha256()
            for name in sorted(os.listdir(path)):
                with open(os.path.join(path, name), "rb") as f:
                    h.update(name.encode() + f.read())
            out[folder] = h.hexdigest()
    return out


def test_sales_export_rerun_rewrites_only_named_months(spark, scratch):
    table = load(spark, data_dir("sf0.001"), "price_paid")
    target = os.path.join(scratch, "export")
    sales.export_sales_by_month(table, target)
    before = _digests(target)
    assert "month=__HIVE_DEFAULT_PARTITION__" in before
    back = sales.read_sales_by_month(spark, target)
    assert back.count() == table.count()
    sales.export_sales_by_month(table, target, months=["2024-03-01"])
    after = _digests(target)
    assert after.keys() == before.keys()
    changed = {k for k in before if before[k] != after[k]}
    assert changed == {"month=2024-03-01"}
    assert sales.read_sales_by_month(spark, target).count() == table.count()


def test_daily_statistics_rerun_replaces_only_its_days(spark, scratch):
    tables = data_dir("sf0.001")
    sales_df, docs = load(spark, tables, "price_paid"), load(spark, tables, "rate_docs")
    target = os.path.join(scratch, "daily")
    pricing.run_price_statistics_daily(spark, sales_df, docs, target, "2024-01-01", "2024-04-01")
    before = _digests(target)
    full = pricing.read_daily_partitions(spark, target)
    rows = full.count()
    pricing.run_price_statistics_daily(spark, sales_df, docs, target, "2024-02-01", "2024-02-08")
    after = _digests(target)
    changed = {k for k in before if before[k] != after[k]}
    assert changed and all("2024-02-0" in k for k in changed)
    assert pricing.read_daily_partitions(spark, target).count() == rows
    days = pricing.read_daily_partitions(spark, target).select(F.min("transfer_date"), F.max("transfer_date")).first()
    assert str(days[0]) >= "2024-01-01" and str(days[1]) < "2024-04-01"


def test_rerun_empties_months_that_lost_their_sales(spark, scratch):
    table = load(spark, data_dir("sf0.001"), "price_paid")
    target = os.path.join(scratch, "export")
    sales.export_sales_by_month(table, target)
    before = _digests(target)
    month = F.date_format(F.timestamp_seconds("transfer_date"), "yyyy-MM")
    left = table.where(month != "2024-03")  # also without the sales that have no day
    sales.export_sales_by_month(left, target, months=["2024-03-01", None])
    after = _digests(target)
    assert {k for k in before if before[k] != after[k]} == {"month=2024-03-01", "month=__HIVE_DEFAULT_PARTITION__"}
    back = sales.read_sales_by_month(spark, target)
    assert back.where("month is null or month = date '2024-03-01'").count() == 0
    assert back.count() == left.count()


def test_rerun_empties_days_that_lost_their_sales(spark, scratch):
    tables = data_dir("sf0.001")
    sales_df, docs = load(spark, tables, "price_paid"), load(spark, tables, "rate_docs")
    target = os.path.join(scratch, "daily")
    pricing.run_price_statistics_daily(spark, sales_df, docs, target, "2024-01-01", "2024-02-01")
    rows = pricing.read_daily_partitions(spark, target)
    others = rows.where("transfer_date < date '2024-01-10'").count()
    assert rows.count() > others
    pricing.run_price_statistics_daily(spark, sales_df.limit(0), docs, target, "2024-01-10", "2024-02-01")
    assert pricing.read_daily_partitions(spark, target).count() == others
