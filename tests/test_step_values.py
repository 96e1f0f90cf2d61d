"""Single steps over small made-up tables, with their expected values written out."""

from __future__ import annotations

import json
import os
from datetime import date, datetime, timedelta

import pytest

from dayledger.operators import history, joblogs, tasklog
from dayledger.plans import steps
from dayledger.sources.files import read_json_lines
from dayledger.sources.schemas import LANDINGS, RATE_DOCS, SALE_DELIVERIES, SALE_FIELDS, SALES, TASK_LOG
from dayledger.sources.tables import table_path


def _sale(**values):
    return tuple((dict.fromkeys(SALE_FIELDS) | values).values())


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    body = '{"launches": [{"name": "B"}, {"name": "A & C"}, {"name": "B"}]}'
    rows = {
        "price_paid": ([_sale(transaction="t1", price=100.0, transfer_date=1709251200.5, city="X"),
                        _sale(transaction="t2", price=300.0, transfer_date=1709337599.0, city="X"), _sale(transaction="t3")], SALES),
        "rate_docs": ([(1, "GBP", "2024-03-01", "2024-03-01", {"2024-03-01": {"EUR": 1.5}})], RATE_DOCS),
        "launch_landings": ([(1, "f", "2024-03-01", datetime(2024, 3, 2), "u", 200, body), (2, "f", "2024-03-02", datetime(2024, 3, 3), "u", 200, "[]"),
                             (3, "f", "2024-03-03", datetime(2024, 3, 4), "u", 200, '{"launches": []}')], LANDINGS),
    }
    for name, (data, schema) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(table_path(folder, name))
    return folder


def test_columns_are_derived_renamed_and_aliased(spark, tables):
    derived = {r["transaction"]: (r["transfer_date"], r["source"]) for r in steps.derive_columns(spark, tables).collect()}
    assert derived == {"t1": (date(2024, 3, 1), "price_paid"), "t2": (date(2024, 3, 1), "price_paid"), "t3": (None, "price_paid")}
    assert [r.asDict() for r in steps.rename_drop_columns(spark, tables).collect()] == [{"doc_id": 1, "from": "GBP", "date": date(2024, 3, 1)}]
    aliased = steps.select_alias(spark, tables).first().asDict()
    assert aliased == {"rate_day": date(2024, 3, 1), "currency": "EUR", "conversion_rate": 1.5}


def test_statistics_as_one_statement(spark, tables):
    assert [tuple(r) for r in steps.temp_view_sql(spark, tables).collect()] == [(date(2024, 3, 1), None, None, "X", "EUR", 300.0)]


def test_names_are_plucked_counted_and_joined(spark, tables):
    first, empty = date(2024, 3, 1), date(2024, 3, 3)
    assert {r["ds"]: r["names"] for r in steps.array_pluck(spark, tables).collect()} == {first: ["B", "A & C", "B"], empty: []}
    joined = {r["ds"]: (r["n"], r["names"]) for r in steps.array_count_join(spark, tables).collect()}
    assert joined == {first: (3, "B & A & C & B"), empty: (0, "")}
    assert [tuple(r) for r in steps.daily_count_names(spark, tables).collect()] == [("f", first, 3, "B & A & C & B")]


def test_json_lines_without_a_schema(spark, scratch):
    path = os.path.join(scratch, "lines.json")
    with open(path, "w") as f:
        f.writelines(json.dumps(r) + "\n" for r in ({"a": 1, "b": "x"}, {"a": 2.5, "c": [True]}))
    found = read_json_lines(spark, path)
    assert found.dtypes == [("a", "double"), ("b", "string"), ("c", "array<boolean>")]
    assert {tuple(r.asDict().values()).__repr__() for r in found.collect()} == {"(1.0, 'x', None)", "(2.5, None, [True])"}


def test_dag_runs_end_where_their_tasks_stand(spark):
    run, at = datetime(2024, 1, 1), lambda minutes: datetime(2024, 1, 2) + timedelta(minutes=minutes)
    # Made-up log: a task that fails and then succeeds, one that stays failed, one left open.
    events = [
        ("good", "a", "running", 0), ("good", "a", "failed", 5), ("good", "a", "running", 6), ("good", "a", "success", 61),
        ("bad", "a", "running", 0), ("bad", "a", "failed", 60), ("bad", "b", "skipped", 1), ("bad", None, "running", 0),
        ("open", "a", "running", 3), ("open", "b", "success", 4), ("none", "a", "skipped", 5), ("ui", "a", "tree", 90),
    ]
    log = spark.createDataFrame([(i, at(m), d, t, e, run, None, None) for i, (d, t, e, m) in enumerate(events)], TASK_LOG)
    found = {r["dag_id"]: tuple(r)[2:] for r in tasklog.dag_run_outcomes(log, 60).collect()}
    assert found == {
        "good": ("success", 1, 0, at(0), at(61), True), "bad": ("failed", 2, 1, at(0), at(60), False),
        "open": ("unfinished", 2, 0, at(3), None, True), "none": ("success", 1, 0, None, at(5), None),
    }


def test_young_months_are_completed_by_older_ones(spark):
    seconds = lambda month: (datetime(2023, month, 10) - datetime(1970, 1, 1)).total_seconds()
    # Made-up sales per sale month and delay: January doubles after a month, February has not had the time.
    counts = {(1, 0): 2, (1, 1): 2, (2, 0): 3}
    rows = [
        (10 * i + month, datetime(2023, month + delay, 20), *_sale(transaction=f"{month}-{delay}-{i}", transfer_date=seconds(month), record_status="A"))
        for (month, delay), n in counts.items() for i in range(n)
    ]
    changed = (999, datetime(2023, 2, 20), *_sale(transaction="1-0-0", transfer_date=seconds(2), record_status="C"))
    unknown = (998, datetime(2023, 2, 20), *_sale(transaction="x", record_status="A"))
    frame = spark.createDataFrame([*rows, changed, unknown], SALE_DELIVERIES)
    found = {r["month"].month: tuple(r)[1:] for r in history.completeness(frame, date(2023, 1, 1)).collect()}
    assert found == {1: (4, 4.0, 1.0), 2: (3, 6.0, 0.5)}


def test_messages_of_failed_runs(spark):
    outcomes = spark.createDataFrame([(1, "succeeded"), (2, "pod_failed"), (3, "running"), (4, "succeeded")], "run_id long, verdict string")
    # Made-up output with numbers, ids and line breaks.
    lines = spark.createDataFrame(
        [(1, 1, "job a1b took 5 s"), (2, 1, "  job 77 took 12 s\t"), (2, 2, "\r\n \nLost it\nat X"), (2, 3, "Lost it"), (3, 1, "Lost it"), (4, 1, " \t")],
        "run_id long, line_no long, line string",
    )
    found = {r["message"]: tuple(r)[1:] for r in joblogs.failure_messages(outcomes, lines).collect()}
    assert found == {"job # took # s": (2, 1, pytest.approx(1.5)), "Lost it": (1, 1, pytest.approx(3.0))}
