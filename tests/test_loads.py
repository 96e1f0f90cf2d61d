"""Typed JSON load and reject report."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from dayledger.operators import conform
from dayledger.plans import loads
from dayledger.session import materialize, session_settings
from dayledger.sources.catalog import read_table
from dayledger.sources.files import number_lines, read_text_lines
from dayledger.sources.tables import load
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tests.pyjson import judge_line
from dayledger.sources.schemas import SALE_FIELDS

# Lines made up for the test: one accepted with most fields missing, one with
# a 29-digit price, and the three kinds of reject.
LINES = [
    (1, "f", 1, '{"transaction":"t1","price":100.25,"newly_built":true,"transfer_date":1709251200}'),
    (2, "f", 2, '{"price":12345678901234567890.123456789}'),
    (3, "f", 3, '{"price":"abc"}'),
    (4, "f", 4, '{"price":1,"colour":"red"}'),
    (5, "f", 5, '{"price":'),
    (6, "f", 6, '  {"paon": 12.50, "price": "17.5", "saon": null}\r'),
    (7, "f", 7, '[]'),
    (8, "f", 8, 'null'),
    (9, "f", 9, ''),
    (10, "f", 10, '{"newly_built":"Y"}'),
    (11, "f", 11, '{"street":true}'),
    (12, "f", 12, '{"a":1} x'),
    (13, "f", 13, '{"price":1}]}'),
    (14, "f", 14, '{"price":1}, {"price":2}'),
    (15, "f", 15, '{"street": "a]b", "paon": "[1]"}'),
    (16, "f", 16, '{"transaction": "t16", "price": " 12 ", "transfer_date": "1e3"}'),
]


@pytest.fixture
def lines_path(spark, scratch):
    path = os.path.join(scratch, "lines")
    spark.createDataFrame(LINES, "line_id long, source_file string, line_no long, line string").write.parquet(path)
    return path


def test_reasons_on_made_up_lines(spark, lines_path):
    judged = conform.judge_lines(spark.read.parquet(lines_path))
    got = dict((r["line_id"], r["reason"]) for r in judged.select("line_id", "reason").collect())
    assert got == {
        1: None, 2: None, 3: "wrong_type", 4: "unknown_field", 5: "malformed", 6: None,
        7: "malformed", 8: "malformed", 9: "malformed", 10: "wrong_type", 11: "wrong_type", 12: "malformed",
        13: "malformed", 14: "malformed", 15: None, 16: None,
    }


def test_values_keep_every_digit_and_number_text(spark, lines_path):
    judged = conform.judge_lines(spark.read.parquet(lines_path))
    rows = {r["transaction"] or r["paon"] or str(r["price"]): r for r in conform.accepted_records(judged).collect()}
    assert rows["t1"]["price"] == Decimal("100.250000000")
    assert rows["t1"]["newly_built"] is True
    assert rows["t1"]["street"] is None
    assert Decimal("12345678901234567890.123456789") in [r["price"] for r in rows.values()]
    assert rows["12.50"]["price"] == Decimal("17.500000000")
    assert (rows["t16"]["price"], rows["t16"]["transfer_date"]) == (Decimal("12.000000000"), Decimal("1000.000000000"))


def test_load_appends_and_sets_rejects_aside(spark, lines_path, scratch):
    reject = os.path.join(scratch, "rejects")
    kwargs = dict(reject_path=reject, table_location=os.path.join(scratch, "table"))
    name = loads.typed_json_load(spark, lines_path, "test_loads", "sales_a", **kwargs)
    assert read_table(spark, "test_loads", "sales_a").count() == 5
    loads.typed_json_load(spark, lines_path, "test_loads", "sales_a", **kwargs)
    table = read_table(spark, "test_loads", "sales_a")
    assert table.count() == 10
    assert table.columns == SALE_FIELDS
    assert str(table.schema["price"].dataType) == "DecimalType(38,9)"
    assert spark.read.parquet(reject).count() == 22
    assert name.endswith("`sales_a`")


def test_load_fails_on_reject_without_location(spark, lines_path, scratch):
    with pytest.raises(loads.RejectedLinesError):
        loads.typed_json_load(spark, lines_path, "test_loads", "sales_b", table_location=os.path.join(scratch, "t"))
    assert not spark.catalog.tableExists("test_loads.sales_b")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_against_python_rules(spark, scale):
    tables = data_dir(scale)
    raw = load(spark, tables, "price_paid_lines")
    judged = conform.judge_lines(raw)
    expected_rejects, expected_rows = [], []
    for r in raw.collect():
        reason, record = judge_line(r["line"])
        if reason:
            expected_rejects.append((r["line_id"], r["source_file"], r["line_no"], reason))
        else:
            expected_rows.append(tuple(record[f] for f in SALE_FIELDS))
    assert_same_rows(spark_rows(conform.rejected_lines(judged)), expected_rejects, "rejects")
    assert_same_rows(spark_rows(conform.accepted_records(judged)), expected_rows, "accepted")


def test_random_lines_against_python_rules(spark):
    import json
    import random

    rng = random.Random(20240101)
    # Made-up values, chosen to sit on the edges of the acceptance rules.
    values = [
        None, True, False, 0, -7, 12.5, 1e3, 12345678901234567890.5, "x", "", " 12 ", "1e3", "+5", ".5",
        "5.", "0x10", "abc", "12,5", "-0", "été", "a]b", [1], {"k": 1}, "NaN",
    ]
    from dayledger.sources.schemas import SALE_FIELDS as FIELDS

    lines = []
    for i in range(600):
        record = {}
        for name in rng.sample(FIELDS, rng.randint(0, 6)):
            record[name] = rng.choice(values)
        if rng.random() < 0.05:
            record["colour"] = "red"
        text = json.dumps(record, separators=rng.choice([(",", ":"), (", ", ": ")]), ensure_ascii=rng.random() < 0.5)
        roll = rng.random()
        if roll < 0.03:
            text = text[: max(1, len(text) // 2)]
        elif roll < 0.06:
            text = text + " }"
        elif roll < 0.10:
            text = " \t" + text + "\r"
        lines.append((i, "f", i, text))
    df = spark.createDataFrame(lines, "line_id long, source_file string, line_no long, line string")
    judged = conform.judge_lines(df)
    expected_rejects, expected_rows = [], []
    for line_id, source, line_no, text in lines:
        reason, record = judge_line(text)
        if reason:
            expected_rejects.append((line_id, source, line_no, reason))
        else:
            expected_rows.append(tuple(record[f] for f in SALE_FIELDS))
    assert_same_rows(spark_rows(conform.rejected_lines(judged)), expected_rejects, "rejects")
    assert_same_rows(spark_rows(conform.accepted_records(judged)), expected_rows, "accepted")


def test_rejected_text_lines_can_be_told_apart(spark, scratch):
    path = os.path.join(scratch, "lines.txt")
    with open(path, "w") as f:
        f.write("{}\nnot json\nnot json\n")  # made-up lines
    lines = loads.read_lines(spark, path, "text")
    rejects = conform.judge_lines(lines).where("reason is not null").collect()
    assert len(rejects) == len({r["line_id"] for r in rejects}) == 2
    assert all(r["source_file"].endswith("lines.txt") for r in rejects)


def test_lines_are_numbered_across_the_parts_of_a_file(spark, scratch):
    folder = os.path.join(scratch, "files")
    os.mkdir(folder)
    # Made-up lines that say their own number, in files large enough for several tasks.
    for name, size in (("long", 9_000), ("short", 3), ("other", 5_000)):
        with open(os.path.join(folder, name), "w") as f:
            f.writelines(f"{n}{' ' * (n % 50)}\n" for n in range(1, size + 1))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "1"}):
        stored = materialize(read_text_lines(spark, folder))
    assert stored.select("source_file", "part").distinct().count() > 10
    numbered = number_lines(stored).collect()
    assert len(numbered) == 14_003
    assert all(int(r["value"]) == r["line_no"] for r in numbered)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_by_file_against_python_rules(spark, scale):
    expected = {}
    for r in load(spark, data_dir(scale), "price_paid_lines").collect():
        counts = expected.setdefault(r["source_file"], {"lines": 0, "accepted": 0, "malformed": 0, "unknown_field": 0, "wrong_type": 0, "first": None})
        reason = judge_line(r["line"])[0]
        counts["lines"] += 1
        counts[reason or "accepted"] += 1
        if reason:
            counts["first"] = min(r["line_no"], counts["first"] or r["line_no"])
    found = {r["source_file"]: tuple(r)[1:] for r in loads.load_report_by_file(spark, data_dir(scale)).collect()}
    assert found == {file: tuple(counts.values()) for file, counts in expected.items()}
