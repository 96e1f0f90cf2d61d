"""Command-line entry points of the jobs."""

from __future__ import annotations

import json
import os
import uuid

from dayledger.plans import loads, pricing


def test_price_statistics_main(spark, scratch):
    sales, rates = os.path.join(scratch, "sales.json"), os.path.join(scratch, "rates.json")
    # A made-up sale and rate document.
    with open(sales, "w") as f:
        f.write(json.dumps({"county": "C", "district": "D", "city": "X", "price": 10, "transfer_date": 1709251200}) + "\n")
    with open(rates, "w") as f:
        f.write(json.dumps({"base": "GBP", "start_at": "2024-03-01", "end_at": "2024-03-01",
                            "rates": {"2024-03-01": {"USD": 1.3}}}) + "\n")
    target = os.path.join(scratch, "out")
    pricing.main([sales, rates, target, "USD"])
    row = spark.read.parquet(target).first()
    assert (str(row["transfer_date"]), row["currency"], round(row["price"], 9)) == ("2024-03-01", "USD", 13.0)


def test_typed_load_main_reads_a_folder(spark, scratch):
    folder = os.path.join(scratch, "lines")
    os.mkdir(folder)
    # Two made-up files of raw lines, some of them not JSON or with unknown fields.
    files = {
        "a.json": ['{"transaction": "t", "price": 1}', "oops", "", '{"colour": 1}\r'],
        "b.json": ["{}", '{"price": "x"}'],
        "c.json": ["not JSON"],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    rejects, report = os.path.join(scratch, "rejects"), os.path.join(scratch, "report")
    table = f"sales_{uuid.uuid4().hex}"
    loads.main([folder, "cli_loads", table, rejects, report])
    assert spark.table(f"cli_loads.{table}").count() == 2
    name = lambda row: os.path.basename(row["source_file"])
    found = {(name(r), r["line_no"], r["line"], r["reason"]) for r in spark.read.parquet(rejects).collect()}
    assert found == {
        ("a.json", 2, "oops", "malformed"), ("a.json", 3, "", "malformed"), ("a.json", 4, '{"colour": 1}\r', "unknown_field"),
        ("b.json", 2, '{"price": "x"}', "wrong_type"), ("c.json", 1, "not JSON", "malformed"),
    }
    counts = {name(r): tuple(r)[1:] for r in spark.read.parquet(report).collect()}
    assert counts == {"a.json": (4, 1, 2, 1, 0, 2), "b.json": (2, 1, 0, 0, 1, 2), "c.json": (1, 0, 1, 0, 0, 1)}
