"""Current-state merge and blocked running aggregates."""

from __future__ import annotations

import os
import random

import pandas as pd
import pytest

from dayledger.operators import merge
from dayledger.operators.scans import running_aggregates
from dayledger.sources.schemas import SALES


def _sale(t, status, price):
    row = {f.name: None for f in SALES.fields}
    row.update(transaction=t, record_status=status, price=price)
    return tuple(row[f.name] for f in SALES.fields)


def test_merge_rules_and_rerun(spark, scratch):
    # Made-up records: a change, an identical repeat, a delete, an unknown
    # status and a missing transaction id.
    batch = spark.createDataFrame(
        [
            _sale("a", "A", 1.0),
            _sale("a", "C", 2.0),
            _sale("b", "A", 3.0),
            _sale("b", "A", 3.0),
            _sale("c", "A", 4.0),
            _sale("c", "D", 4.0),
            _sale("d", "X", 5.0),
            _sale(None, "A", 6.0),
        ],
        SALES,
    )
    root = os.path.join(scratch, "state")
    merge.upsert(spark, root, batch)
    state = {r["transaction"]: r["price"] for r in merge.read_state(spark, root).collect()}
    assert state == {"a": 2.0, "b": 3.0}
    merge.upsert(spark, root, batch)
    again = sorted(tuple(r) for r in merge.read_state(spark, root).collect())
    assert again == sorted(tuple(r) for r in merge.read_state(spark, root).collect())
    assert {r["transaction"]: r["price"] for r in merge.read_state(spark, root).collect()} == state
    later = spark.createDataFrame([_sale("b", "D", None), _sale("e", "A", 7.0)], SALES)
    merge.upsert(spark, root, later)
    assert {r["transaction"]: r["price"] for r in merge.read_state(spark, root).collect()} == {"a": 2.0, "e": 7.0}


def test_running_aggregates_match_pandas_across_blocks(spark):
    rng = random.Random(7)
    rows = []
    for key in range(4):
        for order in rng.sample(range(0, 60), 25):
            rows.append((key, order, rng.choice([None, "S", "R", "F"]), rng.choice([0, 1]), rng.choice([None, order])))
    df = spark.createDataFrame(rows, "k long, o long, s string, f int, m long")
    got = running_aggregates(df, ["k"], "o", [("last_s", "last", "s"), ("sum_f", "sum", "f"), ("max_m", "max", "m")], block=7)
    got_pd = got.toPandas().sort_values(["k", "o"]).reset_index(drop=True)
    pdf = pd.DataFrame(rows, columns=["k", "o", "s", "f", "m"]).sort_values(["k", "o"]).reset_index(drop=True)
    pdf["last_s"] = pdf.groupby("k")["s"].transform(lambda s: s.ffill())
    pdf["sum_f"] = pdf.groupby("k")["f"].cumsum()
    pdf["max_m"] = pdf.groupby("k")["m"].transform(lambda s: s.cummax().ffill())
    for col in ["last_s", "sum_f", "max_m"]:
        a = [None if pd.isna(v) else v for v in got_pd[col]]
        e = [None if pd.isna(v) else v for v in pdf[col]]
        assert a == e, col


def test_next_in_order_matches_plain_lead(spark):
    from pyspark.sql import functions as F

    from dayledger.operators.scans import next_in_order

    rng = random.Random(11)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(0, 50), i, rng.random()) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t long, id long, v double")
    got = next_in_order(df, ["k"], ["t", "id"], F.floor(F.col("t") / 7), ["id", "v"])
    got_map = {r["id"]: (r["next_id"], r["next_v"], r["_has_next"]) for r in got.collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for a, b in zip(ordered, ordered[1:] + [None]):
            expected[a[2]] = (b[2], b[3], True) if b else (None, None, False)
    assert got_map == expected


def test_next_in_order_of_equal_and_null_orders(spark):
    from pyspark.sql import functions as F

    from dayledger.operators.scans import next_in_order

    # Key, order, value: nulls, equal orders, one bucket of several rows and gaps between buckets.
    rows = [
        ("a", None, 1), ("a", None, 2), ("a", 3, 7), ("a", 3, 5), ("a", 4, 6), ("a", 5, 8), ("a", 40, 9),
        (None, 1, 3), (None, 20, 4), ("b", 1, None), ("b", 30, None), ("c", 1, 1),
    ]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    got = next_in_order(df, ["k"], ["t"], F.floor(F.col("t") / 10), ["v"])
    found = {(r["k"], r["t"], r["v"]): (r["next_v"], r["_has_next"]) for r in got.collect()}
    none = (None, False)
    assert found == {
        ("a", None, 1): (2, True), ("a", None, 2): none,
        ("a", 3, 5): (7, True), ("a", 3, 7): (6, True), ("a", 4, 6): (8, True), ("a", 5, 8): (9, True), ("a", 40, 9): none,
        (None, 1, 3): (4, True), (None, 20, 4): none,
        ("b", 1, None): (None, True), ("b", 30, None): none, ("c", 1, 1): none,
    }


def test_repeat_sales_index_recovers_known_growth(spark):
    from dayledger.operators.price_index import repeat_sales_index

    jan, feb, mar = 1704067200.0, 1706745600.0, 1709251200.0

    def sale(t, paon, price, when):
        row = {f.name: None for f in SALES.fields}
        row.update(transaction=t, record_status="A", price=price, transfer_date=when,
                   postcode="AB1 2CD", paon=paon, street="HIGH STREET", county="C")
        return tuple(row[f.name] for f in SALES.fields)

    # Made-up sales: every property rises 10% from January to February and
    # another 20% from February to March.
    rows = [
        sale("a1", "1", 100.0, jan), sale("a2", "1", 110.0, feb),
        sale("b1", "2", 200.0, jan), sale("b2", "2", 264.0, mar),
        sale("c1", "3", 50.0, feb), sale("c2", "3", 60.0, mar),
    ]
    got = {str(r["month"]): r["index"] for r in repeat_sales_index(spark.createDataFrame(rows, SALES)).collect()}
    assert set(got) == {"2024-01-01", "2024-02-01", "2024-03-01"}
    assert abs(got["2024-01-01"] - 100.0) < 1e-9
    assert abs(got["2024-02-01"] - 110.0) < 1e-6
    assert abs(got["2024-03-01"] - 132.0) < 1e-6


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_current_state_against_python(spark, scratch, scale):
    from dayledger.sources.tables import load
    from tests.conftest import data_dir

    sales = load(spark, data_dir(scale), "price_paid")
    root = os.path.join(scratch, "state")
    merge.upsert(spark, root, sales)
    got = {r["transaction"]: tuple(r) for r in merge.read_state(spark, root).collect()}
    candidates, deleted = {}, set()
    for r in sales.collect():
        t = r["transaction"]
        if t is None:
            continue
        if r["record_status"] == "D":
            deleted.add(t)
        elif r["record_status"] in ("A", "C"):
            candidates.setdefault(t, []).append(tuple(r))
    expected = {}
    for t, rows in candidates.items():
        if t in deleted:
            continue
        changes = [row for row in rows if row[-1] == "C"]
        expected[t] = changes or [row for row in rows if row[-1] == "A"]
    assert set(got) == set(expected)
    assert all(got[t] in expected[t] for t in got)
