"""The price statistics job end to end on small JSON files."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from dayledger.operators.pricing import MissingCurrencyError, cross_rates
from dayledger.plans.pricing import run_price_statistics
from dayledger.sources.schemas import RATE_DOCS

# Sales: t3 has no price, t4 no city, t6 falls on a day without a rate
# document, t7 has no date; t2 is the last half second of 2024-03-01.
SALES = [
    {"transaction": "t1", "county": "C", "district": "D", "city": "X", "price": 100, "transfer_date": 1709251200},
    {"transaction": "t2", "county": "C", "district": "D", "city": "X", "price": 300, "transfer_date": 1709337599.5},
    {"transaction": "t3", "county": "C", "district": "D", "city": "X", "price": None, "transfer_date": 1709251200},
    {"transaction": "t4", "county": "C", "district": "D", "city": None, "price": 80, "transfer_date": 1709251200},
    {"transaction": "t5", "county": "C", "district": "D", "city": "X", "price": 500, "transfer_date": 1709337600},
    {"transaction": "t6", "county": "C", "district": "D", "city": "X", "price": 700, "transfer_date": 1709424000},
    {"transaction": "t7", "county": "C", "district": "D", "city": "X", "price": 900, "transfer_date": None},
]
DOC_1 = {"base": "GBP", "start_at": "2024-03-01", "end_at": "2024-03-01", "rates": {"2024-03-01": {"EUR": 1.25}}}
DOC_2 = {"base": "GBP", "start_at": "2024-03-02", "end_at": "2024-03-02", "rates": {"2024-03-02": {"EUR": 1.5}}}


def _write(folder: str, rows: list[dict]) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part.json"), "w") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")
    return folder


def _run(spark, scratch, docs, currency="EUR", rate_date=None, target_name="out"):
    sales = _write(os.path.join(scratch, "sales"), SALES)
    rates = _write(os.path.join(scratch, f"rates_{len(docs)}_{id(docs)}"), docs)
    target = os.path.join(scratch, target_name)
    run_price_statistics(spark, sales, rates, target, currency, rate_date)
    return target


def _prices(spark, target):
    rows = spark.read.parquet(target).collect()
    return {(str(r["transfer_date"]), r["city"]): r["price"] for r in rows}, rows


def test_each_day_at_its_own_rate(spark, scratch):
    prices, rows = _prices(spark, _run(spark, scratch, [DOC_1, DOC_2]))
    assert prices == {("2024-03-01", None): 100.0, ("2024-03-01", "X"): 250.0, ("2024-03-02", "X"): 750.0}
    assert {r["currency"] for r in rows} == {"EUR"}


def test_fixed_rate_date_prices_other_days_with_null(spark, scratch):
    prices, _ = _prices(spark, _run(spark, scratch, [DOC_1, DOC_2], rate_date="2024-03-01"))
    assert prices == {("2024-03-01", None): 100.0, ("2024-03-01", "X"): 250.0, ("2024-03-02", "X"): None}


def test_rate_date_read_from_another_document(spark, scratch):
    doc_2 = dict(DOC_2, rates={"2024-03-01": {"EUR": 1.25}, "2024-03-02": {"EUR": 1.5}})
    prices, _ = _prices(spark, _run(spark, scratch, [DOC_1, doc_2], rate_date="2024-03-01"))
    assert prices[("2024-03-02", "X")] == 625.0


def test_two_documents_for_a_day_count_sales_twice(spark, scratch):
    doc_3 = {"base": "GBP", "start_at": "2024-03-01", "end_at": "2024-03-01", "rates": {"2024-03-01": {"EUR": 1.75}}}
    prices, _ = _prices(spark, _run(spark, scratch, [DOC_1, DOC_2, doc_3]))
    assert prices == {("2024-03-01", None): 120.0, ("2024-03-01", "X"): 300.0, ("2024-03-02", "X"): 750.0}


def test_currency_case_follows_the_caller(spark, scratch):
    doc_lower = dict(DOC_2, rates={"2024-03-02": {"eur": 1.5}})
    prices, rows = _prices(spark, _run(spark, scratch, [DOC_1, doc_lower], currency="eur"))
    assert prices[("2024-03-02", "X")] == 750.0
    assert {r["currency"] for r in rows} == {"eur"}


def test_missing_currency_fails_and_keeps_output(spark, scratch):
    target = _run(spark, scratch, [DOC_1, DOC_2])
    before = sorted(os.listdir(target))
    with pytest.raises(MissingCurrencyError):
        _run(spark, scratch, [DOC_1, DOC_2], currency="JPY")
    assert sorted(os.listdir(target)) == before
    assert spark.read.parquet(target).count() == 3


def test_written_in_published_order(spark, scratch):
    sales = [dict(s, county=c) for s in SALES for c in ("B", None, "A")]
    sales_dir = _write(os.path.join(scratch, "many_sales"), sales)
    rates_dir = _write(os.path.join(scratch, "rates"), [DOC_1, DOC_2])
    target = os.path.join(scratch, "ordered")
    run_price_statistics(spark, sales_dir, rates_dir, target)
    files = sorted(f for f in os.listdir(target) if f.endswith(".parquet"))
    keys = []
    for f in files:
        t = pq.read_table(os.path.join(target, f)).to_pylist()
        keys += [(r["county"] is not None, r["county"] or "", r["district"], r["city"] is not None, r["city"] or "", r["transfer_date"]) for r in t]
    assert keys == sorted(keys)
    assert len(keys) == 9


def test_properties_partitioning_and_rate_scaling(spark):
    from pyspark.sql import functions as F

    from dayledger.operators import pricing
    from dayledger.sources.tables import load
    from tests.compare import assert_same_rows, spark_rows
    from tests.conftest import data_dir

    tables = data_dir("sf0.001")
    sales, docs = load(spark, tables, "price_paid"), load(spark, tables, "rate_docs")
    base = spark_rows(pricing.price_statistics(sales, docs))
    shuffled = spark_rows(pricing.price_statistics(sales.repartition(7).orderBy(F.rand(1)), docs.repartition(3)))
    assert_same_rows(shuffled, base, "repartitioned")
    doubled_docs = docs.withColumn(
        "rates", F.transform_values("rates", lambda day, m: F.transform_values(m, lambda c, r: r * 2))
    )
    doubled = {r[:5]: r[5] for r in spark_rows(pricing.price_statistics(sales, doubled_docs))}
    for r in base:
        if r[5] is None:
            assert doubled[r[:5]] is None
        else:
            assert abs(doubled[r[:5]] - 2 * r[5]) <= 1e-9 * abs(r[5])


def test_random_sales_and_documents_against_python(spark):
    import datetime as dt
    import random

    from dayledger.operators import pricing
    from dayledger.sources.schemas import RATE_DOCS, SALES
    from tests.compare import assert_same_rows, spark_rows

    rng = random.Random(9)
    days = ["2024-03-01", "2024-03-02", "2024-03-03", "2024-03-04"]
    epoch = {"2024-03-01": 1709251200, "2024-03-02": 1709337600, "2024-03-03": 1709424000, "2024-03-04": 1709510400}
    # Made-up rate documents: missing days, two documents a day, lower-case codes, NULL rates.
    docs = []
    for i in range(rng.randint(2, 7)):
        end = rng.choice(days)
        code = rng.choice(["EUR", "eur", "USD"])
        rate = rng.choice([None, 1.25, 1.5, 0.8])
        docs.append((i, "GBP", end, end, {end: {code: rate, "JPY": 150.0}, rng.choice(days): {"EUR": 9.0}}))
    if not any(d[4][d[3]].get("EUR") or d[4][d[3]].get("eur") for d in docs):
        docs.append((99, "GBP", days[0], days[0], {days[0]: {"EUR": 1.1}}))
    # Made-up sales with NULL places, prices and dates, some at the last half second of a day.
    sales = []
    for i in range(300):
        day = rng.choice(days + [None])
        when = None if day is None else float(epoch[day] + rng.choice([0, 3600, 86399.5]))
        row = {f.name: None for f in SALES.fields}
        row.update(transaction=f"t{i}", record_status="A", transfer_date=when,
                   price=rng.choice([None, 100.0, 250.5, 1e6]), county=rng.choice(["A", None]),
                   district=rng.choice(["D", "E"]), city=rng.choice(["X", None]))
        sales.append(tuple(row[f.name] for f in SALES.fields))

    got = pricing.price_statistics(spark.createDataFrame(sales, SALES), spark.createDataFrame(docs, RATE_DOCS), "EUR")

    def rate_of(doc):
        day_rates = doc[4].get(doc[3]) or {}
        if "EUR" in day_rates:
            exact = day_rates["EUR"]
            if exact is not None:
                return exact
        folded = [v for k, v in day_rates.items() if k.upper() == "EUR"]
        return folded[0] if folded else None

    groups = {}
    for s in sales:
        row = dict(zip([f.name for f in SALES.fields], s))
        if row["transfer_date"] is None:
            continue
        day = (dt.date(1970, 1, 1) + dt.timedelta(days=int(row["transfer_date"] // 86400))).isoformat()
        for doc in docs:
            if doc[3] != day:
                continue
            key = (dt.date.fromisoformat(day), row["county"], row["district"], row["city"], "EUR")
            amounts = groups.setdefault(key, [])
            rate = rate_of(doc)
            if row["price"] is not None and rate is not None:
                amounts.append(row["price"] * rate)
    expected = [(*k, (sum(v) / len(v)) if v else None) for k, v in groups.items()]
    assert_same_rows(spark_rows(got), expected, "random pricing")


def test_cross_rates_multiply_and_ignore_case(spark):
    rates = {"2024-03-01": {"EUR": 1.2, "eur": 9.0, "usd": 1.25, "SEK": 13.0, "gbp": 1.0, "CHF": None, "NOK": 0.0, "chf": 2.0}}
    # Made-up documents: codes in both cases, unusable rates, and one currency alone.
    docs = [
        (1, "GBP", "2024-03-01", "2024-03-01", rates), (2, "GBP", "2024-03-01", "2024-03-01", {"2024-03-01": {"EUR": 1.1}}),
        (3, "GBP", "2024-03-01", "2024-03-02", rates), (4, "GBP", "2024-03-01", "2024-03-01", None),
    ]
    found = {(r["doc_id"], r["from"], r["to"]): r["conversion_rate"] for r in cross_rates(spark.createDataFrame(docs, RATE_DOCS)).collect()}
    currencies = ("EUR", "USD", "SEK")
    assert found.keys() == {(1, a, b) for a in currencies for b in currencies if a != b}
    assert found[1, "EUR", "USD"] == 1.25 / 1.2
    for a, b in ((a, b) for _, a, b in found):
        assert abs(found[1, a, b] * found[1, b, a] - 1) < 1e-12
    assert abs(found[1, "EUR", "USD"] * found[1, "USD", "SEK"] - found[1, "EUR", "SEK"]) < 1e-12
