"""Boundary cases of the sales reports on small made-up rows."""

from __future__ import annotations

from dayledger.operators import sales as ops
from dayledger.operators.price_index import repeat_sales_index
from dayledger.sources.schemas import SALE_FIELDS, SALES

DAY = 86400.0
JAN1 = 1704067200.0  # 2024-01-01 00:00 UTC


def _rows(spark, *dicts):
    full = []
    for d in dicts:
        row = {f.name: None for f in SALES.fields}
        row.update(record_status="A", transaction="t")
        row.update(d)
        full.append(tuple(row[f.name] for f in SALES.fields))
    return spark.createDataFrame(full, SALES)


def test_price_band_edges(spark):
    # Made-up prices on and around each band edge.
    prices = [0.0, 99999.99, 100000.0, 249999.0, 250000.0, 500000.0, 999999.5, 1000000.0, -1.0, None]
    df = _rows(spark, *[{"price": p, "county": "C"} for p in prices])
    got = sorted((r["band"] or "", r["sales"]) for r in ops.price_band_histogram(df).collect())
    assert got == sorted([("<100k", 2), ("100k-250k", 2), ("250k-500k", 1), ("500k-1m", 2), (">=1m", 1), ("", 2)])


def test_postcode_outward_and_normalisation(spark):
    # Made-up postcodes: case, inner and outer spaces, too short, missing.
    df = _rows(spark,
               {"postcode": "ab1 2cd", "price": 10.0, "transfer_date": JAN1},
               {"postcode": " AB12CD\t", "price": 30.0, "transfer_date": JAN1 + 5 * DAY},
               {"postcode": "A 1", "price": 5.0},
               {"postcode": None, "price": 7.0})
    rows = {r["outward"]: r for r in ops.postcode_area_stats(df).collect()}
    assert set(rows) == {"AB1"}
    assert (rows["AB1"]["sales"], rows["AB1"]["mean_price"]) == (2, 20.0)
    assert (str(rows["AB1"]["first_day"]), str(rows["AB1"]["last_day"])) == ("2024-01-01", "2024-01-06")


def test_county_variants_by_case_and_space(spark):
    # Made-up county spellings.
    df = _rows(spark, {"county": "KENT"}, {"county": "Kent "}, {"county": "\tkent"}, {"county": "KENT"},
               {"county": "ESSEX"}, {"county": None})
    got = sorted((r["normalized"], r["county"], r["rows"]) for r in ops.county_name_variants(df).collect())
    assert got == [("KENT", "\tkent", 1), ("KENT", "KENT", 2), ("KENT", "Kent ", 1)]


def test_rolling_window_edge_and_gap_month(spark):
    # Made-up sales 29 and 30 days apart, and a county with a missing month.
    df = _rows(spark,
               {"county": "C", "district": "D", "price": 100.0, "transfer_date": JAN1},
               {"county": "C", "district": "D", "price": 300.0, "transfer_date": JAN1 + 29 * DAY},
               {"county": "C", "district": "D", "price": 500.0, "transfer_date": JAN1 + 30 * DAY},
               {"county": "C", "district": "D", "price": 200.0, "transfer_date": JAN1 + 70 * DAY})
    rolling = {str(r["day"]): (r["n_30d"], r["mean_30d"]) for r in ops.rolling_mean_price_by_district(df).collect()}
    assert rolling["2024-01-30"] == (2, 200.0)
    assert rolling["2024-01-31"] == (2, 400.0)
    assert rolling["2024-03-11"] == (1, 200.0)
    monthly = {str(r["month"]): (r["prev_mean"], r["change"]) for r in ops.month_over_month_price_change(df).collect()}
    assert monthly["2024-01-01"] == (None, None)
    assert monthly["2024-03-01"] == (None, None)
    assert set(monthly) == {"2024-01-01", "2024-03-01"}


def test_median_even_count_and_nulls(spark):
    # Made-up prices: an even count per district, one NULL price, a NULL district.
    df = _rows(spark, *[{"county": "C", "district": "D", "price": p} for p in (1.0, 4.0, 2.0, 10.0, None)],
               {"county": "C", "district": None, "price": 3.0})
    got = {r["district"]: (r["n"], r["median_price"], r["min_price"], r["max_price"]) for r in ops.median_price_by_district(df).collect()}
    assert got == {"D": (4, 3.0, 1.0, 10.0), None: (1, 3.0, 3.0, 3.0)}


def test_price_index_has_no_value_without_a_link_to_the_base_month(spark):
    # Made-up sales: one house sold in January and February, another in June and July.
    sold = [("1", 0, 100.0), ("1", 40, 200.0), ("2", 160, 100.0), ("2", 190, 400.0)]
    rows = [
        dict(transaction=str(i), county="K", postcode="AB1 2CD", paon=house, street="A ROAD",
             transfer_date=JAN1 + day * DAY, price=price)
        for i, (house, day, price) in enumerate(sold)
    ]
    found = repeat_sales_index(_rows(spark, *rows)).orderBy("month").collect()
    assert [r["index"] and round(r["index"], 6) for r in found] == [100.0, 200.0, None, None]


def test_median_of_one_huge_and_some_odd_districts(spark):
    import random
    import statistics

    rng = random.Random(8)
    # Made-up prices: negative, zero, repeated, very close and very far ones.
    places = {
        ("A", "big"): [rng.choice([rng.uniform(1e5, 2e5), 150000.0, 0.0]) for _ in range(3001)],
        ("A", None): [-5.0, -1.5, 0.0, 2.5], (None, None): [7.0], ("B", "x"): [1.0, 1e12], ("B", "same"): [3.0] * 10,
        ("B", "close"): [100.0, 100.0000001, 100.0000002, 100.0000003],
    }
    rows = [dict.fromkeys(SALE_FIELDS) | {"county": c, "district": d, "price": p} for (c, d), prices in places.items() for p in [*prices, None]]
    sales = spark.createDataFrame([tuple(r.values()) for r in rows], SALES).repartition(5)
    found = {(r["county"], r["district"]): tuple(r)[2:] for r in ops.median_price_by_district(sales).collect()}
    assert found == {place: (len(p), statistics.median(p), min(p), max(p)) for place, p in places.items()}
