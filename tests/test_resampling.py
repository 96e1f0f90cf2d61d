"""Intervals of resampled means against draws of single prices."""

from __future__ import annotations

import numpy as np

from dayledger.operators.resampling import EXACT_VALUES, mean_intervals
from dayledger.sources.schemas import SALE_FIELDS, SALES


def test_bounds_hold_for_small_skewed_and_large_groups(spark):
    rng = np.random.default_rng(5)
    # Made-up prices: few, equal, with one far above the rest, and more than are kept one by one.
    groups = {
        None: [5.0, 9.0], "ONE": [7.5], "SAME": [0.1] * 7, "THREE": [1.0, 2.0, 10.0],
        "SKEWED": [*rng.integers(1, 300, 60).astype(float), 90_000.0],
        "LARGE": [*np.exp(rng.normal(12, 1, 2 * EXACT_VALUES)), 5e8],
    }
    rows = [dict.fromkeys(SALE_FIELDS) | {"county": c, "price": float(p)} for c, prices in groups.items() for p in prices]
    sales = spark.createDataFrame([tuple(r.values()) for r in rows], SALES)
    found = {r["county"]: r for r in mean_intervals(sales).collect()}
    assert found.keys() == groups.keys()
    for county, prices in groups.items():
        row, values = found[county], np.array(prices)
        assert row["n"] == len(values) and np.isclose(row["mean_price"], values.mean())
        if len(set(prices)) == 1:
            assert row["low"] == row["high"] == row["mean_price"]
            continue
        means = np.concatenate([rng.choice(values, (500, len(values))).mean(axis=1) for _ in range(40)])
        slack = 1e-9 * abs(values).max()
        assert (means < row["low"] - slack).mean() <= 0.04 and (means <= row["low"] + slack).mean() >= 0.01
        assert (means > row["high"] + slack).mean() <= 0.04 and (means >= row["high"] - slack).mean() >= 0.01
    assert {r["county"]: tuple(r) for r in mean_intervals(sales.repartition(3)).collect()}["LARGE"][3:] == tuple(found["LARGE"])[3:]
