"""Sale history and price revisions against a plain replay of made-up deliveries."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from dayledger.operators import history
from dayledger.sources.schemas import SALE_DELIVERIES, SALE_FIELDS
from tests.compare import assert_same_rows, spark_rows

DAYS = [datetime(2024, 1, 20) + timedelta(days=30 * i) for i in range(6)]
RANK = {"A": 1, "C": 2, "D": 3}


def _records(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for record_id in range(400):
        sale = dict.fromkeys(SALE_FIELDS)
        sale.update(
            transaction=f"t{rng.randrange(60)}", record_status=rng.choice("AAAACCCCDX"), price=rng.choice([None, 100.0, 250.5, 0.1]),
            transfer_date=rng.choice([None, 1704067200.0, 1706745600.5]), county=rng.choice(["NORTH", "South", None]),
        )
        rows.append((record_id, rng.choice(DAYS), *sale.values()))
    return rows + rows[:40] + [(900 + i, DAYS[-1], *row[2:]) for i, row in enumerate(rows[:40])]


def _state(records: list[tuple], moment: datetime) -> dict[str, tuple]:
    """What is known of each transaction after the delivery at ``moment``."""
    known: dict[str, tuple] = {}
    for day in DAYS:
        if day > moment:
            break
        for transaction in {r[2] for r in records}:
            if transaction in known and known[transaction][-1] == "D":
                continue
            upto = [r for r in records if r[1] <= day and r[2] == transaction and r[-1] in RANK]
            if upto:
                known[transaction] = max(upto, key=lambda r: (RANK[r[-1]], r[1], r[0]))[2:]
    return known


def _expected_history(records: list[tuple]) -> list[tuple]:
    versions: dict[str, list] = defaultdict(list)
    for day in DAYS:
        for transaction, sale in _state(records, day).items():
            chain = versions[transaction]
            if not chain or chain[-1][0] != sale:
                if chain:
                    chain[-1][3] = day
                chain.append([sale, len(chain) + 1, day, None])
    return [(*sale, *rest) for chain in versions.values() for sale, *rest in chain]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_of_the_deliveries_gives_the_same_history(spark, scratch, seed):
    records = _records(seed)
    expected = _expected_history(records)
    whole = spark.createDataFrame(records, SALE_DELIVERIES)
    assert_same_rows(spark_rows(history.versions(history.reduce_delivery(whole))), expected, "whole")

    root = os.path.join(scratch, "history")
    assert history.read_history(spark, root).count() == 0
    random.Random(seed).shuffle(records)
    parts = [records[:100], records[100:350], records[350:], records[:30]]
    for part in parts:
        history.add_delivery(spark, root, spark.createDataFrame(part, SALE_DELIVERIES))
    assert_same_rows(spark_rows(history.read_history(spark, root)), expected, "in parts, one of them twice")
    history.compact(spark, root)
    assert_same_rows(spark_rows(history.read_history(spark, root)), expected, "compacted")

    for moment in (DAYS[2], DAYS[2] - timedelta(seconds=1), DAYS[-1] + timedelta(days=1)):
        known = [sale for sale in _state(records, moment).values() if sale[-1] != "D"]
        assert_same_rows(spark_rows(history.sales_at(history.read_history(spark, root), moment)), known, str(moment))


def _groups(records: list[tuple], moment: datetime) -> dict[tuple, list[float]]:
    prices = defaultdict(list)
    for sale in _state(records, moment).values():
        row = dict(zip(SALE_FIELDS, sale))
        if row["record_status"] != "D" and row["price"] is not None and row["transfer_date"] is not None:
            day = date(1970, 1, 1) + timedelta(days=row["transfer_date"] // 86400)
            prices[(day.replace(day=1), row["county"])].append(row["price"])
    return prices


def test_revisions_follow_moved_and_deleted_sales(spark):
    records = _records(3)
    expected, before = [], {}
    for day in DAYS:
        groups = _groups(records, day)
        for (month, county), prices in groups.items():
            old = before.get((month, county))
            was = (len(old), sum(old) / len(old)) if old else (None, None)
            expected.append((day, month, county, len(prices), sum(prices) / len(prices), *was))
        before = groups
    frame = spark.createDataFrame(records, SALE_DELIVERIES)
    found = history.price_revisions(history.versions(history.reduce_delivery(frame)), frame)
    assert_same_rows(spark_rows(found), expected, "revisions")


def test_a_group_that_empties_and_returns(spark):
    def sale(record_id, day, transaction, status, price, county):
        row = dict.fromkeys(SALE_FIELDS)
        row.update(transaction=transaction, record_status=status, price=price, transfer_date=0.0, county=county)
        return (record_id, DAYS[day], *row.values())

    # Made-up sales: one moves away, and another comes to its place two deliveries later.
    rows = [sale(1, 0, "a", "A", 5.0, "X"), sale(2, 1, "a", "C", 5.0, "Y"), sale(3, 3, "b", "A", 7.0, "X"), sale(4, 4, "c", "X", 1.0, "Z")]
    frame = spark.createDataFrame(rows, SALE_DELIVERIES)
    found = history.price_revisions(history.versions(history.reduce_delivery(frame)), frame)
    assert {(DAYS.index(r["delivered_at"]), r["county"], r["sales"], r["prev_sales"]) for r in found.collect()} == {
        (0, "X", 1, None), (1, "Y", 1, None), (3, "Y", 1, 1), (4, "Y", 1, 1), (3, "X", 1, None), (4, "X", 1, 1),
    }
