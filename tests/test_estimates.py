"""Sampling, indicators and approximate aggregates against exact answers."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from dayledger.functions.sampling import indicator, uniform_draw
from dayledger.operators import sales as ops
from dayledger.sources.tables import load, load_with_row_key, table_path
from tests.conftest import data_dir

SCALE = "sf0.01"


def test_indicator_and_scaled_estimate_on_points(spark):
    # Made-up points, one of them on the unit circle.
    points = spark.createDataFrame([(0, 0.0, 0.0), (1, 1.0, 0.0), (2, 1.0, 1.0), (3, -0.5, 0.5)], "id long, x double, y double")
    inside = (F.col("x") * F.col("x") + F.col("y") * F.col("y")) <= 1
    assert [r[0] for r in points.orderBy("id").select(indicator(inside)).collect()] == [1, 1, 0, 1]
    keyed = points.withColumn("_row_key", F.col("id").cast("string"))
    est = ops.sampled_share(keyed, inside, fraction=1.0, seed=42, scale=4.0).first()
    assert (est["n"], est["hits"], est["estimate"]) == (4, 3, 3.0)
    empty = ops.sampled_share(keyed, inside, fraction=0.0, seed=42, scale=4.0).first()
    assert (empty["n"], empty["estimate"]) == (0, None)


def test_draws_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 2000).withColumn("k", F.col("id").cast("string"))
    a = df.select("id", uniform_draw(42, F.col("k")).alias("u"))
    b = df.repartition(7).select("id", uniform_draw(42, F.col("k")).alias("u"))
    assert sorted(a.collect()) == sorted(b.collect())
    values = [r["u"] for r in a.collect()]
    assert all(0.0 <= v < 1.0 for v in values)
    assert abs(sum(values) / len(values) - 0.5) < 0.05


def test_sampled_share_within_bounds(spark):
    sales = load_with_row_key(spark, data_dir(SCALE), "price_paid")
    total = sales.count()
    p = sales.where(F.col("newly_built")).count() / total
    f = 0.25
    est = ops.sampled_share(sales, F.col("newly_built"), f, 42, 1.0).first()
    assert abs(est["n"] - total * f) <= 5 * math.sqrt(total * f * (1 - f))
    assert abs(est["estimate"] - p) <= 5 * math.sqrt(p * (1 - p) / (total * f))
    assert ops.sampled_share(sales.repartition(5), F.col("newly_built"), f, 42, 1.0).first() == est


def test_repeatable_sample_keeps_whole_transactions(spark):
    sales = load(spark, data_dir(SCALE), "price_paid")
    kept = ops.repeatable_sample(sales, 0.1, 42)
    again = ops.repeatable_sample(sales.repartition(3), 0.1, 42)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    ids = sales.where(F.col("transaction").isNotNull()).select("transaction").distinct().count()
    kept_ids = kept.select("transaction").distinct()
    n = kept_ids.count()
    assert abs(n - ids * 0.1) <= 5 * math.sqrt(ids * 0.1 * 0.9)
    whole = sales.join(kept_ids, "transaction", "left_semi").count()
    assert whole == kept.count()


def test_sampled_means_within_bounds(spark):
    tables = data_dir(SCALE)
    got = ops.sampled_mean_price_by_county(load_with_row_key(spark, tables, "price_paid")).collect()
    exact = {
        r[0]: (r[1], r[2])
        for r in duckdb.sql(
            f"SELECT county, avg(price), stddev_pop(price) FROM '{table_path(tables, 'price_paid')}' "
            "WHERE price IS NOT NULL GROUP BY county"
        ).fetchall()
    }
    for r in got:
        if r["sampled"] >= 30:
            m, s = exact[r["county"]]
            assert abs(r["mean_est"] - m) <= 5 * s / math.sqrt(r["sampled"])


def test_quartiles_within_rank_error(spark):
    tables = data_dir(SCALE)
    got = ops.price_quantiles_approx(load(spark, tables, "price_paid")).collect()
    prices = {}
    for county, price in duckdb.sql(
        f"SELECT county, price FROM '{table_path(tables, 'price_paid')}' WHERE price IS NOT NULL"
    ).fetchall():
        prices.setdefault(county, []).append(price)
    for r in got:
        values = sorted(prices[r["county"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            tol = max(1.0, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol


def test_distinct_postcodes_within_five_percent(spark):
    tables = data_dir(SCALE)
    got = {r["county"]: (r["rows"], r["postcodes"]) for r in ops.distinct_postcodes_approx(load(spark, tables, "price_paid")).collect()}
    exact = duckdb.sql(
        f"SELECT county, count(*), count(DISTINCT regexp_replace(upper(postcode), '\\s+', '', 'g')) "
        f"FROM '{table_path(tables, 'price_paid')}' GROUP BY county"
    ).fetchall()
    assert len(exact) == len(got)
    for county, rows, distinct in exact:
        assert got[county][0] == rows
        assert abs(got[county][1] - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_streets_bounds(spark, scale):
    tables = data_dir(scale)
    got = ops.top_streets(load(spark, tables, "price_paid")).orderBy("rank").collect()
    counts = dict(duckdb.sql(
        f"SELECT street, count(*) FROM '{table_path(tables, 'price_paid')}' WHERE street IS NOT NULL GROUP BY street"
    ).fetchall())
    total = sum(counts.values())
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert [r["count_est"] for r in got] == sorted((r["count_est"] for r in got), reverse=True)
    for r in got:
        assert abs(r["count_est"] - counts[r["street"]]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    reported = {r["street"] for r in got}
    for street, c in counts.items():
        if c > twentieth + 0.002 * total:
            assert street in reported


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_row_samples_reproduced_exactly_outside_spark(spark, scale):
    tables = data_dir(scale)
    path = table_path(tables, "price_paid")
    types = dict(load(spark, tables, "price_paid").dtypes)
    columns = list(types)
    plain = [f"TRY_CAST({c} AS DECIMAL(38, 6))" if types[c] == "double" else c for c in columns]
    values = ", ".join(f"coalesce(CAST({value} AS VARCHAR), chr(30))" for value in plain)
    kept = f"""
        SELECT *, CAST('0x' || substr(md5('42:' || md5(concat_ws(chr(31), {values})) || chr(31) || number), 1, 8) AS BIGINT) / 4294967296.0 AS u
        FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(columns)}) AS number FROM '{path}')
    """
    share = duckdb.sql(
        f"SELECT count(*), count(*) FILTER (WHERE newly_built) FROM ({kept}) WHERE u < 0.25"
    ).fetchall()[0]
    got = ops.sampled_share(load_with_row_key(spark, tables, "price_paid"), F.col("newly_built"), 0.25, 42, 1.0).first()
    assert (got["n"], got["hits"]) == share
    means = dict(
        (c, (n, m)) for c, n, m in duckdb.sql(
            f"SELECT county, count(*), avg(price) FROM ({kept}) WHERE u < 0.05 AND price IS NOT NULL GROUP BY county"
        ).fetchall()
    )
    few = load_with_row_key(spark, tables, "price_paid", ["county", "price"])
    got_means = ops.sampled_mean_price_by_county(few).collect()
    assert len(got_means) == len(means)
    for r in got_means:
        n, m = means[r["county"]]
        assert r["sampled"] == n and math.isclose(r["mean_est"], m, rel_tol=1e-9)


def test_row_keys_do_not_depend_on_files(spark, tmp_path):
    sales = load(spark, data_dir("odd"), "price_paid")
    sales = sales.unionByName(sales.limit(3))
    sales.repartition(1).write.parquet(table_path(str(tmp_path / "one"), "price_paid"))
    sales.repartition(5, "price").write.parquet(table_path(str(tmp_path / "five"), "price_paid"))
    one, five = [load_with_row_key(spark, str(tmp_path / name), "price_paid") for name in ("one", "five")]
    assert one.exceptAll(five).count() == 0 and one.count() == five.count() == sales.count()
    assert one.select("_row_key").distinct().count() == one.count()
