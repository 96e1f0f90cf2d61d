"""How certain a mean is, by drawing its values again many times.

Drawing ``n`` values from ``n`` with replacement means drawing how often each
different value comes up. So prices are counted first, and a group is described by its
different prices and their counts. Groups with very many different prices are
described by narrow ranges of prices instead: the number of draws from a range is
random too, and the sum of so many draws from one range is normal to a high accuracy.
Either way a group is a short list, and each group's draws run in a task of their own.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.operators.sales import price_range
from dayledger.session import materialize

#: Means drawn per group. The share of them below a bound is then off by about a
#: quarter of a percent point at 2.5 %.
RESAMPLES = 4000
#: Up to this many different prices, a group is described by them and not by ranges.
EXACT_VALUES = 2000
_DRAWS_AT_ONCE = 250


def _interval(points: pd.DataFrame, seed: int, share: float) -> tuple[float, float]:
    counts, means, spreads = (points[c].to_numpy(dtype=float) for c in ("n", "mean", "spread"))
    n = int(points["n"].sum())
    # The same group draws the same numbers in every run.
    random = np.random.default_rng([seed, zlib.crc32(repr(points["county"].iloc[0]).encode())])
    drawn = []
    for _ in range(0, RESAMPLES, _DRAWS_AT_ONCE):
        times = random.multinomial(n, counts / n, size=_DRAWS_AT_ONCE)
        sums = times @ means
        if spreads.any():
            sums += np.sqrt(times @ spreads**2) * random.standard_normal(_DRAWS_AT_ONCE)
        drawn.append(sums / n)
    tail = (1 - share) / 2
    low, high = np.quantile(np.concatenate(drawn), [tail, 1 - tail], method="inverted_cdf")
    return float(low), float(high)


def mean_intervals(sales: DataFrame, share: float = 0.95, seed: int = 42) -> DataFrame:
    """Per county the number of prices, their mean, and the ends (``low``, ``high``) of
    the middle ``share`` of the means of as many prices drawn with replacement."""
    prices = sales.where(F.col("price").isNotNull()).groupBy("county", "price").agg(F.count(F.lit(1)).alias("n"))
    mean = F.sum(F.col("n") * F.col("price")) / F.sum("n")
    ranges = prices.groupBy("county", price_range(F.col("price")).alias("range")).agg(
        F.sum("n").alias("n"), mean.alias("mean"), F.count(F.lit(1)).alias("values"), F.min("price").alias("least"), F.max("price").alias("most")
    )
    # The spread needs the mean first: squares of prices would cancel to nothing.
    same_range = F.col("county").eqNullSafe(F.col("c")) & (price_range(F.col("price")) == F.col("range"))
    centred = prices.join(ranges.select(F.col("county").alias("c"), "range", "mean"), same_range)
    spreads = centred.groupBy("county", "range").agg(
        F.sum("n").alias("n"),
        F.first("mean").alias("mean"),
        F.sqrt(F.sum(F.col("n") * (F.col("price") - F.col("mean")) ** 2) / F.sum("n")).alias("spread"),
    )
    counties = ranges.groupBy("county").agg(
        F.sum("n").alias("n"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean_price"),
        (F.min("least") == F.max("most")).alias("constant"),
        (F.sum("values") <= EXACT_VALUES).alias("exact"),
    )
    counties = materialize(counties)
    kind = counties.select(F.col("county").alias("c"), "exact")
    same = F.col("county").eqNullSafe(F.col("c"))
    values = prices.join(kind.where("exact"), same).select("county", "n", F.col("price").alias("mean"), F.lit(0.0).alias("spread"))
    points = values.unionByName(spreads.join(kind.where("NOT exact"), same).select("county", "n", "mean", "spread"))

    def draw(group: pd.DataFrame) -> pd.DataFrame:
        low, high = _interval(group.sort_values("mean"), seed, share)
        return pd.DataFrame({"c": group["county"].iloc[:1], "low": [low], "high": [high]})

    drawn = points.groupBy("county").applyInPandas(draw, "c string, low double, high double")
    end = lambda name: F.when(F.col("constant"), F.col("mean_price")).otherwise(F.col(name)).alias(name)
    return counties.join(drawn, same).select("county", "n", "mean_price", end("low"), end("high"))
