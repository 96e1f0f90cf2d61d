"""Monthly repeat-sales house price index per county.

Each consecutive pair of sales of one property (see ``repeat_sales``) says
``log(p2 / p1) = b[m2] - b[m1] + error`` for its two sale months. The least
squares fit of the monthly levels ``b`` is found from the normal equations
``(X'X) b = X'y``. Every pair adds to four entries of ``X'X`` and two of
``X'y``, so Spark sums those contributions per (county, month, month) in an
ordinary distributed aggregation; only the resulting small matrix (months
by months, independent of the number of sales) is solved per county. The
first month of a county is the base: index 100. Months that no chain of resales
links to it have no common base, so their index is NULL.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.functions.dates import month_start
from dayledger.operators.sales import repeat_sales

INDEX_SCHEMA = "county string, month date, index double, pairs long"


def _month_no(day) -> F.Column:
    return F.year(day) * 12 + F.month(day) - 1


def normal_equation_terms(pairs: DataFrame) -> DataFrame:
    """Summed X'X (i, j) and X'y (i, -1) entries per county, with pair counts."""
    usable = pairs.where(
        (F.col("first_price") > 0) & (F.col("second_price") > 0) & (F.col("m1") != F.col("m2"))
    ).withColumn("y", F.log(F.col("second_price") / F.col("first_price")))
    terms = F.array(
        F.struct(F.col("m2").alias("i"), F.col("m2").alias("j"), F.lit(1.0).alias("v")),
        F.struct(F.col("m1").alias("i"), F.col("m1").alias("j"), F.lit(1.0).alias("v")),
        F.struct(F.col("m1").alias("i"), F.col("m2").alias("j"), F.lit(-1.0).alias("v")),
        F.struct(F.col("m2").alias("i"), F.col("m1").alias("j"), F.lit(-1.0).alias("v")),
        F.struct(F.col("m2").alias("i"), F.lit(-1).alias("j"), F.col("y").alias("v")),
        F.struct(F.col("m1").alias("i"), F.lit(-1).alias("j"), (-F.col("y")).alias("v")),
    )
    exploded = usable.select("county", F.explode(terms).alias("t"))
    return exploded.groupBy("county", F.col("t.i").alias("i"), F.col("t.j").alias("j")).agg(
        F.sum("t.v").alias("v"), F.count(F.lit(1)).alias("n")
    )


def repeat_sales_index(sales: DataFrame) -> DataFrame:
    """Monthly repeat-sales price index per county (first month = 100)."""
    pairs = repeat_sales(sales, carry=("county",))
    with_county = pairs.select(
        "county",
        _month_no(month_start("first_day")).alias("m1"),
        _month_no(month_start("second_day")).alias("m2"),
        "first_price",
        "second_price",
    )
    terms = normal_equation_terms(with_county)

    # Defined here so it is shipped to the Python workers by value.
    def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
        county = pdf["county"].iloc[0]
        months = sorted(set(pdf["i"].tolist()))
        pos = {m: k for k, m in enumerate(months)}
        size = len(months)
        xtx = np.zeros((size, size))
        xty = np.zeros(size)
        pairs = np.zeros(size, dtype=np.int64)
        for i, j, v, n in zip(pdf["i"], pdf["j"], pdf["v"], pdf["n"]):
            if j == -1:
                xty[pos[i]] += v
                pairs[pos[i]] += n
            else:
                xtx[pos[i], pos[j]] += v
        if size < 2:
            return pd.DataFrame(columns=["county", "month_no", "index", "pairs"])
        # The first month is the base (level 0); solve for the others.
        beta = np.zeros(size)
        beta[1:] = np.linalg.lstsq(xtx[1:, 1:], xty[1:], rcond=None)[0]
        linked = np.zeros(size, dtype=bool)
        reached = np.arange(size) == 0
        while (reached & ~linked).any():
            linked = reached
            reached = linked | (xtx[linked] != 0).any(axis=0)
        index = np.where(linked, 100.0 * np.exp(beta), np.nan)
        return pd.DataFrame({"county": county, "month_no": months, "index": index, "pairs": pairs})

    solved = terms.groupBy("county").applyInPandas(_solve, "county string, month_no long, index double, pairs long")
    month = F.make_date((F.col("month_no") / 12).cast("int"), (F.col("month_no") % 12 + 1).cast("int"), F.lit(1))
    return solved.select("county", month.alias("month"), F.nanvl("index", F.lit(None).cast("double")).alias("index"), "pairs")
