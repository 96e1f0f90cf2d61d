"""Running (prefix) aggregates in key order that stay parallel under skew.

A plain running window puts every row of a key in one task. Here the rows
of a key are cut into blocks of consecutive order values; each block is
summarised in parallel, the block summaries (one row per block) are scanned
per key, and each block then finishes its own rows starting from the value
carried into it. No task ever holds more than one block of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096


def running_aggregates(
    df: DataFrame,
    keys: list[str],
    order: str,
    specs: list[tuple[str, str, str]],
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add one running column per ``(name, kind, column)`` spec.

    ``kind`` is ``sum`` (running total, NULLs as 0), ``max`` (running
    maximum) or ``last`` (latest non-null value by ``order``). Each running
    value covers the rows of the same key with order <= this row's.
    ``order`` must be an integer column, unique within a key.
    """
    d = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    summaries = []
    for name, kind, col in specs:
        if kind == "sum":
            summaries.append(F.sum(col).alias(f"_b_{name}"))
        elif kind == "max":
            summaries.append(F.max(col).alias(f"_b_{name}"))
        elif kind == "last":
            summaries.append(
                F.max_by(col, F.when(F.col(col).isNotNull(), F.col(order))).alias(f"_b_{name}")
            )
        else:
            raise ValueError(f"unknown running aggregate {kind!r}")
    blocks = d.groupBy(*keys, "_blk").agg(*summaries)
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried_cols = []
    for name, kind, _ in specs:
        b = F.col(f"_b_{name}")
        if kind == "sum":
            carried = F.sum(b).over(before)
        elif kind == "max":
            carried = F.max(b).over(before)
        else:
            carried = F.last(b, ignorenulls=True).over(before)
        carried_cols.append(carried.alias(f"_in_{name}"))
    carried = blocks.select(*keys, "_blk", *carried_cols)
    joined = d.join(carried, [*keys, "_blk"], "inner")
    upto = (
        Window.partitionBy(*keys, "_blk")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = []
    for name, kind, col in specs:
        incoming = F.col(f"_in_{name}")
        if kind == "sum":
            value = F.coalesce(incoming, F.lit(0)) + F.coalesce(F.sum(col).over(upto), F.lit(0))
        elif kind == "max":
            value = F.greatest(incoming, F.max(col).over(upto))
        else:
            value = F.coalesce(F.last(col, ignorenulls=True).over(upto), incoming)
        out.append(value.alias(name))
    return joined.select(*df.columns, *out)


def next_in_order(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket,
    cols: list[str],
    prefix: str = "next_",
) -> DataFrame:
    """Add, for each row, ``cols`` of the next row of the same key in
    ``order`` (NULL for the last row), plus ``_has_next``.

    ``bucket`` is a column that never decreases along ``order`` (for example
    the day of a timestamp). Rows are paired inside each (key, bucket) with
    a window. A second window pairs the last row of a bucket with the first
    row of the key's next one; it brings together only those first and last
    rows, and leaves all others with their bucket. A key with very many rows
    is thus spread over its buckets instead of being ordered in one task.
    Rows with a NULL bucket are paired among themselves.
    """
    d = df.withColumn("_bucket", bucket)
    # Rows that are equal in ``order`` go by their values, in both windows alike.
    order = list(dict.fromkeys([*order, *cols]))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    here = F.lit(1)
    inner = d.select(
        "*",
        *[F.lead(c).over(within).alias(f"_in_{c}") for c in cols],
        F.lead(here).over(within).isNotNull().alias("_in_has"),
        F.lag(here).over(within).isNotNull().alias("_in_before"),
    )
    inner = inner.withColumn("_apart", F.when(F.col("_in_has") & F.col("_in_before"), F.col("_bucket")))
    across = Window.partitionBy(*keys, "_apart").orderBy("_bucket", *order)
    has_following = F.col("_bucket").isNotNull() & F.lead(here).over(across).isNotNull()
    following = [F.when(F.col("_bucket").isNotNull(), F.lead(c).over(across)) for c in cols]
    out = [F.when(F.col("_in_has"), F.col(f"_in_{c}")).otherwise(x).alias(prefix + c) for c, x in zip(cols, following)]
    return inner.select(*df.columns, *out, (F.col("_in_has") | has_following).alias("_has_next"))
