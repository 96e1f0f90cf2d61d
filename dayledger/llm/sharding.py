"""Shards that all have the corpus's mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. A row's
rank divided by its source's size says how far into the source it lies;
ordering all rows by that fraction interleaves the sources in proportion, and
any consecutive part of the order has nearly the same mixture as the whole.
The order is cut into shards whose row counts differ by one at most.

Ranks come from blocks of rows that fit in a task, numbered by the counts of the
blocks before them, so neither a large source nor the whole order is ever
sorted in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger.session import materialize

#: Rows that are ranked together in one task, about.
BLOCK_ROWS = 10_000


def stratified_shards(
    rows: DataFrame, shards: int, source_col: str = "source", id_cols: tuple[str, ...] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place in its
    shard, without gaps from 0) to every row; columns of those names are
    replaced.

    The same rows and seed give the same result in any order and partitioning,
    save that rows equal in ``source_col`` and ``id_cols`` may swap places. Null
    sources are a source of their own, and null ids are ids like others. An
    empty table stays empty. All columns move with their rows: pass the ids
    alone where the rest can be joined later.
    """
    draw = F.xxhash64(F.lit(seed), *id_cols)
    rows = rows.drop("shard", "slot").withColumns({"_draw": draw, "_source": F.col(source_col).cast("string")})
    rows = materialize(rows)
    sizes = rows.groupBy("_source").agg(F.count(F.lit(1)).alias("_size"))
    total = rows.count()
    share = (F.shiftrightunsigned("_draw", 11) * F.lit(2.0**-53))
    sizes = sizes.withColumnRenamed("_source", "_s")
    drawn = rows.join(sizes, F.col("_source").eqNullSafe(F.col("_s"))).drop("_s")
    drawn = drawn.withColumn("_block", F.floor(share * F.ceil(F.col("_size") / BLOCK_ROWS)))
    ranked = _numbered(drawn, ["_source"], "_block", [F.col("_draw"), *map(F.col, id_cols)])

    blocks = -(-total // BLOCK_ROWS)
    ranked = ranked.withColumn("_fraction", (F.col("_number") + 0.5) / F.col("_size")).drop("_number")
    ranked = ranked.withColumn("_block", F.floor(F.col("_fraction") * blocks))
    placed = _numbered(ranked, [], "_block", [F.col("_fraction"), F.col("_draw"), *map(F.col, id_cols)])
    shard = F.expr(f"cast(_number * {shards} div {max(total, 1)} as int)")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return (
        placed.withColumn("shard", shard)
        .withColumn("slot", F.col("_number") - first)
        .drop("_draw", "_source", "_size", "_block", "_fraction", "_number")
    )


def _numbered(rows: DataFrame, keys: list[str], block: str, order: list[Column]) -> DataFrame:
    """Number the rows of each key from 0: blocks follow each other, and rows of
    a block follow ``order``."""
    counts = rows.groupBy(*keys, block).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col(block).alias("_b"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy(*keys, block).orderBy(*order)
    numbered = rows.withColumn("_row", F.row_number().over(within))
    match = F.col(block) == F.col("_b")
    for i, key in enumerate(keys):
        match &= F.col(key).eqNullSafe(F.col(f"_k{i}"))
    joined = numbered.join(offsets, match).withColumn("_number", F.col("_offset") + F.col("_row") - 1)
    return joined.drop("_row", "_offset", "_b", *[f"_k{i}" for i in range(len(keys))])
