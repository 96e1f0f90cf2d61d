"""Connected components of a link table, computed in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the links (``a``, ``b``) with the smallest node it
    is connected to: columns ``_node``, ``_component``. Nodes without links to
    others have no row.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours too. The
    number of rounds grows with the logarithm of the component size. Each
    round is written to the shared checkpoint folder.
    """
    edges = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("_u"), F.least("a", "b").alias("_v")).distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("_v").alias("_u"), F.col("_u").alias("_v")))
        smallest = both.groupBy("_u").agg(F.least(F.min("_v"), F.col("_u")).alias("_m"))
        large = both.where("_v > _u").join(smallest, "_u").select(F.col("_v").alias("_u"), F.col("_m").alias("_v"))
        large = large.distinct()
        lowest = large.groupBy("_u").agg(F.min("_v").alias("_m"))
        small = (
            large.join(lowest, "_u")
            .select(F.explode(F.array("_u", "_v")).alias("_u"), F.col("_m").alias("_v"))
            .where("_u != _v")
            .distinct()
        )
        edges = materialize(small)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("_u", "_v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("_u").alias("_node"), F.col("_v").alias("_component"))
        before = now
