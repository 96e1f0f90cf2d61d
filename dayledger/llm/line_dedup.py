"""Removal of lines that many sites share: notices, menus, footers.

A line's spread is the number of distinct sites that have it. Each line hash
gets a HyperLogLog sketch of its sites. Sketches merge, so partial ones are
built where the lines are read, and a line that half of the corpus has costs no
more than a rare one. Where the estimate lies so near the threshold that its
error could decide, the sites are counted exactly. Copies of one document bring
its lines to many sites too, so a line must also be in as many distinct texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.operators.broadcast import broadcast_if_small
from dayledger.session import materialize

#: Two to this power registers a sketch, which gives the relative error below.
SKETCH_BITS = 12
RELATIVE_ERROR = 1.04 / 2 ** (SKETCH_BITS / 2)

# White space around lines, which differs between systems.
WHITE = " \t\n\v\f\r"


def remove_shared_lines(
    docs: DataFrame,
    text_col: str = "text",
    site_col: str = "source",
    min_sites: int = 10,
) -> DataFrame:
    """Remove lines that at least ``min_sites`` distinct sites have, in at least as
    many distinct texts.

    Lines end at ``\\n`` and are compared without surrounding white space, carriage
    returns included; lines that are blank stay. A text without any line of its own is left whole: nothing would
    remain of it, and it is a matter for document deduplication.

    Returns all columns with the new text, and ``n_lines`` (of the old text) and
    ``n_removed``; columns of those names are replaced. Null texts stay null and
    have no lines; empty texts have one. A null site isn't counted as a site.
    """
    docs = docs.drop("n_lines", "n_removed").withColumn("_key", F.xxhash64(text_col, F.length(text_col)))
    line = F.btrim(F.col("_line"), F.lit(WHITE))
    lines = docs.select("_key", F.col(site_col).alias("_site"), F.posexplode(F.split(text_col, "\n")).alias("_at", "_line"))
    lines = lines.where(line != "").select("_key", "_site", "_at", F.xxhash64(line, F.length(line)).alias("_hash"))

    shared = materialize(_shared_lines(lines, min_sites))
    found = materialize(lines.select("_key", "_at", "_hash").join(broadcast_if_small(shared, shared.count()), "_hash"))
    texts = found.groupBy("_hash", "_key").agg(F.count(F.lit(1))).groupBy("_hash").agg(F.count("_key").alias("_n"))
    texts = materialize(texts.where(F.col("_n") >= min_sites).select("_hash"))
    found = found.join(broadcast_if_small(texts, texts.count()), "_hash")
    removals = materialize(found.groupBy("_key").agg(F.collect_set("_at").alias("_removed")))

    # The lines pass the join as an array, so that they are split once a text.
    split = docs.withColumn("_lines", F.split(text_col, "\n"))
    joined = split.join(broadcast_if_small(removals, removals.count()), "_key", "left")
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_removed")
    kept = F.array_join(F.transform(places, lambda i: F.col("_lines")[i]), "\n")
    joined = joined.withColumn("_kept", F.when(F.col("_removed").isNotNull(), kept))
    enough = F.btrim("_kept", F.lit(WHITE)) != ""
    return joined.select(
        *[
            F.when(enough, F.col("_kept")).otherwise(F.col(c)).alias(c) if c == text_col else F.col(f"`{c}`")
            for c in docs.columns
            if c != "_key"
        ],
        F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_lines")).alias("n_lines"),
        F.when(enough, F.size("_removed")).otherwise(0).alias("n_removed"),
    )


def _shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines with enough sites."""
    spread = lines.groupBy("_hash").agg(F.hll_sketch_agg("_site", SKETCH_BITS).alias("_sites"))
    spread = spread.select("_hash", F.hll_sketch_estimate("_sites").alias("_estimate"))
    margin = max(1.0, 4 * RELATIVE_ERROR * min_sites)
    likely = materialize(spread.where(F.col("_estimate") >= min_sites - margin))
    near = likely.where(F.col("_estimate") <= min_sites + margin).select("_hash")
    exact = (
        lines.join(broadcast_if_small(near, near.count()), "_hash", "left_semi")
        .groupBy("_hash", "_site").agg(F.count(F.lit(1)))
        .groupBy("_hash").agg(F.count("_site").alias("_n"))
        .where(F.col("_n") >= min_sites)
    )
    return likely.where(F.col("_estimate") > min_sites + margin).select("_hash").unionByName(exact.select("_hash"))
