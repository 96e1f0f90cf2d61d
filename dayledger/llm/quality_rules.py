"""Document quality from counted rules and an n-gram log-likelihood ratio.

Simple counts reject texts that are too short or repeat themselves. The rest is
judged by language: hashed one- and two-word sequences are counted over the
whole corpus, and over its trusted part. The mean logarithm of the ratio of
their shares says whether a text reads like the trusted part or like what only
the raw corpus has. The number of hash buckets grows with the number of distinct
sequences, so a ratio means the same in a small and in a large corpus. A fixed
threshold decides, so equal texts always get equal verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.operators.broadcast import broadcast_if_small
from dayledger.session import materialize

#: Distinct sequences that share a bucket on average.
SEQUENCES_PER_BUCKET = 4
#: The fewest buckets for one-word and for two-word sequences each.
LEAST_BUCKETS = 1 << 13
#: Occurrences with the corpus's average trusted share that each bucket has
#: besides its own, so that rare sequences say little.
PRIOR = 4.0
#: Distinct sequences are counted among one in so many hashes.
SAMPLED_HASHES = 64
#: Neighbouring buckets that are counted and joined as one row, and how many such
#: rows are sent to every task at most (about 100 bytes each).
BLOCK = 16
BROADCAST_BLOCKS = 1_000_000
#: The least mean log ratio of a document that is kept.
LEAST_RATIO = -0.35

SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\x0b\f\r"
#: Hashes of neighbouring word pairs.
_PAIRS = "zip_with(slice(_hashes, 1, greatest(size(_hashes) - 1, 0)), slice(_hashes, 2, size(_hashes)), (a, b) -> xxhash64(a, b))"


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    trusted: Column | None = None,
    least_ratio: float = LEAST_RATIO,
) -> DataFrame:
    """Counts and verdict of every row.

    Words are separated by ASCII white space. Returns ``id_col``, ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in runs of three that the text has twice or more),
    ``base_failed`` (fewer than 50 words, or over half of them repeated),
    ``log_ratio`` (null without words) and ``kept``.

    ``trusted`` marks the target documents, by these columns or any of
    ``docs``; by default those with 100 words or more, few symbols and mostly
    distinct word pairs. If there are none, the rules decide alone. Null texts count as
    empty.
    """
    if trusted is None:
        pairs = F.size(F.array_distinct("_pairs"))
        trusted = (F.col("n_words") >= 100) & (F.col("n_symbols") * 100 <= F.col("n_words")) & (pairs * 2 >= F.col("n_words"))
    counted = _counted(docs, id_col, text_col)
    buckets = _bucket_numbers(counted)
    # A column before the sequences are exploded, so it is computed once a text.
    marked = counted.select("_hashes", "_pairs", F.coalesce(trusted.cast("boolean"), F.lit(False)).alias("_trusted"))
    seen = materialize(_occurrences(_grams(marked, "_trusted", *buckets)))

    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = counted.select(F.col(id_col).alias("_id"), "_key", *counts)
    ratios = materialize(_mean_ratios(_grams(counted, "_key", *buckets), seen, sum(buckets)))
    judged = judged.join(broadcast_if_small(ratios, ratios.count()), "_key", "left")
    judged = judged.select(F.col("_id").alias(id_col), *counts, "log_ratio")
    good = F.coalesce(F.col("log_ratio") >= least_ratio, F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & good)


def _bucket_numbers(counted: DataFrame) -> tuple[int, int]:
    """How many buckets the one-word and the two-word sequences get."""
    sampled = lambda hashes, words: F.expr(
        f"transform(filter({hashes}, x -> x & {SAMPLED_HASHES - 1} = 0), x -> struct({words} as words, x as hash))"
    )
    found = counted.select(F.explode(F.concat(sampled("_hashes", 1), sampled("_pairs", 2))).alias("_found"))
    distinct = {r["words"]: r["count"] for r in found.distinct().groupBy("_found.words").count().collect()}
    one, two = (distinct.get(words, 0) * SAMPLED_HASHES // SEQUENCES_PER_BUCKET for words in (1, 2))
    return max(one, LEAST_BUCKETS), max(two, LEAST_BUCKETS)


def _occurrences(grams: DataFrame) -> DataFrame:
    """How often each bucket occurs, in all texts (``_raw``) and in trusted ones (``_good``),
    as one row for each ``_block`` of buckets, with the sums of both.

    A task meets most buckets only once or twice. A count of its own for each would be a
    row with a key, while a place in a block is a few bytes when it is compressed. Counts
    are floats, like the ratios made of them; the sums are exact."""
    places = range(BLOCK)
    counts = grams.groupBy("_block", "_trusted").agg(
        *[F.sum(F.when(F.col("_place") == i, 1).otherwise(0)).alias(f"_{i}") for i in places]
    )
    good = lambda i: F.when(F.col("_trusted"), F.col(f"_{i}")).otherwise(0)
    sums = [F.sum(f"_{i}").alias(f"_raw_{i}") for i in places] + [F.sum(good(i)).alias(f"_good_{i}") for i in places]
    both = counts.groupBy("_block").agg(*sums)
    columns = {kind: [F.col(f"{kind}_{i}") for i in places] for kind in ("_raw", "_good")}
    return both.select(
        "_block",
        *[F.array(*[c.cast("float") for c in own]).alias(kind) for kind, own in columns.items()],
        *[sum(own[1:], own[0]).alias(f"{kind}_sum") for kind, own in columns.items()],
    )


def _mean_ratios(grams: DataFrame, seen: DataFrame, buckets: int) -> DataFrame:
    """``log_ratio`` of each ``_key`` with words: the mean over its ``grams`` of
    the log of trusted over raw share. Null if nothing is trusted."""
    total = seen.agg(F.sum("_raw_sum").alias("raw"), F.sum("_good_sum").alias("good")).first()
    share = (total["good"] or 0) / (total["raw"] or 1)
    ratio = lambda raw, good: F.log((good + PRIOR * share) / (raw + PRIOR) / share) if share else F.lit(None)
    ratios = [ratio(F.col("_raw")[i].cast("double"), F.col("_good")[i].cast("double")).cast("float") for i in range(BLOCK)]
    blocks = seen.select("_block", F.array(*ratios).alias("_ratios"))
    found = grams.join(broadcast_if_small(blocks, buckets // BLOCK + 1, BROADCAST_BLOCKS), "_block")
    mean = F.avg(F.get("_ratios", F.col("_place")).cast("double"))
    return found.groupBy("_key").agg(F.round(mean, 9).alias("log_ratio"))


def _counted(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rule counts, with the word hashes of each text in ``_hashes`` and
    the same ``_key`` for equal texts."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    plain = text
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    own = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    rows = own.select(
        "*",
        F.xxhash64(text, F.length(text)).alias("_key"),
        F.array_remove(F.split(text, f"[{_BLANKS}]+"), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{_BLANKS}]")).alias("_lines"),
        (F.length(text) - F.length(plain)).cast("long").alias("n_symbols"),
    )
    rows = rows.select(
        *[c for c in rows.columns if c not in ("_words", "_lines", text_col) or c == id_col],
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    rows = rows.withColumn("_pairs", F.expr(_PAIRS))
    rows = _with_repeats(rows)
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return rows.withColumn("base_failed", failed)


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``.

    Hashes of all runs of three words are sorted together with their places,
    packed in one number each (the place in the low bits), so that equal runs
    become neighbours. What is compared in the end is the full hash."""
    runs = F.expr(
        "slice(transform(_hashes, (x, i) -> xxhash64(x, get(_hashes, i + 1), get(_hashes, i + 2))), 1, greatest(int(n_words) - 2, 0))"
    )
    bits = "if(n_words < 1048576, 20, 31)"
    rows = rows.withColumn("_runs", runs).withColumn("_bits", F.expr(bits))
    none = F.array().cast("array<bigint>")
    rows = rows.withColumn("_runs", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.col("_runs")).otherwise(none))
    rows = rows.withColumn(
        "_sorted", F.expr("sort_array(transform(_runs, (x, i) -> shiftleft(x, _bits) | i))")
    )
    same = (
        "(shiftrightunsigned(x, _bits) = shiftrightunsigned({0}, _bits) and "
        "get(_runs, int(x & (shiftleft(1L, _bits) - 1))) = get(_runs, int({0} & (shiftleft(1L, _bits) - 1))))"
    )
    repeated = f"filter(_sorted, (x, i) -> coalesce({same.format('get(_sorted, i - 1)')}, false) or coalesce({same.format('get(_sorted, i + 1)')}, false))"
    rows = rows.withColumn(
        "_places", F.expr(f"sort_array(transform({repeated}, x -> x & (shiftleft(1L, _bits) - 1)))")
    )
    covered = "aggregate(transform(_places, (x, i) -> least(3L, coalesce(get(_places, i + 1) - x, 3L))), 0L, (a, x) -> a + x)"
    return rows.withColumn("n_repeat_words", F.expr(covered)).drop("_runs", "_bits", "_sorted", "_places")


def _grams(texts: DataFrame, kept: str, one: int, two: int) -> DataFrame:
    """A row for each one-word and each two-word sequence of each text, with the column
    ``kept``. Its bucket, one of ``one`` or after them one of ``two``, is the place
    ``_place`` of the block ``_block``."""
    found = texts.select(kept, F.size("_hashes").alias("_words"), F.posexplode(F.concat("_hashes", "_pairs")).alias("_at", "_hash"))
    bucket = F.expr(f"if(_at < _words, pmod(_hash, {one}L), pmod(_hash, {two}L) + {one}L)")
    found = found.select(kept, bucket.alias("_gram"))
    return found.select(kept, F.expr(f"_gram div {BLOCK}").alias("_block"), (F.col("_gram") % BLOCK).cast("int").alias("_place"))
