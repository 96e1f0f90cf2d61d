"""Sampling documents towards a target distribution.

A document's features are its runs of up to ``longest`` consecutive words, hashed
into buckets by CRC-32. A bucket that is more frequent in the target texts than in
the corpus has a positive gain, and the sum of a document's gains is its
importance. Adding a repeatable Gumbel draw to it and taking the highest sums
draws documents without replacement, in proportion to their importance.

No run of words is hashed on its own. CRCs are linear: each text is scanned once,
with its words joined by single spaces, and the running CRC at the borders of words
is kept. The CRC of any run follows from the two at its ends, since what stands
before the run can be shifted to its end and cancelled. Texts are read twice, once
for the counts and once for the gains; only counts per bucket leave the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger.llm.arrow_columns import add_columns
from dayledger.llm.text import Texts, slices
from dayledger.session import materialize

#: Texts are handled in slices of at least one text and otherwise about this size.
SLICE_BYTES = 1 << 20
_BLOCK = 64
_ALL = np.uint32(0xFFFFFFFF)

# Bytes of words: digits, letters and everything outside ASCII.
_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


@cache
def _byte_table() -> np.ndarray:
    """What one more byte does to a CRC-32 register (polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    return table.astype(np.uint32)


def _next(register: np.ndarray, data: np.ndarray | int = 0) -> np.ndarray:
    return _byte_table()[(register ^ data) & 0xFF] ^ (register >> np.uint32(8))


@cache
def _shift_table(power: int) -> np.ndarray:
    """What 2 ** ``power`` zero bytes do to each of a register's four bytes."""
    if power:
        return _apply(_shift_table(power - 1), _shift_table(power - 1))
    registers = np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], dtype=np.uint32)
    return _next(registers)


def _apply(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    parts = [table[i][(registers >> np.uint32(8 * i)) & 0xFF] for i in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


def shift(registers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Registers after as many zero bytes as ``lengths`` says."""
    out = registers.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        longer = np.flatnonzero(lengths >> power & 1)
        out[longer] = _apply(_shift_table(power), out[longer])
    return out


def running_crcs(data: np.ndarray) -> np.ndarray:
    """The CRC register, from 0, after each prefix of ``data``, the empty one first.

    Blocks are scanned side by side. Then the register at the end of each block is
    carried into the next one; that is a scan over far fewer values."""
    blocks = -(-len(data) // _BLOCK)
    columns = np.zeros((_BLOCK, blocks), dtype=np.uint8)
    padded = np.zeros(blocks * _BLOCK, dtype=np.uint8)
    padded[: len(data)] = data
    columns[:] = padded.reshape(blocks, _BLOCK).T
    out = np.empty((_BLOCK, blocks), dtype=np.uint32)
    register = np.zeros(blocks, dtype=np.uint32)
    for i in range(_BLOCK):
        register = out[i] = _next(register, columns[i])
    carried = _carry(register, _BLOCK.bit_length() - 1)
    for i in range(_BLOCK):
        carried = _next(carried)
        out[i] ^= carried
    return np.append(np.uint32(0), out.T.reshape(-1)[: len(data)])


def _carry(ends: np.ndarray, power: int) -> np.ndarray:
    """The register before each block, from those of the blocks alone; a block has
    2 ** ``power`` bytes. Each step doubles how many blocks a value covers."""
    total, reach = ends.copy(), 1
    while reach < len(total):
        total[reach:] = total[reach:] ^ _apply(_shift_table(power), total[:-reach])
        reach, power = reach * 2, power + 1
    return np.append(np.uint32(0), total[:-1])


def run_buckets(texts: Texts, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all runs of 1 to ``longest`` words of a slice, the number of
    the text that each run is in, and the number of words of each text."""
    texts = texts.lower()
    word = _WORD[texts.data]
    first = np.zeros(len(word) + 1, dtype=bool)
    first[texts.bounds] = True
    after_word = np.append(False, word[:-1]) & ~first[:-1]
    kept = word | after_word
    data = np.where(word, texts.data, 32).astype(np.uint8)[kept]
    place = np.append(0, np.cumsum(kept))
    starts = place[np.flatnonzero(word & ~after_word)]
    ends = place[np.flatnonzero(word & np.append(~word[1:] | first[1:-1], True)) + 1] if len(word) else starts
    crcs = running_crcs(data)
    before = crcs[starts] ^ _ALL
    text = np.searchsorted(place[texts.bounds], starts, side="right") - 1
    found, owners = [], []
    for size in range(1, longest + 1):
        runs = max(len(starts) - size + 1, 0)
        whole = np.flatnonzero(text[:runs] == text[size - 1 :])
        last = whole + size - 1
        found.append((crcs[ends[last]] ^ shift(before[whole], ends[last] - starts[whole]) ^ _ALL) % np.uint32(buckets))
        owners.append(text[whole])
    return np.concatenate(found), np.concatenate(owners), np.bincount(text, minlength=len(texts))


def feature_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000, text_col: str = "text") -> np.ndarray:
    """How many runs of words each bucket holds over all texts. Each task counts its
    own texts; ``buckets`` numbers reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column(0), SLICE_BYTES):
                total += np.bincount(run_buckets(part, longest, buckets)[0], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    counts = texts.select(F.col(f"`{text_col}`")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, dtype=np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between each bucket's share of the target and of
    the corpus, rounded down. Every bucket counts once more than it was found."""
    buckets, in_corpus, in_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (in_corpus + buckets) / ((s + 1) * (in_target + buckets))))
        for s, t in zip(corpus.tolist(), target.tolist())
    ])


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the sum of the gains of a
    text's runs of words. Null texts and texts without words have none and weigh 0."""

    def start():
        def convert(column: pa.Array):
            for part in slices(column, SLICE_BYTES):
                buckets, owners, words = run_buckets(part, longest, len(gains))
                features = np.bincount(owners, minlength=len(part))
                weights = np.zeros(len(part), dtype=np.int64)
                np.add.at(weights, owners, gains[buckets])
                yield pa.array(words), pa.array(features), pa.array(weights)

        return convert

    return add_columns(docs, text_col, start, "n_words long, n_features long, weight long")


def gumbel(row_id: Column, seed: int) -> Column:
    """A repeatable Gumbel draw in thousandths for each id, rounded down. A null id
    draws like an empty one."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(row_id.cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 2**32)))


def draw_by_weight(
    weighed: DataFrame, percent: int, least_words: int = 0, seed: int = 0, id_col: str = "doc_id"
) -> DataFrame:
    """Draw ``percent`` % (rounded down) of the rows that have ``least_words`` words.

    Adds ``score``, weight plus draw, to all rows, and ``rank``, which counts the
    drawn rows from 1 by falling score and rising id and is null for the others. Rows
    equal in both may swap places. An empty table stays empty. All columns move with
    their rows: pass the ids alone where the rest can be joined later.

    Rows are put in order by ranges, so no task holds more than its part of them, and
    numbered by the counts of the ranges before."""
    names = [f"`{c}`" for c in weighed.columns if c not in ("score", "rank")]
    rows = weighed.select(
        F.struct(*names).alias("row"),
        F.col(f"`{id_col}`").alias("id"),
        (F.col("n_words") >= least_words).alias("enough"),
        (F.col("weight") + gumbel(F.col(f"`{id_col}`"), seed)).alias("score"),
    )
    order = [F.col("enough").desc(), F.col("score").desc(), F.col("id").asc()]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("id")
    placed = materialize(placed.withColumn("place", F.monotonically_increasing_id()))
    # The upper bits of a place number the range, the lower ones its rows.
    placed = placed.withColumn("range", F.shiftright("place", 33))
    sizes = placed.groupBy("range").agg(F.count(F.lit(1)).alias("rows"), F.count_if("enough").alias("enough"))
    sizes = sizes.select(
        "range",
        (F.sum("rows").over(Window.orderBy("range")) - F.col("rows")).alias("before"),
        F.floor(F.sum("enough").over(Window.partitionBy()) * percent / 100).alias("drawn"),
    )
    # One row a range.
    numbered = placed.join(F.broadcast(sizes), "range")
    number = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return numbered.select("row.*", "score", F.when(number <= F.col("drawn"), number).alias("rank"))
