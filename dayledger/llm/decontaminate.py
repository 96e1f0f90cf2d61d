"""Documents that contain benchmark items, up to a few changed words.

By the pigeonhole principle, an item with at most ``k`` changed, added or
missing words still has one of ``k + 1`` pieces unchanged. Each item is cut into
that many pieces; texts are searched for the pieces' first words by hash, all
positions at once, and around each hit Myers' bit-parallel algorithm computes
the edit distance in words between the item and the closest part of the text.

Words are runs of letters and digits in lower case, so punctuation and spacing
make no difference. In scripts that don't put spaces between words, such as
Chinese and Thai, each character is a word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.llm.text import hash_spans, slices, words_of_any_script

#: Words of a piece that are looked up.
SEED_WORDS = 5
#: Characters of test items that are sent to the tasks at a time.
BLOCK_CHARS = 32_000_000

_HITS = "_id long, item_id long, n_errors int, first_word long, item_words int"


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    errors: float = 0.15,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row for each document and item it contains: ``id_col``, ``item_id``,
    ``n_errors`` (word edits in the closest match), ``first_word`` (where its
    unchanged piece starts) and ``item_words``.

    An item of ``m`` words may have ``errors * m`` edits, rounded down. Items
    without words, and texts without, match nothing. Items are the stated query
    set: they are read in blocks of bounded size, each searched in all texts.
    """
    source = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    tests = items.select(F.col(item_id_col).cast("long").alias("id"), F.col(item_text_col).alias("text"))
    tests = tests.where("id is not null and text is not null")
    size = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_CHARS) + 1
    found = None
    for block in range(blocks):
        part = tests.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        index = _Index([(r["id"], r["text"]) for r in part.collect()], errors)
        hits = source.mapInArrow(_searcher(index), _HITS)
        found = hits if found is None else found.unionByName(hits)
    return found.withColumnRenamed("_id", id_col)


class _Index:
    """Words of the items, and where each piece's first words occur in them."""

    def __init__(self, items: list[tuple[int, str]], errors: float):
        self.items: list[tuple[int, np.ndarray, int]] = []
        seeds: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for name, text in items:
            for texts in slices(pc.utf8_lower(pa.array([text]))):
                hashes = words_of_any_script(texts).hashes
            length = len(hashes)
            if not length:
                continue
            budget = int(errors * length)
            width = min(SEED_WORDS, length // (budget + 1))
            starts = np.arange(budget + 1) * length // (budget + 1)
            for start, seed in zip(starts.tolist(), hash_spans(hashes, starts, starts + width).tolist()):
                seeds[width][seed].append((len(self.items), start))
            self.items.append((name, hashes, budget))
        self.seeds = {width: dict(found) for width, found in seeds.items()}


def word_distance(item: np.ndarray, text: np.ndarray) -> int:
    """The smallest number of word edits between the item and any part of the
    text (Myers 1999): one step of bit operations a word of text."""
    length = len(item)
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item.tolist()):
        places[word] |= 1 << i
    ones, top = (1 << length) - 1, 1 << (length - 1)
    plus, minus, distance, best = ones, 0, length, length
    for word in text.tolist():
        equal = places.get(word, 0)
        across = (((equal & plus) + plus) ^ plus) | equal | minus
        up = minus | ~(across | plus) & ones
        down = plus & across
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & ones, down << 1 & ones
        plus = down | ~(across | up) & ones
        minus = up & across
        best = min(best, distance)
    return best


def _searcher(index: _Index):
    tables = {width: np.array(sorted(found), dtype=np.uint64) for width, found in index.seeds.items()}
    screens = {}
    for width, table in tables.items():
        screens[width] = np.zeros(1 << 20, dtype=bool)
        screens[width][table & np.uint64((1 << 20) - 1)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for texts in slices(pc.utf8_lower(batch.column(1))):
                words = words_of_any_script(texts)
                seen: dict[tuple[int, int], tuple[int, int]] = {}
                for width, table in tables.items():
                    at = np.arange(max(len(words.hashes) - width + 1, 0))
                    hashes = hash_spans(words.hashes, at, at + width)
                    at = np.flatnonzero(screens[width][hashes & np.uint64((1 << 20) - 1)])
                    at = at[table[np.minimum(np.searchsorted(table, hashes[at]), len(table) - 1)] == hashes[at]]
                    rows = np.searchsorted(words.rows, at, side="right") - 1
                    _verify(index, words, width, at.tolist(), hashes[at].tolist(), rows.tolist(), seen)
                for (row, item), (distance, place) in seen.items():
                    if distance <= index.items[item][2]:
                        found.append((texts.first + row, item, distance, place - int(words.rows[row])))
            if found:
                rows, items, distances, places = map(list, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows)),
                        pa.array([index.items[i][0] for i in items], pa.int64()),
                        pa.array(distances, pa.int32()),
                        pa.array(places, pa.int64()),
                        pa.array([len(index.items[i][1]) for i in items], pa.int32()),
                    ],
                    names=["_id", "item_id", "n_errors", "first_word", "item_words"],
                )

    return run


def _verify(index: _Index, words, width: int, at: list, hashes: list, rows: list, seen: dict) -> None:
    """Compare the items of each hit with the text around it; keep the closest
    match of each row and item. Hits that place the item within the stretch
    compared last are settled by it."""
    covered: dict[tuple[int, int], int] = {}
    for place, seed, row in zip(at, hashes, rows):
        low, high = int(words.rows[row]), int(words.rows[row + 1])
        if place + width > high:
            continue
        for item, offset in index.seeds[width][seed]:
            _, symbols, budget = index.items[item]
            key = row, item
            start = place - offset
            if key in seen and (seen[key][0] == 0 or covered.get(key) == start):
                continue
            covered[key] = start
            part = words.hashes[max(low, start - budget) : min(high, start + len(symbols) + budget)]
            distance = word_distance(symbols, part)
            if key not in seen or distance < seen[key][0]:
                seen[key] = distance, place
