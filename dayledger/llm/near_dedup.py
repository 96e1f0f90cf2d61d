"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Each text becomes its set of word shingles, and each set a signature of
min-hash symbols; the share of positions where two signatures differ estimates
one minus the sets' Jaccard similarity. Signatures are cut into ``chunks``.
If two of them differ in fewer than ``2 * chunks`` positions, then by the
pigeonhole principle some chunk holds at most one difference, and so the two
agree on one of the keys made by leaving out each position of that chunk in
turn. Joining on those keys finds every such pair; pairs further apart are
still found unless each of their chunks holds two differences or more, which
at a similarity of 0.8 happens to about two pairs in 100,000.

Texts with the same set are one node, so copies cost nothing. Pairs that share
a key are confirmed on the full shingle sets. In each group of nodes that
share a key, all are first compared with the member that shares the most
keys, the likely centre of a family of copies; the only further pairs
compared are those whose two sides are not yet linked through others. No link
between groups is lost, while a large family costs one comparison a member
and not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.llm.components import connected_components
from dayledger.llm.text import hash_spans, mix, signed, slices, words
from dayledger.operators.broadcast import broadcast_if_small
from dayledger.session import materialize

CHUNKS = 10
CHUNK_SYMBOLS = 6
#: Nodes of a family, and nodes outside it, that are compared in one step.
BLOCK = 1024
#: Columns of the membership table that are multiplied at a time.
COLUMNS = 4096

_SKETCH = "_id long, _node long, _size long, _keys array<long>"
_SETS = "_node long, _set array<long>"
_PAIRS = "_x long, _y long, _x_size long, _y_size long"


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    chunks: int = CHUNKS,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at
    least ``percent`` / 100, directly or through other documents.

    Words are compared with ASCII letters in lower case. A text with fewer
    words than a shingle has its whole word sequence as its only shingle.

    Returns, for each row of ``docs``: ``id_col``, ``n_shingles`` (set size),
    ``component_id`` (the smallest id of the group) and ``kept`` (the row has
    that id). Null, empty and blank texts have no shingles and form groups of
    their own, and rows that repeat an id are one document: they are kept or
    dropped together. Rows without an id never name a group: they are kept only
    if no row of their group has one. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    sketches = materialize(source.mapInArrow(_sketcher(shingle_words, chunks), _SKETCH))
    links = _links(source, sketches, shingle_words, percent)
    groups = connected_components(links)
    members = sketches.select("_id", "_node", "_size").join(groups, "_node", "left")
    members = members.withColumn("_group", F.coalesce("_component", "_node"))
    names = members.where("_size > 0").groupBy("_group").agg(F.min("_id").alias("_name"))
    named = members.join(names, (members["_group"] == names["_group"]) & (members["_size"] > 0), "left")
    component = F.when(F.col("_size") > 0, F.col("_name")).otherwise(F.col("_id"))
    return named.select(
        F.col("_id").alias(id_col),
        F.col("_size").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("_id") == component, component.isNull()).alias("kept"),
    )


def _links(source: DataFrame, sketches: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs of nodes (``a``, ``b``) confirmed on their full sets, enough to
    connect every group."""
    keys = sketches.where("_size > 0").select("_node", "_size", F.explode("_keys").alias("_key"))
    shared = keys.groupBy("_key").agg(F.min("_node").alias("_lo"), F.max("_node").alias("_hi"))
    shared = shared.where("_lo < _hi").select("_key")
    members = materialize(keys.join(shared, "_key").groupBy("_key", "_node").agg(F.first("_size").alias("_size")))

    weight = members.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
    degree = members.join(weight, "_key").groupBy("_node").agg(F.sum("_n").alias("_degree"))
    ranked = members.join(degree, "_node")
    centres = ranked.groupBy("_key").agg(
        F.max(F.struct("_degree", "_node", "_size")).alias("_centre")
    )
    first = members.join(centres, "_key").select(
        F.col("_node").alias("_x"), F.col("_centre._node").alias("_y"),
        F.col("_size").alias("_x_size"), F.col("_centre._size").alias("_y_size"),
    )
    tried = materialize(_candidates(first, percent))

    nodes = members.select("_node").distinct()
    sets = _full_sets(source, sketches, nodes, shingle_words)
    found = materialize(_confirmed(tried, sets, percent))

    groups = connected_components(found)
    placed = members.join(groups, "_node", "left").withColumn("_group", F.coalesce("_component", "_node"))
    rest = _candidates(_open_pairs(placed, sets, percent), percent).join(tried, ["a", "b"], "left_anti")
    merged = groups.select(F.col("_node").alias("a"), F.col("_component").alias("b"))
    return merged.unionByName(_confirmed(rest, sets, percent))


def _open_pairs(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Similar pairs that share a key and lie in different groups, at least one
    for every two groups that have any."""
    short = sets.select("_node", F.transform("_set", lambda x: (x % 2147483647).cast("int")).alias("_short"))
    steps = _steps(placed).join(short, "_node").select("_step", "_node", "_group", "_short")
    return steps.repartition("_step").sortWithinPartitions("_step").mapInArrow(_comparer(percent), _PAIRS)


def _steps(placed: DataFrame) -> DataFrame:
    """Which nodes are compared in which ``_step``, so that any two nodes that share a
    key and lie in different groups meet in one.

    Only keys with three nodes or more count, since two were compared as centre
    and member. Most nodes of a large key are in one group, and a family of copies
    shares many keys. So the keys with the same main group are taken together: its nodes, once
    each, are compared with the strays, the nodes of those keys outside it, and the
    strays with each other. Both are dealt into blocks and each two blocks are compared
    in one step, so that no task needs to hold a whole family."""
    mixed = placed.groupBy("_key").agg(
        F.min("_group").alias("_lo"), F.max("_group").alias("_hi"), F.count(F.lit(1)).alias("_n")
    )
    mixed = materialize(placed.join(mixed.where("_lo < _hi and _n > 2").select("_key"), "_key").select("_key", "_node", "_group"))
    sizes = mixed.groupBy("_key", "_group").agg(F.count(F.lit(1)).alias("_own"))
    main = sizes.groupBy("_key").agg(F.max(F.struct("_own", "_group")).alias("_most")).select("_key", F.col("_most._group").alias("_main"))
    families = materialize(mixed.join(main, "_key").select("_main", "_node", "_group").distinct())

    stray = F.col("_group") != F.col("_main")
    blocks = lambda nodes: F.ceil(F.count_if(nodes) / BLOCK)
    counts = families.groupBy("_main").agg(blocks(~stray).alias("_mains"), blocks(stray).alias("_strays"))
    own = F.pmod(F.xxhash64("_node"), F.when(stray, F.col("_strays")).otherwise(F.col("_mains")))
    dealt = families.join(counts, "_main").withColumn("_own", own)
    numbers = lambda count: F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
    with_strays = F.transform(numbers("_strays"), lambda i: F.xxhash64("_main", "_own", i))
    with_mains = F.transform(numbers("_mains"), lambda i: F.xxhash64("_main", i, "_own"))
    others = F.filter(numbers("_strays"), lambda i: i != F.col("_own"))
    # Strays of one block meet whenever they are compared with the main group.
    with_others = F.transform(others, lambda i: F.xxhash64("_main", F.least(i, "_own"), F.greatest(i, "_own"), F.lit("strays")))
    step = F.explode(F.when(stray, F.concat(with_mains, with_others)).otherwise(with_strays))
    return dealt.select(step.alias("_step"), "_node", "_group")


def _sizes_allow(x, y, percent: int):
    """Sets of very different sizes can't reach the similarity."""
    return F.least(x, y) * 100 >= F.greatest(x, y) * percent


def _candidates(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct unordered pairs that their set sizes don't rule out."""
    return (
        pairs.where((F.col("_x") != F.col("_y")) & _sizes_allow(F.col("_x_size"), F.col("_y_size"), percent))
        .select(F.least("_x", "_y").alias("a"), F.greatest("_x", "_y").alias("b"))
        .distinct()
    )


def _full_sets(source: DataFrame, sketches: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """The shingle set of each of ``nodes``, from the text of one document."""
    wanted = materialize(
        sketches.join(nodes, "_node").groupBy("_node").agg(F.min("_id").alias("_id"))
    )
    ids = wanted.where("_id is not null").select("_id").distinct()
    texts = source.join(broadcast_if_small(ids, wanted.count()), "_id", "left_semi")
    without_id = source.where("_id is null")
    sets = texts.unionByName(without_id).mapInArrow(_set_maker(shingle_words), _SETS)
    sets = sets.join(wanted.select("_node"), "_node", "left_semi")
    return materialize(sets.dropDuplicates(["_node"]))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs whose full sets are similar enough."""
    a = sets.select(F.col("_node").alias("a"), F.col("_set").alias("_a_set"))
    b = sets.select(F.col("_node").alias("b"), F.col("_set").alias("_b_set"))
    both = F.size(F.array_intersect("_a_set", "_b_set"))
    either = F.size("_a_set") + F.size("_b_set") - both
    return pairs.join(b, "b").join(a, "a").where(both * 100 >= either * percent).select("a", "b")


def _shingle_sets(texts, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    found = words(texts.lower())
    hashes, rows = found.hashes, found.rows
    last = max(len(hashes) - shingle_words + 1, 0)
    spans = np.arange(last)
    shingles = hash_spans(hashes, spans, spans + shingle_words)
    for start, end in zip(rows[:-1], rows[1:]):
        if end - start >= shingle_words:
            yield np.unique(shingles[start : end - shingle_words + 1])
        elif end > start:
            yield hash_spans(hashes[start:end], np.array([0]), np.array([end - start]))
        else:
            yield hashes[:0]


def _signatures(flat: np.ndarray, starts: np.ndarray, symbols: int) -> np.ndarray:
    """Min-hash symbols of the sets that start at ``starts`` in ``flat``."""
    factors = mix(np.arange(1, symbols + 1, dtype=np.uint64)) | np.uint64(1)
    return np.stack([np.minimum.reduceat(flat * f, starts) for f in factors], axis=1)


def _sketcher(shingle_words: int, chunks: int):
    """Node, set size and join keys of each text."""
    width = chunks * CHUNK_SYMBOLS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for texts in slices(batch.column(1)):
                sets = list(_shingle_sets(texts, shingle_words))
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                full = np.flatnonzero(sizes)
                keys = np.zeros((len(sets), width), dtype=np.uint64)
                nodes = np.zeros(len(sets), dtype=np.uint64)
                if len(full):
                    flat = np.concatenate([sets[i] for i in full])
                    starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    keys[full] = _chunk_keys(_signatures(flat, starts, width), chunks)
                    nodes[full] = hash_spans(flat, starts, starts + sizes[full])
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(texts.first, len(texts)), pa.array(signed(nodes)), pa.array(sizes), _lists(signed(keys))],
                    names=["_id", "_node", "_size", "_keys"],
                )

    return run


def _lists(table: np.ndarray) -> pa.ListArray:
    """A list column with the rows of a table."""
    offsets = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(table.reshape(-1)))


def _chunk_keys(signature: np.ndarray, chunks: int) -> np.ndarray:
    """For every chunk and every position in it, a hash of the chunk's other
    symbols."""
    places = np.arange(1, signature.shape[1] + 1, dtype=np.uint64)
    parts = mix(signature + places).reshape(len(signature), chunks, CHUNK_SYMBOLS)
    others = parts.sum(axis=2, dtype=np.uint64, keepdims=True) - parts
    return mix(others.reshape(len(signature), -1) + mix(places))


def _set_maker(shingle_words: int):
    """Node and full set of each text that has words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                sets = [s for s in _shingle_sets(texts, shingle_words) if len(s)]
                if not sets:
                    continue
                flat = np.concatenate(sets)
                offsets = np.cumsum([0, *map(len, sets)])
                nodes = hash_spans(flat, offsets[:-1], offsets[1:])
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(signed(flat)))
                yield pa.RecordBatch.from_arrays([pa.array(signed(nodes)), lists], names=["_node", "_set"])

    return run


def _comparer(percent: int):
    """Compare the nodes of each step, whose rows follow each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([kept, table]).combine_chunks() if kept is not None else table
            steps = table["_step"].to_numpy()
            cuts = np.flatnonzero(steps[1:] != steps[:-1]) + 1
            if len(cuts):
                yield from _similar(table.slice(0, cuts[-1]), np.concatenate([[0], cuts]), percent)
                table = table.slice(cuts[-1])
            kept = table
        if kept is not None and len(kept):
            yield from _similar(kept, np.array([0, len(kept)]), percent)

    return run


def _similar(table: pa.Table, cuts: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    nodes, groups = table["_node"].to_numpy(), table["_group"].to_numpy()
    lists = table["_short"].combine_chunks()
    values, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy()
    offsets = offsets - offsets[0]
    found = []
    for start, end in zip(cuts[:-1], cuts[1:]):
        sizes = np.diff(offsets[start : end + 1])
        shared = _shared_counts(values[offsets[start] : offsets[end]], sizes)
        either = sizes[:, None] + sizes[None, :] - shared
        own = groups[start:end]
        x, y = np.nonzero((shared * 100 >= either * percent) & (own[:, None] < own[None, :]))
        if len(x):
            order = np.lexsort((-shared[x, y] / either[x, y], own[y], own[x]))
            x, y = x[order], y[order]
            first = np.append(True, (own[x][1:] != own[x][:-1]) | (own[y][1:] != own[y][:-1]))
            x, y = x[first], y[first]
            found.append(np.stack([nodes[start + x], nodes[start + y], sizes[x], sizes[y]]))
    if found:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c.astype(np.int64)) for c in np.concatenate(found, axis=1)], names=["_x", "_y", "_x_size", "_y_size"]
        )


def _shared_counts(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of all sets of a step with each other, as
    products of the table of sets and members, some columns at a time."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    _, member, count = np.unique(values, return_inverse=True, return_counts=True)
    common = count > 1
    rows, member = rows[common[member]], (np.cumsum(common) - 1)[member[common[member]]]
    shared = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
    order = np.argsort(member, kind="stable")
    rows, member = rows[order], member[order]
    width = int(min(COLUMNS, common.sum()))
    for low in range(0, int(common.sum()), COLUMNS):
        a, b = np.searchsorted(member, [low, low + COLUMNS])
        part = np.zeros((len(sizes), width), dtype=np.float32)
        part[rows[a:b], member[a:b] - low] = 1
        shared += part @ part.T
    return shared.astype(np.int64)
