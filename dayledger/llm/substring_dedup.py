"""Removal of long passages that an earlier document already has.

Every run of ``window`` consecutive words is an edge of a de Bruijn graph. To
find the repeated ones without storing each edge, the graph is compacted first:
neighbouring edges of a document whose smallest inner word hash is the same
form one path, known by that hash (its anchor) and by a hash of all its words.
Equal edges always have equal anchors, whatever surrounds them. So

* an anchor that only one path carries is nonbranching: all its edges occur
  together, wherever the path occurs, and the path is settled as a whole;
* where several paths share an anchor, the graph branches. One copy of each of
  those paths is cut into its single edges, which are compared one by one.

Both results lead back to word positions of the source documents, where the
covered words are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.llm.text import hash_spans, signed, slices, words
from dayledger.operators.broadcast import broadcast_if_small
from dayledger.session import materialize

#: Words whose hash is the candidate for an anchor.
ANCHOR_WORDS = 8
#: A path is cut after this many edges, so that monotonous texts stay in pieces.
MOST_EDGES = 256
#: Tables of repeated paths up to this many rows are sent to every task.
MOST_BROADCAST = 1_000_000

_PATHS = "_id long, _text_key long, _start int, _edges int, _anchor long, _path long"
_EDGES = "_anchor long, _path long, _at int, _edge long, _id long"
_RESULT = "_id long, n_words long, n_removed long, kept_sha256 string"


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, with_text: bool = True
) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words which also
    starts in a document with a smaller id. Runs are judged on the input texts.

    Returns, for each row: ``id_col``, ``n_words``, ``n_removed``,
    ``kept_sha256`` (of the kept words, joined by single spaces, in UTF-8) and,
    unless ``with_text`` is off, ``kept_text``. Null and empty texts have no
    words. Rows that repeat an id don't remove words from each other, and a row
    without an id neither loses words nor causes a loss. Other columns are
    ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    source = source.withColumn("_text_key", F.xxhash64("_text"))
    paths = materialize(source.where("_id is not null").mapInArrow(_path_finder(window), _PATHS))
    kinds = paths.groupBy("_anchor", "_path").agg(
        F.min(F.struct("_id", "_text_key", "_start", "_edges")).alias("_first"), F.max("_id").alias("_last")
    )
    anchors = kinds.groupBy("_anchor").agg(
        F.count(F.lit(1)).alias("_paths"), F.min("_first._id").alias("_lo"), F.max("_last").alias("_hi")
    )
    repeated = materialize(kinds.join(anchors.where("_lo < _hi").select("_anchor", "_paths"), "_anchor"))
    owners = repeated.select("_anchor", "_path", F.col("_first._id").alias("_owner"))
    copies = paths.join(broadcast_if_small(owners, owners.count(), MOST_BROADCAST), ["_anchor", "_path"])

    edges = _edges_of(source, repeated.where("_paths > 1").select("_anchor", "_path", "_first.*"), window)
    earliest = edges.groupBy("_anchor", "_edge").agg(F.min("_id").alias("_lo"), F.max("_id").alias("_hi"))
    late = edges.join(earliest.where("_lo < _hi"), ["_anchor", "_edge"]).where("_lo < _id")
    late = late.select("_anchor", "_path", "_at")
    single = copies.where("_id = _owner").join(late, ["_anchor", "_path"])
    spans = (
        copies.where("_id > _owner").select("_id", "_text_key", "_start", "_edges")
        .unionByName(single.select("_id", "_text_key", (F.col("_start") + F.col("_at")).alias("_start"), F.lit(1).alias("_edges")))
        .groupBy("_id", "_text_key")
        .agg(F.collect_list("_start").alias("_starts"), F.collect_list("_edges").alias("_counts"))
    )
    marked = source.join(spans, ["_id", "_text_key"], "left").select("_id", "_text", "_starts", "_counts")
    result = marked.mapInArrow(_remover(window, with_text), _RESULT + ", kept_text string" * with_text)
    return result.withColumnRenamed("_id", id_col)


def _edges_of(source: DataFrame, branching: DataFrame, window: int) -> DataFrame:
    """The single edges of one copy of each path, numbered from its start."""
    wanted = branching.groupBy("_id", "_text_key").agg(
        *[F.collect_list(c).alias(c) for c in ("_start", "_edges", "_anchor", "_path")]
    )
    wanted = materialize(wanted)
    places = broadcast_if_small(wanted.select("_id", "_text_key"), wanted.count(), MOST_BROADCAST)
    texts = source.join(places, ["_id", "_text_key"], "left_semi").dropDuplicates(["_id", "_text_key"])
    texts = texts.join(wanted, ["_id", "_text_key"]).select("_id", "_text", "_start", "_edges", "_anchor", "_path")
    return materialize(texts.mapInArrow(_edge_cutter(window), _EDGES))


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    step = 1
    while step * 2 <= width:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    rest = width - step
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def _path_finder(window: int):
    inner = min(ANCHOR_WORDS, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("_id").to_numpy(), batch.column("_text_key").to_numpy()
            for texts in slices(batch.column("_text")):
                found = words(texts)
                hashes, rows = found.hashes, found.rows
                if len(hashes) < window:
                    continue
                at = np.arange(len(hashes) - inner + 1)
                anchors = _smallest(hash_spans(hashes, at, at + inner), window - inner + 1)
                row = np.repeat(np.arange(len(texts)), np.diff(rows))[: len(anchors)]
                inside = np.arange(len(anchors)) + window <= rows[row + 1]
                opens = np.empty(len(anchors), dtype=bool)
                opens[0] = True
                opens[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
                opens &= inside
                starts = np.flatnonzero(opens)
                if not len(starts):
                    continue
                ends = np.minimum(np.append(starts[1:], len(anchors)), rows[row[starts] + 1] - window + 1)
                starts, edges = _cut(starts, ends - starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[texts.first + row[starts]]),
                        pa.array(keys[texts.first + row[starts]]),
                        pa.array((starts - rows[row[starts]]).astype(np.int32)),
                        pa.array(edges.astype(np.int32)),
                        pa.array(signed(anchors[starts])),
                        pa.array(signed(hash_spans(hashes, starts, starts + edges + window - 1))),
                    ],
                    names=["_id", "_text_key", "_start", "_edges", "_anchor", "_path"],
                )

    return run


def _cut(starts: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut paths into pieces of at most ``MOST_EDGES`` edges."""
    pieces = -(-edges // MOST_EDGES)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    cut = np.repeat(starts, pieces) + number * MOST_EDGES
    return cut, np.minimum(np.repeat(edges, pieces) - number * MOST_EDGES, MOST_EDGES)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column, and how many each row has (null: none)."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), lengths.astype(np.int64)


def _edge_cutter(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("_text")):
                part = batch.slice(texts.first, len(texts))
                starts, lengths = _flat(part.column("_start"))
                edges = _flat(part.column("_edges"))[0].astype(np.int64)
                found = words(texts)
                row = np.repeat(np.arange(len(texts)), lengths)
                at = np.arange(edges.sum()) - np.repeat(np.cumsum(edges) - edges, edges)
                first = np.repeat(found.rows[row] + starts, edges) + at
                ids = part.column("_id").to_numpy()[row]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(_flat(part.column("_anchor"))[0], edges)),
                        pa.array(np.repeat(_flat(part.column("_path"))[0], edges)),
                        pa.array(at.astype(np.int32)),
                        pa.array(signed(hash_spans(found.hashes, first, first + window))),
                        pa.array(np.repeat(ids, edges)),
                    ],
                    names=["_anchor", "_path", "_at", "_edge", "_id"],
                )

    return run


def _remover(window: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("_text")):
                part = batch.slice(texts.first, len(texts))
                starts, lengths = _flat(part.column("_starts"))
                counts = _flat(part.column("_counts"))[0]
                found = words(texts)
                first = np.repeat(found.rows[:-1], lengths) + starts.astype(np.int64)
                change = np.zeros(len(found.starts) + 1, dtype=np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, first + counts.astype(np.int64) + window - 1, -1)
                kept = np.cumsum(change[:-1]) == 0
                total = np.diff(found.rows)
                left = np.diff(np.concatenate([[0], np.cumsum(kept)])[found.rows])
                data, bounds = _joined(texts, found, kept)
                pieces = [data[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                columns = [
                    part.column("_id"),
                    pa.array(total),
                    pa.array(total - left),
                    pa.array([hashlib.sha256(p).hexdigest() for p in pieces]),
                ]
                names = ["_id", "n_words", "n_removed", "kept_sha256"]
                if with_text:
                    columns.append(pa.array([p.tobytes() for p in pieces], type=pa.binary()).cast(pa.string()))
                    names.append("kept_text")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def _joined(texts, found, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the kept words of all rows, joined by single spaces, and where
    each row starts in them."""
    starts, ends = found.starts[kept], found.ends[kept].copy()
    rows = np.searchsorted(starts, texts.bounds)
    last = np.zeros(len(starts), dtype=bool)
    last[rows[1:][rows[1:] > rows[:-1]] - 1] = True
    ends[~last] += 1
    change = np.zeros(len(texts.data) + 1, dtype=np.int8)
    change[starts] += 1
    change[ends] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    data = texts.data.copy()
    data[ends[~last] - 1] = 32
    return data[inside], np.concatenate([[0], np.cumsum(inside)])[texts.bounds]
