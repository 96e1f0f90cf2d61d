"""Token id files, compressed with a range asymmetric numeral system (rANS).

Documents are tokenized in ascending id order and stored in segments. A segment
is one row of a Parquet table, so that Spark commits whole files on any store,
and holds the ids of some documents in the following binary format (numbers
are little-endian):

* the magic ``TOKS``, then seven unsigned 32-bit numbers: number of ids, number
  of blocks, steps a block, lanes a block, number of distinct ids, bytes of the
  compressed frequency table, and the table's checksum;
* the frequency table, which all blocks of the segment share: distinct ids and
  their frequencies out of 2**20, each unsigned 32 bits, compressed by zlib;
* for each block a checkpoint: where its words start in the stream, the CRC-32 of
  its ids, and the coder states of its lanes (unsigned 64 bits);
* the stream of unsigned 32-bit words.

Blocks are independent: any block can be decoded from its checkpoint alone. In
a block, neighbouring ids go to different lanes, which are coded side by side.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dayledger.llm.pair_checked_bpe import byte_letters
from dayledger.llm.text import PieceEncoder, Texts, slices, word_spans
from dayledger.session import parallelism

MAGIC = b"TOKS"
SCALE = 20
LOW = np.uint64(1 << 31)
LANES = 256
#: Steps of a full block, which holds LANES ids a step.
STEPS = 256
#: A segment is closed after the document that brings it to this many ids.
SEGMENT_IDS = 1 << 22

#: Ids below this are counted in a table, which is much faster than sorting them.
COUNTED_IDS = 1 << 22

#: Ids of word parts are remembered up to about this many bytes. Tokenizing a part
#: costs far more than looking it up.
CACHE_BYTES = 240 << 20

TOKENIZER_FILE = "word_bpe_49k.json"
_SEGMENTS = "part int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, payload binary"
_DOCS = "_part int, _segment int, doc_id long, _before long, n_tokens long, token_ids binary"


def encode_ids(ids: np.ndarray) -> bytes:
    """One segment's binary form."""
    blocks = -(-len(ids) // (LANES * STEPS))
    steps = -(-len(ids) // (LANES * blocks)) if blocks else 0
    symbols, which, counts = _distinct(ids)
    if not len(ids):
        return MAGIC + np.zeros(7, dtype="<u4").tobytes()
    share = 1 + counts * ((1 << SCALE) - len(symbols)) // len(ids)
    share[np.argmax(counts)] += (1 << SCALE) - share.sum()
    packed = zlib.compress(np.concatenate([symbols, share]).astype("<u4").tobytes(), 1)

    filler = np.full(blocks * steps * LANES - len(ids), np.argmax(counts))
    grid = np.concatenate([which, filler]).reshape(blocks, steps, LANES).transpose(1, 0, 2)
    size, start = share.astype(np.uint64), (np.cumsum(share) - share).astype(np.uint64)
    state = np.full((blocks, LANES), LOW, dtype=np.uint64)
    owner = np.repeat(np.arange(blocks), LANES).reshape(blocks, LANES)
    out, owners = [], []
    for step in range(steps - 1, -1, -1):
        own = size[grid[step]]
        full = state >= own << np.uint64(63 - SCALE)
        out.append(state[full].astype(np.uint32))
        owners.append(owner[full])
        state = np.where(full, state >> np.uint64(32), state)
        quotient = state // own
        state = (quotient << np.uint64(SCALE)) + (state - quotient * own) + start[grid[step]]
    owners = np.concatenate(owners[::-1])
    stream = np.concatenate(out[::-1])[np.argsort(owners, kind="stable")]
    at = np.searchsorted(np.sort(owners), np.arange(blocks))
    sums = [zlib.crc32(ids[i : i + steps * LANES].astype("<u4")) for i in range(0, blocks * steps * LANES, steps * LANES)]
    head = np.array([len(ids), blocks, steps, LANES, len(symbols), len(packed), zlib.crc32(packed)], dtype="<u4")
    checkpoints = np.stack([at, sums], axis=1).astype("<u4")
    return b"".join([MAGIC, head.tobytes(), packed, checkpoints.tobytes(), state.astype("<u8").tobytes(), stream.astype("<u4").tobytes()])


def _distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids in ascending order, each id's place among them, and how often each occurs."""
    if not len(ids) or ids.max() >= COUNTED_IDS:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    places = np.cumsum(counts > 0) - 1
    symbols = np.flatnonzero(counts)
    return symbols, places[ids], counts[symbols]


def decode_ids(payload: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of a segment, or of its blocks from ``first`` up to ``last``.
    Raises ValueError if a checksum doesn't match."""
    if payload[:4] != MAGIC:
        raise ValueError("not a token segment")
    total, blocks, steps, lanes, distinct, packed, table_sum = np.frombuffer(payload, "<u4", 7, 4).tolist()
    if not total:
        return np.zeros(0, dtype=np.uint32)
    table = payload[32 : 32 + packed]
    if zlib.crc32(table) != table_sum:
        raise ValueError("the frequency table is damaged")
    symbols, share = np.frombuffer(zlib.decompress(table), "<u4").reshape(2, distinct)
    checkpoints = np.frombuffer(payload, "<u4", blocks * 2, 32 + packed).reshape(blocks, 2)
    position = 32 + packed + blocks * 8
    state = np.frombuffer(payload, "<u8", blocks * lanes, position).reshape(blocks, lanes)
    stream = np.append(np.frombuffer(payload, "<u4", -1, position + blocks * lanes * 8), 0).astype(np.uint64)

    chosen = slice(first, blocks if last is None else last)
    state, sums = state[chosen].astype(np.uint64), checkpoints[chosen, 1]
    at = checkpoints[chosen, 0].astype(np.int64)[:, None]
    slot = np.repeat(np.arange(distinct), share)
    size, start = share.astype(np.uint64), (np.cumsum(share) - share).astype(np.uint64)
    grid = np.empty((steps, *state.shape), dtype=np.uint32)
    low_bits = np.uint64((1 << SCALE) - 1)
    for step in range(steps):
        rest = state & low_bits
        which = slot[rest]
        grid[step] = symbols[which]
        state = size[which] * (state >> np.uint64(SCALE)) + rest - start[which]
        empty = state < LOW
        place = np.cumsum(empty, axis=1)
        word = stream[np.where(empty, at + place - 1, -1)]
        state = np.where(empty, state << np.uint64(32) | word, state)
        at = at + place[:, -1:]
    ids = grid.transpose(1, 0, 2).reshape(-1)
    ids = ids[: total - (chosen.start or 0) * steps * lanes]
    for i, expected in enumerate(sums.tolist()):
        if zlib.crc32(ids[i * steps * lanes : (i + 1) * steps * lanes].astype("<u4")) != expected:
            raise ValueError(f"block {i + first} is damaged")
    return ids


def write_token_files(
    docs: DataFrame, path: str, tokenizer: bytes, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenize every text, append ``end_id`` to each, and write the ids to
    ``path`` in ascending order of ``id_col``.

    Null texts count as empty: they have the end id only. Rows without an id
    come first; rows that repeat an id follow each other in no fixed order.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    parts = max(parallelism(docs.sparkSession), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_segment_writer(tokenizer, end_id), _SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: for each document ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``token_ids`` (little-endian unsigned
    32-bit numbers)."""
    segments = spark.read.schema(_SEGMENTS).parquet(path)
    before = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select(
        F.col("part").alias("_part"),
        F.col("segment").alias("_segment"),
        F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("_offset"),
    )
    ids = segments.mapInArrow(_segment_reader, _DOCS)
    return ids.join(F.broadcast(offsets), ["_part", "_segment"]).select(
        "doc_id", (F.col("_offset") + F.col("_before")).alias("start"), "n_tokens", "token_ids"
    )


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> bytes:
    """Read a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def _parts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of words start and end that are tokenized on their own.

    The tokenizer cuts words between letters, digits and other characters, but takes
    some letters together with an apostrophe before them, and marks can change the
    character before them. So there is no cut after an apostrophe, and only cuts
    between Latin characters."""
    (starts, ends), data = word_spans(texts), texts.data
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    kinds = _kinds()[codes]
    before, after = kinds[:-1], kinds[1:]
    cut = ((before != after) | (before == _DIGIT)) & (before != _UNCUT) & (after != _UNCUT) & (codes[:-1] != ord("'"))
    inner = np.flatnonzero((data & 0xC0) != 0x80)[1:][cut]
    word = np.searchsorted(starts, inner, side="right") - 1
    inner = inner[(word >= 0) & (inner > starts[word]) & (inner < ends[word])] if len(starts) else inner[:0]
    # Cuts lie within words, so none is a start or an end already.
    return tuple(np.sort(np.concatenate([borders, inner]), kind="stable") for borders in (starts, ends))


_LETTER, _DIGIT, _OTHER, _UNCUT = range(4)
#: The first character after the Latin ones.
FIRST_UNCUT = "\u0250"
#: Has a mark of its own in lower case.
DOTTED_I = "\u0130"


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, _UNCUT, dtype=np.uint8)
    latin = range(ord(FIRST_UNCUT))
    kinds[: len(latin)] = [{"L": _LETTER, "N": _DIGIT}.get(category(chr(code))[0], _OTHER) for code in latin]
    kinds[ord(DOTTED_I)] = _UNCUT
    return kinds


@lru_cache(maxsize=2)
def _encoder(tokenizer: bytes) -> PieceEncoder:
    """Ids of parts of words: this tokenizer's tokens never reach over their borders."""
    whole = Tokenizer.from_buffer(tokenizer)
    whole.encode_special_tokens = True
    merges = whole.model
    # The model's own letters for the bytes of a text.
    letters = {byte: code for code, byte in byte_letters().items()}

    def encode(new: list[bytes]) -> list[bytes]:
        texts = [piece.decode("utf-8") for piece in new]
        found: list[list[int] | None] = [None] * len(texts)
        for i, text in enumerate(texts):
            # Nothing is left to normalize or cut in Latin letters, so they are merged at once.
            if text.isalpha() and max(text) < FIRST_UNCUT and DOTTED_I not in text:
                plain = text if text.isascii() else text.lower().encode().decode("latin-1").translate(letters)
                found[i] = [token.id for token in merges.tokenize(plain)]
        others = [i for i, ids in enumerate(found) if ids is None]
        for i, x in zip(others, whole.encode_batch_fast([texts[i] for i in others], add_special_tokens=False)):
            found[i] = x.ids
        return [array("I", ids).tobytes() for ids in found]

    return PieceEncoder(encode, room=CACHE_BYTES)


def _segment_writer(tokenizer: bytes, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder, part, number = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        names: list[pa.Array] = []
        ids: list[np.ndarray] = []
        lengths: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            flat = np.concatenate(ids)
            columns = [
                pa.array([part], pa.int32()),
                pa.array([number], pa.int32()),
                pa.array([len(flat)]),
                pa.array([pa.concat_arrays(names).to_pylist()], pa.list_(pa.int64())),
                pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
                pa.array([encode_ids(flat)], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["part", "segment", "n_ids", "doc_ids", "lengths", "payload"])

        for batch in batches:
            for texts in slices(batch.column(1)):
                # All tokens are in lower case, so capitals make no difference.
                texts = texts.lower()
                starts, ends = _parts(texts)
                own, counts = encoder.encode(texts.data, starts, ends)
                bounds = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, texts.bounds)]
                names.append(batch.column(0).slice(texts.first, len(texts)))
                ids.append(np.insert(own, bounds[1:], end_id))
                lengths.append(np.diff(bounds) + 1)
                if sum(map(len, ids)) >= SEGMENT_IDS:
                    yield segment()
                    names, ids, lengths, number = [], [], [], number + 1
        if ids:
            yield segment()

    return run


def _segment_reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            part, segment, _, doc_ids, lengths, payload = (c[i] for c in batch.columns)
            ids = decode_ids(payload.as_buffer().to_pybytes()).astype("<u4")
            counts = lengths.values.to_numpy()
            ends = np.cumsum(counts)
            cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, len(ids), 1 << 20)), len(counts)))
            for a, b in zip(cuts[:-1], cuts[1:]):
                low = int(ends[a] - counts[a])
                bounds = (np.append(low, ends[a:b]) - low).astype(np.int32) * 4
                data = pa.py_buffer(ids[low : int(ends[b - 1])].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(b - a, part.as_py(), dtype=np.int32)),
                        pa.array(np.full(b - a, segment.as_py(), dtype=np.int32)),
                        doc_ids.values.slice(a, b - a),
                        pa.array(ends[a:b] - counts[a:b]),
                        pa.array(counts[a:b]),
                        pa.Array.from_buffers(pa.binary(), int(b - a), [None, pa.py_buffer(bounds), data]),
                    ],
                    names=["_part", "_segment", "doc_id", "_before", "n_tokens", "token_ids"],
                )
