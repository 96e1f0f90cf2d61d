"""Byte-level BPE encoding and decoding of text columns.

Encoding has two steps. First, texts are cut into pieces: contractions
(``'s 't 're 've 'm 'll 'd``), letters, numbers and other characters each with
an optional space before them, and white space. No regular expression runs for
this. Each code point has a class, each class is a function from the state
before a character to the state after it, and since composing such functions
is associative, all states come from one blocked prefix scan over whole arrays.
Second, the bytes of each distinct piece are merged, lowest rank first, and
remembered.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.llm.text import PieceEncoder, Texts, ranges, slices

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Character classes. Those from LETTER on, but for NUMBER and OTHER, are letters.
SPACE, BLANK, OTHER, QUOTE, NUMBER, LETTER, STMD, RV, E, L = range(10)
#: White space other than the space itself.
_BLANKS = [*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# States after a character: nothing open, after a space, within letters, numbers
# or others, after a quote that opens a piece, and after such a quote with r, v or l.
FRESH, SPACED, LETTERS, NUMBERS, OTHERS, QUOTED, QUOTED_RV, QUOTED_L = range(8)
_BLOCK = 128


def _next_state(state: int, kind: int) -> int:
    if kind == SPACE:
        return SPACED
    if kind == BLANK:
        return FRESH
    if kind == NUMBER:
        return NUMBERS
    if kind == OTHER:
        return OTHERS
    if kind == QUOTE:
        return OTHERS if state in (SPACED, OTHERS, QUOTED) else QUOTED
    if state == QUOTED:
        return {STMD: FRESH, RV: QUOTED_RV, L: QUOTED_L}.get(kind, LETTERS)
    if (state, kind) in ((QUOTED_RV, E), (QUOTED_L, L)):
        return FRESH
    return LETTERS


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    for code in range(0x110000):
        major = unicodedata.category(chr(code))[0]
        if major in "LN":
            kinds[code] = LETTER if major == "L" else NUMBER
    kinds[_BLANKS] = BLANK
    for characters, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", STMD), ("rv", RV), ("e", E), ("l", L)):
        kinds[[ord(c) for c in characters]] = kind
    return kinds


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that sequences of characters can have on the states: the
    number of each class's own, the table of their products, and the state each
    of them leads to from the start of a text."""
    own = [tuple(_next_state(s, k) for s in range(8)) for k in range(10)]
    found = dict.fromkeys(own)
    todo = list(found)
    while todo:
        f = todo.pop()
        for g in own:
            h = tuple(g[s] for s in f)
            if h not in found:
                found[h] = None
                todo.append(h)
    number = {f: i for i, f in enumerate(found)}
    products = np.zeros((len(found), len(found)), dtype=np.int32)
    for f, g in product(number, number):
        products[number[f], number[g]] = number[tuple(g[s] for s in f)]
    return np.array([number[f] for f in own], dtype=np.int32), products, np.array([f[FRESH] for f in number])


def _scan(x: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Products of all prefixes: within blocks side by side, then of the blocks."""
    if len(x) <= _BLOCK:
        out = x.copy()
        for i in range(1, len(x)):
            out[i] = products[out[i - 1], x[i]]
        return out
    blocks = -(-len(x) // _BLOCK)
    padded = np.concatenate([x, np.repeat(x[-1:], blocks * _BLOCK - len(x))])
    columns = np.ascontiguousarray(padded.reshape(blocks, _BLOCK).T)
    table, width = products.ravel(), len(products)
    for i in range(1, _BLOCK):
        columns[i] = table[columns[i - 1] * width + columns[i]]
    carried = _scan(columns[-1], products)[:-1]
    columns[:, 1:] = table[carried * width + columns[:, 1:]]
    return columns.T.reshape(-1)[: len(x)]


def piece_starts(texts: Texts) -> np.ndarray:
    """Byte positions where the pieces of all texts of a slice start."""
    data = texts.data
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    kind = _classes()[codes]
    opens = np.zeros(len(codes) + 1, dtype=bool)
    opens[np.searchsorted(at, texts.bounds)] = True
    ends, opens = opens[1:], opens[:-1]

    own, products, from_start = _functions()
    after = from_start[_scan_texts(own[kind], products, opens)]
    before = np.append(FRESH, after[:-1])
    before[opens] = FRESH

    white = kind <= BLANK
    was_white = np.append(False, white[:-1]) & ~opens
    next_kind = np.where(ends, OTHER, np.append(kind[1:], OTHER))
    next_seen = ~ends & ~np.append(white[1:], False)
    letter = kind >= LETTER
    other = (kind == OTHER) | (kind == QUOTE)
    joined = (
        (before == SPACED)
        | (letter & ((before == LETTERS) | (before >= QUOTED_RV)))
        | ((kind == NUMBER) & (before == NUMBERS))
        | (other & ((before == OTHERS) | (before == QUOTED)))
        | (
            (before == QUOTED)
            & ((kind == STMD) | ((kind == RV) & (next_kind == E)) | ((kind == L) & (next_kind == L)))
        )
    )
    starts = np.where(white, ~was_white | next_seen, ~joined) | opens
    return at[starts]


def _scan_texts(x: np.ndarray, products: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The scan over several texts in a row. A space makes the state the same
    whatever came before, and a blank resets it: the first character of a text
    is taken after such a blank."""
    blank = _functions()[0][BLANK]
    return _scan(np.where(opens, products[blank, x], x), products)


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the bytes of a piece, always the leftmost pair of lowest rank."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > 100:
        return _merge_long(piece, ranks)
    get, none = ranks.get, len(ranks) << 8
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pairs = [get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (low := min(pairs)) != none:
        at = pairs.index(low)
        parts[at] += parts.pop(at + 1)
        del pairs[at]
        if at < len(pairs):
            pairs[at] = get(parts[at] + parts[at + 1], none)
        if at:
            pairs[at - 1] = get(parts[at - 1] + parts[at], none)
    return [ranks[p] for p in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with a heap of pairs, for pieces where rescanning is slow."""
    ends = list(range(1, len(piece) + 1))
    previous = list(range(-1, len(piece) - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        middle = ends[start]
        if middle < len(piece) and (rank := ranks.get(piece[start : ends[middle]])) is not None:
            heapq.heappush(heap, (rank, start, ends[middle]))

    for start in range(len(piece)):
        offer(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if middle <= start or middle >= end or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, -1
        if end < len(piece):
            previous[end] = start
        offer(start)
        if previous[start] >= 0:
            offer(previous[start])
    ids, start = [], 0
    while start < len(piece):
        ids.append(ranks[piece[start : ends[start]]])
        start = ends[start]
    return ids


@lru_cache(maxsize=2)
def _encoder(rank_lines: bytes) -> PieceEncoder:
    ranks = _ranks(rank_lines)
    return PieceEncoder(lambda new: [array("I", merge_pairs(p, ranks)).tobytes() for p in new])


def _ranks(rank_lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}


@lru_cache(maxsize=2)
def _token_bytes(rank_lines: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all tokens in a row, and the start and length of each id."""
    tokens = {rank: token for token, rank in _ranks(rank_lines).items()}
    parts = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    lengths = np.array([len(p) for p in parts])
    return np.frombuffer(b"".join(parts), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Read a rank file; the folder defaults to the one TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def encode(docs: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit ids in
    one binary value) to every row. Null texts are encoded as empty ones."""
    return _with_column(docs, text_col, "token_ids", "n_tokens", _encode_texts(ranks))


def decode(encoded: DataFrame, ranks: bytes, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (the texts' UTF-8 bytes) and its length ``n_bytes`` to
    every row of encoded ids. A null is decoded as no ids."""
    return _with_column(encoded, ids_col, "decoded", "n_bytes", _decode_ids(ranks))


def _with_column(rows: DataFrame, source: str, result: str, count: str, convert) -> DataFrame:
    """Run ``convert`` on one column; all other columns pass through as one
    struct, and columns of the results' names are replaced."""
    others = [c for c in rows.columns if c not in (result, count)]
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col(f"`{source}`").alias("value"))
    schema = packed.select("row", F.lit(b"").alias("result"), F.lit(0).cast("long").alias("count")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, counts in convert(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), values, pa.array(counts)], names=["row", "result", "count"]
                )

    out = packed.mapInArrow(run, schema)
    return out.select("row.*", F.col("count").alias(count), F.col("result").alias(result))


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column of the byte spans between ``bounds``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _encode_texts(ranks: bytes):
    def convert(column: pa.Array):
        encoder = _encoder(ranks)
        for texts in slices(column):
            starts = piece_starts(texts)
            ends = np.append(starts[1:], len(texts.data))[: len(starts)]
            ids, counts = encoder.encode(texts.data, starts, ends)
            bounds = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, texts.bounds)]
            yield texts.first, _binary(ids.view(np.uint8), bounds * 4), np.diff(bounds)

    return convert


def _decode_ids(ranks: bytes):
    def convert(column: pa.Array):
        data, starts, lengths = _token_bytes(ranks)
        for row, value in enumerate(column):
            ids = np.frombuffer(value.as_buffer() if value.is_valid else b"", dtype="<u4")
            found = data[ranges(starts[ids], lengths[ids])]
            yield row, _binary(found, np.array([0, len(found)])), np.array([len(found)])

    return convert
