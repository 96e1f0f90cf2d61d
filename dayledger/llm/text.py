"""Words of Arrow text columns as numpy arrays.

The operators that run inside Arrow batches (``mapInArrow``) read texts as the
UTF-8 bytes of the column and find and hash all words of many texts at once.
A word is a run of bytes other than the ASCII white space characters (space
and code points 9 to 13), so other characters, control characters included,
belong to words. A null text has no words, like an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, so that a worker's
#: memory depends on the longest single text and not on the batch size.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Byte kinds: white space, letters (with all bytes of other scripts), digits, rest.
_KINDS = np.full(256, 3, dtype=np.uint8)
_KINDS[_SPACE] = 0
_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KINDS[48:58] = 2

# Kinds of code points: between words, part of a word, a word of its own, and
# invisible ones that make no difference.
_BETWEEN, _PART, _OWN, _NOTHING = range(4)
#: Blocks of the scripts without spaces between words: Thai, Lao, Myanmar, Khmer,
#: Tai, Balinese, Javanese, Japanese, Chinese and Yi.
_UNSPACED = [
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F),
    (0x2E80, 0x312F), (0x31A0, 0x4DBF), (0x4E00, 0xA4CF), (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF),
]

_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []
_PRIME, _PRIME_BASE = np.uint64((1 << 31) - 1), 1_220_703_125
_prime_powers: list[np.ndarray] = []


@dataclass
class Texts:
    """Some consecutive rows of a text column: row ``i`` of the slice is
    ``data[bounds[i]:bounds[i + 1]]``, and row ``first + i`` of the batch."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> Texts:
        """With ASCII letters in lower case."""
        return Texts(self.first, _LOWER[self.data], self.bounds)


@dataclass
class Words:
    """Words of a slice: byte spans, 64-bit hashes, and the range of words of
    each row (row ``i`` has the words ``rows[i]`` to ``rows[i + 1]``)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into slices of at least one row and, beyond that,
    at most ``size`` bytes. Nulls read as empty texts."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, raw[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a slice start and end."""
    data, bounds = texts.data, texts.bounds
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    space = _SPACE[data]
    opens = np.empty(len(data), dtype=bool)
    opens[0] = True
    opens[1:] = space[:-1]
    opens[bounds[:-1][bounds[:-1] < len(data)]] = True
    closes = np.empty(len(data), dtype=bool)
    closes[-1] = True
    closes[:-1] = space[1:]
    closes[bounds[1:][bounds[1:] > 0] - 1] = True
    return np.flatnonzero(opens & ~space), np.flatnonzero(closes & ~space) + 1


def words(texts: Texts) -> Words:
    """All words of a slice."""
    starts, ends = word_spans(texts)
    return Words(starts, ends, _hash_words(texts.data, starts, ends), np.searchsorted(starts, texts.bounds))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of words that no pattern of letters can make equal.

    Different spans of a thousand bytes can have equal :func:`hash_spans`, because that
    counts modulo a power of two. So a second sum, modulo a prime, goes into the hash."""
    powers, inverses = _prime_tables(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    # Each product is below 2**31, so a sum of up to 2**33 of them fits.
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)] % _PRIME, out=total[1:])
    second = (total[ends] - total[starts]) % _PRIME * inverses[starts] % _PRIME
    return mix(hash_spans(data, starts, ends) ^ mix(second + np.uint64(1)))


def letter_runs(texts: Texts, symbols: bool = False) -> Words:
    """Runs of letters and digits, whatever stands between them. With
    ``symbols``, letters, digits and other characters make runs of their own."""
    kinds = _KINDS[texts.data]
    if not symbols:
        kinds = np.where(kinds == 2, 1, np.where(kinds == 3, 0, kinds)).astype(np.uint8)
    edge = np.ones(len(kinds) + 1, dtype=bool)
    edge[1:-1] = kinds[1:] != kinds[:-1]
    edge[texts.bounds] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    real = kinds[starts] > 0
    starts, ends = starts[real], ends[real]
    return Words(starts, ends, hash_spans(texts.data, starts, ends), np.searchsorted(starts, texts.bounds))


def words_of_any_script(texts: Texts) -> Words:
    """Runs of letters, marks and digits, whatever stands between them; each
    character of a script without spaces is a word of its own. Spans are those in
    the text without its invisible characters, such as soft hyphens."""
    data, bounds = texts.data, texts.bounds
    table = _point_kinds()
    kinds = table[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    leads = np.flatnonzero(data >= 0xC0)
    if len(leads):
        first = data[leads].astype(np.int64)
        sizes = 2 + (first >= 0xE0) + (first >= 0xF0)
        points = first & (0x7F >> sizes)
        for i in range(1, 4):
            longer = sizes > i
            points[longer] = points[longer] << 6 | data[leads[longer] + i] & 0x3F
        found = table[points]
        for i in range(4):
            kinds[leads[sizes > i] + i] = found[sizes > i]
        if (found == _NOTHING).any():
            seen = kinds != _NOTHING
            bounds = np.concatenate([[0], np.cumsum(seen)])[bounds]
            return words_of_any_script(Texts(texts.first, data[seen], bounds))
    edge[1:-1] = kinds[1:] != kinds[:-1]
    if len(leads):
        edge[leads[found == _OWN]] = True
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    real = kinds[starts] != _BETWEEN
    starts, ends = starts[real], ends[real]
    return Words(starts, ends, hash_spans(data, starts, ends), np.searchsorted(starts, bounds))


@cache
def _point_kinds() -> np.ndarray:
    """The kind of every code point."""
    groups = [category(chr(point)) for point in range(0x110000)]
    kinds = np.array([_PART if group[0] in "LMN" else _NOTHING if group == "Cf" else _BETWEEN for group in groups], dtype=np.uint8)
    for first, last in _UNSPACED:
        block = kinds[first : last + 1]
        block[block == _PART] = _OWN
    kinds[0x200B] = _BETWEEN  # the zero-width space
    kinds[0xFE00:0xFE10] = kinds[0xE0100:0xE01F0] = _NOTHING  # variants of the character before
    return kinds


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the MurmurHash3 finalizer)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` for many spans at once.

    One running sum of values times powers of an odd number gives the
    polynomial hash of every span, however long and however much they
    overlap. Equal sequences have equal hashes wherever they stand."""
    powers, inverses = _power_tables(len(values))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverses[starts])


def _power_tables(size: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) <= size:
        room = max(size + 1, SLICE_BYTES + 1)
        _powers.clear()
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(room, base, dtype=np.uint64)
            table[0] = 1
            _powers.append(np.cumprod(table))
    return _powers


def _prime_tables(size: int) -> list[np.ndarray]:
    """Powers of a number and of its inverse, modulo the prime."""
    if not _prime_powers or len(_prime_powers[0]) <= size:
        room = max(size + 1, SLICE_BYTES + 1)
        _prime_powers.clear()
        for base in (_PRIME_BASE, pow(_PRIME_BASE, -1, int(_PRIME))):
            table = np.ones(1, dtype=np.uint64)
            while len(table) < room:
                step = np.uint64(pow(base, len(table), int(_PRIME)))
                table = np.concatenate([table, table * step % _PRIME])
            _prime_powers.append(table[:room].copy())
    return _prime_powers


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed integers that Spark stores."""
    return np.ascontiguousarray(x).view(np.int64)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start .. start + length - 1`` of many ranges in a row."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


#: Ids of pieces are remembered up to about this many bytes.
CACHE_BYTES = 128 << 20
# What a remembered piece takes besides its own bytes and ids.
_ENTRY_BYTES = 200


class PieceEncoder:
    """Token ids of text pieces, each distinct piece encoded once.

    ``encode_new`` gets a list of distinct pieces (bytes) and returns the ids of
    each as little-endian unsigned 32-bit numbers (bytes). ``fixed`` has the ids of
    pieces that are never encoded. Pieces are compared byte by byte. When half the
    room is full, the pieces that weren't used since it last was are forgotten, which
    costs time but changes no result."""

    def __init__(self, encode_new: Callable[[list[bytes]], list[bytes]], fixed: dict[bytes, bytes] | None = None, room: int = CACHE_BYTES):
        self.encode_new, self.fixed, self.room = encode_new, fixed or {}, room
        self.recent, self.older, self.held = dict(self.fixed), {}, 0

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each piece has. Pieces come in the
        order of the data and don't overlap."""
        # What lies between two pieces is an entry of the column too, and left out.
        offsets = np.stack([starts, ends], axis=1).reshape(-1).astype(np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
        column = pa.Array.from_buffers(pa.large_binary(), max(len(offsets) - 1, 0), buffers)
        found = column.take(pa.array(np.arange(0, len(offsets), 2))).dictionary_encode()
        # Several times as fast as to_pylist, which makes each value by itself.
        pieces, which = found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy()
        ids = self._ids(pieces)
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), dtype="<u4")
        counts = lengths[which]
        return flat[ranges((np.cumsum(lengths) - lengths)[which], counts)], counts

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        if self.held > self.room // 2:
            self.recent, self.older, self.held = dict(self.fixed), self.recent, 0
        ids = list(map(self.recent.get, pieces))
        absent = [i for i, x in enumerate(ids) if x is None]
        again = [self.older.get(pieces[i]) for i in absent]
        new = [i for i, x in zip(absent, again) if x is None]
        encoded = iter(self.encode_new([pieces[i] for i in new]) if new else [])
        for i, x in zip(absent, again):
            ids[i] = self.recent[pieces[i]] = next(encoded) if x is None else x
            self.held += len(pieces[i]) + len(ids[i]) + _ENTRY_BYTES
        return ids
