"""BPE encoding that guesses a word's tokens and then checks them.

Merging a word pair by pair is slow, and mostly unneeded: taking the longest
token at each place gives the right tokens for most words. A row of tokens is
what merging would give exactly when every two neighbours are compatible, which
is to say that merging their joined characters gives these two tokens again.
So each distinct word goes through three steps:

1. An automaton over all tokens proposes the longest token at each place.
2. All pairs of neighbours are checked at once with arrays. A check undoes the
   merges along the border of the two tokens, latest first, and looks for a
   merge across the border that would have come earlier.
3. Only words with an incompatible pair are merged exactly.

Texts are cut into words by :func:`dayledger.llm.byte_bpe.piece_starts`.
Tokenizer files are read in the JSON format of the ``tokenizers`` library.
"""

from __future__ import annotations

import heapq
import json
import os
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dayledger.llm.arrow_columns import add_columns
from dayledger.llm.byte_bpe import piece_starts
from dayledger.llm.text import PieceEncoder, Texts, slices

VOCABULARY_FILE = "byte_bpe_50k.json"

# Stands between words in the automaton's input; no byte has this code.
_BETWEEN = "Ā"
_NEVER = np.iinfo(np.int64).max


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> bytes:
    """Read a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write each byte as a printable letter: as its own
    character if that is printable, else as one from code point 256 on. This maps
    the code points of such letters back to bytes."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted({*range(256)} - {*own})
    return {b: b for b in own} | {256 + i: b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and merges of a byte-level BPE tokenizer, ready for checking."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        letters = byte_letters()
        as_bytes = lambda token: token.translate(letters).encode("latin-1")
        #: Tokens that are found in a text before it is cut into words.
        self.added = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        added = {t["content"] for t in spec["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in added}
        size = max([*self.ids.values(), *self.added.values()]) + 1
        tokens = {i: t for t, i in (self.ids | self.added).items()}
        self.tokens = pa.array([tokens.get(i, b"") for i in range(size)], pa.large_binary())

        # Merge number n makes one token of two. A token's own merge and its two
        # halves; single bytes have none and come before all merges.
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        number = spec["model"]["vocab"]
        halves = np.array([(number[a], number[b]) for a, b in pairs], dtype=np.int64).reshape(-1, 2)
        made = np.array([number[a + b] for a, b in pairs], dtype=np.int64)
        self.made_by = np.full(size, -1, dtype=np.int64)
        self.made_by[made] = np.arange(len(made))
        self.left, self.right = np.arange(size), np.arange(size)
        self.left[made], self.right[made] = halves[:, 0], halves[:, 1]
        keys = halves[:, 0] * size + halves[:, 1]
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._merges = {pair: (n, new) for n, (pair, new) in enumerate(zip(map(tuple, halves.tolist()), made.tolist()))}
        self.stable = self._stable(made, halves)

        self._automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self._automaton.add_word(token.decode("latin-1"), (i, len(token)))
        self._automaton.add_word(_BETWEEN, (-1, 1))
        self._automaton.make_automaton()

    def merge_number(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of the merge that joins each ``a`` with its ``b``, if any."""
        keys = a * len(self.left) + b
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], _NEVER)

    def _stable(self, made: np.ndarray, halves: np.ndarray) -> np.ndarray:
        """Which tokens come out when their own characters are merged."""
        stable = np.ones(len(self.left), dtype=bool)
        stable[made] = self.compatible(halves[:, 0], halves[:, 1], np.arange(len(made)))
        while (worse := stable[made] & ~(stable[halves[:, 0]] & stable[halves[:, 1]])).any():
            stable[made[worse]] = False
        return stable

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging the characters of ``a`` and ``b`` in a row gives the two
        tokens again; with ``until``, before the merge of that number.

        The tokens at the border are followed back in time. Those there at a
        moment, ``a`` and ``b``, stood side by side until the next merge, number
        ``until``, took one of them. Merging would have joined them if their own
        merge comes before that. Of two equal merges the left one comes first: it
        takes ``a`` away before it can join ``b``, but not ``b`` before ``a``."""
        fine = np.ones(len(a), dtype=bool)
        rows = np.arange(len(a))
        until = np.full(len(a), _NEVER) if until is None else until
        while len(rows):
            clash = self.merge_number(a, b) < until
            fine[rows[clash]] = False
            made_a, made_b = self.made_by[a], self.made_by[b]
            going = ~clash & (np.maximum(made_a, made_b) >= 0)
            rows, a, b, made_a, made_b = rows[going], a[going], b[going], made_a[going], made_b[going]
            undo_a = made_a > made_b
            # The merge that made b may lose to an equal one further left.
            until = np.where(undo_a, made_a, made_b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return fine

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, as little-endian unsigned 32-bit numbers."""
        line = _BETWEEN.join([*(w.decode("latin-1") for w in words), ""])
        found = np.array([value for _, value in self._automaton.iter_long(line)], dtype=np.int64).reshape(-1, 2)
        ids, lengths = found[:, 0], found[:, 1]
        stops = np.flatnonzero(ids < 0)
        pairs = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
        wrong = pairs[~self.compatible(ids[pairs], ids[pairs + 1])]
        wrong = np.concatenate([wrong, np.flatnonzero(~self.stable[ids] & (ids >= 0))])
        flat = ids.astype("<u4").tobytes()
        starts = np.append(0, stops[:-1] + 1) if len(stops) else stops
        out = [flat[4 * a : 4 * b] for a, b in zip(starts.tolist(), stops.tolist())]
        for i in np.unique(np.searchsorted(stops, wrong)).tolist():
            out[i] = self.merge_word(words[i])
        return out

    def merge_word(self, word: bytes) -> bytes:
        """Ids of a word by exact merging: always the pair of the lowest merge
        number, the leftmost of several."""
        ids = [self.ids[word[i : i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if j < len(ids) and (merge := self._merges.get((ids[i], ids[j]))):
                heapq.heappush(heap, (merge[0], i, j, merge[1]))

        for i in range(len(ids) - 1):
            offer(i)
        while heap:
            number, i, j, new = heapq.heappop(heap)
            # One of the two may have been merged with another token since.
            if after[i] != j or self._merges.get((ids[i], ids[j]), (None,))[0] != number:
                continue
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return np.array([i for i in ids if i >= 0], dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def vocabulary(file: bytes) -> Vocabulary:
    """The vocabulary of a tokenizer file, built once in a process."""
    return Vocabulary(file)


def word_starts(texts: Texts, added: dict[bytes, int]) -> np.ndarray:
    """Where words start. Added tokens are words of their own, and what stands
    between them is cut like separate texts."""
    cuts, inside = [], np.zeros(len(texts.data), dtype=bool)
    for token in added:
        if token[0] in texts.data:
            raw, at = texts.data.tobytes(), -1
            while (at := raw.find(token, at + 1)) >= 0:
                text = np.searchsorted(texts.bounds, at, side="right")
                if at + len(token) <= texts.bounds[text] and not inside[at : at + len(token)].any():
                    cuts += [at, at + len(token)]
                    inside[at + 1 : at + len(token)] = True
    if not cuts:
        return piece_starts(texts)
    starts = piece_starts(Texts(texts.first, texts.data, np.union1d(texts.bounds, cuts)))
    return starts[~inside[starts]]


def encode(docs: DataFrame, tokenizer: bytes, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit ids in one
    binary value) to every row; columns of those names are replaced.

    Null texts are encoded as empty ones, which have no ids. Every row is encoded
    on its own, so repeated rows stay and an empty table stays empty. A text of
    any length is encoded whole, in memory that grows with the longest text."""

    def start():
        words = vocabulary(tokenizer)
        encoder = PieceEncoder(words.encode_words, {token: np.uint32(i).tobytes() for token, i in words.added.items()})

        def convert(column: pa.Array):
            for texts in slices(column):
                starts = word_starts(texts, words.added)
                ids, counts = encoder.encode(texts.data, starts, np.append(starts[1:], len(texts.data))[: len(starts)])
                bounds = np.append(0, np.cumsum(counts))[np.searchsorted(starts, texts.bounds)]
                buffers = [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids)]
                yield pa.array(np.diff(bounds)), pa.Array.from_buffers(pa.binary(), len(texts), buffers)

        return convert

    return add_columns(docs, text_col, start, "n_tokens long, token_ids binary")


def decode(encoded: DataFrame, tokenizer: bytes, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ids, with added tokens written out. A
    null is decoded as no ids. Bytes that are not valid UTF-8, which only ids from
    elsewhere can give, become replacement characters."""

    def start():
        tokens = vocabulary(tokenizer).tokens

        def convert(column: pa.Array):
            for value in column:
                ids = np.frombuffer(value.as_buffer() if value.is_valid else b"", dtype="<u4")
                _, offsets, data = tokens.take(pa.array(ids)).buffers()
                size = int(np.frombuffer(offsets, dtype=np.int64)[len(ids)]) if len(ids) else 0
                text = data.slice(0, size).to_pybytes() if size else b""
                yield (pa.array([text.decode("utf-8", "replace")], pa.string()),)

        return convert

    return add_columns(encoded, ids_col, start, "decoded string")
