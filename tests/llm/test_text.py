"""Word hashes and the piece cache on made-up words that are hard to tell apart."""

import numpy as np
import pyarrow as pa

from dayledger.llm.text import PieceEncoder, slices, words


def _alike():
    """Two words of 1,024 letters whose polynomials are equal modulo a power of two."""
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_different_words_have_different_hashes():
    first, second = _alike()
    (texts,) = slices(pa.array([f"{first} {second} x {first}"]))
    hashes = words(texts).hashes.tolist()
    assert len(set(hashes)) == 3 and hashes[0] == hashes[3]


def test_pieces_are_told_apart_by_their_bytes():
    encoder = PieceEncoder(lambda new: [np.uint32(len(p) + p[0]).tobytes() for p in new])
    (texts,) = slices(pa.array([" ".join([*_alike(), "c"])]))
    found = words(texts)
    ids, counts = encoder.encode(texts.data, found.starts, found.ends)
    assert ids.tolist() == [1024 + ord("a"), 1024 + ord("b"), 1 + ord("c")] and counts.tolist() == [1, 1, 1]
