"""BPE by guessed and checked tokens against the tokenizers library."""

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from dayledger.llm import pair_checked_bpe as bpe
from dayledger.llm.text import PieceEncoder, slices

# Made-up texts with odd characters and an added token inside and across texts.
TEXTS = [
    None, "", " ", "  \n\n x", "a", "The cat's 12,345 mats aren't flat...  ", "<|endoftext|>", "a <|endoftext|><|endoftext|> b",
    "<|endof", "text|> x<|endoftext|", "漢字かな 😀🏳️‍🌈 é é  　x", "\x00\x1f\x7f\u0085 ok", "aaaaaaa" * 300, "the" * 200,
    "y" * 70_001, "déjà vu " * 20_000,
]


def _library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


def test_rows_match_the_library(spark):
    rng = random.Random(5)
    pieces = ["in", "the", " ", "'ll", "ing", "\n", "é", "9", "--", "tion", "Q", "<|endoftext|>"]
    texts = TEXTS + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    rows = [(i, text, "old", "x") for i, text in enumerate(texts)] + [(1, "again", "old", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, `a b.c` string").repartition(3)
    tokenizer = bpe.read_vocabulary()
    found = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    assert found.columns == ["doc_id", "text", "a b.c", "n_tokens", "token_ids", "decoded"]
    library = _library()
    results = found.collect()
    assert len(results) == len(rows)
    for row in results:
        expected = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == expected
        assert row["n_tokens"] == len(expected)
        assert row["decoded"] == library.decode(expected, skip_special_tokens=False)


def test_guesses_are_mended_where_merging_differs():
    words = bpe.vocabulary(bpe.read_vocabulary())
    rng = random.Random(7)
    tokens = list(words.ids)
    joined = [b"".join(rng.choice(tokens) for _ in range(rng.randint(1, 4))) for _ in range(20_000)]
    assert words.encode_words(joined) == [words.merge_word(w) for w in joined]


def test_small_cache_gives_the_same_ids():
    words = bpe.vocabulary(bpe.read_vocabulary())
    large, small = PieceEncoder(words.encode_words), PieceEncoder(words.encode_words, room=0)
    for texts in slices(pa.array(["one two three", "two", None, "four five"] * 3), 8):
        starts = bpe.word_starts(texts, words.added)
        ends = np.append(starts[1:], len(texts.data))[: len(starts)]
        for a, b in zip(large.encode(texts.data, starts, ends), small.encode(texts.data, starts, ends)):
            assert a.tolist() == b.tolist()


def test_ids_from_elsewhere_and_empty_tables(spark):
    tokenizer = bpe.read_vocabulary()
    # 225 is the first byte of a longer character.
    broken = np.array([_library().token_to_id("á")], dtype="<u4").tobytes()
    rows = spark.createDataFrame([(1, None), (2, bytearray(broken))], "doc_id long, token_ids binary")
    assert {r["doc_id"]: r["decoded"] for r in bpe.decode(rows, tokenizer).collect()} == {1: "", 2: "�"}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(empty, tokenizer).count() == 0
