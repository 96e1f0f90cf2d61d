"""Sampling towards a target, against plain Python on small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from dayledger.llm.importance_resampling import bucket_gains, draw_by_weight, feature_counts, running_crcs, shift, weigh

BUCKETS = 97


def _runs(text, longest):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % BUCKETS for r in runs)


def _texts():
    """Made-up texts: nulls, blanks, repeats, odd characters and a long one."""
    rng = random.Random(2)
    words = ["The", "of", "Élan", "x9", "漢字", "don't", "a_b", " ", "-", "😀", "w" * 300]
    texts = [None, "", " .,", "one", "end", "Start middle end", "a\x7fb{c", "long " * 30_000]
    return texts + [" ".join(rng.choice(words) for _ in range(rng.randint(1, 80))) for _ in range(60)]


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_and_draws_match_plain_python(spark, longest):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "old", "s") for i, t in enumerate(texts)], "doc_id long, text string, weight string, `range` string")
    docs = docs.repartition(5)
    target = spark.createDataFrame([("of the 漢字 end",), (None,), ("ÉLAN of one",)], "text string")
    corpus_counts = sum((_runs(t, longest)[1] for t in texts), Counter())
    target_counts = sum((_runs(r["text"], longest)[1] for r in target.collect()), Counter())
    found = feature_counts(docs, longest, BUCKETS), feature_counts(target, longest, BUCKETS)
    for counts, expected in zip(found, (corpus_counts, target_counts)):
        assert counts.tolist() == [expected[b] for b in range(BUCKETS)]

    s_all, t_all = corpus_counts.total(), target_counts.total()
    gain = lambda b: math.floor(1000 * math.log((target_counts[b] + 1) * (s_all + BUCKETS) / ((corpus_counts[b] + 1) * (t_all + BUCKETS))))
    expected, order = {}, []
    for i, text in enumerate(texts):
        n_words, runs = _runs(text, longest)
        weight = sum(gain(b) * n for b, n in runs.items())
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [n_words, runs.total(), weight, score, None]
        if n_words >= 4:
            order.append((-score, i))
    for rank, (_, i) in enumerate(sorted(order)[: 25 * len(order) // 100], 1):
        expected[i][4] = rank
    drawn = draw_by_weight(weigh(docs, bucket_gains(*found), longest), 25, least_words=4, seed=7)
    rows = {r["doc_id"]: [r[c] for c in ("n_words", "n_features", "weight", "score", "rank")] for r in drawn.collect()}
    assert rows == expected
    assert {r["range"] for r in drawn.collect()} == {"s"}


def test_missing_and_repeated_ids_and_empty_tables(spark):
    gains = np.ones(5, dtype=np.int64)
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    drawn = draw_by_weight(weigh(rows, gains), 50).collect()
    assert len(drawn) == 5 and sorted(r["rank"] for r in drawn if r["rank"]) == [1, 2]
    empty = rows.where("false")
    assert feature_counts(empty, buckets=5).tolist() == [0] * 5
    assert draw_by_weight(weigh(empty, gains), 50).count() == 0


def test_any_crc_follows_from_two_running_ones():
    raw = np.random.default_rng(1).bytes(20_001)
    crcs = running_crcs(np.frombuffer(raw, dtype=np.uint8))
    for a, b in [(0, 0), (0, 20_001), (5, 64), (63, 65), (1_000, 19_000)]:
        moved = shift(crcs[[a]] ^ np.uint32(0xFFFFFFFF), np.array([b - a]))
        assert int((crcs[[b]] ^ moved ^ np.uint32(0xFFFFFFFF))[0]) == zlib.crc32(raw[a:b])
