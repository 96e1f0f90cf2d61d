"""Corpus operators on small made-up texts, compared with plain Python."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from dayledger.llm import byte_bpe, near_dedup, token_files
from dayledger.llm.decontaminate import find_leaks, word_distance
from dayledger.llm.line_dedup import remove_shared_lines
from dayledger.llm.near_dedup import near_duplicates
from dayledger.llm.quality_classifier import fit_quality, held_out, keep_good, score_quality
from dayledger.llm.quality_rules import BLOCK, _grams, _occurrences, judge_documents
from dayledger.llm.sharding import stratified_shards
from dayledger.llm.substring_dedup import remove_repeated_passages

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, source string, n_words string, shard string"


def _texts():
    """Made-up documents: copies, near copies, nulls, blanks, odd characters, and one long text."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 6))) for _ in range(400)]
    make = lambda n: [rng.choice(words) for _ in range(n)]
    base = make(120)
    texts = [None, "", " \n\t", "one", "One", "two words", " ".join(base), " ".join(base).upper()]
    for _ in range(12):
        near = list(base)
        for _ in range(rng.randint(1, 8)):
            near[rng.randrange(120)] = rng.choice(words)
        texts.append(" ".join(near))
    texts += ["\n".join([" ".join(make(30)), " ".join(base[20:90]), " ".join(make(30))]) for _ in range(4)]
    texts += ["same " * 300, "same " * 300, " ".join(make(6000)), "a\x00b\x1c\x85c 漢字 😀's", "x  #$% y\n\nx  #$% y\nz"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "other", "other") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows + [rows[6]], SCHEMA).repartition(3)


def _by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def _split(text):
    return (text or "").encode().split()


def test_near_duplicates_match_all_pairs(docs):
    found = near_duplicates(docs, shingle_words=2)
    assert found.count() == docs.count()
    sets = {}
    for i, text in enumerate(_texts()):
        w = [x.lower() for x in _split(text)]
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for i, row in _by_id(found).items():
        assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[i]), group[i], group[i] == i)


def test_families_are_compared_once_whatever_the_number_of_keys(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 16)

    def compared(family, strays, keys=10):
        groups = {node: 0 if node < family else node for node in range(family + strays)}
        rows = [(key, node, group) for key in range(keys) for node, group in groups.items()]
        steps = near_dedup._steps(spark.createDataFrame(rows, "_key long, _node long, _group long")).collect()
        together = {}
        for r in steps:
            together.setdefault(r["_step"], set()).add(r["_node"])
        met = {(a, b) for nodes in together.values() for a in nodes for b in nodes if a < b}
        assert all((a, b) in met for b in range(family, family + strays) for a in range(b))
        return len(steps)

    compared(1, 2)
    compared(60, 40)
    assert compared(64, 3) == 64 + 3 * 4
    assert compared(128, 3) == 128 + 3 * 8


def test_repeated_passages_match_all_windows(docs):
    seen, expected = {}, {}
    for i, text in enumerate(_texts()):
        w, removed, new = _split(text), set(), []
        for p in range(len(w) - 49):
            window = tuple(w[p : p + 50])
            if seen.get(window, i) < i:
                removed.update(range(p, p + 50))
            new.append(window)
        for window in new:
            seen.setdefault(window, i)
        kept = b" ".join(x for p, x in enumerate(w) if p not in removed)
        expected[i] = (len(w), len(removed), hashlib.sha256(kept).hexdigest(), kept.decode())
    for i, row in _by_id(remove_repeated_passages(docs)).items():
        assert (row["n_words"], row["n_removed"], row["kept_sha256"], row["kept_text"]) == expected[i]


def test_rule_counts_match_plain_python(docs):
    for i, row in _by_id(judge_documents(docs)).items():
        text = _texts()[i] or ""
        w = _split(text)
        runs = Counter(zip(w, w[1:], w[2:]))
        repeated = {p + k for p in range(len(w) - 2) if runs[tuple(w[p : p + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if _split(x)]
        assert row["n_words"] == len(w)
        assert row["word_chars"] == sum(len(x.decode()) for x in w)
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated)
        assert row["base_failed"] == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (row["base_failed"] and row["kept"])


def test_junk_is_rejected_whatever_the_size_of_the_vocabulary(spark):
    # Made-up texts: ordinary words from a large vocabulary, and junk with words of its own.
    text = lambda n, word: f"array_join(transform(sequence(1, {n}), i -> {word}), ' ') text"
    good = spark.range(3000).selectExpr("id doc_id", text(800, "concat('w', id * 800 + i)"))
    junk = spark.range(10_000, 10_150).selectExpr("id doc_id", text(400, "concat('#x', (id * 37 + i) % 5000)"))
    kept = judge_documents(good.union(junk)).groupBy((F.col("doc_id") >= 10_000).alias("junk"), "kept").count()
    assert {(r["junk"], r["kept"]): r["count"] for r in kept.collect()} == {(False, True): 3000, (True, False): 150}


def test_sequences_are_counted_in_one_row_for_each_block_of_buckets(spark):
    # Made-up hashes, with one text that has no words.
    rng, one, two = random.Random(3), 40, 100
    hashes = lambda n: [rng.randrange(-(1 << 63), 1 << 63) for _ in range(n)]
    texts = [(hashes(n), hashes(max(n - 1, 0)), n % 3 > 0) for n in (0, 1, 2, 30, 200, 301)]
    raw, good = Counter(), Counter()
    for words, pairs, trusted in texts:
        for bucket in [x % one for x in words] + [x % two + one for x in pairs]:
            raw[bucket] += 1
            good[bucket] += trusted
    rows = _occurrences(_grams(spark.createDataFrame(texts, "_hashes array<long>, _pairs array<long>, _trusted boolean"), "_trusted", one, two)).collect()
    assert sorted(r["_block"] for r in rows) == sorted({bucket // BLOCK for bucket in raw})
    for r in rows:
        buckets = range(r["_block"] * BLOCK, (r["_block"] + 1) * BLOCK)
        assert (r["_raw"], r["_good"]) == ([raw[b] for b in buckets], [good[b] for b in buckets])
        assert (r["_raw_sum"], r["_good_sum"]) == (sum(r["_raw"]), sum(r["_good"]))


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(docs):
    ranks = byte_bpe.read_ranks()
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe._ranks(ranks), special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    for row in rows:
        text = _texts()[row["doc_id"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == reference.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    rng = random.Random(1)
    parts = ["'", "'s", "'ll", "'r", "'ve", " ", "  ", "\n", "　", "a", "s", "é", "1", "!", "漢", "\x1c", "\x85"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)] + ["ab" * 400]
    for first, values, _ in byte_bpe._encode_texts(ranks)(pa.array(texts)):
        for text, ids in zip(texts[first:], values):
            assert np.frombuffer(ids.as_py(), "<u4").tolist() == reference.encode_ordinary(text)


def test_token_files_round_trip(spark, docs, tmp_path):
    tokenizer = token_files.read_tokenizer()
    model = token_files.Tokenizer.from_buffer(tokenizer)
    token_files.write_token_files(docs.dropDuplicates(["doc_id"]), str(tmp_path / "ids"), tokenizer)
    start = 0
    for row in token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        ids = [*model.encode(_texts()[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        start += len(ids)


@pytest.mark.parametrize("size", [0, 1, 255, 257, 140_000])
def test_token_segments_decode_and_report_damage(size):
    ids = (np.random.default_rng(size).zipf(1.3, size) % 49408).astype(np.uint32)
    payload = token_files.encode_ids(ids)
    assert (token_files.decode_ids(payload) == ids).all()
    if size > 100_000:
        block = token_files.decode_ids(payload, 1, 2)
        steps = int(np.frombuffer(payload, "<u4", 1, 12)[0]) * token_files.LANES
        assert (block == ids[steps : 2 * steps]).all()
        damaged = payload[:-2000] + bytes([payload[-2000] ^ 1]) + payload[-1999:]
        with pytest.raises(ValueError):
            token_files.decode_ids(damaged)


@pytest.mark.parametrize("largest", [0, 49_151, token_files.COUNTED_IDS + 5, 2**32 - 1])
def test_distinct_ids_are_those_of_a_sorted_set(largest):
    ids = np.append(np.random.default_rng(2).integers(0, largest, 5000, endpoint=True), largest).astype(np.uint32)
    expected = np.unique(ids, return_inverse=True, return_counts=True)
    for found, wanted in zip(token_files._distinct(ids), expected, strict=True):
        assert (found == wanted).all()


def test_leaks_are_found_up_to_the_error_budget(spark):
    rng = random.Random(5)
    item = [f"w{rng.randrange(10**6)}" for _ in range(40)]
    changed = [*item[:5], "new", *item[5:20], *item[22:]]
    broken = [w if i % 4 else "other" for i, w in enumerate(item)]
    around = ["before"] * 30
    texts = [item, changed, broken, [], item[:20]]
    rows = [(i, " ".join(around + t + around).title(), "x") for i, t in enumerate(texts)] + [(9, None, "x"), (None, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(7, ", ".join(item)), (8, None), (9, " .")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["n_errors"] for r in find_leaks(docs, items).collect()}
    assert found == {(0, 7): 0, (1, 7): 3}


def test_leaks_are_found_in_any_script_and_punctuation(spark):
    items = [(1, "今天天气很好我们去公园散步"), (2, "what is the oldest bridge"), (3, "สะพานเก่าที่สุดอยู่ที่ไหน"), (4, "une île très éloignée")]
    texts = [
        "他说今天天气很好，我们去公园散步吧。",
        "He asked “What is the\u00a0oldest—bridge”… twice",
        "เขาถามว่าสะพานเก่าที่สุดอยู่ที่ไหนเมื่อวาน",
        "C’est «une île très éloi\u00adgnée»",
        "what is the oldest bridgehead, 今天很好",
    ]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["n_errors"]) for r in found) == [(i, i, 0) for i in range(1, 5)]


def test_word_distance_equals_dynamic_programming():
    rng = np.random.default_rng(4)
    for _ in range(200):
        a, b = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(0, 20))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
            row = new
        assert word_distance(a, b) == min(row)


def test_shards_are_even_and_mixed(spark, docs):
    rows = spark.range(1000).selectExpr("id doc_id", "if(id % 3 = 0, 'big', concat('s', id % 5)) source", "'x' slot")
    shards = [r.asDict() for r in stratified_shards(rows, 7).collect()]
    assert sorted(r["doc_id"] for r in shards) == list(range(1000))
    for shard in range(7):
        own = [r for r in shards if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own))) and len(own) in (142, 143)
        assert abs(sum(r["source"] == "big" for r in own) - 334 / 7) <= 2
    assert stratified_shards(docs, 8).count() == docs.count()
    assert stratified_shards(rows.limit(0), 8).count() == 0


def test_only_widely_shared_lines_go(spark):
    text = lambda i: f"own line {i} with enough words to stay\nAll rights reserved\nfew {i % 3}"
    rows = [(i, text(i), f"site{i % 12}") for i in range(36)] + [(90, "All rights reserved", "site1"), (91, None, None), (92, "", "s")]
    found = _by_id(remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert found[5]["text"] == "own line 5 with enough words to stay\nfew 2" and found[5]["n_removed"] == 1
    assert (found[90]["text"], found[91]["text"], found[92]["text"]) == ("All rights reserved", None, "")


def test_short_pages_lose_shared_lines_and_copies_stay_whole(spark):
    notice = "All rights reserved by the owners of this site\nHome and contact and help"
    pages = [(i, f"page {i}\n{notice}", f"site{i}") for i in range(12)]
    copies = [(i, "A story that many sites print\nwith an end\nown words", f"site{i}") for i in range(20, 32)]
    found = _by_id(remove_shared_lines(spark.createDataFrame(pages + copies, "doc_id long, text string, source string")))
    assert all((found[i]["text"], found[i]["n_removed"]) == (f"page {i}", 2) for i in range(12))
    assert all((found[i]["text"], found[i]["n_removed"]) == (text, 0) for i, text, _ in copies)


def test_quality_model_separates_held_out_rows(spark):
    data = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    docs, labels = spark.read.parquet(f"{data}/documents.parquet"), spark.read.parquet(f"{data}/labels.parquet")
    model = fit_quality(docs, labels)
    scored = score_quality(docs, model).join(labels, "doc_id").where(held_out()).toPandas()
    assert ((scored.score >= 0.3) == (scored.quality == 1)).mean() > 0.9
    odd = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in score_quality(odd, model).collect())
    assert keep_good(odd, model, 0.0).count() == 2
    assert score_quality(odd, fit_quality(docs, labels.limit(0))).where(F.abs(F.col("score") - 0.5) < 1e-9).count() == 2


@pytest.mark.parametrize(
    "operator", [near_duplicates, remove_repeated_passages, judge_documents, remove_shared_lines]
)
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.limit(0)).count() == 0
