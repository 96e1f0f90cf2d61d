"""Each pipeline stage on small made-up documents with odd ids, nulls and extra columns."""

import random

import pytest

import corpus_pipeline as stages

SCHEMA = "doc_id long, text string, source string, n_removed string"


def _text(seed, words=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(words))


@pytest.fixture
def tables(spark, tmp_path):
    item = spark.createDataFrame([(1, _text("item", 20))], "item_id long, text string")
    item.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_one_copy_stays_whatever_the_ids(spark, tables):
    copied, near = _text(1), _text(1) + " end"
    rows = [(1, copied), (1, copied), (None, near), (2, copied), (2, _text(2)), (None, _text(3)), (None, _text(3)), (7, None), (7, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in rows], SCHEMA)
    kept = stages.drop_near_duplicates(spark, docs.repartition(3), tables)
    assert kept.columns == docs.columns
    found = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    assert found == sorted([(1, copied), (2, _text(2)), (None, _text(3)), (7, None), (7, None), (8, "")], key=str)


def test_leaks_go_row_by_row(spark, tables):
    leak = f"before {_text('item', 20)} after"
    docs = spark.createDataFrame([(1, leak, "s", "x"), (1, _text(4), "s", "x"), (None, leak, "s", "x"), (3, None, None, None)], SCHEMA)
    kept = stages.drop_benchmark_leaks(spark, docs, tables)
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted([(1, _text(4)), (3, None)], key=str)


def test_shared_lines_with_mixed_line_ends(spark, tables):
    notice = "All pages carry this notice."
    rows = [(i, f"{notice}{end}\nOwn line {i}.", f"site{i}", "mine") for i, end in enumerate(["", "\r", " \t"] * 4)]
    docs = spark.createDataFrame([*rows, (None, None, None, None), (5, "", "site0", "mine")], SCHEMA)
    kept = stages.drop_shared_lines(spark, docs, tables)
    assert kept.columns == docs.columns
    expected = [(i, f"Own line {i}.", "mine") for i in range(12)] + [(None, None, None), (5, "", "mine")]
    assert sorted(((r["doc_id"], r["text"], r["n_removed"]) for r in kept.collect()), key=str) == sorted(expected, key=str)


def test_empty_tables_pass_through(spark, tables):
    docs = spark.createDataFrame([], SCHEMA)
    for stage in (stages.drop_shared_lines, stages.drop_near_duplicates, stages.drop_benchmark_leaks):
        assert stage(spark, docs, tables).count() == 0
    assert stages.encode_tokens(spark, docs, tables).count() == 0
