"""Feed landing, digest and backfill."""

from __future__ import annotations

import glob
import io
import os
import urllib.error
import urllib.request
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dayledger.operators import feeds as ops
from dayledger.sources.http import get
from dayledger.sources.landing import land_documents, landed_days, read_documents
from dayledger.sources.schemas import LANDINGS
from dayledger.sources.tables import load
from tests.conftest import data_dir
from tests.pyjson import launches

# Documents made up for the test, one per day: a pretty-printed one with a
# repeated name, an empty one, HTML, JSON without launches, and an item
# without a name.
DOCS = [
    ("f", "2024-03-01", '{\n  "launches": [\n    {"name": "B"},\n    {"name": "A"},\n    {"name": "B"}\n  ]\n}'),
    ("f", "2024-03-02", '{"launches": []}'),
    ("f", "2024-03-03", "<html>"),
    ("f", "2024-03-04", '{"msg": "x"}'),
    ("f", "2024-03-05", '{"launches": [{"id": 1}]}'),
]


def _land(spark, root, docs):
    land_documents(spark.createDataFrame(docs, "feed string, ds string, body string"), root)


def test_landing_again_replaces_only_that_day(spark, scratch):
    root = os.path.join(scratch, "land")
    _land(spark, root, DOCS)
    before = {d: sorted(os.listdir(os.path.join(root, "feed=f", f"ds={d}"))) for _, d, _ in DOCS}
    _land(spark, root, [("f", "2024-03-01", '{"launches": [{"name": "C"}]}')])
    after = {d: sorted(os.listdir(os.path.join(root, "feed=f", f"ds={d}"))) for _, d, _ in DOCS}
    assert after["2024-03-01"] != before["2024-03-01"]
    assert all(after[d] == before[d] for d in before if d != "2024-03-01")
    docs = read_documents(spark, root)
    assert docs.count() == 5
    assert docs.where("ds = '2024-03-01'").first()["body"].strip() == '{"launches": [{"name": "C"}]}'


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_digest_against_python(spark, scale):
    landings = load(spark, data_dir(scale), "launch_landings")
    current = ops.current_landings(landings)
    judged = ops.judge(current, location=F.col("url")).select("feed", "ds", "n", "names", "status").collect()
    by_key = {}
    for r in landings.collect():
        k = (r["feed"], r["ds"])
        if k not in by_key or (r["fetched_at"], r["landing_id"]) > (by_key[k]["fetched_at"], by_key[k]["landing_id"]):
            by_key[k] = r
    assert len(judged) == len(by_key)
    for row in judged:
        names = launches(by_key[(row["feed"], row["ds"])]["body"])
        if names is None:
            assert row["status"] == "invalid" and row["n"] is None
        else:
            assert row["status"] == "ok" and row["n"] == len(names) and row["names"] == " & ".join(names)


def _service(answers):
    """A made-up feed: requests for the days in ``answers`` get that status and body."""

    def fetch(requests):
        spark = requests.sparkSession
        table = spark.createDataFrame(answers, "feed string, ds string, http_status int, body string, response_id long")
        table = table.withColumn("ds", F.col("ds").cast("date"))
        got = requests.join(table, ["feed", "ds"], "inner")
        return got.select("feed", "ds", "url", "attempt", "http_status", "body", "response_id")

    return fetch


def test_day_ranges(spark):
    assert ops.day_range(spark, "2024-03-01", "2024-03-01").count() == 0
    assert ops.day_range(spark, "2024-03-05", "2024-03-01").count() == 0
    windows = ops.daily_windows(spark, "2024-02-27", "2024-03-02").collect()
    assert [(str(r["ds"]), str(r["tomorrow_ds"])) for r in windows][-2:] == [
        ("2024-02-29", "2024-03-01"), ("2024-03-01", "2024-03-02")
    ]


def test_error_responses_keep_status_and_body(monkeypatch):
    def refuse(url, timeout):
        # A made-up answer of a feed that is down.
        raise urllib.error.HTTPError(url, 503, "down", None, io.BytesIO(b'{"error": "later"}'))

    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    assert get("http://feed.invalid/", 1.0) == (503, '{"error": "later"}')


def test_many_day_folders_are_listed_by_few_tasks(spark, scratch):
    root = os.path.join(scratch, "land")
    _land(spark, root, [("f", str(date(2024, 3, 1) + timedelta(days=i)), '{"launches": []}') for i in range(50)])
    context = spark.sparkContext
    context.setJobGroup(root, "listing")
    try:
        docs, days = read_documents(spark, root), landed_days(spark, root)
        tracker = context.statusTracker()
        stages = [s for job in tracker.getJobIdsForGroup(root) for s in tracker.getJobInfo(job).stageIds]
        assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * context.defaultParallelism
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert docs.count() == days.count() == 50


def _changes(landings):
    """Changed names between valid landings of a day, worked out in plain Python."""
    days = {}
    for r in landings:
        names = launches(r["body"])
        if names is not None:
            days.setdefault((r["feed"], r["ds"]), []).append((r["fetched_at"], r["landing_id"], Counter(names)))
    out = set()
    for (feed, ds), found in days.items():
        found.sort(key=lambda x: x[:2])
        for (_, old, before), (_, new, after) in zip(found, found[1:]):
            out |= {(new, old, feed, ds, n, before[n], after[n]) for n in before.keys() | after.keys() if before[n] != after[n]}
    return out


def test_launch_changes_on_relanding(spark):
    body = lambda *names: '{"launches": [%s]}' % ", ".join('{"name": "%s"}' % n for n in names)
    at = datetime(2024, 3, 2)
    # Made-up landings: repeats, an empty list, an unreadable one between, and equal times.
    bodies = [body("A", "B", "B"), body("B", "A"), "<html>", body(), body("b", "Ä"), body("Ä", "b")]
    rows = [(i, "f", "2024-03-01", at + timedelta(hours=i // 2), "u", 200, b) for i, b in enumerate(bodies)]
    rows.append((7, "g", "2024-03-01", at, "u", 200, body("A")))
    frame = spark.createDataFrame(rows, LANDINGS)
    found = {(r[0], r[1], r[2], str(r[3]), *r[4:]) for r in ops.launch_changes(frame).collect()}
    assert found == _changes(frame.collect())
    assert (1, 0, "f", "2024-03-01", "B", 2, 1) in found and len(found) == 5


def _python_items(landings):
    """Launch items of current valid documents, worked out in plain Python."""
    from tests.pyjson import NumberText, loads

    current = {}
    for r in landings.collect():
        k = (r["feed"], r["ds"])
        if k not in current or (r["fetched_at"], r["landing_id"]) > (current[k]["fetched_at"], current[k]["landing_id"]):
            current[k] = r
    items = []
    for (feed, ds), r in current.items():
        if launches(r["body"]) is None:
            continue
        for pos, item in enumerate(loads(r["body"].strip())["launches"], start=1):
            raw = item.get("id")
            is_int = isinstance(raw, NumberText) and raw.lstrip("-").isdigit() and -(2**63) <= int(raw) < 2**63
            items.append((feed, ds, pos, int(raw) if is_int else None, str(item["name"])))
    return items


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_launch_items_against_python(spark, scale):
    landings = load(spark, data_dir(scale), "launch_landings")
    got = sorted(tuple(r) for r in ops.launch_items(ops.current_landings(landings)).select(
        "feed", F.col("ds").cast("string"), "pos", "launch_id", "name").collect())
    assert got == sorted(_python_items(landings))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_name_reports_against_python(spark, scale):
    landings = load(spark, data_dir(scale), "launch_landings")
    items = ops.launch_items(ops.current_landings(landings))
    freq = {r["name"]: (r["launches"], r["days"]) for r in ops.name_frequency(items).collect()}
    seen = {r["name"]: (str(r["first_ds"]), str(r["last_ds"]), r["feeds"]) for r in ops.name_first_seen(items).collect()}
    expected_freq, expected_seen = {}, {}
    for feed, ds, _, _, name in _python_items(landings):
        n, days = expected_freq.get(name, (0, set()))
        expected_freq[name] = (n + 1, days | {(feed, ds)})
        lo, hi, feeds_seen = expected_seen.get(name, (ds, ds, set()))
        expected_seen[name] = (min(lo, ds), max(hi, ds), feeds_seen | {feed})
    assert freq == {k: (n, len(d)) for k, (n, d) in expected_freq.items()}
    assert seen == {k: (lo, hi, len(f)) for k, (lo, hi, f) in expected_seen.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landing_audit_against_python(spark, scale):
    from collections import Counter

    from tests.pyjson import loads

    landings = load(spark, data_dir(scale), "launch_landings")
    got = {(r["feed"], r["http_status"], r["kind"]): r["landings"] for r in ops.landing_status_audit(landings).collect()}
    expected = Counter()
    for r in landings.collect():
        text = r["body"].strip(" \t\n\r\x0b\x0c")
        if text == "":
            kind = "empty"
        elif text.startswith("<"):
            kind = "html"
        elif launches(r["body"]) is not None:
            kind = "launches"
        else:
            try:
                loads(text)
                kind = "other_json"
            except (ValueError, RecursionError):
                kind = "unparseable"
        expected[(r["feed"], r["http_status"], kind)] += 1
    assert got == dict(expected)


def test_random_documents_against_python(spark):
    import json
    import random

    rng = random.Random(3)
    # Made-up launch items and document shapes.
    items = [
        {"name": "A"}, {"name": "B & C"}, {"name": ""}, {"name": None}, {"name": 5}, {"id": 1}, {"name": "é]"},
        {"name": "X", "id": 2.5}, "str", 3, None, [], {"name": ["a"]},
    ]
    bodies = []
    for _ in range(500):
        roll = rng.random()
        if roll < 0.6:
            doc = {"launches": [rng.choice(items) for _ in range(rng.randint(0, 4))], "count": 1}
        elif roll < 0.7:
            doc = {"msg": "x"}
        elif roll < 0.8:
            doc = {"launches": rng.choice([None, "x", {"name": "A"}, 3])}
        else:
            doc = rng.choice([[], None, "text", 1])
        text = json.dumps(doc, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5)
        tail = rng.random()
        if tail < 0.05:
            text = "<html>" + text
        elif tail < 0.1:
            text = text + "]}"
        elif tail < 0.15:
            text = text[: len(text) // 2]
        bodies.append(text)
    df = spark.createDataFrame([("f", f"2024-01-{i % 28 + 1:02d}", str(i), b) for i, b in enumerate(bodies)],
                               "feed string, ds string, url string, body string")
    got = {r["url"]: (r["status"], r["n"], r["names"]) for r in ops.judge(df, location=F.col("url")).collect()}
    for i, body in enumerate(bodies):
        names = launches(body)
        want = ("invalid", None, None) if names is None else ("ok", len(names), " & ".join(names))
        assert got[str(i)] == want, (body, got[str(i)], want)
