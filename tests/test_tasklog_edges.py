"""Boundary cases of the scheduler-log reports on small made-up rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from dayledger.operators import tasklog as ops
from dayledger.sources.schemas import TASK_LOG

RUN = datetime(2024, 1, 1)


def _log(spark, rows):
    # Made-up scheduler log rows: (id, dttm, dag_id, task_id, event, execution_date).
    return spark.createDataFrame([(*r, None, None) for r in rows], TASK_LOG)


def test_attempt_pairing_rules(spark):
    t = RUN + timedelta(days=1)
    rows = [
        (1, t, "d", "a", "running", RUN),
        (2, t + timedelta(seconds=5), "d", "a", "up_for_retry", RUN),
        (3, t + timedelta(seconds=9), "d", "a", "running", RUN),
        (4, t + timedelta(seconds=70, microseconds=900000), "d", "a", "success", RUN),
        (5, t, "d", "b", "running", RUN),
        (6, t, "d", "b", "running", RUN),
        (7, t + timedelta(seconds=3), "d", "b", "failed", RUN),
        (8, t + timedelta(days=1, hours=1), "d", "c", "running", RUN),
        (9, t + timedelta(days=2), "d", "c", "failed", RUN),
    ]
    got = {r["start_id"]: (r["outcome"], r["seconds"]) for r in ops.attempt_durations(_log(spark, rows)).collect()}
    assert got == {3: ("success", 61), 6: ("failed", 3), 8: ("failed", 82800)}


def test_retry_chains(spark):
    t = RUN + timedelta(days=1)
    rows = [
        (1, t, "d", "a", "running", RUN),
        (2, t + timedelta(seconds=5), "d", "a", "up_for_retry", RUN),
        (3, t + timedelta(seconds=9), "d", "a", "running", RUN),
        (4, t + timedelta(seconds=70), "d", "a", "success", RUN),
        (5, t, "d", "b", "cli_run", RUN),
    ]
    got = [(r["task_id"], r["attempts"], r["retries"], r["succeeded"], r["total_seconds"])
           for r in ops.retry_chains(_log(spark, rows)).collect()]
    assert got == [("a", 2, 1, True, 70)]


def test_lag_exactly_two_days_is_not_late(spark):
    rows = [
        (1, RUN + timedelta(days=2), "d", "a", "running", RUN),
        (2, RUN + timedelta(days=2, seconds=1), "d", "a", "success", RUN),
        (3, RUN + timedelta(days=5, hours=23), "d", None, "trigger", RUN),
        (4, RUN, "d", None, "tree", None),
    ]
    got = ops.backfill_lag(_log(spark, rows)).first()
    assert (got["events"], got["late"], got["max_lag_days"]) == (3, 2, 5)


def test_failed_names_in_id_order(spark):
    day = RUN + timedelta(hours=3)
    rows = [
        (3, day, "d2", None, "failed", RUN),
        (1, day, "d1", "x", "failed", RUN),
        (2, day, "d1", "x", "failed", RUN),
        (4, day, "d1", "y", "success", RUN),
    ]
    got = ops.daily_failed_names(_log(spark, rows)).first()
    assert (str(got["day"]), got["n"], got["names"]) == ("2024-01-01", 3, "d1.x & d1.x & d2")


def _concurrency(spark, spans, limit):
    rows = spark.createDataFrame(spans, "started timestamp_ntz, ended timestamp_ntz")
    return [tuple(r) for r in ops.concurrency_by_day(rows, limit).orderBy("day").collect()]


def test_concurrency_over_midnight_and_at_borders(spark):
    at = lambda day, hour, micros=0: datetime(2024, 3, day, hour, 0, 0, micros)
    # Made-up attempts: one over two midnights, two that touch, one of no length.
    spans = [(at(1, 23), at(3, 1)), (at(2, 4), at(2, 5)), (at(2, 5), at(2, 6, 500_000)), (at(5, 7), at(5, 7)), (at(7, 0), at(8, 0))]
    assert _concurrency(spark, spans, 2) == [
        (at(1, 0).date(), 1, at(1, 23), 0.0),
        (at(2, 0).date(), 2, at(2, 4), 7200.5),
        (at(3, 0).date(), 1, at(3, 0), 0.0),
        (at(7, 0).date(), 1, at(7, 0), 0.0),
    ]
    assert _concurrency(spark, [], 2) == []


def test_concurrency_of_random_attempts(spark):
    import random

    rng = random.Random(6)
    start = datetime(2023, 12, 30)
    moment = lambda: start + timedelta(seconds=rng.randrange(4 * 86400 // 600) * 600)
    spans = [(a, a + timedelta(minutes=rng.choice([0, 10, 60, 700, 3000]))) for a in (moment() for _ in range(120))]
    running = lambda t: sum(a <= t < b for a, b in spans)
    expected = []
    for i in range(9):
        day = start + timedelta(days=i)
        # All starts and ends lie on whole tens of minutes.
        counts = [(running(day + timedelta(minutes=m)), -m) for m in range(0, 1440, 10)]
        peak, minute = max(counts)
        if peak:
            expected.append((day.date(), peak, day - timedelta(minutes=minute), 600.0 * sum(n >= 7 for n, _ in counts)))
    assert _concurrency(spark, spans, 7) == expected
