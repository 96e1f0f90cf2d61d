"""Job outcomes on made-up submit output and status polls."""

from __future__ import annotations

from dayledger.operators import joblogs

RUNS = "run_id long, master string, deploy_mode string, return_code int, submitted_at timestamp_ntz"
LINES = "run_id long, line_no long, line string"
POLLS = "run_id long, poll_no long, line_no long, line string, return_code int"


def _state(s: str) -> str:
    return f'  "driverState" : "{s}",'


def _polls(run_id, states_and_codes):
    rows, line = [], 0
    for poll, (state, code) in enumerate(states_and_codes, start=1):
        line += 1
        rows.append((run_id, poll, line, "{", code))
        if state is not None:
            line += 1
            rows.append((run_id, poll, line, _state(state), code))
    return rows


def _outcomes(spark, runs, lines, polls):
    out = joblogs.job_run_outcomes(
        spark.createDataFrame(runs, RUNS), spark.createDataFrame(lines, LINES), spark.createDataFrame(polls, POLLS)
    )
    return {r["run_id"]: r for r in out.collect()}


def test_outcomes_of_made_up_runs(spark):
    # Made-up submissions: ids, pod names, exit codes and polls for each mode.
    runs = [
        (1, "yarn", "cluster", 0, None),
        (2, "yarn", "client", 1, None),
        (3, "k8s://h", "cluster", 0, None),
        (4, "k8s://h", "cluster", 0, None),
        (5, "k8s://h", "cluster", 0, None),
        (6, "spark://h", "cluster", 0, None),
        (7, "spark://h", "cluster", 0, None),
        (8, "spark://h", "cluster", 0, None),
        (9, "spark://h", "cluster", 0, None),
        (10, "spark://h", "cluster", 0, None),
        (11, "spark://h", "cluster", 0, None),
        (12, None, "cluster", 0, None),
        (13, "local[4]", None, 0, None),
    ]
    lines = [
        (1, 1, "INFO application_1_01 accepted"), (1, 2, "  report for application_1_02 (state: RUNNING)\t"),
        (2, 1, "application_1_01"),
        (3, 1, "pod name: job-ab12-driver"), (3, 2, "Exit code: 0"),
        (4, 1, "Exit code: 0"), (4, 2, "Exit code: 137"),
        (5, 1, "pod name: x-y-1a-driver-z-2b-driver"),
        (6, 1, "driver-1-01 submitted"), (6, 2, "then driver-1-02"), (6, 2, "then driver-1-02"),
        (7, 1, "no id here"),
        (8, 1, "driver-8-01"), (9, 1, "driver-9-01"), (10, 1, "driver-10-01"), (11, 1, "driver-11-01"),
        (12, 1, "application_12_1"),
    ]
    polls = (
        _polls(6, [("RUNNING", 0), ("FINISHED", 0), ("FAILED", 0)])
        + _polls(8, [("UNKNOWN", 0), ("FINISHED", 0)])
        + _polls(9, [(None, 1)] * 10 + [("FINISHED", 0)])
        + _polls(10, [(None, 1), ("RUNNING", 0)] * 11 + [("FINISHED", 0)])
    )
    out = _outcomes(spark, runs, lines, polls)
    assert (out[1]["mode"], out[1]["application_id"], out[1]["verdict"]) == ("yarn_cluster", "application_1_02", "succeeded")
    assert (out[2]["mode"], out[2]["application_id"], out[2]["verdict"]) == ("other", None, "submit_failed")
    assert (out[3]["driver_pod"], out[3]["exit_code"], out[3]["verdict"]) == ("job-ab12-driver", 0, "succeeded")
    assert (out[4]["exit_code"], out[4]["verdict"]) == (137, "pod_failed")
    assert (out[5]["driver_pod"], out[5]["exit_code"], out[5]["verdict"]) == ("x-y-1a-driver", None, "pod_failed")
    assert (out[6]["driver_id"], out[6]["driver_state"], out[6]["failed_polls"], out[6]["verdict"]) == (
        "driver-1-01", "FINISHED", 0, "succeeded")
    assert out[7]["verdict"] == "no_driver_id"
    assert (out[8]["driver_state"], out[8]["verdict"]) == ("UNKNOWN", "driver_failed")
    assert (out[9]["driver_state"], out[9]["failed_polls"], out[9]["verdict"]) == ("FINISHED", 10, "succeeded")
    assert (out[10]["failed_polls"], out[10]["driver_state"], out[10]["verdict"]) == (11, "RUNNING", "poll_failed")
    assert (out[11]["driver_state"], out[11]["failed_polls"], out[11]["verdict"]) == ("SUBMITTED", 0, "running")
    assert (out[12]["mode"], out[12]["application_id"]) == ("yarn_cluster", "application_12_1")
    assert (out[13]["mode"], out[13]["verdict"], out[13]["driver_state"]) == ("other", "succeeded", None)


def test_state_parsing_and_timeline_cut(spark):
    polls = [
        (1, 1, 1, '  "driverState" : "RUNNING",  ', 0),
        (1, 1, 2, '"driverState" without separator', 0),
        (1, 2, 3, "error", 1),
        (1, 4, 4, '"driverState" : "FAILED"', 0),
        (1, 5, 5, '"driverState" : "RUNNING"', 0),
    ]
    df = spark.createDataFrame(polls, POLLS)
    states = [(r["line_no"], r["state"]) for r in joblogs.driver_state_lines(df).orderBy("line_no").collect()]
    assert states == [(1, "RUNNING"), (2, None), (4, "FAILED"), (5, "RUNNING")]
    timeline = [(r["poll_no"], r["state"], r["failed_polls"]) for r in joblogs.poll_state_timeline(df).orderBy("poll_no").collect()]
    assert timeline == [(1, "RUNNING", 0), (2, "RUNNING", 1), (4, "FAILED", 1)]
    stats = joblogs.poll_failure_stats(df).first()
    assert (stats["polls"], stats["failed"], stats["longest_streak"]) == (4, 1, 1)


def test_longest_failure_streak_ignores_gaps(spark):
    codes = {1: 1, 2: 1, 4: 1, 5: 0, 7: 1, 9: 1, 10: 1, 11: 1, 12: 0}
    df = spark.createDataFrame([(3, p, p, "x", c) for p, c in codes.items()], POLLS)
    stats = joblogs.poll_failure_stats(df).first()
    assert (stats["polls"], stats["failed"], stats["longest_streak"]) == (9, 7, 4)


def test_values_found_in_log_lines(spark):
    from pyspark.sql import functions as F

    from dayledger.functions import joblogs as L

    none = (None, None, None, None, None)
    # Made-up lines: application id, driver pod, exit code, driver id, driver state.
    cases = {
        "": none,
        "text": none,
        "application": none,
        "INFO application_1684948_6781 (state: RUNNING)": ("application_1684948_6781", None, None, None, None),
        "application x application_12_ application_9": ("application_12_", None, None, None, None),
        "application_": ("application_", None, None, None, None),
        "\t pod name: job-ab12-driver": (None, "job-ab12-driver", None, None, None),
        "pod name: a-b-c1-driver-x-9z-driver": (None, "a-b-c1-driver", None, None, None),
        "pod name: -driver": none,
        "pod name: x-Ab-driver": none,
        "pod name:job-ab12-driver": none,
        "Exit code: 0": (None, None, 0, None, None),
        "  Exit code: 137 (killed)": (None, None, 137, None, None),
        "Exit code: 2147483647": (None, None, 2147483647, None, None),
        "Exit code: 99999999999": none,
        "Exit code: none": none,
        "Exit code: -1": none,
        "submitted as driver-20240101-0001, polling": (None, None, None, "driver-20240101-0001", None),
        "driver-x driver-7": (None, None, None, "driver-7", None),
        "driver--": (None, None, None, "driver--", None),
        '  "driverState" : "RUNNING",': (None, None, None, None, "RUNNING"),
        "driverState : FAILED": (None, None, None, None, "FAILED"),
        '"driverState" : "A B" : "C"': (None, None, None, None, "A B"),
        '"driverState" : ",",': (None, None, None, None, ""),
        '"driverState": "RUNNING"': none,
        '"state" : "RUNNING"': none,
        "application_1 Exit code: 3 driver-5": ("application_1", None, 3, "driver-5", None),
    }
    line = F.col("line")
    found = spark.createDataFrame([(text,) for text in cases], "line string").select(
        "line", L.application_id(line), L.driver_pod(line), L.exit_code(line), L.driver_id(line),
        F.when(L.is_state_line(line), L.driver_state(line)),
    )
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == cases


def test_random_poll_histories_against_tracking_loop(spark):
    import random

    rng = random.Random(5)
    states = ["RUNNING", "SUBMITTED", "RELAUNCHING", "FINISHED", "FAILED", "UNKNOWN", "KILLED", "ERROR"]
    rows, histories = [], {}
    for run in range(60):
        poll_no, line_no, history = 0, 0, []
        for _ in range(rng.randint(0, 40)):
            # Spread poll numbers so some runs cross the prefix-scan blocks.
            poll_no += rng.choice([1, 1, 1, 2, 700])
            failed = rng.random() < 0.4
            reported = None
            for _ in range(rng.randint(0, 3)):
                line_no += 1
                if rng.random() < 0.6:
                    s = rng.choice(states)
                    rows.append((run, poll_no, line_no, f'  "driverState" : "{s}",', 1 if failed else 0))
                    reported = s
                else:
                    rows.append((run, poll_no, line_no, "some other line", 1 if failed else 0))
            if not any(r[0] == run and r[1] == poll_no for r in rows[-3:]):
                line_no += 1
                rows.append((run, poll_no, line_no, "{", 1 if failed else 0))
            history.append((poll_no, reported, failed))
        histories[run] = history

    def loop(history):
        state, failures, timeline = "SUBMITTED", 0, []
        for poll_no, reported, failed in history:
            state = reported if reported is not None else state
            failures += 1 if failed else 0
            timeline.append((poll_no, state, failures))
            if state in ("FINISHED", "UNKNOWN", "KILLED", "FAILED", "ERROR") or failures >= 11:
                break
        return timeline

    polls = spark.createDataFrame(rows, POLLS)
    got = {}
    for r in joblogs.poll_state_timeline(polls).collect():
        got.setdefault(r["run_id"], []).append((r["poll_no"], r["state"], r["failed_polls"]))
    for run, history in histories.items():
        assert sorted(got.get(run, [])) == loop(history), run
    ends = {r["run_id"]: (r["end_state"], r["end_failed"]) for r in joblogs.tracking_from_summary(joblogs.poll_summary(polls)).collect()}
    for run, history in histories.items():
        timeline = loop(history)
        if timeline:
            assert ends[run] == (timeline[-1][1], timeline[-1][2]), run
