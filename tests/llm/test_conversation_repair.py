"""Conversation repair on made-up messages, against a search over all repairs."""

import hashlib
import random
from functools import cache

import numpy as np
import pytest

from dayledger.llm import conversation_repair as repair
from dayledger.llm.queries import conversation_repairs

WHITE = " \t\n\v\f\r"


def _faults(rows):
    seen, out = set(), []
    for role, text in rows:
        stripped = text.strip(WHITE)
        out.append("blank" if not stripped else "duplicate" if (role, text) in seen else "sound" if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def _cheapest(rows):
    """The least cost, audit and repaired lines of all possible repairs."""
    faults = _faults(rows)
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    @cache
    def best(i, last, inserted):
        options = []
        if i == len(rows):
            if last in ("", "a"):
                options.append((0, "", ()))
        else:
            (role, text), fault = rows[i], faults[i]
            cost, audit, lines = best(i + 1, last, 0)
            options.append((cost + 4, "D" + audit, lines))
            if fault in ("sound", "truncated"):
                extra = 3 * (fault == "truncated")
                if role and role[0] in follows[last]:
                    cost, audit, lines = best(i + 1, role[0], 0)
                    options.append((cost + extra, "K" + audit, (f"{role}:{text}", *lines)))
                for new in set(follows[last]) & {"u", "a"}:
                    cost, audit, lines = best(i + 1, new, 0)
                    options.append((cost + extra + 3, "R" + audit, (f"{names[new]}:{text}", *lines)))
        if inserted < 3:
            for new in set(follows[last]) & {"u", "a"}:
                cost, audit, lines = best(i, new, inserted + 1)
                options.append((cost + 3, "I" + audit, (f"{names[new]}:", *lines)))
        return min(options, default=(1 << 20, "", ()))

    return best(0, "", 0)


def _expected(rows):
    turns = {turn for turn, _, _ in rows if turn is not None}
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " "))
    rows = tuple((role if role is not None else " ", text if text is not None else " ") for _, role, text in rows)
    faults = _faults(rows)
    pairs = [a[:1] + b[:1] for (a, _), (b, _) in zip(rows, rows[1:])]
    cost, audit, lines = _cheapest(rows)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def _conversations():
    rng = random.Random(4)
    texts = ["Hi.", "Hello!", "And then", "", " \n", "Ça va?", None, "x" * 100 + "a.", "x" * 100 + "b", "ok. \t"]
    out = {None: [(0, "user", "No id."), (1, "assistant", "None.")], 900: []}
    for conv in range(150):
        length = rng.randint(1, 9)
        roles = ["system"] * rng.randint(0, 1) + ["user", "assistant"] * 5
        rows = [(t, r, f"Message {rng.randint(0, 99)}.") for t, r in zip(range(length), roles)]
        for _ in range(rng.randint(0, 4)):
            i = rng.randrange(len(rows))
            t, role, text = rows[i]
            rows[i] = rng.choice([
                (None, role, text), ((t or 0) + 3, role, text), (t, rng.choice(["user", "tool", None, "", "system"]), text), (t, role, rng.choice(texts)),
            ])
            rows += [rows[i]] * rng.randint(0, 2)
        out[conv] = rows
    return out


@pytest.mark.parametrize("partitions", [1, 7])
def test_reports_match_a_search_over_all_repairs(spark, partitions):
    made = _conversations()
    rows = [(conv, *row, "x", "y") for conv, rows in made.items() for row in rows]
    random.Random(0).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string, key string")
    ids = spark.createDataFrame([(c,) for c in made] * 2, "conv_id long")
    found = conversation_repairs(turns.repartition(partitions), ids).collect()
    assert len(found) == len(made)
    for row in found:
        assert tuple(row)[1:] == _expected(made[row["conv_id"]]), made[row["conv_id"]]


def test_long_conversations_are_ranked_in_slices():
    rng = np.random.default_rng(3)
    letters = np.append(rng.choice([4, 8, 5, 0, 7, 12], 3 * repair.SLICE + 17), repair.END).astype(np.uint8)
    audit, (cost,) = repair.least_edits(letters)
    whole, repair.SLICE = repair.SLICE, 50
    try:
        assert repair.least_edits(letters) == (audit, [cost])
    finally:
        repair.SLICE = whole
    edits = np.array([e for e in audit.decode() if e not in "I\n"])
    kept_cut_off = ((letters[:-1] & 3 == repair.TRUNCATED) & (edits != "D")).sum()
    assert cost == 4 * audit.count(b"D") + 3 * (audit.count(b"I") + audit.count(b"R") + kept_cut_off)


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    assert conversation_repairs(none, none).count() == 0
    assert repair.find_edits(none).count() == 0
