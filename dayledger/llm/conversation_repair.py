"""Finding and repairing broken conversations at the least cost.

A sound conversation is an optional system message and then pairs of a user and an
assistant message, or nothing at all. Messages can be blank, repeated or cut off,
and roles can be missing or wrong. The repair edits each message, in order:

    K  keep it                                   0
    R  make it a user or assistant message       3
    D  delete it; blank and repeated ones must   4
    I  insert an empty user or assistant message 3

A message that stays though its text is cut off costs 3 more. Of all cheapest
repairs the one whose letters (the audit) come first in ASCII order is taken.

Every message becomes one letter for its role and fault, so a conversation is a
short text however long its messages are. A node is a place in it and what may
follow there, and its arcs are the edits. A first pass from the end finds the cost
from every node, which leaves the optimal arcs. Nodes are then ranked by the least
letters that follow them, for 1, 2, 4, ... letters: the rank for twice as many comes
from the rank of a node and that of the node its pointer leads to. The ranks pick
one arc at every node, and doubled pointers list the path.

Messages of one turn go by role and then by text (its first characters, then its
checksum). Missing roles and texts count as one space, and missing turns come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
WHITE = " \t\n\v\f\r"

# What may follow: anything, a user message after the system message, an assistant
# message, and a user message or the end after a pair.
START, AFTER_SYSTEM, AFTER_USER, AFTER_PAIR = range(4)
# Where the message that is due leads to, by state; it is an assistant message after
# a user message and otherwise a user message.
DUE = (AFTER_USER, AFTER_USER, AFTER_PAIR, AFTER_USER)

# A message's letter stands for its role and, within that, its fault.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
LETTERS = "ABCDEFGHIJKLMNOP"
END = len(LETTERS)
#: Edits in ASCII order, after the end of a conversation.
EDITS = b"\nDIKR"
_NEVER = 1 << 20
#: Messages that are ranked at once.
SLICE = 4096


def _order(frame: DataFrame) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "head", "key")]


def _messages(turns: DataFrame) -> DataFrame:
    """The turns with nothing missing but turns, and what orders and compares them."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "*", F.substring("text", 1, 64).alias("head"), F.md5("text").alias("key")
    )


def _letters(turns: DataFrame) -> DataFrame:
    """One row per conversation with the letters of its messages in order."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    columns = ["conv_id", "turn", "role", "head", "key"]
    marked = _messages(turns).select(*columns, role.alias("kind"), fault.alias("fault"))
    # Copies are counted first, so that many of them make one row.
    marked = marked.groupBy(*columns, "kind", "fault").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    firsts = marked.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("key").alias("k")).agg(
        F.min(F.struct(F.col("turn").isNotNull(), "turn"))["turn"].alias("first_turn")
    )
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("key") == F.col("k"))
    letter = lambda fault: F.substring(F.lit(LETTERS), F.col("kind") * 4 + fault + 1, F.lit(1))
    is_first = F.col("turn").eqNullSafe(F.col("first_turn"))
    found = F.when(F.col("fault") == BLANK, F.repeat(letter(F.lit(BLANK)), F.col("copies"))).otherwise(
        F.concat(
            letter(F.when(is_first, F.col("fault")).otherwise(DUPLICATE)),
            F.repeat(letter(F.lit(DUPLICATE)), F.col("copies") - 1),
        )
    )
    placed = marked.join(firsts, same).select(*columns, found.alias("letters"))
    # Ranges split a long conversation over many tasks, in order.
    placed = placed.repartitionByRange(*_order(placed)).sortWithinPartitions(*_order(placed))
    placed = placed.select("conv_id", "letters")
    schema = StructType([placed.schema["conv_id"], *StructType.fromDDL("piece long, letters string").fields])
    pieces = placed.mapInArrow(_join_neighbours, schema)
    return pieces.groupBy("conv_id").agg(F.expr("listagg(letters, '') WITHIN GROUP (ORDER BY piece)").alias("letters"))


def _join_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the letters of neighbouring rows of one conversation."""
    piece = TaskContext.get().partitionId() << 33
    for batch in batches:
        if batch.num_rows:
            runs = pc.run_end_encode(batch.column(0))
            ends, letters = runs.run_ends.to_pylist(), batch.column(1).to_pylist()
            joined = ["".join(letters[a:b]) for a, b in zip([0, *ends], ends)]
            numbers = range(piece, piece + len(ends))
            piece += len(ends)
            yield pa.RecordBatch.from_arrays([runs.values, pa.array(numbers, pa.int64()), pa.array(joined)], ["conv_id", "piece", "letters"])


def _arcs(letter: int, after: tuple[int, ...]) -> tuple[list[int], list[dict[int, int]]]:
    """The cost from each state before a message, and the optimal edits there with
    where each leads: to a state of the same place, or 4 plus one of the next.
    ``after`` has the costs after the message."""
    options: list[dict[int, tuple[int, int]]] = []
    for state in range(4):
        found = {}
        if letter == END:
            if state in (START, AFTER_PAIR):
                found[0] = (0, 4 + START)
        else:
            kind, fault = divmod(letter, 4)
            extra = TRUNCATED_COST * (fault == TRUNCATED)
            found[1] = (DELETE_COST + after[state], 4 + state)
            if fault in (SOUND, TRUNCATED):
                due = DUE[state]
                found[4] = (REROLE_COST + extra + after[due], 4 + due)
                if kind == (ASSISTANT if state == AFTER_USER else USER):
                    found[3] = (extra + after[due], 4 + due)
                elif kind == SYSTEM and state == START:
                    found[3] = (extra + after[AFTER_SYSTEM], 4 + AFTER_SYSTEM)
        options.append(found)
    costs = [min([cost for cost, _ in found.values()], default=_NEVER) for found in options]
    for _ in range(4):
        costs = [min(cost, INSERT_COST + costs[DUE[state]]) for state, cost in enumerate(costs)]
    for state, found in enumerate(options):
        found[2] = (INSERT_COST + costs[DUE[state]], DUE[state])
    return costs, [{e: goal for e, (cost, goal) in found.items() if cost == costs[s]} for s, found in enumerate(options)]


@cache
def _tables() -> tuple[list[tuple[int, ...]], list[list[int]], list[list[int]], np.ndarray]:
    """Costs matter only by their differences between states, and few of those occur.
    This numbers them, and gives for each of them and each letter before it the
    number before that letter, what all costs grow by, and the optimal arcs."""
    found, numbers = [(0, 0, 0, 0)], {(0, 0, 0, 0): 0}
    before, grown, arcs = [], [], []
    for after in found:
        before.append([])
        grown.append([])
        for letter in range(END + 1):
            costs, optimal = _arcs(letter, after)
            least = min(costs)
            costs = tuple(c - least for c in costs)
            if costs not in numbers:
                numbers[costs] = len(found)
                found.append(costs)
            before[-1].append(numbers[costs])
            grown[-1].append(least)
            arcs.append([[goals.get(edit, -1) for edit in range(5)] for goals in optimal])
    return found, before, grown, np.array(arcs).reshape(len(found), END + 1, 4, 5)


def least_edits(letters: np.ndarray) -> tuple[bytes, list[int]]:
    """The audits of conversations, each with a line end, and their costs.
    ``letters`` numbers the messages' letters, with ``END`` after each conversation."""
    costs, before, grown, arcs = _tables()
    number, total, totals = 0, 0, []
    numbers = bytearray(len(letters))
    for i, letter in zip(range(len(letters) - 1, -1, -1), reversed(letters.tobytes())):
        if letter == END and i < len(letters) - 1:
            totals.append(total + costs[number][START])
            total = 0
        numbers[i] = number
        total += grown[number][letter]
        number = before[number][letter]
    totals.append(total + costs[number][START])
    after = np.frombuffer(numbers, dtype=np.uint8)
    audit, state = [], START
    for at in range(0, len(letters), SLICE):
        edits, state = _least_path(arcs[after[at : at + SLICE], letters[at : at + SLICE]], state)
        audit.append(edits)
    return b"".join(audit), totals[::-1]


def _least_path(arcs: np.ndarray, state: int) -> tuple[bytes, int]:
    """The least letters through some places, and the state after them. ``arcs`` has
    the goal of each edit (or -1) by place and state."""
    places = len(arcs)
    goals = np.where(arcs < 0, -1, arcs + 4 * np.arange(places)[:, None, None]).reshape(-1, 5)
    exits = np.arange(4 * places, 4 * places + 4)
    # Two inserts and another edit at each place, at most.
    rounds = (3 * places).bit_length()

    letter = np.append(np.argmax(goals >= 0, axis=1) + 1, np.zeros(4, dtype=np.int64))
    pointer = np.append(goals[np.arange(len(goals)), letter[:-4] - 1], exits)
    rank = letter
    for _ in range(rounds):
        _, rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)
        pointer = pointer[pointer]

    follows = np.where(goals < 0, np.iinfo(np.int64).max, np.arange(5) * len(rank) + rank[goals])
    edit = follows.argmin(axis=1)
    pointers = [np.append(goals[np.arange(len(goals)), edit], exits)]
    for _ in range(rounds):
        pointers.append(pointers[-1][pointers[-1]])
    path = np.array([state])
    for pointer in reversed(pointers):
        path = np.stack([path, pointer[path]], axis=1).reshape(-1)
    inside = path[path < exits[0]]
    return np.frombuffer(EDITS, dtype=np.uint8)[edit[inside]].tobytes(), int(path[-1] - exits[0])


def find_edits(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``; other columns are ignored), and its cheapest repair.

    Returns per ``conv_id``: messages whose first fault is to be ``blank``, a
    ``duplicate`` of an earlier role and text, or ``truncated`` (not ended by ``.``,
    ``!`` or ``?``); neighbours with an ``illegal`` order of roles; and the ``cost``
    and ``audit`` of the repair. A null id is a conversation of its own, and an empty
    table has none. An audit has a letter for each message and is one value, so a
    conversation can't have more messages than a value can have characters."""
    found = _letters(turns)
    names = ["blank", "duplicate", "truncated", "illegal", "cost"]
    fields = [found.schema["conv_id"], *StructType.fromDDL(", ".join(f"{n} long" for n in names)), *StructType.fromDDL("audit string")]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            text = "".join(f"{x}{chr(65 + END)}" for x in batch.column(1).to_pylist()).encode()
            letters = np.frombuffer(text, dtype=np.uint8) - np.uint8(65)
            audits, costs = least_edits(letters)
            stops = np.flatnonzero(letters == END)
            starts = np.append(0, stops[:-1] + 1)
            fault, kind = letters & 3, letters >> 2
            legal = np.zeros((5, 5), dtype=bool)
            legal[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True
            legal[4] = legal[:, 4] = True
            marks = [(fault == f) & (letters != END) for f in (BLANK, DUPLICATE, TRUNCATED)]
            marks.append(np.append(~legal[kind[:-1], kind[1:]], False))
            counts = [pa.array(np.add.reduceat(m, starts, dtype=np.int64)) for m in marks]
            audit = pa.array(audits.decode().split("\n")[:-1], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(costs), audit], ["conv_id", *names, "audit"])

    return found.mapInArrow(repair, StructType(fields))


def apply_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired messages: ``conv_id``, ``place`` (from 0), ``role`` and ``text``.

    Each conversation's rows come in order within one partition. They pass through
    one by one, so that memory doesn't depend on their number."""
    rows = _messages(turns).withColumn("audit", F.lit(None).cast("string"))
    audits = edits.select("conv_id", "audit")
    both = rows.withColumn("is_message", F.lit(True)).unionByName(audits.withColumn("is_message", F.lit(False)), True)
    first, *others = _order(both)
    both = both.repartition("conv_id").sortWithinPartitions(first, "is_message", *others).select("conv_id", "audit", "role", "text")
    schema = StructType([both.schema["conv_id"], *StructType.fromDDL("place long, role string, text string")])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, state = "", 0, 0, START
        for batch in batches:
            out: list[tuple[int, int, str, str]] = []

            def add(row: int, role: str | None, text: str) -> None:
                nonlocal place, state
                system = role is not None and role[:1] == "s"
                due = "assistant" if state == AFTER_USER else "user"
                state = AFTER_SYSTEM if system else DUE[state]
                out.append((row, place, due if role is None else role, text))
                place += 1

            for row, (new, role, text) in enumerate(zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)))):
                if new is not None:
                    audit, at, place, state = new, 0, 0, START
                else:
                    if audit[at] != "D":
                        add(row, role if audit[at] == "K" else None, text)
                    at += 1
                while audit[at : at + 1] == "I":
                    add(row, None, "")
                    at += 1
            if out:
                ids, places, roles, texts = zip(*out)
                ids = batch.column(0).take(pa.array(ids))
                yield pa.RecordBatch.from_arrays([ids, pa.array(places), pa.array(roles), pa.array(texts)], schema.names)

    return both.mapInArrow(repair, schema)


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's lines ``role:text``, from the rows of
    :func:`apply_edits`. Hashing goes along with the rows, in the same tasks."""
    schema = StructType([repaired.schema["conv_id"], *StructType.fromDDL("sha256 string")])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            ended = []
            ids, places, roles, texts = batch.columns
            for row, (place, role, text) in enumerate(zip(places.to_pylist(), roles.to_pylist(), texts.to_pylist())):
                if place == 0:
                    if state is not None:
                        ended.append((current, state.hexdigest()))
                    current, state = ids[row].as_py(), hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield _digests(ended, ids.type)
        if state is not None:
            yield _digests([(current, state.hexdigest())], ids.type)

    def _digests(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], id_type), pa.array([r[1] for r in rows], pa.string())], schema.names)

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, schema)


def turn_gaps(turns: DataFrame) -> DataFrame:
    """How many turn numbers are missing between the first and last of each
    conversation; 0 where all are null."""
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return turns.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
