"""Repair conversations whose turns were lost, emptied, cut off, repeated or given the wrong role.

A repaired conversation has an optional system turn and then user and assistant by turns, with the answer
last. Each turn is kept (K), given the role that is due (R) or deleted (D), and empty turns are inserted
(I), at the least total cost. Of equally cheap repairs the one whose letters come first in ASCII counts.

Where the conversation stands is one of four states, so the cheapest repair is found by divide and conquer:
costs from the front and from the back, four numbers each, meet in the middle; the best crossing is kept
and both halves are solved in the same way. Memory is linear in the turns. A conversation may lie in the
tasks of many workers: each first reduces its part to the costs between states, the crossings at the
borders are chosen from those, and then all parts are repaired side by side.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.session import cut_lineage, stored

START, SYSTEM, USER, ASSISTANT, END = range(5)
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}
REROLE, DELETE, INSERT, KEEP_TRUNCATED = 2, 3, 2, 1
SPACE = " \t\n\v\f\r"

# What one step may do: (state before, state after) -> (cost, its letters, or their place among others).
Step = dict[tuple[int, int], tuple[int, str | int]]

#: After the last turn a question still needs its answer.
CLOSE: Step = {(START, END): (0, ""), (ASSISTANT, END): (0, ""), (USER, END): (INSERT, "I"), (SYSTEM, END): (2 * INSERT, "II")}


@lru_cache(maxsize=None)
def step(initial: str, must_go: bool, truncated: bool) -> Step:
    """All that may be done with one turn, and before it, between each two states."""
    found: Step = {}

    def offer(before: int, after: int, cost: int, letters: str) -> None:
        found[before, after] = min(found.get((before, after), (cost, letters)), (cost, letters))

    for before in (START, SYSTEM, USER, ASSISTANT):
        state = before
        for inserted in range(3):
            cost, letters, due = INSERT * inserted, "I" * inserted, DUE[state]
            offer(before, state, cost + DELETE, letters + "D")
            if not must_go:
                cost += KEEP_TRUNCATED * truncated
                offer(before, due, cost + REROLE, letters + "R")
                if initial == ROLES[due][0]:
                    offer(before, due, cost, letters + "K")
                if initial == "s" and state == START:
                    offer(before, SYSTEM, cost, letters + "K")
            state = due
    return found


def reach(steps: list[Step], start: int) -> dict[int, tuple[int, int]]:
    """The least cost to get from ``start`` to each state, and where the letters of that way rank in ASCII.

    All ways take the same turns and end with one, so none's letters begin another's: ranks stay as they are.
    """
    now = {start: (0, 0)}
    for one in steps:
        best: dict[int, tuple] = {}
        for (before, after), (cost, letters) in one.items():
            if before in now:
                way = (now[before][0] + cost, now[before][1], letters)
                if after not in best or way < best[after]:
                    best[after] = way
        order = sorted(best, key=lambda state: best[state][1:])
        now = {state: (best[state][0], rank) for rank, state in enumerate(order)}
    return now


def remaining(steps: list[Step], end: int) -> dict[int, int]:
    """The least cost to get from each state to ``end``."""
    left = {end: 0}
    for one in reversed(steps):
        nearer: dict[int, int] = {}
        for (before, after), (cost, _) in one.items():
            if after in left:
                nearer[before] = min(nearer.get(before, cost + left[after]), cost + left[after])
        left = nearer
    return left


def crossings(steps: list[Step], start: int, end: int) -> list[int]:
    """The state after each step of the cheapest way, the ASCII-least of equal ones."""
    if len(steps) < 2:
        return [end] * len(steps)
    half = len(steps) // 2
    behind, ahead = reach(steps[:half], start), remaining(steps[half:], end)
    middle = min((cost + ahead[state], rank, state) for state, (cost, rank) in behind.items() if state in ahead)[-1]
    return crossings(steps[:half], start, middle) + crossings(steps[half:], middle, end)


def fault(text: str, seen: bool) -> str | None:
    """The first fault of a turn: blank, duplicate or truncated."""
    rest = text.strip(SPACE)
    return "blank" if not rest else "duplicate" if seen else None if rest[-1] in ".!?" else "truncated"


def in_order(turns: DataFrame) -> DataFrame:
    """Distinct turns in order, with how often each stands there and whether it was said before.

    Tasks hold ranges of that order. Equal turns are counted before they move, so none is too frequent.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    key = ["conv_id", "turn", "role", "text"]
    counted = stored(turns.select("conv_id", F.col("turn").cast("long"), text("role"), text("text"))
                     .groupBy(*key).agg(F.count("*").alias("copies")), "turns")
    # Only what is said in several turns is looked up. A null turn comes first.
    again = (counted.groupBy("conv_id", "role", "text").agg(F.count("*").alias("times"), F.min(F.struct("turn")).alias("first"))
             .where("times > 1").select(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("text").alias("t"), "first"))
    seen = F.coalesce(F.struct("turn") > F.col("first"), F.lit(False))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("text") == F.col("t"))
    return cut_lineage(counted.join(again, same, "left").select(*key, "copies", seen.alias("seen"))
                       .repartitionByRange(*key).sortWithinPartitions(*key))


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[tuple]]]:
    """The conversations of one task, each with its turns here: turn, role, text, fault, per copy."""
    current, held, some = None, [], False
    for batch in batches:
        for conv_id, turn, role, text, copies, seen in zip(*(c.to_pylist() for c in batch.columns)):
            if some and conv_id != current:
                yield current, held
                held = []
            current, some = conv_id, True
            held.append((turn, role, text, fault(text, seen)))
            if copies > 1:
                held += [(turn, role, text, fault(text, True))] * (copies - 1)
    if some:
        yield current, held


def steps_of(held: list[tuple]) -> list[Step]:
    return [step(role[:1], found in ("blank", "duplicate"), found == "truncated") for _, role, _, found in held]


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair ``turns`` (conv_id, turn, role, text); returns the repaired turns and a report.

    Repaired turns: conv_id, part and nth (their order), role, text. The report has one row per
    conversation: conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate and
    truncated turns, illegal (neighbours whose roles may not follow each other), cost and audit (the letters).
    Turns go by number, null first, equal numbers by role and text. Blank and repeated turns are always
    deleted. A null role or text counts as empty; a null conv_id is a conversation of its own.
    """
    ordered = in_order(turns)
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first and the last conversation of a task, which may go on in others."""
        first = last = None
        for found in parts(batches):
            first, last = first or found, found
        for conv_id, held in [first, last][first is last:] if first else []:
            steps = steps_of(held)
            costs = [[s, t, *way] for s in range(END) for t, way in reach(steps, s).items()]
            yield pa.RecordBatch.from_pydict({
                "conv_id": pa.array([conv_id], batch_type), "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "costs": [json.dumps(costs)], "role": [held[-1][1][:1]], "turn": pa.array([held[-1][0]], pa.int64())})

    batch_type = pa.int64() if id_type == "bigint" else pa.int32() if id_type == "int" else pa.string()
    shared = defaultdict(list)  # two rows per task at most
    for row in ordered.mapInArrow(borders, f"conv_id {id_type}, part int, costs string, role string, turn long").collect():
        shared[row["conv_id"]].append(row)
    places = {}
    for conv_id, rows in shared.items():
        rows.sort(key=lambda row: row["part"])
        costs = [{(s, t): (cost, rank) for s, t, cost, rank in json.loads(row["costs"])} for row in rows]
        states = [START, *crossings([*costs, CLOSE], START, END)]
        for i, row in enumerate(rows):
            before = (rows[i - 1]["role"], rows[i - 1]["turn"]) if i else None
            places[row["part"], conv_id] = states[i], states[i + 1] if i + 1 < len(rows) else END, before

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for conv_id, held in parts(batches):
            state, end, before = places.get((part, conv_id), (START, END, None))
            steps = steps_of(held) + [CLOSE] * (end == END)
            counts, out, audit, cost = defaultdict(int), [], [], 0
            for one, after, source in zip(steps, crossings(steps, state, end), [*held, None]):
                price, letters = one[state, after]
                cost += price
                audit.append(letters)
                for letter in letters:
                    if letter == "K":
                        state = after
                        out.append(source[1:3])
                    elif letter != "D":
                        state = DUE[state]
                        out.append((ROLES[state], source[2] if letter == "R" else ""))
                state = after
            numbers = []
            for turn, role, _, found in held:
                counts[found] += 1
                if before:
                    counts["illegal"] += before[0] + role[:1] not in LEGAL
                if turn is not None and (not before or turn != before[1]):
                    numbers.append(turn)
                before = role[:1], turn
            report = {"audit": "".join(audit), "cost": cost, "turns": len(numbers), "least": min(numbers, default=None),
                      "most": max(numbers, default=None), **{k: counts[k] for k in ("blank", "duplicate", "truncated", "illegal")}}
            rows = [{"nth": i, "role": role, "text": text} for i, (role, text) in enumerate(out)] + [report]
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "part": part, **row} for row in rows], schema=schema)

    schema = pa.schema([("conv_id", batch_type), ("part", pa.int32()), ("nth", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                        ("audit", pa.string()), *((k, pa.int64()) for k in (
                            "cost", "turns", "least", "most", "blank", "duplicate", "truncated", "illegal"))])
    mended = stored(ordered.mapInArrow(mend, f"conv_id {id_type}, part int, nth long, role string, text string, audit string, "
                                       "cost long, turns long, least long, most long, blank long, duplicate long, "
                                       "truncated long, illegal long"), "mended-turns")
    total = lambda name: F.sum(name).alias(name)
    pieces = F.array_sort(F.collect_list(F.struct("part", "audit")))  # one per task
    report = (mended.where("nth is null").groupBy("conv_id").agg(
        F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"), total("blank"), total("duplicate"),
        total("truncated"), total("illegal"), total("cost"), F.array_join(F.transform(pieces, lambda x: x["audit"]), "").alias("audit")))
    return mended.where("nth is not null").select("conv_id", "part", "nth", "role", "text"), report


def digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each repaired conversation, ``role:text`` joined by line feeds: conv_id, sha256.

    A digest takes its bytes in order, so one task reads a conversation from end to end, turn by turn.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            ids, found = [], []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if running is not None and conv_id == current:
                    running.update(b"\n")
                else:
                    if running is not None:
                        ids.append(current)
                        found.append(running.hexdigest())
                    current, running = conv_id, hashlib.sha256()
                running.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(found, pa.string())],
                                             names=["conv_id", "sha256"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field(0).type), pa.array([running.hexdigest()])],
                                             names=["conv_id", "sha256"])

    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "part", "nth").select("conv_id", "role", "text")
            .mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string"))
