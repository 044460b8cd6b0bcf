"""Repair the structure of damaged conversations at the least cost.

A sound conversation is empty, or an optional system message followed by pairs of
a user's and an assistant's message. Messages may be kept, given another role, deleted
or inserted. Every way to edit a stretch of messages is a derivation in a weighted
hypergraph: an item says how a stretch leads from one state of the dialogue to
another, and two items of neighbouring stretches derive one of both. Items leave the
agenda in the order of (cost, edits), which never falls along a derivation, so the
first time an item is taken its lightest derivation is known.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.chat import numbered_messages
from marketlens.llm.storage import stored

#: What each edit costs; a message that breaks off costs more if it isn't deleted.
REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
#: State of a dialogue: nothing said, or who spoke last. A role leads from state to state.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {("s", EMPTY): SYSTEM, ("u", EMPTY): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
SOUND = (EMPTY, ASSISTANT)
WHITE_SPACE = " \t\n\x0b\f\r"

#: Ways through a stretch from one state: the state reached, the cost, and the edits' initials.
Ways = list[tuple[int, int, str]]
PATHS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "cost": pa.int64(), "edits": pa.string()}))
STRETCH = pa.struct({"first": pa.string(), "last": pa.string(), "illegal": pa.int64(), "paths": PATHS})
STRETCH_SQL = "struct<first:string,last:string,illegal:bigint,paths:array<struct<start:int,end:int,cost:bigint,edits:string>>>"


class Repair(NamedTuple):
    """``summary`` has a row per conversation, ``turns`` one per message given or inserted."""
    summary: DataFrame
    turns: DataFrame


def _insertions(state: int) -> Ways:
    return [(NEXT[role, state], INSERT, "I") for role in "ua" if (role, state) in NEXT]


@lru_cache(maxsize=None)
def _message_ways(initial: str, fault: str) -> list[Ways]:
    """Edits of one message from each state; blank and repeated messages (``b``, ``d``) can only go."""
    ways = [[(state, DELETE, "D")] for state in range(4)]
    if fault not in "bd":
        extra = BROKEN_OFF if fault == "t" else 0
        for (role, state), to in NEXT.items():
            if role == initial:
                ways[state].append((to, extra, "K"))
            if role in "ua":
                ways[state].append((to, extra + REROLE, "R"))
    return ways


def lightest(parts: list[list[Ways]], start: int) -> Ways:
    """The lightest way from ``start`` through all ``parts`` to every state that can be reached.

    ``parts`` are neighbouring stretches with their own lightest ways from each state. Of
    equally cheap ways the one whose edits come first in ASCII order counts.
    """
    agenda = [(0, "", 0, start)]
    final: dict[tuple[int, int], tuple[int, str]] = {}
    while agenda:
        cost, edits, done, state = heappop(agenda)
        if (done, state) in final:
            continue
        final[done, state] = cost, edits
        for to, more, own in _insertions(state):
            if (done, to) not in final:
                heappush(agenda, (cost + more, edits + own, done, to))
        if done < len(parts):
            for to, more, own in parts[done][state]:
                heappush(agenda, (cost + more, edits + own, done + 1, to))
    return [(state, *final[len(parts), state]) for state in range(4) if (len(parts), state) in final]


def _stretch(parts: list[list[Ways]], ends: list[tuple[str, str]], illegal: int) -> dict:
    """A stretch of neighbouring ``parts``, whose first and last roles' initials are ``ends``."""
    illegal += sum(a[1] + b[0] not in ("su", "ua", "au") for a, b in zip(ends, ends[1:]))
    paths = [{"start": s, "end": e, "cost": c, "edits": x} for s in range(4) for e, c, x in lightest(parts, s)]
    return {"first": ends[0][0], "last": ends[-1][1], "illegal": illegal, "paths": paths}


@lru_cache(maxsize=50_000)
def _from_messages(marks: str) -> dict:
    """The stretch of messages given by two letters each: the role's initial and the fault."""
    return _stretch([_message_ways(a, b) for a, b in zip(marks[::2], marks[1::2])], [(a, a) for a in marks[::2]], 0)


def _from_stretches(stretches: list[dict]) -> dict:
    parts = []
    for one in stretches:
        parts.append([[] for _ in range(4)])
        for p in one["paths"]:
            parts[-1][p["start"]].append((p["end"], p["cost"], p["edits"]))
    return _stretch(parts, [(s["first"], s["last"]) for s in stretches], sum(s["illegal"] for s in stretches))


def _derived(rows: DataFrame, derive, column: str) -> DataFrame:
    """``rows`` with ``column`` replaced by the stretch that ``derive`` makes of it."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([derive(x) for x in batch.column(column).to_pylist()], STRETCH)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("block"), found],
                                             names=["conv_id", "block", "stretch"])

    conv = rows.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "block", column).mapInArrow(run, f"conv_id {conv}, block long, stretch {STRETCH_SQL}")


def _in_order(by: str, value: str) -> Column:
    return F.transform(F.array_sort(F.collect_list(F.struct(by, value))), lambda x: x[value])


def _steps(repaired: DataFrame) -> DataFrame:
    """One row per edit: the message it takes (null if inserted) and its place in the result (null if deleted)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, edits in enumerate(batch.column("audit").to_pylist()):
                edit = np.frombuffer(edits.encode(), "S1")
                taken, left = edit != b"I", edit != b"D"
                number, place = np.cumsum(taken) - 1, np.cumsum(left) - 1
                # An odd number of messages begins with the system's, which is always kept.
                speaker = np.where((place - left.sum() % 2) % 2 == 0, "user", "assistant")
                for i in range(0, len(edit), 10_000):
                    own = slice(i, i + 10_000)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("conv_id").take(pa.array([at] * len(edit[own]))),
                         pa.array(number[own], mask=~taken[own]), pa.array(place[own], mask=~left[own]),
                         pa.array(edit[own].astype(str)), pa.array(speaker[own])],
                        names=["conv_id", "number", "place", "edit", "speaker"])

    conv = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "audit").mapInArrow(
        run, f"conv_id {conv}, number long, place long, edit string, speaker string")


def repair_conversations(chats: DataFrame, block: int = 256, merge: int = 16) -> Repair:
    """The cheapest edits that give every conversation a sound structure, and what they leave.

    ``chats`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Messages are taken by turn, those without one first, and by role and text where a turn is
    shared. Null roles and texts are empty; rows without ``conv_id`` are one conversation.

    ``summary`` has, per ``conv_id``: ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate`` (same role and text as an earlier message) and ``truncated`` (not ending
    in ``.``, ``!`` or ``?``) messages, each message counting for its first fault; ``illegal`` (neighbours
    whose roles don't follow each other), ``cost``, and ``audit``, the initials of the
    edits Keep, Rerole, Delete and Insert in order. ``turns`` has ``conv_id``, ``place`` in the repaired
    conversation (null if deleted), ``edit``, ``role`` and ``text``.

    Long conversations are cut into stretches of ``block`` messages, and up to ``merge`` stretches
    join at a time, so no task edits an endless one alone.
    """
    rows = chats.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(c, F.lit("")).alias(n) for c, n in (("role", "speaker"), ("text", "text"))))
    messages = stored(numbered_messages(rows), "messages")
    firsts = messages.groupBy("conv_id", "speaker", "text").agg(F.min("number").alias("new")).select(
        F.col("conv_id").alias("of_conv"), "new")
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(said == "", "b").when(F.col("new").isNull(), "d")
             .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "t").otherwise("-"))
    initial = F.substring("speaker", 1, 1)
    marked = messages.join(
        firsts, F.col("conv_id").eqNullSafe(F.col("of_conv")) & (F.col("number") == F.col("new")), "left").select(
        "conv_id", "number", fault.alias("fault"), F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"))
    marked = stored(marked.withColumn("mark", F.concat("initial", "fault")), "message-faults")

    marks = marked.groupBy("conv_id", F.floor(F.col("number") / block).alias("block")).agg(
        F.array_join(_in_order("number", "mark"), "").alias("marks"))
    stretches = stored(_derived(marks, _from_messages, "marks"), "stretches")
    while not stretches.where("block > 0").isEmpty():
        joined = stretches.groupBy("conv_id", F.floor(F.col("block") / merge).alias("part")).agg(
            _in_order("block", "stretch").alias("stretches")).withColumnRenamed("part", "block")
        stretches = stored(_derived(joined, _from_stretches, "stretches"), "stretches")

    sound = F.filter("stretch.paths", lambda p: (p["start"] == EMPTY) & p["end"].isin(*SOUND))
    best = F.array_min(F.transform(sound, lambda p: F.struct(p["cost"], p["edits"])))
    repaired = stretches.select("conv_id", F.col("stretch.illegal").alias("illegal"), best.alias("best")).select(
        "conv_id", "illegal", "best.cost", F.col("best.edits").alias("audit"))

    def per_conversation(found: DataFrame, *columns: Column) -> DataFrame:
        return found.groupBy(F.col("conv_id").alias("of_conv")).agg(*columns)

    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = per_conversation(rows, F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
    faults = per_conversation(marked, *(F.count_if(F.col("fault") == name[0]).alias(name)
                                        for name in ("blank", "duplicate", "truncated")))
    same = F.col("conv_id").eqNullSafe(F.col("of_conv"))
    summary = repaired.join(faults, same).drop("of_conv").join(gaps, same).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    given = messages.select(F.col("conv_id").alias("of_conv"), F.col("number").alias("own"), F.col("speaker").alias("role"), "text")
    role = F.when(F.col("edit").isin("R", "I"), F.col("speaker")).otherwise(F.col("role"))
    turns = _steps(repaired).join(given, same & (F.col("number") == F.col("own")), "left").select(
        "conv_id", "place", "edit", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(summary, turns)
