"""Repair of damaged conversations with as few and as cheap edits as possible.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns by turns, ending with the assistant. Faulty rows are found first;
then a search picks the cheapest edits that make the roles sound again: keep (K),
delete (D), change the role (R) or insert an empty turn (I).

The search is iterative-deepening A*: a depth-first search that tries edits in
the order of their letters under a bound on the cost, and starts again with the
next larger bound that can help. What failed is remembered with the least cost it
would need, so no state is searched twice for nothing. The first way found is the
cheapest, and of equally cheap ones the one that comes first in the alphabet.

The search sees one byte for each row, so that texts stay out of it. They meet the
edits afterwards, sorted, as a stream: neither step holds the texts of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.near_duplicates import by_key

#: Where a conversation stands: before its first turn, or after a turn of that role.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Faults of a row; the last two leave only deletion.
TRUNCATED, DUPLICATE, BLANK = 1, 2, 3
DELETE, INSERT, REROLE, LEFT_TRUNCATED = 4, 3, 3, 3
#: Conversations of up to WHOLE rows are searched at once, longer ones in pieces.
WHOLE, PIECE = 512, 64


def following(state: int) -> int:
    """The role that an inserted or changed turn takes."""
    return ASSISTANT if state == USER else USER


def _at_least(row: int) -> int:
    """What a row costs whatever stands around it."""
    role, fault = row % 4, row // 4
    if fault >= DUPLICATE:
        return DELETE
    return min(DELETE, LEFT_TRUNCATED * (fault == TRUNCATED) + REROLE * (role == START))


def _steps(rows: bytes, i: int, state: int, more: bool) -> Iterator[tuple[str, int, int, int]]:
    """(edit, cost, next row, next state) in the order of the letters."""
    then = following(state)
    if i < len(rows):
        yield "D", DELETE, i + 1, state
    if i < len(rows) or more:
        yield "I", INSERT, i, then
    if i < len(rows) and rows[i] // 4 < DUPLICATE:
        role, left = rows[i] % 4, LEFT_TRUNCATED * (rows[i] // 4 == TRUNCATED)
        if role == then or role == SYSTEM and state == START:
            yield "K", left, i + 1, role
        if role != then:
            yield "R", REROLE + left, i + 1, then


def search(rows: bytes, start: int, goals: tuple[int, ...], more: bool, least: dict) -> tuple[int, str]:
    """The cheapest edits that lead from ``start`` to one of ``goals``: (cost, edits).

    ``least`` holds what each (row, state) is known to cost at least until the goals;
    searches for the same rows and goals can share it. ``more`` allows turns to be
    inserted after the last row.
    """
    rest = np.append(np.cumsum([_at_least(r) for r in reversed(rows)])[::-1], 0).tolist() if rows else [0]
    bound = least.get((0, start), rest[0])
    while True:
        path: list[str] = []
        stack = [(0, start, bound, list(_steps(rows, 0, start, more))[::-1])]
        while stack:
            i, state, left, steps = stack[-1]
            if i == len(rows) and state in goals:
                return bound, "".join(path)
            while steps:
                edit, cost, j, then = steps.pop()
                if cost + least.get((j, then), rest[j]) <= left:
                    path.append(edit)
                    stack.append((j, then, left - cost, list(_steps(rows, j, then, more))[::-1]))
                    break
            else:
                least[i, state] = min((cost + least.get((j, then), rest[j]) for _, cost, j, then in _steps(rows, i, state, more)), default=inf)
                stack.pop()
                del path[-1:]
        bound = least[0, start]


@lru_cache(maxsize=1 << 14)
def cheapest_edits(rows: bytes) -> tuple[int, str]:
    """The cheapest edits of a whole conversation: (cost, edits).

    Each row is a byte: the state after its role (START for an unknown role) and four
    times its fault. After each piece, the best way to every state is kept.
    """
    ways, size = {START: (0, "")}, PIECE if len(rows) > WHOLE else WHOLE
    for k in range(0, len(rows) - size, size):
        piece, after = rows[k:k + size], {}
        keeps_system = any(r % 4 == SYSTEM and r // 4 < DUPLICATE for r in piece)
        for goal in range(4):
            least: dict = {}
            # nothing leads back to the start, and only a system row that is kept first leads to its state
            from_there = [s for s in ways if goal in (USER, ASSISTANT, s) or goal == SYSTEM and s == START and keeps_system]
            found = [(ways[s], search(piece, s, (goal,), False, least)) for s in from_there]
            if found:
                after[goal] = min((a[0] + b[0], a[1] + b[1]) for a, b in found)
        ways = after
    last, least = rows[max(0, len(rows) - 1) // size * size:], {}
    return min((cost + c, edits + e) for s, (cost, edits) in ways.items() for c, e in [search(last, s, (START, ASSISTANT), True, least)])


def _ordered(rows: DataFrame, *first: str) -> DataFrame:
    """Whole conversations, one after another, each by turn (nulls first), then role and text."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "digest")


def _rows(conversations: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.unhex(F.sha2(text, 256)).alias("digest"))


def _last_sign(text: Column) -> Column:
    return F.right(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), F.lit(1))


def find_edits(conversations: DataFrame) -> DataFrame:
    """How to repair each conversation: (conv_id, n_rows, blank, duplicate, truncated, illegal, cost, edits).

    ``conversations`` has conv_id, turn, role and text. A row has one fault at most:
    it is blank, or its role and text stood there before, or its last sign doesn't end
    a sentence. ``illegal`` counts neighbours whose roles can't follow each other.
    Null roles and texts count as empty; rows without a conv_id are left out.
    """
    rows = _rows(conversations)
    last = _last_sign(F.col("text"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    narrow = rows.select("conv_id", "turn", "role", "digest", (last == "").alias("blank"), last.isin(".", "!", "?").alias("ended"))
    fault = F.when(F.col("blank"), BLANK).when(F.col("again"), DUPLICATE).when(F.col("ended"), 0).otherwise(TRUNCATED)
    state = F.lit(START)
    for initial, value in INITIALS.items():
        state = F.when(F.left("role", F.lit(1)) == initial, value).otherwise(state)
    coded = narrow.withColumn("again", again).select("conv_id", "turn", "role", "digest", (state + 4 * fault).cast("tinyint").alias("code"))
    legal = np.zeros((4, 4), bool)
    legal[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in by_key(batches, ["conv_id"]):
            ids, codes, found = table.column("conv_id").to_numpy(), table.column("code").to_numpy().astype(np.uint8), []
            for a, b in zip(bounds[:-1], bounds[1:]):
                own = codes[a:b]
                faults = np.bincount(own // 4, minlength=4)
                found.append((ids[a], b - a, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED],
                              np.count_nonzero(~legal[own[:-1] % 4, own[1:] % 4]), *cheapest_edits(own.tobytes())))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=names)

    names = ["conv_id", "n_rows", "blank", "duplicate", "truncated", "illegal", "cost", "edits"]
    return _ordered(coded).select("conv_id", "code").mapInArrow(run, ", ".join(f"{c} long" for c in names[:-1]) + ", edits string")


def apply_edits(conversations: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, place, edit, role, text), whole and in order within a partition.

    ``place`` counts from 0. Deleted rows are gone; conversations of which nothing
    stays have no rows.
    """
    rows = _rows(conversations).select("*", F.lit(1).alias("kind"), F.lit("").alias("edits"))
    plans = edits.select("conv_id", F.lit(None).cast("long").alias("turn"), *(F.lit("").alias(c) for c in ("role", "text")),
                         F.lit(b"").alias("digest"), F.lit(0).alias("kind"), "edits")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, todo, at, place, state, out = None, "", 0, 0, START, []

        def put(edit: str, role: str, text: str) -> None:
            nonlocal place, state
            if edit != "K":
                state = following(state)
                role = ROLES[state]
            else:
                state = INITIALS[role[0]]
            out.append((conv, place, edit, role, text))
            place += 1

        def inserted() -> None:
            nonlocal at
            while todo[at:at + 1] == "I":
                put("I", "", "")
                at += 1

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if not row[1]:
                    inserted()  # what follows the last row of the conversation before
                    conv, todo, at, place, state = row[0], row[4], 0, 0, START
                    continue
                inserted()
                if todo[at] != "D":
                    put(todo[at], row[2], row[3])
                at += 1
            yield _batch(out)
            out.clear()
        inserted()
        yield _batch(out)

    def _batch(out: list) -> pa.RecordBatch:
        columns = zip(*out) if out else [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()))],
                                          names=["conv_id", "place", "edit", "role", "text"])

    both = _ordered(plans.unionByName(rows), "kind").select("conv_id", "kind", "role", "text", "edits")
    return both.mapInArrow(run, "conv_id long, place long, edit string, role string, text string")


def text_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of ``role:text`` of all turns, joined by newlines; takes what ``apply_edits`` gives."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            found = []
            for i, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if digest:
                        found.append((conv, digest.hexdigest()))
                    conv, digest = i, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conv]), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(run, "conv_id long, sha256 string")
