"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
The cheapest edits that make a conversation sound are found from its end to its start: for every place, the
cost of the rest from each of four states (start, after a system, a user or an assistant turn). Only a few such
cost vectors exist once their least entry is taken off, so the step over every possible block of ``BLOCK``
turns is worked out once, in a table. Conversations are crossed block by block by lookup; then each
block, with the costs behind it known, is expanded from its end to its start and its edits read off from the front.

Edits are letters: ``K`` keeps a turn (0), ``R`` gives it the role that is due, user or assistant (2), ``D`` deletes it
(3; blank and repeated turns must go), ``I`` inserts an empty turn of the role that is due (2). A turn that was cut
off costs 1 more unless deleted. Of equally cheap edits, those whose letters come first in ASCII order are taken.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.tables import written

BLOCK = 4
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
START = 0
_DUE = ("user", "user", "assistant", "user")  # the role due in each state
_THEN = (2, 2, 3, 2)  # the state after a turn of that role
_KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "": {}}  # the state after a turn that is kept
_INITIALS = tuple(_KEPT)
_AT_END = (0, 4, 2, 0)  # what it costs to finish from each state
# Symbols: no turn, a turn that must go, then two for each initial: whole and cut off.
NONE, GONE, SYMBOLS = 0, 1, 2 + 2 * len(_KEPT)
_LEGAL = {"su", "ua", "au"}
_PRINTED = r"[^\x20\x09-\x0D]"


def _options(after: tuple[int, ...], symbol: int, state: int) -> Iterator[tuple[int, str, int]]:
    """Cost to the end, letter and next state of every way to consume a turn."""
    yield COSTS["D"] + after[state], "D", state
    if symbol > GONE:
        initial, cut = divmod(symbol - 2, 2)
        yield COSTS["R"] + cut + after[_THEN[state]], "R", _THEN[state]
        kept = _KEPT[_INITIALS[initial]].get(state)
        if kept is not None:
            yield cut + after[kept], "K", kept


def _before(after: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """Costs to the end before a turn, from those after it."""
    if symbol == NONE:
        return after
    costs = [min(_options(after, symbol, state))[0] for state in range(4)]
    for _ in range(3):  # inserted turns lead round at most three states
        costs = [min(cost, COSTS["I"] + costs[_THEN[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


class _Tables:
    """All cost vectors, and the steps from one to another over one turn and over a block of turns."""

    def __init__(self):
        self.vectors, numbers, steps, added = [_AT_END], {_AT_END: 0}, [], []
        for vector in self.vectors:  # grows until no new vector turns up
            for symbol in range(SYMBOLS):
                costs = _before(vector, symbol)
                least = min(costs)
                found = tuple(cost - least for cost in costs)
                if found not in numbers:
                    numbers[found] = len(self.vectors)
                    self.vectors.append(found)
                steps.append(numbers[found])
                added.append(least)
        self.step = np.array(steps).reshape(-1, SYMBOLS)
        self.added = np.array(added).reshape(-1, SYMBOLS)
        self.block, self.block_added = self.step, self.added
        for _ in range(BLOCK - 1):  # one more turn in front
            front = self.step[self.block].transpose(0, 2, 1).reshape(len(self.step), -1)
            more = self.added[self.block].transpose(0, 2, 1).reshape(len(self.step), -1)
            self.block, self.block_added = front, more + np.tile(self.block_added, SYMBOLS)
        self.places = SYMBOLS ** np.arange(BLOCK)[::-1]

    @functools.cache
    def moves(self, after: int, symbol: int, state: int) -> tuple[str, int]:
        """The letters that consume a turn, insertions before it included, and the state they lead to."""
        letters, costs = "", _before(self.vectors[after], symbol)
        while True:
            ways = [(letter, then) for cost, letter, then in _options(self.vectors[after], symbol, state) if cost == costs[state]]
            if COSTS["I"] + costs[_THEN[state]] == costs[state]:
                ways.append(("I", _THEN[state]))
            letter, state = min(ways)
            letters += letter
            if letter != "I":
                return letters, state


@functools.cache
def tables() -> _Tables:
    return _Tables()


def cheapest_edits(symbols: np.ndarray) -> Iterator[str]:
    """The letters for each turn in order, insertions before it included, then those after the last turn."""
    table = tables()
    blocks = np.concatenate([np.full(-len(symbols) % BLOCK, NONE), symbols]).reshape(-1, BLOCK).astype(np.int64)
    behind, vector = [], 0
    for code in (blocks @ table.places)[::-1]:
        behind.append(vector)
        vector = table.block[vector, code]
    state = START
    for block, vector in zip(blocks.tolist(), reversed(behind), strict=True):
        inner = [int(vector)]
        for symbol in block[:0:-1]:
            inner.append(int(table.step[inner[-1], symbol]))
        for symbol, after in zip(block, reversed(inner), strict=True):
            if symbol != NONE:
                letters, state = table.moves(after, symbol, state)
                yield letters
    yield "I" * (_AT_END[state] // COSTS["I"])


def _in_order(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole conversations from sorted frames, several at a time."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        ids = frame["conv_id"].to_numpy()
        last = int(np.searchsorted(ids, ids[-1]))  # the last conversation may go on in the next frame
        if held and (last or held[0]["conv_id"].iloc[0] != ids[0]):
            first = int(np.searchsorted(ids, held[0]["conv_id"].iloc[0], side="right"))
            yield pd.concat([*held, frame[:first]])
            held, frame, last = [], frame[first:], last - first
        if last > 0:
            yield frame[:last]
        held.append(frame[max(0, last):])
    if held:
        yield pd.concat(held)


def _steps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits of the turns in ``frames``, which hold no texts."""
    for frame in _in_order(frames):
        again = frame.duplicated(["conv_id", "content"]).to_numpy() & ~frame["blank"].to_numpy()
        gone = again | frame["blank"].to_numpy()
        initial = frame["initial"].map({one: place for place, one in enumerate(_INITIALS)}).to_numpy()
        symbols = np.where(gone, GONE, 2 + 2 * initial + frame["cut"].to_numpy())
        fault = np.select([frame["blank"], again, frame["cut"]], ["blank", "duplicate", "truncated"], None)
        ids, rows = frame["conv_id"].to_numpy(), frame["row"].to_numpy()
        begins = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])).tolist()
        out: list[tuple] = []
        for begin, end in zip(begins, [*begins[1:], len(ids)], strict=True):
            state, place = START, 0
            for turn, letters in enumerate(cheapest_edits(symbols[begin:end]), begin):
                for letter in letters:
                    row = None if letter == "I" else int(rows[turn])
                    out.append((ids[begin], place, row, letter, _DUE[state] if letter in "IR" else None, None if row is None else fault[turn]))
                    if letter == "K":
                        state = _KEPT[frame["initial"].iat[turn]][state]
                    elif letter != "D":
                        state = _THEN[state]
                    place += 1
        yield pd.DataFrame(out, columns=["conv_id", "place", "row", "edit", "new_role", "fault"]).astype({"row": "Int64"})


def repair(turns: DataFrame) -> DataFrame:
    """The edits that make each conversation of ``turns(conv_id, turn, role, text)`` sound, one per row.

    ``conv_id``, ``place`` (from 0), ``edit``, ``fault`` (``blank``, ``duplicate``, ``truncated`` or null), the given ``turn``
    and ``given_role``, and the repaired ``role`` and ``text``, null for deleted turns.

    Turns are taken by ``turn``, null first, those of equal ``turn`` as they come in the table. A null role or text
    counts as one space; a turn without printed characters is blank, one with the role and text of an earlier
    turn is a duplicate, one that doesn't end in ``.``, ``!`` or ``?`` is truncated. Rows without ``conv_id`` take no part,
    other columns are ignored, an empty table gives no rows. What a worker holds of a conversation is some 100 bytes a turn, never its texts.
    """
    filled = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = written(filled.withColumn("row", F.monotonically_increasing_id()), "turns")
    initial = F.substring("role", 1, 1)
    marks = rows.select(
        "conv_id", "turn", "row", F.when(initial.isin("s", "u", "a"), initial).otherwise("").alias("initial"),
        F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")).alias("content"),
        (~F.col("text").rlike(_PRINTED)).alias("blank"), (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"))
    ordered = marks.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "row")
    steps = ordered.drop("turn").mapInPandas(_steps, "conv_id long, place long, row long, edit string, new_role string, fault string")
    there = F.col("edit") != "D"
    return steps.join(rows.drop("conv_id").withColumnRenamed("role", "given_role"), "row", "left").select(
        "conv_id", "place", "edit", "fault", "turn", "given_role",
        F.when(there, F.coalesce("new_role", "given_role")).alias("role"), F.when(there, F.coalesce("text", F.lit(""))).alias("text"))


class _Report:
    """Figures of one conversation, added up edit by edit."""

    def __init__(self):
        self.turns, self.first, self.last = 0, None, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.before, self.cost = 0, None, 0
        self.letters, self.repaired, self.separator = [], hashlib.sha256(), b""

    def add(self, edit: str, fault: str | None, turn: int | None, given: str | None, role: str | None, text: str | None) -> None:
        self.letters.append(edit)
        self.cost += COSTS[edit] + (fault == "truncated" and edit != "D")
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            self.illegal += self.before is not None and self.before + given[:1] not in _LEGAL
            self.before = given[:1]
            if turn is not None and turn != self.last:
                self.turns, self.first, self.last = self.turns + 1, turn if self.first is None else self.first, turn
        if edit != "D":
            self.repaired.update(self.separator + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            self.separator = b"\n"

    def row(self, conv_id: int) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.repaired.hexdigest())


_REPORT = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation of ``conversations(conv_id)`` and what its repair costs.

    ``gaps`` in the turn numbers, ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` neighbours by the initials of
    their roles, ``cost`` and letters (``audit``) of the cheapest edits, and ``repaired_sha256`` of the repaired turns as
    ``role:text`` lines. A conversation without turns has zeros, no letters and the digest of nothing.
    """
    def report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, current = None, None
        for frame in frames:
            done = []
            for one in frame.itertuples(index=False):
                if current is None or one.conv_id != conv_id:
                    if current:
                        done.append(current.row(conv_id))
                    conv_id, current = one.conv_id, _Report()
                turn = int(one.turn) if isinstance(one.turn, str) else None
                current.add(one.edit, one.fault, turn, one.given_role, one.role, one.text)
            yield pd.DataFrame(done, columns=_REPORT)
        if current:
            yield pd.DataFrame([current.row(conv_id)], columns=_REPORT)

    ordered = repair(turns).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    ordered = ordered.withColumn("turn", F.col("turn").cast("string"))  # pandas would round large numbers beside nulls
    kinds = ["string" if name in ("audit", "repaired_sha256") else "long" for name in _REPORT]
    found = ordered.mapInPandas(report, ", ".join(map(" ".join, zip(_REPORT, kinds, strict=True))))
    nothing = {name: 0 for name in _REPORT[1:-2]} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return conversations.select("conv_id").dropna().distinct().join(found, "conv_id", "left").fillna(nothing)
