"""Finds faults in conversations and repairs them with the cheapest edits.

A repaired conversation is empty, or an optional system message followed by
pairs of a user's and an assistant's message. Messages can be kept, given
another role, deleted, or inserted. A dynamic program over the four states of
that pattern finds the cheapest edits.

Each conversation is one sorted stream, last message first. The program's costs
are carried from one Arrow batch to the next, and one byte a message remembers
the best edit in each state. When the first message has come, the edits are
read off in reading order. Messages and bytes of a very long conversation wait
in a temporary file, so no conversation has to fit in memory.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATED_COST = 3
#: Bytes of messages that wait in memory, and messages of one piece.
HELD_BYTES = 32 << 20
PIECE_ROWS = 10_000

# states of the repaired messages so far: none, a system message, a user's message last, an assistant's last
_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_NEXT = (2, 2, 3, 2)
_ROLES = {2: "user", 3: "assistant"}
_LETTERS = "DIKR"
#: What it costs to end in each state: nothing is missing, a pair, an assistant's message, nothing.
_AT_END = (0, 6, 3, 0)

EDITS = ("conv_id long, step long, edit string, role string, text string, turn long, old_role string, fault string, "
         "cost long")


def faults(conversations: DataFrame) -> DataFrame:
    """``conversations`` with ``fault`` and ``copy``, one task's rows holding whole conversations.

    ``fault`` is the first that holds: ``blank`` (a null text or white space
    only), ``duplicate`` (role and text came before in the conversation),
    ``truncated`` (the last character other than white space doesn't end a
    sentence), or null. ``copy`` numbers equal messages by turn, from 1.
    """
    ending = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    rows = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").withColumn("copy", copy)
    return rows.withColumn("fault", F.when(ending == "", "blank").when(F.col("copy") > 1, "duplicate")
                           .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated"))


@lru_cache(maxsize=10_000)
def best_edits(later: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int, int]:
    """Costs from before a message, given those from after it; both relative to the first state's.

    Returns the relative costs, what to add to them, and a byte with the best edit's
    letter for each state, two bits each. Of equally cheap edits, the first in the alphabet counts.
    """
    more, options = TRUNCATED_COST * (fault == "truncated"), []
    for state in range(4):
        found = {"D": COSTS["D"] + later[state]}
        if fault not in ("blank", "duplicate"):
            if (state, initial) in _KEPT:
                found["K"] = more + later[_KEPT[state, initial]]
            found["R"] = COSTS["R"] + more + later[_NEXT[state]]
        options.append(found)
    without = [min(x.values()) for x in options]
    # after one inserted message a second never pays, except from the start, which goes on to a user's
    turned = {2: min(without[2], COSTS["I"] + without[3]), 3: min(without[3], COSTS["I"] + without[2])}
    for state, found in enumerate(options):
        found["I"] = COSTS["I"] + turned[_NEXT[state]]
    costs, byte = [min(x.values()) for x in options], 0
    for state, found in enumerate(options):
        byte |= _LETTERS.index(min(x for x in found if found[x] == costs[state])) << 2 * state
    return tuple(x - costs[0] for x in costs), costs[0], byte


class _Waiting:
    """Pieces of one conversation, given back in the reverse order; in a file once they are large."""

    def __init__(self) -> None:
        self.file, self.starts = tempfile.SpooledTemporaryFile(max_size=HELD_BYTES), []

    def add(self, piece: tuple) -> None:
        self.starts.append(self.file.tell())
        pickle.dump(piece, self.file, pickle.HIGHEST_PROTOCOL)

    def reversed(self) -> Iterator[tuple]:
        for start in reversed(self.starts):
            self.file.seek(start)
            yield pickle.load(self.file)
        self.file.close()


class _Repair:
    """The state of one conversation while its messages come, last first."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.costs, self.rows, self.best, self.size = conv_id, _AT_END, [], bytearray(), 0
        self.waiting: _Waiting | None = None

    def add(self, role: str | None, text: str | None, turn: int | None, fault: str | None) -> None:
        initial = (role or "")[:1]
        self.costs, _, byte = best_edits(self.costs, initial if initial in ("s", "u", "a") else "", fault)
        self.best.append(byte)
        self.rows.append((role, text, turn, fault))
        self.size += len(text or "")
        if len(self.rows) >= PIECE_ROWS or self.size > HELD_BYTES // 4:
            self.waiting = self.waiting or _Waiting()
            self.waiting.add((self.rows, self.best))
            self.rows, self.best, self.size = [], bytearray(), 0

    def edits(self) -> Iterator[tuple]:
        """The rows of ``EDITS``, in reading order."""
        state, step = 0, 0
        for rows, best in self._pieces():
            for (role, text, turn, fault), byte in zip(reversed(rows), reversed(best), strict=True):
                letter = "I"
                while letter == "I":
                    letter, step = _LETTERS[byte >> 2 * state & 3], step + 1
                    if letter == "I":
                        state = _NEXT[state]
                        yield self.conv_id, step, letter, _ROLES[state], "", None, None, None, COSTS[letter]
                cost, new = COSTS[letter], role
                if letter == "K":
                    state = _KEPT[state, role[:1]]
                elif letter == "R":
                    state = _NEXT[state]
                    new = _ROLES[state]
                if letter != "D" and fault == "truncated":
                    cost += TRUNCATED_COST
                yield self.conv_id, step, letter, new, text, turn, role, fault, cost
        while _AT_END[state]:
            state, step = _NEXT[state], step + 1
            yield self.conv_id, step, "I", _ROLES[state], "", None, None, None, COSTS["I"]

    def _pieces(self) -> Iterator[tuple]:
        yield self.rows, self.best
        if self.waiting:
            yield from self.waiting.reversed()


def _framed(rows: Iterator[tuple], names: list[str]) -> Iterator[pd.DataFrame]:
    """``rows`` in frames of limited size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, str))
        if len(held) >= PIECE_ROWS or size > HELD_BYTES:
            yield pd.DataFrame(held, columns=names, dtype=object)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=names, dtype=object)


def _rows(frame: pd.DataFrame) -> Iterator[tuple]:
    """Rows of ``frame`` with None for what is missing; ids and turns, which come as text, as numbers."""
    columns = {c: frame[c].astype(object).where(frame[c].notna(), None) for c in frame}
    for c in ("conv_id", "turn"):
        columns[c] = [None if x is None else int(x) for x in columns[c]]
    return zip(*columns.values(), strict=True)


def _streamed(ordered: DataFrame, *columns: str) -> DataFrame:
    """``columns`` for Python. Whole numbers go as text, since pandas has no column of them with nulls."""
    return ordered.select(*[F.col(c).cast("string").alias(c) if c in ("conv_id", "turn") else c for c in columns])


def _repaired(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def edits() -> Iterator[tuple]:
        now = None
        for frame in frames:
            for conv_id, turn, role, text, fault in _rows(frame):
                if now is None or conv_id != now.conv_id:
                    if now is not None:
                        yield from now.edits()
                    now = _Repair(conv_id)
                now.add(role, text, turn, fault)
        if now is not None:
            yield from now.edits()
    return _framed(edits(), [x.split()[0] for x in EDITS.split(", ")])


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation, one row each, in reading order.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    read. Messages are taken by turn, null turns first; those of one turn by
    role, then text. A role counts by its first letter. ``edit`` is K (kept), R
    (now ``role``, before ``old_role``), D (deleted) or I (inserted, with an
    empty text), so the rows other than D are the repaired conversation. All
    rows of a conversation follow each other in one partition, by ``step`` from
    1. Blank and duplicate messages are always deleted. Each edit has its
    ``cost``; of equally cheap repairs, the one whose letters come first in the
    alphabet is chosen.
    """
    order = [F.desc_nulls_last("turn"), F.desc_nulls_last("role"), F.desc_nulls_last("text"), F.desc("copy")]
    ordered = faults(conversations).sortWithinPartitions("conv_id", *order)
    return _streamed(ordered, "conv_id", "turn", "role", "text", "fault").mapInPandas(_repaired, EDITS)


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


class _Report:
    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.faults, self.cost, self.illegal, self.letters = conv_id, {}, 0, 0, bytearray()
        self.first = self.last = self.before = None
        self.turns, self.digest, self.started = 0, hashlib.sha256(), False

    def add(self, edit: str, role: str | None, text: str | None, turn: int | None, old_role: str | None,
            fault: str | None, cost: int) -> None:
        self.letters += edit.encode()
        self.cost += cost
        self.faults[fault] = self.faults.get(fault, 0) + 1
        if edit != "D":
            self.digest.update(f"{chr(10) if self.started else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.started = True
        if edit == "I":
            return
        initial = (old_role or " ")[:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        if turn is not None and turn != self.last:
            self.turns, self.last = self.turns + 1, turn
            self.first = turn if self.first is None else self.first

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *(self.faults.get(x, 0) for x in ("blank", "duplicate", "truncated")), self.illegal,
                self.cost, self.letters.decode(), self.digest.hexdigest())


def _reported(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def reports() -> Iterator[tuple]:
        now = None
        for frame in frames:
            for conv_id, *edit in _rows(frame):
                if now is None or conv_id != now.conv_id:
                    if now is not None:
                        yield now.row()
                    now = _Report(conv_id)
                now.add(*edit)
        if now is not None:
            yield now.row()
    return _framed(reports(), [x.split()[0] for x in REPORT.split(", ")])


def repair_reports(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """One row for each distinct ``conv_id`` of ``ids``: the faults of its messages, its repair's cost and result.

    ``gaps`` counts the turns missing between the first and the last, ``illegal``
    the neighbours whose roles don't follow each other in the pattern. ``audit``
    has the edits' letters in order, ``repaired_sha256`` the digest of the
    repaired messages as ``role:text``, one a line. A conversation without
    messages has zeros, an empty audit and the digest of nothing.
    """
    edits = _streamed(repaired_conversations(conversations),
                      "conv_id", "edit", "role", "text", "turn", "old_role", "fault", "cost")
    found = edits.mapInPandas(_reported, REPORT)
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    listed = ids.select("conv_id").distinct().withColumnRenamed("conv_id", "_id")
    columns: list[Column] = [F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in found.columns[1:]]
    return listed.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(F.col("_id").alias("conv_id"), *columns)
