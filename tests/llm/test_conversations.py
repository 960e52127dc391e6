"""Repaired conversations against an exhaustive search. All messages are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from exilio.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, fault string"
TEXTS = ["Yes.", "No!", "Why?\n", "cut off", "", " \t", None, "a b.c", "fine. "]


def cheapest(rows):
    """``(cost, audit, repaired)`` by uniform-cost search over ``(role, text, fault)`` rows."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    full, heap = {"u": "user", "a": "assistant"}, [(0, "", 0, "", ())]
    while heap:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, out
        for new in follow[last].replace("s", ""):
            heapq.heappush(heap, (cost + 3, audit + "I", i, new, (*out, f"{full[new]}:")))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, out))
            if fault in ("blank", "duplicate"):
                continue
            more = 3 * (fault == "truncated")
            if role and role[0] in follow[last]:
                heapq.heappush(heap, (cost + more, audit + "K", i + 1, role[0], (*out, f"{role}:{text}")))
            for new in follow[last].replace("s", ""):
                heapq.heappush(heap, (cost + 3 + more, audit + "R", i + 1, new, (*out, f"{full[new]}:{text}")))


def expected(rows):
    """The report on one conversation's ``(turn, role, text)`` rows."""
    rows = sorted(rows, key=lambda r: tuple((v is not None, v if v is not None else 0) for v in r))
    seen, judged = set(), []
    for _, role, text in rows:
        left = (text or "").strip(" \t\n\v\f\r")
        fault = "blank" if not left else "duplicate" if (role, text) in seen else "truncated" if left[-1] not in ".!?" else None
        seen.add((role, text))
        judged.append((role, text, fault))
    cost, audit, out = cheapest(judged)
    turns = {t for t, *_ in rows if t is not None}
    initials = [(r or " ")[0] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(sum(f == x for *_, f in judged) for x in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_up(seed=4, n=150):
    rng = random.Random(seed)
    talks = {}
    for c in range(n):
        rows = [(rng.choice([None, i, i + rng.randint(0, 3)]) if rng.random() < 0.3 else i,
                 rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(TEXTS))
                for i in range(rng.randint(1, 7))]
        talks[c] = rows + rows[:1] * (c % 5 == 0)
    talks[2**60 + 1] = [(2**60 + 3, "user", "Hi."), (2**60 + 5, "assistant", "Hi.")]
    return talks


@pytest.mark.parametrize("piece_rows", [2, 10_000])
def test_reports_match_an_exhaustive_search(spark, monkeypatch, piece_rows):
    monkeypatch.setattr(conversations, "PIECE_ROWS", piece_rows)
    talks = made_up()
    frame = spark.createDataFrame([(c, *r, "x", "y") for c, rows in talks.items() for r in rows], SCHEMA).repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = {r[0]: tuple(r)[1:] for r in conversations.repair_reports(frame, frame).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {c: expected(rows) for c, rows in talks.items()}


def test_pieces_of_a_long_conversation_wait_in_a_file(monkeypatch):
    monkeypatch.setattr(conversations, "PIECE_ROWS", 3)
    monkeypatch.setattr(conversations, "HELD_BYTES", 100)
    talk = conversations._Repair(1)
    for i in reversed(range(50)):
        talk.add("user" if i % 2 == 0 else "assistant", f"Message {i}.", i, None)
    assert talk.waiting.file._rolled
    edits = list(talk.edits())
    assert [(e[1], e[2], e[5]) for e in edits] == [(i + 1, "K", i) for i in range(50)]


def test_conversations_without_messages_or_ids(spark):
    frame = spark.createDataFrame([(None, 1, "user", "Hi.", "", ""), (None, 2, "assistant", "Hi.", "", "")], SCHEMA)
    ids = spark.createDataFrame([(None,), (5,), (5,)], "conv_id long")
    found = {r.conv_id: r for r in conversations.repair_reports(frame, ids).collect()}
    assert found[None].audit == "KK"
    assert tuple(found[5]) == (5, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert conversations.repair_reports(frame.where("false"), ids.where("false")).count() == 0


def test_edits_are_the_repaired_conversation(spark):
    rows = [(1, 1, "assistant", "Hello."), (1, 2, "assistant", "How are you?"), (1, 3, "user", ""), (1, 4, "user", "Fine.")]
    edits = conversations.repaired_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(e.edit, e.role, e.text, e.cost) for e in edits.collect()] == [
        ("R", "user", "Hello.", 3), ("K", "assistant", "How are you?", 0), ("D", "user", "", 4), ("K", "user", "Fine.", 0),
        ("I", "assistant", "", 3)]
