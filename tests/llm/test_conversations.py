"""Conversation repair next to a search through all series of edits, on made-up turns."""

import random
from itertools import product

import pytest

from admitrisk.llm.conversations import NEXT, apply_edits, cheapest_edits, faults, repair_conversations

COST = {"K": 0, "R": 1, "D": 2, "I": 5}


def every_series(speakers, found, last=""):
    """All edits that give a good conversation, with their cost; at most two insertions in a row."""
    def walk(at, last, inserted):
        if at == len(speakers) and last in ("", "a"):
            yield 0, ""
        if inserted < 2:
            yield from ((c + 5, "I" + e) for c, e in walk(at, NEXT[last], inserted + 1))
        if at == len(speakers):
            return
        yield from ((c + 2, "D" + e) for c, e in walk(at + 1, last, 0))
        if found[at] in "bd":
            return
        extra = 5 if found[at] == "t" else 0
        yield from ((c + 1 + extra, "R" + e) for c, e in walk(at + 1, NEXT[last], 0))
        if speakers[at] == NEXT[last] or (speakers[at] == "s" and not last):
            yield from ((c + extra, "K" + e) for c, e in walk(at + 1, speakers[at], 0))
    return walk(0, last, 0)


@pytest.mark.parametrize("length", range(3))
def test_edits_are_the_cheapest_and_first_by_letter(length):
    for speakers in map("".join, product("sua ", repeat=length)):
        for found in map("".join, product(" tb", repeat=length)):
            assert cheapest_edits(speakers, found) == min(every_series(speakers, found)), (speakers, found)


def test_edits_of_longer_conversations():
    draw = random.Random(3)
    for _ in range(40):
        speakers, found = "".join(draw.choices("suuaa ", k=5)), "".join(draw.choices("   tbd", k=5))
        assert cheapest_edits(speakers, found) == min(every_series(speakers, found)), (speakers, found)


def test_long_conversations_keep_every_letter():
    assert cheapest_edits("ua" * 3000, " " * 6000) == (0, "K" * 6000)
    assert cheapest_edits("u" * 999, "b" * 999) == (1998, "D" * 999)


def test_first_fault_counts():
    # Made-up turns.
    turns = [("user", " \n"), ("user", "Why?"), ("user", "Why?"), ("assistant", "Why? "), ("user", "As"), ("user", "As"),
             (None, None), ("user", "\xa0")]
    assert faults(turns) == ["blank", "", "duplicate", "", "truncated", "duplicate", "blank", "truncated"]


def test_inserted_and_changed_turns_get_the_missing_role():
    assert apply_edits([("system", "Help."), ("tool", "Go."), ("user", "x")], "KRID") == [
        {"role": "system", "text": "Help."}, {"role": "user", "text": "Go."}, {"role": "assistant", "text": ""}]


def test_repair_of_odd_rows(spark):
    # Made-up conversations: null ids, turns, roles and texts, repeated rows, and a clashing column.
    rows = [(1, 0, "user", "Hi.", 0), (1, 3, "assistant", "Yes.", 0), (1, 3, "assistant", "Yes.", 0), (2, None, "user", "Go!", 0),
            (2, 5, "assistant", None, 0), (None, 1, None, "What?", 0), (3, 0, "assistant", "Long " * 50_000 + ".", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit int")
    got = {r["conv_id"]: r for r in repair_conversations(table).collect()}
    assert set(got) == {1, 2, 3, None}
    assert got[1][1:8] == (2, 0, 1, 0, 1, 2, "KKD") and len(got[1]["repaired"]) == 2
    # Deleting both turns costs less than an answer that is missing.
    assert got[2][1:8] == (0, 1, 0, 0, 0, 4, "DD") and got[2]["repaired"] == []
    assert got[None]["audit"] == "D" and got[3]["audit"] == "D"
    assert repair_conversations(table.limit(0)).count() == 0
