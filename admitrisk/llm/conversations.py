"""Repairs conversations whose turns are blank, repeated, cut off or out of order, with the cheapest edits.

A good conversation is empty, or an optional system turn and then user and assistant in
turn, the assistant last.  Each turn may be kept (``K``), given the other role (``R``) or
deleted (``D``), and empty turns may be inserted (``I``).  One whole number stands for a
series of edits: its high digits are the cost, and under them each edit has a digit of its
own, the first edit highest, with zeros behind the last.  The smaller of two numbers is so the
cheaper series, and of equally cheap ones the first by letter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLANK = " \t\n\v\f\r"
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
CUT_OFF = 5
# The digits of edits, in the order of their letters; 0 is left for the end.
EDITS = "DIKR"
BITS = 3
# Who speaks next, by who spoke last (the empty text is the start).
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
FAULTS = ("blank", "duplicate", "truncated")
REPAIRED = """gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string,
    repaired array<struct<role: string, text: string>>"""


def faults(turns: Iterable[tuple[str | None, str | None]]) -> list[str]:
    """The first fault of each (role, text), or the empty text: nothing written, said before, no sign at the end."""
    seen, found = set(), []
    for turn in turns:
        written = (turn[1] or "").strip(BLANK)
        found.append("blank" if not written else "duplicate" if turn in seen else
                     "truncated" if written[-1] not in ".!?" else "")
        seen.add(turn)
    return found


@lru_cache(maxsize=4096)
def cheapest_edits(speakers: str, found: str) -> tuple[int, str]:
    """The least cost of a good conversation, and the letters of its edits.

    ``speakers`` has the first letter of each turn's role, ``found`` that of its fault, or
    a blank.  Turns are taken from the last to the first, with the best series that follows each
    possible last speaker.
    """
    # No more than two turns are inserted for five deletions, beside those that end the conversation.
    width = BITS * (len(speakers) + 2 * len(speakers) // 5 + 6)

    def then(edit: str, best: int, extra: int = 0) -> int:
        """The number of ``best`` with one more edit in front of it."""
        cost, edits = best >> width, best & (1 << width) - 1
        digit = EDITS.index(edit) + 1 << width - BITS
        return cost + COSTS[edit] + extra << width | digit | edits >> BITS

    def inserted(best: dict[str, int]) -> dict[str, int]:
        """``best`` where turns may be inserted first."""
        one = {last: min(best[last], then("I", best[NEXT[last]])) if NEXT[last] in best else best[last] for last in best}
        return {last: min(one[last], then("I", one[NEXT[last]])) for last in one}

    # A conversation may end at its start or after the assistant.
    user = then("I", 0)
    best = {"": 0, "s": then("I", user), "u": user, "a": 0}
    for speaker, fault in zip(reversed(speakers), reversed(found)):
        extra, after = CUT_OFF * (fault == "t"), {}
        for last, following in NEXT.items():
            choices = [then("D", best[last])]
            if fault not in ("b", "d"):
                choices.append(then("R", best[following], extra))
                if speaker == following or (speaker, last) == ("s", ""):
                    choices.append(then("K", best[speaker], extra))
            after[last] = min(choices)
        best = inserted(after)
    digits = [best[""] >> at & (1 << BITS) - 1 for at in range(width - BITS, -1, -BITS)]
    return best[""] >> width, "".join(EDITS[d - 1] for d in digits if d)


def apply_edits(turns: list[tuple[str | None, str | None]], edits: str) -> list[dict[str, str | None]]:
    """The turns that are left, with their roles."""
    rest, last, kept = iter(turns), "", []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit != "D":
            role = role if edit == "K" else ROLES[NEXT[last]]
            last = role[0]
            kept.append({"role": role, "text": text})
    return kept


def _repair(rows: list[tuple]) -> dict:
    numbers = {turn for _, turn, _, _ in rows if turn is not None}
    turns = [(role, text) for *_, role, text in rows]
    found, speakers = faults(turns), "".join((role or " ")[0] for role, _ in turns)
    cost, audit = cheapest_edits(speakers, "".join(fault[:1] or " " for fault in found))
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{fault: found.count(fault) for fault in FAULTS},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(speakers, speakers[1:])),
            "cost": cost, "audit": audit, "repaired": apply_edits(turns, audit)}


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: its gaps and faults, the cheapest edits with their cost, and the repaired turns.

    Turns are taken by number, those without one first; turns of equal number by role and text, so that
    the order of the rows does not matter.  A null text is blank and a null role is nobody's.  Rows
    without a ``conv_id`` make one conversation.  Other columns are left out.
    Rows are streamed in order, one conversation in memory at a time.
    """
    key = conversations.schema["conv_id"].dataType.simpleString()
    out = StructType.fromDDL(f"conv_id {key}, {REPAIRED}")
    arrow = to_arrow_schema(out)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        repaired = ({"conv_id": conv} | _repair(list(turns)) for conv, turns in groupby(rows, itemgetter(0)))
        for some in batched(repaired, 256):
            yield pa.RecordBatch.from_pylist(list(some), arrow)

    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    return (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions(*order).mapInArrow(repair, out))
