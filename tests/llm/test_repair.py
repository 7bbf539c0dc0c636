"""Conversation repair against a search over all edits."""

from __future__ import annotations

import heapq
import random
import re

from sensorframe.llm.repair import cheapest_edits, repair_conversations
from sensorframe.llm.turns import turn_blocks

COLUMNS = "conv_id long, turn long, role string, text string, note string"


def best_by_search(codes: str) -> tuple[int, str]:
    """Dijkstra over (cost, edits so far, rows read, roles written), without any knowledge of the lattice."""
    rows = [codes[i:i + 2] for i in range(0, len(codes), 2)]
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        state = (at, roles[-1:])
        if state in seen:
            continue
        seen.add(state)
        steps = [("I", 3, at, r) for r in "ua"]
        if at < len(rows):
            role, fault = rows[at]
            steps.append(("D", 4, at + 1, ""))
            if fault in "t-":
                more = 3 if fault == "t" else 0
                steps += [("K", more, at + 1, role)] + [("R", 3 + more, at + 1, r) for r in "ua"]
        for edit, price, after, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + price, edits + edit, after, roles + role))
    raise AssertionError("no repair")


def test_edits_are_the_first_of_the_cheapest():
    rng = random.Random(3)
    for size in [0, 1, 2, 3, 5, 8, 13, 40, 90] * 40:
        codes = "".join(rng.choice("suuuaaa-") + rng.choice("bdt----") for _ in range(size))
        cost, edits = cheapest_edits(codes)
        assert (cost, "".join(edits)) == best_by_search(codes), codes


def rows_of(result) -> dict:
    found: dict = {}
    for row in result.orderBy("conv_id", "block").collect():
        figures = [row[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        edits, turns = found.get(row.conv_id, ("", [], None))[:2]
        found[row.conv_id] = (edits + row.edits, turns + [tuple(t) for t in row.turns], figures)
    return found


def test_repairs_made_up_conversations(spark):
    """The turns are made up; some are damaged on purpose."""
    rows = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hi!", "x"), (1, 2, "assistant", "Hello.", "x"),
        (2, 0, "user", "Who?", None), (2, 1, "user", "Who?", None), (2, 4, "assistant", "cut off", None),
        (3, None, None, "no role.", None), (3, None, "user", None, None),
        (4, 7, "assistant", "So what?", None), (4, 7, "assistant", "So what?", None),
    ]
    found = rows_of(repair_conversations(spark.createDataFrame(rows, COLUMNS)))
    assert found[1] == ("KKK", [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello.")], [0, 0, 0, 0, 0, 0])
    assert found[2] == ("KDK", [("user", "Who?"), ("assistant", "cut off")], [2, 0, 1, 1, 1, 7])
    assert found[3] == ("DD", [], [0, 1, 0, 0, 1, 8])
    assert found[4] == ("IKD", [("user", ""), ("assistant", "So what?")], [0, 0, 1, 0, 1, 7])


def test_empty_table_gives_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], COLUMNS)).count() == 0


def test_long_conversations_are_repaired_across_blocks(spark, monkeypatch):
    """A made-up conversation gives the same repair in one block and in many."""
    rng = random.Random(5)
    rows = [(9, t, rng.choice(["user", "assistant", "system"]), rng.choice(["a.", "b", "", f"{t}?"]), None) for t in range(300)]
    table = spark.createDataFrame(rows, COLUMNS)
    whole = rows_of(repair_conversations(table))
    monkeypatch.setattr("sensorframe.llm.repair.turn_blocks", lambda r, *c: turn_blocks(r, *c, block_turns=7))
    parts = repair_conversations(table)
    assert parts.count() == 43
    assert rows_of(parts) == whole
