"""Cheapest repair of conversations whose turns are damaged or out of order.

A repaired conversation is empty or an optional system turn followed by pairs of
a user and an assistant turn. Every way to get there is a path through a lattice
of (rows read, last role written), whose arcs are edits with whole costs. The
auction algorithm finds the cheapest one: a path grows from the entry towards
the node that its prices make cheapest, and shrinks where the price of its last
node has to rise. Once it arrives, all cheapest paths consist of arcs whose cost
equals the difference of their nodes' prices; of these the one whose edits come
first in the alphabet is followed.

The lattice is settled over short stretches from the last row to the first, each
ending at the prices that the stretch behind it has reached. Prices thus never
climb along a whole conversation, and equal stretches are settled once per worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from sensorframe.llm.tables import written
from sensorframe.llm.turns import by_conversation, turn_blocks

STRETCH = 8
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# What was written last: nothing, a system, a user or an assistant turn.
STATES = range(4)
FITS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
NEXT = [2, 2, 3, 2]
COMPLETE = (0, 3)
LEGAL = {"su", "ua", "au"}
SPACE = " \t\n\x0b\x0c\r"

FIGURES = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
EDITS = pa.schema({"conv_id": pa.int64(), "block": pa.int64(), "edits": pa.string(), "rows": pa.list_(pa.int32()),
                   "roles": pa.list_(pa.string()), **dict.fromkeys(FIGURES, pa.int64())})


def arcs_of(codes: str, last: bool) -> list[list[tuple[str, int, int]]]:
    """(edit, cost, next node) from every node of a stretch; node ``4 * row + state``, the end behind all others.

    ``codes`` has two letters per row: the role's initial, and its fault. In the
    last stretch, turns may also be added behind the last row.
    """
    rows = len(codes) // 2
    arcs: list[list[tuple[str, int, int]]] = []
    for row in range(rows + 1):
        for state in STATES:
            out = [("I", INSERT, 4 * row + NEXT[state])] if row < rows or last else []
            if row < rows:
                role, fault = codes[2 * row:2 * row + 2]
                below = 4 * (row + 1)
                out.append(("D", DELETE, below + state))
                if fault in "t-":
                    extra = TRUNCATED if fault == "t" else 0
                    out.append(("R", REROLE + extra, below + NEXT[state]))
                    if role in FITS[state]:
                        out.append(("K", extra, below + FITS[state][role]))
            elif last and state in COMPLETE:
                out.append(("", 0, 4 * (rows + 1)))
            arcs.append(sorted(out))
    return arcs


@lru_cache(maxsize=20_000)
def settle(codes: str, ends: tuple[int, ...], last: bool) -> list[tuple[int, str, int]]:
    """Per entry state the cost to the end, the first of the cheapest edits and the state they lead to.

    ``ends`` are the costs from the row behind the stretch to the end of the conversation.
    """
    arcs = arcs_of(codes, last)
    bottom = len(arcs) - 4
    price = [min(ends)] * bottom + ([0] * 5 if last else list(ends))
    final = len(arcs) if last else bottom             # nodes from here on end the path
    for entry in STATES:
        path = [entry]
        while path[-1] < final:
            node = path[-1]
            least, after = min([(cost + price[to], to) for _, cost, to in arcs[node]])
            if price[node] < least:
                price[node] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(after)
    return [(price[entry], *first_edits(arcs, price, entry, final)) for entry in STATES]


def first_edits(arcs: list, price: list[int], entry: int, final: int) -> tuple[str, int]:
    """The alphabetically first edits along arcs without slack, and the state at the end."""
    edits, path, blind = [""], [entry], set()
    while path[-1] < final:
        node = path[-1]
        onward = next(((edit, to) for edit, cost, to in arcs[node]
                       if price[node] == cost + price[to] and to not in blind), None)
        if onward:
            edits.append(onward[0])
            path.append(onward[1])
        else:
            blind.add(path.pop())
            edits.pop()
    return "".join(edits), path[-1] % 4


def cheapest_edits(codes: str) -> tuple[int, list[str]]:
    """The least cost of repairing a conversation, and its edits stretch by stretch."""
    cuts = range(0, max(len(codes), 1), 2 * STRETCH)
    settled, ends, base = [], (0, 0, 0, 0), 0
    for cut in reversed(cuts):
        found = settle(codes[cut:cut + 2 * STRETCH], ends, not settled)
        settled.append(found)
        least = min(cost for cost, _, _ in found)
        ends, base = tuple(cost - least for cost, _, _ in found), base + least
    cost, state, edits = ends[0] + base, 0, []
    for found in reversed(settled):
        _, letters, state = found[state]
        edits.append(letters)
    return cost, edits


def faults(role: Column, text: Column, again: Column) -> Column:
    """Two letters per row: the role's initial (- for other roles), and b blank, d duplicate, t truncated or -."""
    bare = F.rtrim(text, F.lit(SPACE))
    initial = F.substring(role, 1, 1)
    return F.concat(
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-"),
        F.when(F.coalesce(F.length(bare), F.lit(0)) == 0, "b").when(again, "d")
        .when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "t").otherwise("-"))


def _mended(blocks: list[dict]) -> Iterator[dict]:
    """The blocks of one conversation with its figures, their edits and what becomes of their rows."""
    codes = "".join(b["codes"] for b in blocks)
    cost, stretches = cheapest_edits(codes)
    edits, roles = "".join(stretches), codes[::2]
    numbered = [b for b in blocks if b["low"] is not None]
    figures = {
        "gaps": (max(b["high"] for b in numbered) - min(b["low"] for b in numbered) + 1
                 - sum(b["distinct"] for b in numbered)) if numbered else 0,
        **{name: codes[1::2].count(name[0]) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in LEGAL for a, b in zip(roles, roles[1:])), "cost": cost}
    at, before = 0, ""
    for block in blocks:
        first, row, rows, names = at, 0, [], []
        size = len(block["codes"]) // 2
        while at < len(edits) and (row < size or block is blocks[-1]):
            edit = edits[at]
            at += 1
            row += edit != "I"
            if edit != "D":
                before = block["codes"][2 * row - 2] if edit == "K" else "a" if before == "u" else "u"
                rows.append(0 if edit == "I" else row)
                names.append("" if edit == "K" else {"u": "user", "a": "assistant"}[before])
        yield {"conv_id": block["conv_id"], "block": block["block"], "edits": edits[first:at], "rows": rows,
               "roles": names, **figures}


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations with the fewest and cheapest edits that bring their turns in order.

    ``conversations`` has conv_id, turn, role and text; further columns are left
    out. Each row's first fault counts: blank (nothing but white space, or null),
    duplicate (role and text were there before) or truncated (doesn't end in
    ``.``, ``!`` or ``?``). Keeping a row is free, giving it the role user or
    assistant costs 3, deleting it 4, adding an empty user or assistant turn 3;
    blank rows and duplicates must go, and a truncated row that stays costs 3.

    Returns one row per block of a conversation (see :func:`turn_blocks`):
    conv_id, block, ``edits`` (letters K, R, D and I in order), ``turns`` (array
    of role and text, as repaired) and, the same in all its blocks, the figures
    gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbours
    in an order that a sound conversation lacks) and cost. Of equally cheap
    repairs the one whose edits come first in the alphabet is taken. Roles other
    than system, user and assistant can't be kept; a null role is one of them.
    An empty table gives an empty result.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = conversations.select("conv_id", "turn", "role", "text").withColumn("again", F.row_number().over(same) > 1)
    rows = rows.withColumn("code", faults(F.col("role"), F.col("text"), F.col("again")))
    blocks = written(turn_blocks(rows, "again", "code"), "conversations")
    numbers = F.filter(F.col("turns")["turn"], lambda t: t.isNotNull())
    narrow = by_conversation(blocks, F.array_join(F.col("turns")["code"], "").alias("codes"),
                             F.array_min(numbers).cast("long").alias("low"), F.array_max(numbers).cast("long").alias("high"),
                             F.size(F.array_distinct(numbers)).alias("distinct"))
    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = (row for batch in batches for row in batch.to_pylist())
        mended = (row for _, own in groupby(read, lambda row: row["conv_id"]) for row in _mended(list(own)))
        while rows := list(islice(mended, 1_000)):
            yield pa.RecordBatch.from_pylist(rows, EDITS)

    schema = "conv_id long, block long, edits string, rows array<int>, roles array<string>, " + ", ".join(
        f"{name} long" for name in FIGURES)
    edits = narrow.withColumn("conv_id", F.col("conv_id").cast("long")).mapInArrow(mend, schema)
    joined = blocks.withColumnsRenamed({"conv_id": "c", "block": "b"}).join(
        edits, F.col("c").eqNullSafe(F.col("conv_id")) & F.col("b").eqNullSafe(F.col("block")))
    role = lambda at, row: F.when(F.get("roles", at) != "", F.get("roles", at)).otherwise(F.get("turns", row - 1)["role"])
    text = lambda row: F.when(row > 0, F.get("turns", row - 1)["text"]).otherwise("")
    turns = F.transform("rows", lambda row, at: F.struct(role(at, row).alias("role"), text(row).alias("text")))
    return joined.select("conv_id", "block", "edits", turns.alias("turns"), *FIGURES)

