"""Repair of broken conversations with the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns in alternation,
ending with the assistant, and none of its texts is blank, repeated or cut off.  Turns may be
kept, given another role, deleted, or inserted without text; each edit has a cost.  Of all
cheapest repairs, the one whose edits come first in ASCII order (Delete, Insert, Keep, Rerole)
is taken.

What a turn means for its conversation fits in one character.  The lowest costs from each state
to the end are computed backwards over these characters, and stored only at every square root
of the conversation's length.  Walking forwards, the costs of one stretch at a time are computed
again from its checkpoint, and the edits follow from them.  So a task that repairs a
conversation holds one character for each turn and never its texts, which are sorted and joined
over all tasks.

Defined results: turns are in the order of ``turn`` (missing ones first), then role, then text.
Turns without ``conv_id`` are one conversation.  A missing role or text counts as an empty one.  An
empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.ranking import ranked_all
from tallyworks.plans.storage import Workspace

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# The code of a turn is the initial of its role, or x; in upper case if its text is cut off, and as
# a digit if the turn has to go.
INITIALS, MUST_GO = "suax", "0123"
LEGAL_PAIRS = {"su", "ua", "au"}

# States: no turn yet, and after a system, user or assistant turn.  What comes next is a user's
# or an assistant's turn; only the first turn may also be the system's.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_STATE = (USER, USER, ASSISTANT, USER)
EXPECTED = "uuau"
# From a finished conversation nothing is missing, after a user's turn an answer is.
AT_END = (0, 2 * INSERT, INSERT, 0)

# Turns of one code string, and those that a task returns at a time.
BLOCK = 1 << 10
PORTION = 1 << 14
SPACE = " \t\n\v\f\r"
EDITS = "start long, turns array<struct<edits: string, cost: long, illegal: boolean>>"

Costs = tuple[int, int, int, int]


def _ways(code: str, state: int, after: Costs) -> list[tuple[int, str, int, int]]:
    """Ways to treat a turn in ``state``: total cost, edit, next state, and the edit's own cost."""
    ways = [(DELETE + after[state], "D", state, DELETE)]
    if code not in MUST_GO:
        own, target = TRUNCATED if code.isupper() else 0, NEXT_STATE[state]
        ways.append((REROLE + own + after[target], "R", target, REROLE + own))
        if code.lower() == EXPECTED[state]:
            ways.append((own + after[target], "K", target, own))
        elif code.lower() == "s" and state == START:
            ways.append((own + after[SYSTEM], "K", SYSTEM, own))
    return ways


@lru_cache(1 << 14)
def costs_before(code: str, after: Costs) -> Costs:
    """The lowest costs to the end from each state before a turn, given those after it."""
    costs = [min(_ways(code, state, after))[0] for state in range(4)]
    for _ in range(2):  # no more than two inserted turns can help
        costs = [min(costs[state], INSERT + costs[NEXT_STATE[state]]) for state in range(4)]
    return tuple(costs)


def relative(costs: Costs) -> Costs:
    """Costs less the lowest of them: few different ones occur, however long the conversation."""
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(1 << 14)
def edits_of_turn(code: str, state: int, after: Costs) -> tuple[str, int, int]:
    """The edits up to and including a turn, the state after it, and their cost."""
    costs, edits, paid, edit = costs_before(code, after), "", 0, "I"
    while edit == "I":
        target = NEXT_STATE[state]
        insert = INSERT + costs[target], "I", target, INSERT
        _, edit, target, own = min(insert, *_ways(code, state, after))
        edits += {"I": EXPECTED[state].upper(), "R": EXPECTED[state]}.get(edit, edit)
        state, paid = target, paid + own
    return edits, state, paid


def cheapest_edits(codes: str) -> Iterator[tuple[str, int]]:
    """For each turn, its edits and their cost.

    ``K`` keeps the turn, ``D`` deletes it, ``u`` and ``a`` make it the user's or the
    assistant's.  ``U`` and ``A`` insert a turn, before this one or after the last.
    """
    stretch = isqrt(len(codes)) + 1
    checkpoints, costs = {len(codes): AT_END}, AT_END
    for place in range(len(codes) - 1, -1, -1):
        costs = relative(costs_before(codes[place], costs))
        if place % stretch == 0:
            checkpoints[place] = costs
    state = START
    for first in range(0, len(codes), stretch):
        last = min(first + stretch, len(codes))
        after = [checkpoints[last]]
        for place in range(last - 1, first, -1):
            after.append(relative(costs_before(codes[place], after[-1])))
        for place in range(first, last):
            edits, state, cost = edits_of_turn(codes[place], state, after.pop())
            while place == len(codes) - 1 and state not in (START, ASSISTANT):
                edits, state, cost = edits + EXPECTED[state].upper(), NEXT_STATE[state], cost + INSERT
            yield edits, cost


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    starts, turns, size = [], [], 0
    for batch in batches:
        for blocks in batch.blocks:
            edits, before = cheapest_edits("".join(block["codes"] for block in blocks)), ""
            for block in blocks:
                told = []
                for code in block["codes"]:
                    initial = INITIALS[MUST_GO.index(code)] if code in MUST_GO else code.lower()
                    turn, cost = next(edits)
                    told.append({"edits": turn, "cost": cost, "illegal": bool(before) and before + initial not in LEGAL_PAIRS})
                    before = initial
                starts.append(block["start"])
                turns.append(told)
                size += len(told)
                if size >= PORTION:
                    yield pd.DataFrame({"start": starts, "turns": turns})
                    starts, turns, size = [], [], 0
    yield pd.DataFrame({"start": pd.Series(starts, dtype="int64"), "turns": turns})


def _fault(text: Column, seen_before: Column) -> Column:
    """The first fault of a turn, or NULL."""
    trimmed = F.trim(text, F.lit(SPACE))
    return (
        F.when(trimmed == "", F.lit("blank"))
        .when(seen_before, F.lit("duplicate"))
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), F.lit("truncated"))
    )


def repair_turns(conversations: DataFrame) -> DataFrame:
    """``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) with what to do with each turn.

    The struct column ``repair`` holds the turn's ``place`` in the order of all turns, its
    ``fault`` (``blank``, ``duplicate``, ``truncated`` or NULL), whether its role can't follow the
    one before (``illegal``), its ``edits`` (see :func:`cheapest_edits`) and their ``cost``.
    """
    tables = Workspace(conversations.sparkSession, "repair")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = conversations.select(
        F.struct("*").alias("row"), F.col("conv_id").alias("conv"), F.col("turn").alias("at"), role.alias("who"), text.alias("said")
    )
    placed = ranked_all(rows, [F.asc(column) for column in ("conv", "at", "who", "said")])
    earlier = F.row_number().over(Window.partitionBy("conv", "who", "said").orderBy("rank")) > 1
    initial = F.when(F.left("who", F.lit(1)).isin(*INITIALS[:3]), F.left("who", F.lit(1))).otherwise(F.lit("x"))
    code = (
        F.when(F.col("fault") == "truncated", F.upper("initial"))
        .when(F.col("fault").isNotNull(), F.translate("initial", INITIALS, MUST_GO))
        .otherwise(F.col("initial"))
    )
    judged = placed.withColumns({"fault": _fault(F.col("said"), earlier), "initial": initial}).withColumn("code", code)
    judged = tables.keep(judged.select("conv", "rank", "row", "fault", "code"), "turns")

    in_order = F.transform(F.array_sort(F.collect_list(F.struct("rank", "code"))), lambda turn: turn["code"])
    blocks = judged.groupBy("conv", F.floor(F.col("rank") / BLOCK).alias("block")).agg(
        F.min("rank").alias("start"), F.array_join(in_order, "").alias("codes")
    )
    whole = blocks.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("start", "codes"))).alias("blocks"))
    edits = whole.select("blocks").mapInPandas(_repair, EDITS).select("start", F.posexplode("turns").alias("offset", "turn"))
    edits = edits.select((F.col("start") + F.col("offset")).alias("rank"), "turn.*")
    told = F.struct(F.col("rank").alias("place"), "fault", "illegal", "edits", "cost").alias("repair")
    kept = [F.col("row")[column].alias(column) for column in conversations.columns if column != "repair"]
    return judged.join(edits, "rank").select(*kept, told)


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """The sound conversations that follow from :func:`repair_turns`: ``conv_id, place, step, role, text``.

    ``place`` and ``step`` order the turns of a conversation.  Inserted turns have an empty text.
    """
    steps = repaired.select(
        "conv_id", "repair.place", "role", "text", F.posexplode(F.split("repair.edits", "")).alias("step", "edit")
    ).where("edit NOT IN ('', 'D')")
    new_role = F.when(F.lower("edit") == "u", F.lit("user")).when(F.lower("edit") == "a", F.lit("assistant")).otherwise(F.col("role"))
    text = F.when(F.col("edit").isin("U", "A"), F.lit("")).otherwise(F.coalesce("text", F.lit("")))
    return steps.select("conv_id", "place", "step", new_role.alias("role"), text.alias("text"))
