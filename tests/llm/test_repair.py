"""Conversation repair against a search over all edits."""

import random
from functools import lru_cache

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import queries, repair

EXPECTED, STATE = {"": "u", "s": "u", "u": "a", "a": "u"}, "sua"
AUDIT = str.maketrans("UAua", "IIRR")


def plain_repair(codes):
    """The cheapest edits, ASCII-least, by trying every edit at every turn."""

    @lru_cache(None)
    def best(i, last, inserted):
        ways = [(0, "")] if i == len(codes) and last in ("", "a") else []
        if inserted < 2:
            ways.append((5, "I", i, EXPECTED[last], inserted + 1))
        if i < len(codes):
            code, cut = codes[i], 5 * codes[i].isupper()
            ways.append((2, "D", i + 1, last, 0))
            if code not in repair.MUST_GO:
                ways.append((1 + cut, "R", i + 1, EXPECTED[last], 0))
                if code.lower() == EXPECTED[last] or (code.lower() == "s" and not last):
                    ways.append((cut, "K", i + 1, code.lower(), 0))
        done = [way for way in ways if len(way) == 2]
        for cost, edit, *rest in (way for way in ways if len(way) > 2):
            if (tail := best(*rest)) is not None:
                done.append((cost + tail[0], edit + tail[1]))
        return min(done, default=None)

    return best(0, "", 0)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="suaxSUAX0123", min_size=1, max_size=14))
def test_edits_are_the_cheapest_and_first_in_order(codes):
    turns = list(repair.cheapest_edits(codes))
    assert len(turns) == len(codes)
    assert (sum(cost for _, cost in turns), "".join(edits for edits, _ in turns).translate(AUDIT)) == plain_repair(codes)


def test_long_conversations_keep_few_checkpoints():
    codes = "".join(random.Random(8).choices("suaxUA0", k=200_000))
    repair.costs_before.cache_clear()
    roles = ""
    for code, (edits, _) in zip(codes, repair.cheapest_edits(codes)):
        roles += edits.lower().replace("d", "").replace("k", code.lower())
    assert set(roles.removeprefix("s")[::2]) == {"u"} and set(roles.removeprefix("s")[1::2]) == {"a"} and roles[-1] == "a"
    assert repair.costs_before.cache_info().currsize < 1_000


def test_conversations_are_judged_and_repaired(spark):
    # Made-up turns, some of them damaged on purpose.
    rows = [
        (1, 0, "user", "Hello?"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "And"),
        (2, None, None, None), (2, 3, "assistant", "An answer."), (None, 1, "user", "Hi."), (None, 2, "assistant", " \t\n"),
        *[(3, turn, ("user", "assistant")[turn % 2], f"Turn {turn}.") for turn in range(3_000)],
    ]
    frame = spark.createDataFrame([(*row, "clash") for row in rows], "conv_id long, turn long, role string, text string, repair string")
    got = {row.conv_id: row for row in queries.repaired_conversations(frame).collect()}
    assert (got[1].gaps, got[1].duplicate, got[1].truncated, got[1].illegal, got[1].audit, got[1].cost) == (2, 1, 1, 1, "KKDD", 4)
    assert (got[2].blank, got[2].audit, got[2].cost) == (1, "DD", 4)
    assert (got[None].blank, got[None].audit) == (1, "DD")
    assert (got[3].cost, got[3].audit) == (0, "K" * 3_000)
    turns = repair.repaired_turns(repair.repair_turns(frame.where("conv_id = 1"))).orderBy("place", "step")
    assert [(turn.role, turn.text) for turn in turns.collect()] == [("user", "Hello?"), ("assistant", "Yes.")]
    assert queries.repaired_conversations(frame.limit(0)).count() == 0
