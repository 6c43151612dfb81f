"""Cheapest repairs against trying every edit, and reports of whole chats."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm import conversation_repair
from tidewater.llm.conversation_repair import cheapest_edits, repair, report

SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = re.compile("(s?(ua)+)?")
EMPTY = hashlib.sha256(b"").hexdigest()


def by_trying_all(turns, inserted=2):
    """Price and letters of the cheapest sound repair among all with up to two insertions."""
    found = []

    def go(i, roles, letters, price, left):
        if i == len(turns) and SOUND.fullmatch(roles):
            found.append((price, letters))
        if left:
            for role in "ua":
                go(i, roles + role, letters + "I", price + 5, left - 1)
        if i < len(turns):
            initial, fault = turns[i]
            go(i + 1, roles, letters + "D", price + 2, left)
            if fault not in "bd":
                extra = 5 * (fault == "t")
                if initial != "-":
                    go(i + 1, roles + initial, letters + "K", price + extra, left)
                for role in "ua":
                    go(i + 1, roles + role, letters + "R", price + 1 + extra, left)

    go(0, "", "", 0, inserted)
    return min(found)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suuaa-"), st.sampled_from("bdt---")).map("".join), max_size=5))
def test_edits_equal_trying_all(turns):
    assert cheapest_edits(turns) == by_trying_all(turns)[1]


@settings(max_examples=50, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suuaa-"), st.sampled_from("bdt---")).map("".join), max_size=60))
def test_stretches_do_not_change_a_repair(turns):
    whole, usual = cheapest_edits(turns), conversation_repair._STRETCH
    try:
        conversation_repair._STRETCH = 7
        assert cheapest_edits(turns) == whole
    finally:
        conversation_repair._STRETCH = usual


def test_reports_of_made_up_chats(spark):
    # Chats made up for the test: sound, empty and repeated turns, a gap, nulls, and an unknown role.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 0, "user", "Hi!"), (2, 3, "user", "Well."), (2, 4, "user", "  \n"),
        (3, None, None, None), (3, 5, "assistant", "cut off"),
        (None, 1, "moderator", "Yes."), (None, 2, "assistant", "No. \t"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS fault", "1 AS whole", "2 AS digest")
    found = {r.conv_id: tuple(r)[1:] for r in report(turns).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (2, 1, 1, 0, 3, 5, "KDRD", digest("user:Hi!", "assistant:Well.")),
        3: (0, 1, 0, 1, 1, 4, "DD", EMPTY),
        None: (0, 0, 0, 0, 1, 1, "RK", digest("user:Yes.", "assistant:No. \t")),
    }
    assert report(turns.where("turn > 9")).count() == 0


def test_a_very_long_chat_and_a_very_long_text(spark):
    turns = spark.range(20_000).selectExpr(
        "id % 3 div 2 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
        "if(id = 7, repeat('long text. ', 200000), concat(id, '.')) AS text")
    repaired = repair(turns)
    assert repaired.count() == 20_000
    left = repaired.where("edit != 'D'").groupBy("conv_id").agg({"*": "count"}).collect()
    assert all(n % 2 == 0 for _, n in left)
    for r in report(turns).collect():
        kept = repaired.where(repaired.conv_id == r.conv_id).where("edit != 'D'").orderBy("turn").collect()
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{k.role}:{k.text}" for k in kept).encode()).hexdigest()
