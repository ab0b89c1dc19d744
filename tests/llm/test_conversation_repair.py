import hashlib
import itertools
import random
from collections import defaultdict
from functools import cache

from leadflow.llm.conversation_repair import BLOCK, cheapest_repair, repair_report, repaired_turns

FAULTS = ["", "", "", "truncated", "blank", "duplicate"]
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns):
    """The same choice by comparing (cost, letters) pairs."""

    @cache
    def best(at, last, inserts):
        found = []
        if at == len(turns) and last in ("", "a"):
            found.append((0, ""))
        if inserts < 3:
            follow = "a" if last == "u" else "u"
            cost, rest = best(at, follow, inserts + 1)
            found.append((cost + 2, "I" + rest))
        if at < len(turns):
            initial, fault = turns[at]
            cost, rest = best(at + 1, last, 0)
            found.append((cost + 3, "D" + rest))
            if fault not in ("blank", "duplicate"):
                for role in FOLLOWS[last]:
                    cost, rest = best(at + 1, role, 0)
                    cost += fault == "truncated"
                    if role == initial:
                        found.append((cost, "K" + rest))
                    if role != "s":
                        found.append((cost + 2, "R" + rest))
        return min(found, default=(10**9, ""))

    return best(0, "", 0)


def test_repairs_equal_plain_choice():
    for length in range(5):
        for roles in itertools.product("suax", repeat=length):
            turns = [(role, "") for role in roles]
            assert cheapest_repair(turns) == plain_repair(turns)
    rng = random.Random(5)
    for _ in range(400):
        turns = [(rng.choice("suuaax"), rng.choice(FAULTS)) for _ in range(rng.choice([3, 9, 20, BLOCK, 150, 200]))]
        assert cheapest_repair(turns) == plain_repair(turns)


def test_long_conversation_is_linear_work():
    cost, letters = cheapest_repair([("u", ""), ("a", "")] * 50_000)
    assert cost == 0 and letters == "K" * 100_000


def rows_of(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, plan string, copy int")


def test_worked_conversations(spark):
    # Made-up chat turns.
    turns = rows_of(spark, [
        (1, 0, "system", "Be brief.", "x", 1), (1, 1, "user", "Why?", "x", 1), (1, 2, "assistant", "Because.", "x", 1),
        (2, 0, "user", "Hello.", "x", 1), (2, 3, "user", "Hello.", "x", 1), (2, 4, "assistant", "Good day", "x", 1),
        (3, None, "user", None, "x", 1), (3, None, None, "No role.", "x", 1),
        (None, 5, "assistant", "Only an answer.", "x", 1),
    ])
    found = {r.conv_id: r for r in repair_report(turns).collect()}
    assert [tuple(found[k])[1:8] for k in (1, 2, 3, None)] == [
        (0, 0, 0, 0, 0, 0, "KKK"), (2, 0, 1, 1, 1, 4, "KDK"), (0, 1, 0, 0, 1, 6, "DD"),
        (0, 0, 0, 0, 0, 2, "IK")]
    assert found[2].repaired_sha256 == hashlib.sha256(b"user:Hello.\nassistant:Good day").hexdigest()
    lines = defaultdict(list)
    for r in repaired_turns(turns).orderBy("conv_id", "turn").collect():
        assert r.turn == len(lines[r.conv_id])
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert lines[None] == ["user:", "assistant:Only an answer."]
    for key, row in found.items():
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines[key]).encode()).hexdigest()


def test_no_rows(spark):
    assert repair_report(rows_of(spark, [])).count() == 0
    assert repaired_turns(rows_of(spark, [])).count() == 0
