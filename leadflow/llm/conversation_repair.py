"""Repair the turn structure of conversations at least cost.

A conversation is well formed if its roles read ``(system)? (user assistant)+`` or nothing at
all.  Turns are kept, given another role or deleted, and empty turns are inserted; every edit
has a cost.  Among the cheapest repairs the one whose edit letters (D, I, K, R) sort first wins.

Both rules are decided by comparing plain integers.  The value of a partial repair has its cost
in the high digits; below them stand its edit letters, one digit each, aligned to the left and
filled with zeros at the end.  The smaller integer is the cheaper repair, or the one that sorts
first, so the shortest path through the graph of (turn, role pattern state) needs no other rule.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from leadflow.llm.common import map_rows
from leadflow.session import materialize

WHITE_SPACE = " \t\n\x0b\f\r"
LETTERS = "-DIKR"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
DIGIT_BITS = 3
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1

#: Role pattern states: nothing yet, after system, after user, after assistant.
STATES = range(4)
COMPLETE = (0, 3)
#: Where an inserted turn, or one that gets another role, leads, and the role it takes.
NEXT = (2, 2, 3, 2)
NEXT_ROLE = ("user", "user", "assistant", "user")
#: Where a kept turn leads, by the first letter of its role.
STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
LEGAL_PAIRS = ("su", "ua", "au")

#: Turns per integer.  Longer conversations continue in another one, which keeps the work linear.
BLOCK = 64
WIDTH = DIGIT_BITS * (3 * BLOCK + 3)
TOP = WIDTH - DIGIT_BITS
LOW = (1 << WIDTH) - 1

Turn = tuple[str, str]


def prepend(letter: int, cost: int, value: int) -> int:
    """The value of a repair that starts with one more edit."""
    return ((value >> WIDTH) + cost << WIDTH) | letter << TOP | (value & LOW) >> DIGIT_BITS


def with_inserts(values: list[int]) -> list[int]:
    """Allow turns to be inserted first; more than two in a row never pay."""
    once = [min(values[q], prepend(INSERT, INSERT_COST, values[NEXT[q]])) for q in STATES]
    return [min(values[q], prepend(INSERT, INSERT_COST, once[NEXT[q]])) for q in STATES]


def before_turn(turn: Turn, after: list[int]) -> list[int]:
    """Least value from each state on, given those after the turn (first letter of its role, fault)."""
    initial, fault = turn
    values = [prepend(DELETE, DELETE_COST, after[q]) for q in STATES]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for q in STATES:
            values[q] = min(values[q], prepend(REROLE, REROLE_COST + extra, after[NEXT[q]]))
            kept = STEPS.get(initial, {}).get(q)
            if kept is not None:
                values[q] = min(values[q], prepend(KEEP, extra, after[kept]))
    return with_inserts(values)


def cheapest_repair(turns: list[Turn]) -> tuple[int, str]:
    """Cost and edit letters of the best repair.

    Blocks are worked off from the last one.  A block ends with a digit that ranks what follows,
    which settles ties between repairs that have the same letters within the block.
    """
    never = 4 * DELETE_COST * (len(turns) + 2) << WIDTH
    after = with_inserts([0 if q in COMPLETE else never for q in STATES])
    blocks = [after]
    for first in reversed(range(0, len(turns), BLOCK)):
        order = sorted({value & LOW for value in after})
        values = [value >> WIDTH << WIDTH | order.index(value & LOW) + 1 << TOP for value in after]
        for turn in reversed(turns[first : first + BLOCK]):
            values = before_turn(turn, values)
        blocks.append(values)
        after = values
    cost, state, letters, at = after[0] >> WIDTH, 0, [], 0
    for values in reversed(blocks):
        digits, end = values[state] & LOW, min((at // BLOCK + 1) * BLOCK, len(turns))
        last = values is blocks[0]
        for shift in range(TOP, -1, -DIGIT_BITS):
            letter = digits >> shift & 7
            if letter == 0 or (not last and at == end):
                break
            letters.append(LETTERS[letter])
            if letter == KEEP:
                state = STEPS[turns[at][0]][state]
            elif letter != DELETE:
                state = NEXT[state]
            at += letter != INSERT
    return cost, "".join(letters)


def in_order(turns: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Conversations whole and in order: turns by number, those without one first, then by role and text.

    Column ``first`` goes before these keys, ``last`` after them.
    """
    keys = [F.col("turn").asc_nulls_first(), F.col("role"), F.substring("text", 1, 40), F.col("digest")]
    keys = [F.col("conv_id"), *([F.col(first)] if first else []), *keys, *([F.col(last)] if last else [])]
    return turns.repartition("conv_id").sortWithinPartitions(*keys)


def read_turns(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit("")).alias("role")
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text.alias("text"), F.md5(text).alias("digest"))


def find_faults(turns: DataFrame) -> DataFrame:
    """Each turn with its first fault: blank, duplicate of an earlier turn, truncated, or none.

    Texts are cut to their beginning and a digest here, so little is moved.  Copies are numbered
    per text, which spreads a long conversation over many tasks.
    """
    text = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(text == "", "blank").when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    return (
        read_turns(turns)
        .select("conv_id", "turn", "role", F.substring("text", 1, 40).alias("text"), "digest", fault.alias("fault"))
        .withColumn("copy", F.row_number().over(copies))
        .withColumn("fault", F.when((F.col("copy") > 1) & (F.col("fault") != "blank"), "duplicate").otherwise(F.col("fault")))
        .select("conv_id", "turn", "role", "text", "digest", "copy", "fault")
    )


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): faults and best repair.

    gaps counts missing turn numbers, illegal the neighbouring roles that may not follow each
    other, audit has the edit letters.  A null role or text counts as empty, an empty text is
    blank, and rows with a null conv_id are one conversation.  A task keeps a few bytes per turn
    of the conversation it works on.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = StructType([turns.schema["conv_id"], *(StructField(c, LongType()) for c in counts), StructField("audit", StringType())])

    def plan(rows: Iterator[tuple]) -> Iterator[tuple]:
        codes: dict[Turn, Turn] = {}
        for conv_id, found in groupby(rows, itemgetter(0)):
            first, last, n_numbers, illegal, turn_codes = None, None, 0, 0, []
            for _, number, initial, fault in found:
                if number is not None and number != last:
                    first, last, n_numbers = number if first is None else first, number, n_numbers + 1
                illegal += bool(turn_codes) and turn_codes[-1][0] + initial not in LEGAL_PAIRS
                turn_codes.append(codes.setdefault((initial, fault), (initial, fault)))
            gaps = last - first + 1 - n_numbers if n_numbers else 0
            faults = Counter(fault for _, fault in turn_codes)
            yield conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *cheapest_repair(turn_codes)

    found = in_order(find_faults(turns), last="copy").select("conv_id", "turn", F.left("role", F.lit(1)), "fault")
    return map_rows(found, plan, schema)


def replay(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Follow each conversation's plan through its turns, one turn at a time.

    Yields the plan itself (with no role), then the role and text of every repaired turn.
    """
    plan, edits, last = None, iter(()), ""

    def edited(letters: str, role: str = "", text: str = "") -> Iterator[tuple]:
        nonlocal last
        for letter in letters:
            if letter != "D":
                new = role if letter == "K" else "assistant" if last == "u" else "user"
                last = new[0]
                yield plan, new, "" if letter == "I" else text

    for new_plan, role, text in rows:
        if new_plan is None:
            yield from edited(next(edits).group(), role, text)
        else:
            for rest in edits:
                yield from edited(rest.group())
            plan, edits, last = new_plan, re.finditer("I*[DKR]|I+", new_plan["audit"]), ""
            yield plan, None, None
    for rest in edits:
        yield from edited(rest.group())


def with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan followed by its turns in order."""
    plan = F.struct(*plans.columns)
    rows = read_turns(turns).withColumn("plan", F.lit(None).cast(plans.select(plan).schema[0].dataType))
    heads = plans.select("conv_id", plan.alias("plan"))
    rows = heads.unionByName(rows, allowMissingColumns=True).withColumn("is_turn", F.col("plan").isNull())
    return in_order(rows, first="is_turn").select("plan", "role", "text")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations as rows (conv_id, turn from 0, role, text)."""
    plans = materialize(plan_repairs(turns))
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL("turn long, role string, text string")])

    def number(rows: Iterator[tuple]) -> Iterator[tuple]:
        turn = 0
        for plan, role, text in replay(rows):
            turn = 0 if role is None else turn + 1
            if role is not None:
                yield plan["conv_id"], turn - 1, role, text

    return map_rows(with_plans(turns, plans), number, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """The plan of every conversation with a digest of its repaired ``role:text`` lines."""
    plans = materialize(plan_repairs(turns))
    schema = StructType([*plans.schema, StructField("repaired_sha256", StringType())])

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, lines = None, hashlib.sha256()
        for plan, role, text in replay(rows):
            if role is not None:
                lines.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
                continue
            if current is not None:
                yield *current.values(), lines.hexdigest()
            current, lines, separator = plan, hashlib.sha256(), ""
        if current is not None:
            yield *current.values(), lines.hexdigest()

    return map_rows(with_plans(turns, plans), digest, schema)
