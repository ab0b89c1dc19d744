"""Group the spelling variants of a corpus: words that differ by one letter from a more frequent one.

The pairs are what the composition *vocabulary - one edit - vocabulary* accepts.  Words are kept
in a minimal acceptor; a one-edit transducer reads a word from it and writes another one that the
acceptor must take as well.  The composed machine is never built as a whole: an edit lies in one
segment of a word, so it is enumerated per initial state, that is per reading of everything
outside that segment.  Segments are the two halves of a word; where too many words share one
reading, the segment is halved again, so no task gets more than a bounded number of words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations, groupby
from operator import itemgetter
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow.llm.common import map_rows, stored
from leadflow.session import materialize, new_work_dir

RUN = re.compile("[a-zÀ-ÿ]+")
MIN_LENGTH = 5
MIN_COUNT = 3
#: A word is a variant of a near word that is at least this many times as frequent.
FORM_RATIO = 2
#: Words of one initial state that are worked on together at most.
MAX_WORDS = 20_000
#: Distinct words that a task counts before it passes them on.
WORDS_HELD = 200_000


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for all runs of Latin letters in ``text``, A-Z lower-cased, that are long and frequent enough."""

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        held: Counter[str] = Counter()
        for (text,) in rows:
            held.update(RUN.findall(lower_ascii(text or "")))
            if len(held) > WORDS_HELD:
                yield from held.items()
                held.clear()
        yield from held.items()

    counted = map_rows(docs.select("text"), count, StructType.fromDDL("word string, n long"))
    totals = counted.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
    return totals.where(F.col("n") >= min_count)


class Acceptor:
    """The minimal automaton of some words: states with the same endings are one.

    A state is its arcs by letter; an arc for "" marks the end of a word.
    """

    def __init__(self, words: list[str]) -> None:
        self.states: list[dict[str, int]] = [{}]
        #: Fewest and most letters up to the end of a word.
        self.left = [(0, 0)]
        self.known: dict[tuple, int] = {}
        path: list[dict[str, int]] = [{}]
        last = ""
        for word in sorted(words):
            shared = len(commonprefix([last, word]))
            self.close(path, last, shared)
            path += [{} for _ in word[shared:]]
            path[-1][""] = 0
            last = word
        self.close(path, last, 0)
        self.start = self.number(path[0])

    def close(self, path: list[dict[str, int]], word: str, length: int) -> None:
        """Settle the states that lie beyond the first letters of the last word."""
        while len(path) > length + 1:
            state = self.number(path.pop())
            path[-1][word[len(path) - 1]] = state

    def number(self, arcs: dict[str, int]) -> int:
        key = tuple(arcs.items())
        if key not in self.known:
            self.known[key] = len(self.states)
            self.states.append(arcs)
            ends = [(self.left[q][0] + 1, self.left[q][1] + 1) if letter else (0, 0) for letter, q in key]
            self.left.append((min(e[0] for e in ends), max(e[1] for e in ends)))
        return self.known[key]

    def common(self, p: int, q: int, without: str | None = None) -> Iterator[str]:
        """Endings that both states accept, but for those that begin with one letter."""
        todo = [(p, q, "")]
        while todo:
            p, q, ending = todo.pop()
            if self.left[p][0] > self.left[q][1] or self.left[q][0] > self.left[p][1]:
                continue
            arcs = self.states[q]
            for letter, after in self.states[p].items():
                if letter in arcs and (ending or letter != without):
                    if letter:
                        todo.append((after, arcs[letter], ending + letter))
                    else:
                        yield ending

    def one_edit_apart(self) -> Iterator[tuple[str, str]]:
        """Every pair of words that differ by one replaced or one inserted letter, the shorter one first.

        The edit is taken where the words first differ, so each pair comes once.
        """
        todo = [(self.start, "")]
        while todo:
            state, begin = todo.pop()
            arcs = [arc for arc in self.states[state].items() if arc[0]]
            for (a, p), (b, q) in combinations(arcs, 2):
                for rest in self.common(p, q):
                    yield begin + a + rest, begin + b + rest
            for letter, after in arcs:
                for rest in self.common(state, after, without=letter):
                    yield begin + rest, begin + letter + rest
                todo.append((after, begin + letter))


def initial_states(words: DataFrame) -> DataFrame:
    """Each word under all initial states where it may have a near word.

    A pair is looked for under its shorter length, so a word goes to its own length and to the
    one below.  Positions ``first`` to ``last`` of the shorter word may hold the edit; what stands
    before and after is fixed and names the state.
    """
    length = F.length("word")
    rows = words.withColumn("length", F.explode(F.array(length, length - 1)))
    half = F.floor(F.col("length") / 2).cast("int")
    halves = F.array(F.struct(F.lit(0).alias("first"), half.alias("last")), F.struct(half.alias("first"), F.col("length").alias("last")))
    return fixed_parts(rows.select("word", "n", "length", F.explode(halves).alias("part")).select("word", "n", "length", "part.*"))


def fixed_parts(rows: DataFrame) -> DataFrame:
    after = F.col("length") - F.col("last")
    return rows.withColumn("before", F.expr("left(word, first)")).withColumn("after", F.right("word", after))


STATE = ("length", "first", "last", "before", "after")


def split_crowded_states(rows: DataFrame, max_words: int) -> DataFrame:
    """Halve the open segment of states with too many words, until there are none.

    A segment of one letter leaves room for few words, so this ends.
    """
    while True:
        crowded = rows.groupBy(*STATE).count().where((F.col("count") > max_words) & (F.col("last") - F.col("first") > 1))
        crowded = stored(crowded.drop("count").withColumn("crowded", F.lit(True)), new_work_dir(rows.sparkSession, "spelling") + "/crowded")
        if crowded.isEmpty():
            return rows
        middle = F.floor((F.col("first") + F.col("last")) / 2).cast("int")
        halves = F.array(F.struct("first", middle.alias("last")), F.struct(middle.alias("first"), "last"))
        parts = F.when(F.col("crowded"), halves).otherwise(F.array(F.struct("first", "last")))
        rows = rows.join(crowded, list(STATE), "left").select("word", "n", "length", F.explode(parts).alias("part"))
        rows = materialize(fixed_parts(rows.select("word", "n", "length", "part.*")))


def near_words(words: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """For each word of ``words`` (word, n) with near words: their number, and the most frequent one.

    Of equally frequent near words the first by code point is reported.
    """

    def enumerate_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (length, _, last, before, after), group in groupby(rows, itemgetter(0, 1, 2, 3, 4)):
            counts = {word[len(before) : len(word) - len(after)]: n for *_, word, n in group}
            if len(counts) < 2:
                continue
            short = last - len(before)
            found: dict[str, tuple[int, tuple[int, str]]] = {}
            for a, b in Acceptor(list(counts)).one_edit_apart():
                # Pairs of two longer words, and edits right behind the segment, belong to other states.
                if len(a) > short or (last < length and len(b) > short and b.startswith(a)):
                    continue
                for word, near in ((a, b), (b, a)):
                    total, best = found.get(word, (0, (0, near)))
                    found[word] = total + 1, min(best, (-counts[near], near))
            for word, (total, (n, best)) in found.items():
                yield before + word + after, total, -n, before + best + after

    states = split_crowded_states(initial_states(words), max_words)
    states = states.select(*STATE, "word", "n").repartition(*STATE).sortWithinPartitions(*STATE)
    pairs = map_rows(states, enumerate_pairs, StructType.fromDDL("word string, n_near long, near_n long, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    return pairs.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for rows (word, form), following forms to the last one.

    Each step doubles the distance covered; frequencies double from form to form, so six steps do.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = materialize(roots.join(further, "root", "left").select("word", "root", "further"))
        if joined.where("further IS NOT NULL").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """One row per word of the corpus: the form it is a variant of, and the root that forms lead to.

    ``docs`` needs a column ``text``; a null text has no words, and repeated rows count each time.
    form is the most frequent near word if that is at least twice as frequent, else null; root is
    the word itself if it has no form.  n and form_n are frequencies, n_near counts near words.
    """
    words = stored(count_words(docs), new_work_dir(docs.sparkSession, "spelling") + "/words")
    is_form = F.col("near_n") >= FORM_RATIO * F.col("n")
    rows = materialize(
        words.join(near_words(words), "word", "left").select(
            "word",
            F.when(is_form, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        )
    )
    roots = follow_forms(rows.where("form IS NOT NULL"))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
