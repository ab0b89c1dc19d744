"""Toxicity scores from a weighted finite-state grammar over clauses.

Small transducers for insults and threats, negation, reported speech and targets are composed to
one machine.  It reads a clause as word classes and tells what the clause does: insult or
threaten someone, do so at large, or only deny or report it.  A clause weighs as much as the
hostile words in it, times the weight of its kind, so an isolated word in a denial counts little.

Word beginnings that mark insults, the weights of words and clause kinds, and the final scale are
learned from a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow.llm.common import map_rows, read_texts
from leadflow.llm.quality import held_out

#: Labelled texts that are learned from at most.
MAX_EXAMPLES = 6000
#: Word beginnings looked at on the driver at most, and those held by a task.
MAX_STEMS = 5000
STEMS_HELD = 400_000
STEM_LENGTHS = range(3, 13)
#: A beginning marks insults if it is this many times as frequent in toxic texts, on enough evidence.
MIN_RATIO = 5.0
MIN_EVIDENCE = 30.0
MIN_TEXTS = 3
THRESHOLD = 0.5

#: Words of the classes that are not learned, in English, German, French and Spanish.
THREATS = "kill murder strangle stab shoot umbringen töten erschießen tuer étrangler poignarder matar asesinar apuñalar"
TARGETS = "you your yours yourself du dich dir dein deine ihr euch tu toi te vous votre tú ti usted ustedes vosotros"
NEGATIONS = "not never no don't isn't aren't nicht kein keine nie pas jamais aucun nunca jamás ningún"
REPORTS = "said says wrote told called sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió llamó"
THREAT_WEIGHT = 3.0

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;\n]")

#: What a clause does, with the weight its hostile words have before anything is learned.
KINDS = {"denied": 0.1, "reported": 0.2, "insult": 0.8, "aimed insult": 1.0, "threat": 0.8, "aimed threat": 1.0}
PRIOR_STRENGTH = 20.0

#: A transducer maps (state, symbol) to (next state, symbol written).  State 0 is the first one.
Transducer = Callable[[int, str], tuple[int, str]]
CLASSES = ("insult", "threat", "target", "negation", "report", "word", "end")


def negation(state: int, symbol: str) -> tuple[int, str]:
    """Hostile words up to three words after a negation are denied; the state counts these words."""
    if symbol == "negation":
        return 3, "word"
    if symbol in ("insult", "threat") and state:
        return state - 1, "denied"
    return (0 if symbol == "end" else max(state - 1, 0)), symbol


def reported_speech(state: int, symbol: str) -> tuple[int, str]:
    """Hostile words that follow a verb of saying in the clause are reported."""
    if symbol == "report":
        return 1, "word"
    if symbol in ("insult", "threat") and state:
        return 1, "reported"
    return (0 if symbol == "end" else state), symbol


def target(state: int, symbol: str) -> tuple[int, str]:
    """At the end of a clause, write its gravest act, and whether it has a target.

    The state holds the act's rank and, in its last bit, whether someone is addressed.
    """
    acts = ("", "denied", "reported", "insult", "threat")
    act, aimed = state >> 1, state & 1
    if symbol == "end":
        return 0, ("aimed " if aimed and act > 2 else "") + acts[act]
    if symbol in acts:
        act = max(act, acts.index(symbol))
    return act << 1 | (aimed or symbol == "target"), ""


def compose(*machines: Transducer) -> dict[tuple[int, str], tuple[int, str]]:
    """The table of one transducer that sends what each machine writes to the next one."""
    table: dict[tuple[int, str], tuple[int, str]] = {}
    states = [(0,) * len(machines)]
    for number, state in enumerate(states):
        for symbol in CLASSES:
            after, written = [], symbol
            for machine, part in zip(machines, state):
                part, written = machine(part, written)
                after.append(part)
            if tuple(after) not in states:
                states.append(tuple(after))
            table[number, symbol] = states.index(tuple(after)), written
    return table


GRAMMAR = compose(negation, reported_speech, target)
WORD_CLASSES = {
    word: name
    for name, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS))
    for word in words.split()
}


@dataclass
class ToxicityModel:
    #: Weight of each word beginning that marks insults.
    stems: dict[str, float] = field(default_factory=dict)
    kinds: np.ndarray = field(default_factory=lambda: np.array(list(KINDS.values())))
    #: Weights of clause strength and text length, and the constant.
    scale: np.ndarray = field(default_factory=lambda: np.array([3.0, -0.3, -3.0]))

    def __post_init__(self) -> None:
        hostile = sorted([*self.stems, *(word + r"\b" for word in THREATS.split())], key=len, reverse=True)
        self.hostile = re.compile(rf"\b(?:{'|'.join(hostile)})")

    def weigh(self, word: str) -> tuple[str, float]:
        """Class and weight of a word."""
        for end in STEM_LENGTHS:
            if word[:end] in self.stems:
                return "insult", self.stems[word[:end]]
        name = WORD_CLASSES.get(word, "word")
        return name, THREAT_WEIGHT if name == "threat" else 0.0

    def strengths(self, text: str) -> np.ndarray:
        """For each kind of clause the weight of its hostile words; each word form counts once in a text."""
        text = text.lower()
        found, seen, at = np.zeros(len(KINDS)), set(), 0
        while hit := self.hostile.search(text, at):
            begin = max(at, 1 + max(text.rfind(mark, at, hit.start()) for mark in ".!?;\n"))
            end = CLAUSE_END.search(text, hit.end())
            at = end.end() if end else len(text)
            state, total = 0, 0.0
            for word in WORD.finditer(text, begin, at):
                name, weight = self.weigh(word[0])
                state, _ = GRAMMAR[state, name]
                if weight and word[0] not in seen:
                    seen.add(word[0])
                    total += weight
            kind = GRAMMAR[state, "end"][1]
            if kind:
                found[list(KINDS).index(kind)] += total
        return found

    def scores(self, strengths: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        values = inputs(strengths @ self.kinds, lengths) @ self.scale
        return np.round(1 / (1 + np.exp(-values.clip(-30, 30))), 6)


def inputs(strength: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.stack([np.log1p(strength), np.log1p(lengths), np.ones(len(lengths))], axis=1)


def learn_stems(examples: DataFrame) -> dict[str, float]:
    """Word beginnings that are far more frequent in toxic texts, with the logarithm of that ratio.

    ``examples`` has text and toxic.  Each word form counts once per text.  Where beginnings
    contain each other, the one with most evidence stays.
    """

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        texts: Counter[str] = Counter()

        def flush() -> Iterator[tuple]:
            for stem in counts[0].keys() | counts[1].keys():
                yield stem, counts[0][stem], counts[1][stem], texts[stem]
            for held in (*counts, texts):
                held.clear()

        for text, toxic in rows:
            words = set(WORD.findall((text or "").lower()))
            stems = Counter(word[:end] for word in words for end in STEM_LENGTHS if len(word) >= end)
            stems[""] = len(words)
            counts[toxic].update(stems)
            if toxic:
                texts.update(stems.keys())
            if len(counts[0]) + len(counts[1]) > STEMS_HELD:
                yield from flush()
        yield from flush()

    counted = map_rows(examples.select("text", "toxic"), count, StructType.fromDDL("stem string, clean long, toxic long, texts long"))
    totals = counted.groupBy("stem").agg(*[F.sum(c).alias(c) for c in ("clean", "toxic", "texts")])
    whole = totals.where("stem = ''").first()
    if not whole or not whole.toxic:
        return {}
    ratio = (F.col("toxic") / whole.toxic) / ((F.col("clean") + 0.5) / (whole.clean + 1))
    marked = (
        totals.where(F.col("stem") != "")
        .withColumn("weight", F.log(ratio))
        .withColumn("evidence", F.col("toxic") * F.col("weight"))
        .where((ratio >= MIN_RATIO) & (F.col("evidence") >= MIN_EVIDENCE) & (F.col("texts") >= MIN_TEXTS))
        .orderBy(F.desc("evidence"), F.length("stem").desc(), "stem")
        .limit(MAX_STEMS)
    )
    chosen: dict[str, float] = {}
    for row in marked.collect():
        if not any(row.stem.startswith(s) or s.startswith(row.stem) for s in chosen):
            chosen[row.stem] = round(row.weight, 4)
    return chosen


def fit_scale(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, held near its start by a small penalty."""
    start = ToxicityModel().scale
    scale = start.copy()
    for _ in range(30):
        share = 1 / (1 + np.exp(-(features @ scale).clip(-30, 30)))
        slope = features.T @ (labels - share) - 0.1 * (scale - start)
        curve = (features * (share * (1 - share))[:, None]).T @ features + 0.1 * np.eye(len(scale))
        scale = scale + np.linalg.solve(curve, slope).clip(-2, 2)
    return scale


def learn(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Learn from at most ``max_examples`` labelled documents that are not held out.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null are ignored, and a document with
    different labels counts as toxic.  Without labels the grammar keeps its initial weights.
    """
    chosen = (
        labels.where(~held_out("doc_id") & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("example"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("example"), "example")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("example")).select("text", "toxic")
    model = ToxicityModel(learn_stems(examples))

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, toxic in rows:
            yield model.strengths(text or "").tolist(), len(text or ""), toxic

    found = map_rows(examples, read, StructType.fromDDL("strengths array<double>, length long, toxic int")).collect()
    if not found:
        return model
    strengths, lengths, toxic = (np.array(column, "f8") for column in zip(*found))
    per_text = strengths / np.maximum(np.log1p(lengths), 1)[:, None]
    total = PRIOR_STRENGTH + per_text.sum(0)
    model.kinds = (PRIOR_STRENGTH * model.kinds + per_text[toxic == 1].sum(0)) / total
    model.scale = fit_scale(inputs(strengths @ model.kinds, lengths), toxic)
    return model


def score_toxicity(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """The score of each text, from 0 to 1; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [(shared.value.strengths(t), len(t)) for t in (value.as_py() or "" for value in texts)]
            strengths = np.array([s for s, _ in found]).reshape(-1, len(KINDS))
            yield pa.array(shared.value.scores(strengths, np.array([n for _, n in found], "f8")), pa.float64())

    return F.arrow_udf(run, "double")(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document and say which were held out of learning."""
    docs = read_texts(spark, tables_dir)
    model = learn(docs, read_texts(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), score_toxicity(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
