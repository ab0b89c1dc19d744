"""Quality scores by nearest-neighbour voting in a latent semantic space.

A text is a bag of terms: hashed runs of three bytes, and a few terms for how much it
repeats itself.  Term weights and the latent space (the leading singular directions) are
fitted on a bounded sample of labelled texts.  Every text is projected into that space and
compared, by exact cosine products in blocks, with all labelled vectors; its nearest
neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import map_batches, read_texts, send_small_batches
from leadflow.llm.text_arrays import TextSlice, find_words, text_slices

#: Labelled texts used as neighbours at most; sets the size of what is sent to every task.
MAX_EXAMPLES = 3000
TERMS = 2048
#: The last terms count repeated words: two adjoining words, words two apart, and so on.
REPEAT_TERMS = 4
REPEAT_WEIGHT = 6.0
DIRECTIONS = 64
#: Directions that are turned towards the leading ones together; the more, the fewer rounds it takes.
TURNED = 192
MAX_ROUNDS = 200
#: Directions are found once they are off by less than this share of the largest eigenvalue.
OFF = 1e-10
NEIGHBOURS = 15
ROWS_AT_ONCE = 512
#: Bytes of text whose terms are counted at once; counting takes many times their size.
BYTES_AT_ONCE = 1 << 18
THRESHOLD = 0.3


def count_terms(part: TextSlice) -> np.ndarray:
    """Term counts of each text of a slice."""
    n = len(part.offsets) - 1
    data = part.data.astype("u4")
    counts = np.zeros((n, TERMS), "f4")
    rows = np.repeat(np.arange(n), np.diff(part.offsets))
    if len(data) > 2:
        runs = (data[:-2] << np.uint32(16)) + (data[1:-1] << np.uint32(8)) + data[2:]
        term = (runs * np.uint32(2654435761) >> np.uint32(8)) % np.uint32(TERMS - REPEAT_TERMS)
        same = rows[:-2] == rows[2:]
        flat = np.bincount((rows[:-2] * TERMS + term)[same], minlength=n * TERMS)
        counts = flat.reshape(n, TERMS).astype("f4")
    words = find_words(part)
    for apart in range(1, REPEAT_TERMS + 1):
        again = (words.hashes[apart:] == words.hashes[:-apart]) & (words.rows[apart:] == words.rows[:-apart])
        counts[:, TERMS - apart] = np.bincount(words.rows[apart:][again], minlength=n)
    return counts


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class NeighbourModel:
    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        return unit(unit(np.log1p(counts) * self.weights) @ self.directions)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of good labels; texts like no example get the overall share."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        similar = np.maximum(self.project(counts) @ self.vectors.T, 0)
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        vote = np.take_along_axis(similar, nearest, 1).astype("f8") ** 4
        total = vote.sum(1)
        share = (vote * self.labels[nearest]).sum(1) / np.maximum(total, 1e-12)
        return np.round(np.where(total > 1e-6, share, self.labels.mean()), 6).clip(0, 1)


def leading_directions(products: np.ndarray) -> np.ndarray:
    """The leading eigenvectors of a symmetric matrix, as columns, by subspace iteration.

    A full decomposition would need several times the memory of the matrix.
    """

    def turned(basis: np.ndarray) -> np.ndarray:
        parts = range(0, len(products), ROWS_AT_ONCE)
        return np.concatenate([products[first : first + ROWS_AT_ONCE].astype("f8") @ basis for first in parts])

    basis = np.random.default_rng(0).standard_normal((len(products), TURNED))
    image = turned(basis)
    for _ in range(MAX_ROUNDS):
        basis, _ = np.linalg.qr(image)
        image = turned(basis)
        values, turn = np.linalg.eigh(basis.T @ image)
        basis, image = basis @ turn, image @ turn
        off = image[:, -DIRECTIONS:] - basis[:, -DIRECTIONS:] * values[-DIRECTIONS:]
        if np.linalg.norm(off, axis=0).max() <= OFF * values[-1]:
            break
    return basis[:, ::-1][:, :DIRECTIONS]


def fit_model(counts: np.ndarray, labels: np.ndarray) -> NeighbourModel:
    """Term weights, latent directions and labelled vectors from the examples' term counts."""
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1).astype("f4")
    weights[-REPEAT_TERMS:] *= REPEAT_WEIGHT
    terms = np.empty(counts.shape, "f4")
    for first in range(0, len(counts), ROWS_AT_ONCE):
        block = slice(first, first + ROWS_AT_ONCE)
        terms[block] = unit(np.log1p(counts[block], dtype="f4") * weights)
    directions = leading_directions(terms.T @ terms).astype("f4")
    return NeighbourModel(weights, directions, unit(terms @ directions), labels)


def held_out(id_col: str) -> Column:
    """Whether a document is kept out of learning: a fifth of all, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> NeighbourModel:
    """Fit on at most ``max_examples`` labelled documents that are not held out.

    ``labels`` has doc_id and quality (0 or 1); rows with a null are ignored and repeated
    labels of a document are averaged.  Only term counts of the examples reach the driver.
    """
    examples = (
        labels.where(~held_out("doc_id") & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("example"))
        .agg(F.avg("quality").alias("label"))
        .orderBy(F.xxhash64("example"), "example")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(examples), F.col("doc_id") == F.col("example"))

    def terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = [np.minimum(count_terms(p), 65535).astype("u2") for p in text_slices(batch.column(1), BYTES_AT_ONCE)]
        rows = np.vstack(counts)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], ["label", "terms"])

    found = map_batches(texts.select("label", "text"), terms, "label double, terms binary").toArrow()
    found = found.sort_by([("terms", "ascending"), ("label", "ascending")]).slice(0, max_examples)
    counts = np.frombuffer(b"".join(found["terms"].to_pylist()), "u2").reshape(-1, TERMS)
    quality = (found["label"].to_numpy() >= 0.5).astype("f8")
    del found
    if not len(quality):
        return NeighbourModel(np.ones(TERMS, "f4"), np.zeros((TERMS, 1), "f4"), np.zeros((0, 1), "f4"), quality)
    return fit_model(counts, quality)


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1) added; a null text counts as empty.

    Only the text is looked at.  An existing column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [np.zeros(0)]
            for first in range(0, len(texts), ROWS_AT_ONCE):
                block = texts.slice(first, ROWS_AT_ONCE)
                scores += [shared.value.scores(count_terms(p)) for p in text_slices(block, BYTES_AT_ONCE)]
            yield pa.array(np.concatenate(scores), pa.float64())

    send_small_batches(docs.sparkSession)
    score = F.arrow_udf(run, "double")
    return docs.withColumn("quality_score", score(F.col("text")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document and say which were held out of learning."""
    docs = read_texts(spark, tables_dir)
    model = learn(docs, read_texts(spark, tables_dir, "labels"))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with their columns unchanged."""
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    return score_quality(rows, learn(docs, labels)).where(F.col("quality_score") >= threshold).select("row.*")
