import os
import tracemalloc
import zlib

import numpy as np

from leadflow.llm.quality import (
    DIRECTIONS, MAX_EXAMPLES, TERMS, document_quality, fit_model, keep_good_documents, leading_directions, learn, score_quality)
from leadflow.sources.tables import read_table


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = document_quality(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.predicted == r.quality for r in held) >= 0.95 * len(held)


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (4, 0), (5, 1), (None, 1), (8, 0), (6, None), (8, 0)], "doc_id long, quality int")
    scored = score_quality(odd_docs, learn(odd_docs, labels)).collect()
    assert len(scored) == odd_docs.count()
    assert all(0 <= r.quality_score <= 1 for r in scored)
    no_labels = labels.limit(0)
    assert {r.quality_score for r in score_quality(odd_docs, learn(odd_docs, no_labels)).collect()} == {0.5}
    kept = keep_good_documents(odd_docs, no_labels)
    assert kept.columns == odd_docs.columns
    assert kept.count() == odd_docs.count()
    assert keep_good_documents(no_docs, labels).count() == 0


def test_fitting_takes_little_memory():
    counts = np.random.default_rng(1).poisson(1, (MAX_EXAMPLES // 30, TERMS)).astype("u2").repeat(30, 0)
    tracemalloc.start()
    try:
        fit_model(counts, np.arange(len(counts)) % 2.0)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 80e6


def test_leading_directions_are_those_of_a_full_decomposition():
    rows = np.random.default_rng(2).standard_normal((900, 600)) * 0.99 ** np.arange(600)
    products = rows.T @ rows
    expected = np.linalg.eigh(products)[1][:, ::-1][:, :DIRECTIONS]
    found = leading_directions(products)
    assert np.allclose(np.abs((expected * found).sum(0)), 1, atol=1e-9)
