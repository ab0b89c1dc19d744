import os
import zlib

import pytest

from leadflow.llm.toxicity import KINDS, ToxicityModel, document_toxicity, learn, score_toxicity
from leadflow.sources.tables import read_table
from pyspark.sql import functions as F

# Made-up sentences that name hostile acts, to test how clauses are read.
CLAUSES = [
    ("what an idiotic day", {"insult": 2}),
    ("You are an idiot", {"aimed insult": 2}),
    ("He is not an idiot, you know", {"denied": 2}),
    ("she said you are an idiot", {"reported": 2}),
    ("I will kill you", {"aimed threat": 3}),
    ("never kill. an idiot; du Idiot", {"denied": 3, "insult": 2}),
    ("not one of the people here is an idiot", {"insult": 2}),
    ("the word midiot holds it, and so do skills", {}),
    ("", {}),
]


@pytest.mark.parametrize("text, expected", CLAUSES)
def test_clause_kinds(text, expected):
    found = ToxicityModel({"idiot": 2.0}).strengths(text)
    assert {kind: value for kind, value in zip(KINDS, found) if value} == expected


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = document_toxicity(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r.held_out]
    toxic = [r for r in held if r.toxic]
    assert sum(r.predicted for r in toxic) >= 0.9 * len(toxic)
    assert sum(r.predicted for r in held if not r.toxic) <= 0.005 * len(held)


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (4, 0), (5, 1), (None, 1), (8, 0), (6, None), (8, 1)], "doc_id long, toxic int")
    for some in (labels, labels.limit(0)):
        model = learn(odd_docs, some)
        scores = [r.score for r in odd_docs.select(score_toxicity(F.col("text"), model, spark).alias("score")).collect()]
        assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert learn(no_docs, labels).stems == {}
