import random

from pyspark.sql import functions as F

from leadflow.llm.fingerprints import fingerprint, fingerprint_text, likeness


def shares(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    prints = df.select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    return [r[0] for r in prints.select(likeness(F.col("a"), F.col("b"))).collect()]


def jaccard(a, b):
    x, y = ({tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in (a, b))
    return len(x & y) / len(x | y)


def test_likeness_estimates_shared_shingles(spark):
    rng = random.Random(1)
    pairs = []
    for size in (40, 100, 400, 2000):
        for kept in (1.0, 0.9, 0.7, 0.4, 0.0):
            for _ in range(6):
                words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
                cut = int(size * kept)
                pairs.append((" ".join(words), " ".join(words[:cut] + [f"v{rng.randrange(10**6)}" for _ in range(size - cut)])))
    errors = [got - jaccard(a, b) for got, (a, b) in zip(shares(spark, pairs), pairs, strict=True)]
    assert max(map(abs, errors)) < 0.2
    assert abs(sum(errors)) / len(errors) < 0.015


def test_short_and_empty_texts(spark):
    assert shares(spark, [(None, ""), ("", " \n"), ("one two", " one\ntwo "), ("", "one"), ("one", "two")]) == [1, 1, 1, 0, 0]


def test_odd_rows(odd_docs, no_docs):
    rows = odd_docs.select("text", fingerprint_text(fingerprint(F.col("text"))).alias("f")).collect()
    assert len({(r.text, r.f) for r in rows}) == len({r.text for r in rows})
    assert all(len(r.f) in (0, 256) for r in rows)
    assert no_docs.select(fingerprint(F.col("text"))).count() == 0
