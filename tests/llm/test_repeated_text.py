import os
import random

from leadflow.llm.repeated_text import common_seeds, remove_repeats
from leadflow.sources.tables import read_table


def brute(docs, n):
    """Kept bytes per row, with the first id of every n-byte string in a dictionary."""
    first = {}
    data = [(2**63 if i is None else i, (t or "").encode()) for i, t in docs]
    for i, t in data:
        for p in range(len(t) - n + 1):
            s = t[p : p + n]
            first[s] = min(first.get(s, i), i)
    kept = []
    for i, t in data:
        gone = bytearray(len(t))
        for p in range(len(t) - n + 1):
            if first[t[p : p + n]] < i:
                gone[p : p + n] = b"\1" * n
        kept.append(bytes(b for b, g in zip(t, gone, strict=True) if not g))
    return kept


def check(docs, min_bytes=50):
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    want = sorted(((i, len((t or "").encode()), k) for (i, t), k in zip(rows, brute(rows, min_bytes), strict=True)), key=str)
    result = remove_repeats(docs, min_bytes).collect()
    assert sorted(((r.doc_id, r.n_bytes, bytes(r.kept)) for r in result), key=str) == want
    for r in result:
        assert sum(s.end - s.start for s in r.spans) == r.n_bytes - len(r.kept)
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))
    return result


def test_equals_brute_force_on_tables(spark, monkeypatch):
    monkeypatch.setattr("leadflow.llm.repeated_text.GROUP_BYTES", 50_000)
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents")
    assert sum(len(r.spans) for r in check(docs)) > 20


def test_equals_brute_force_on_few_letters(spark):
    rng = random.Random(2)
    blocks = ["".join(rng.choices("abé\x00", k=rng.randrange(5, 70))) for _ in range(30)]
    docs = [(rng.randrange(60), "".join(rng.choices(blocks, k=rng.randrange(8)))) for _ in range(80)]
    check(spark.createDataFrame(docs + docs[:5], "doc_id long, text string"), 50)
    check(spark.createDataFrame(docs, "doc_id long, text string"), 20)


def test_common_passage_is_spread(spark, monkeypatch):
    """A passage in every document, with other words around it: its substrings are common."""
    monkeypatch.setattr("leadflow.llm.repeated_text.GROUP_BYTES", 8_000)
    monkeypatch.setattr("leadflow.llm.repeated_text.SAMPLE_SHARE", 0.9)
    monkeypatch.setattr("leadflow.llm.repeated_text.COMMON_SHARE", 2e-3)
    monkeypatch.setattr("leadflow.llm.repeated_text.STRINGS_AT_ONCE", 100)
    rng = random.Random(3)
    passage = "".join(rng.choices("abcdefgh ", k=160))
    docs = [(i, f"{rng.random()} {rng.random()}{passage}{rng.random()} {rng.random()}") for i in range(300)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = common_seeds(docs.selectExpr("doc_id AS id", "0L AS check", "text"), 70_000)
    assert 150 <= len(found) < 200
    assert all(r.spans for r in check(docs) if r.doc_id > 0)


def test_odd_rows(odd_docs, no_docs):
    check(odd_docs.where("doc_id is null or doc_id not in (8, 9)"))
    assert remove_repeats(odd_docs).count() == odd_docs.count()
    assert remove_repeats(no_docs).count() == 0
