import hashlib
import os
import random
import re

from pyspark.sql import functions as F

from leadflow.llm.decontamination import (
    build_index, document_contamination, drop_contaminated, find_contamination, hit_words, item_phrases, near_matches,
    rarest_words, text_key)
from leadflow.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    w, hit, found = words(text), set(), set()
    for item_id, item in items:
        v = words(item)
        n = min(13, len(v))
        windows = {tuple(v[i : i + n]) for i in range(len(v) - n + 1)} if v else set()
        for i in range(len(w) - n + 1):
            if tuple(w[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item_id))
    return len(w), len(hit), sorted(found)


def test_equals_brute_force_on_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    items = [tuple(r) for r in read_table(spark, folder, "benchmark").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}
    rows = document_contamination(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, hits, found = brute(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items) == (n, hits, len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert r.contaminated == (hits > 0 and 20 * hits >= n)


def test_equals_brute_force_on_few_words(spark, odd_docs):
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(["a", "B", "É", "ΑΣ", "9", "x-y"]) for _ in range(n))
    items = [(i, say(rng.choice([1, 3, 13, 14, 20]))) for i in range(12)] + [(3, None), (4, "?!"), (None, "a"), (5, "short")]
    docs = [(i, say(rng.randrange(60)) + " " + (items[i % 12][1] if i % 3 else "")) for i in range(60)]
    docs = spark.createDataFrame(docs, "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    found = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    rows = found.withColumn("n_hit", hit_words()).collect()
    assert len(rows) == docs.count()
    for r in rows:
        got = sorted({str(m.item_id) for m in r.matches or []})
        assert (r.n_words, r.n_hit, got) == brute(r.text, [i for i in items if i[0] is not None])


def test_near_matches(spark, out_dir):
    item = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(1, item), (2, item.replace("w6", "w6 and then")), (3, item.replace("w6", "x " * 30)), (4, "w1 w2")], "doc_id long, text string")
    phrases = item_phrases(spark.createDataFrame([(7, item)], "item_id long, text string"))
    terms = phrases.select(F.explode("phrase").alias("w")).select(F.xxhash64("w").alias("term"))
    index = build_index(docs, terms, out_dir + "/postings")
    phrases = phrases.withColumn("phrase", F.col("phrase"))
    ranked = rarest_words(phrases, index)
    ranked = ranked.withColumn("rarest", F.array(*[F.struct(F.lit(1).alias("count"), F.lit(p).alias("place"), F.xxhash64(F.lit(f"w{p}")).alias("term")) for p in (0, 5, 12)]))
    ids = docs.select("doc_id", text_key().alias("text_key"))
    found = {n: {r.doc_id for r in near_matches(ranked, index, n).join(ids, "text_key").collect()} for n in (0, 2, 40)}
    assert found == {0: {1}, 2: {1, 2}, 40: {1, 2, 3}}


def test_odd_rows(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    kept = drop_contaminated(odd_docs, none)
    assert kept.columns == odd_docs.columns
    assert kept.count() == odd_docs.count()
    assert drop_contaminated(no_docs, none).count() == 0
    items = spark.createDataFrame([(1, "the same text")], "item_id long, text string")
    assert drop_contaminated(odd_docs, items).count() == odd_docs.count() - 2


def test_clean_documents_are_dropped_from_without_moving_texts(spark):
    phrase = " ".join(f"word{chr(97 + i)}" for i in range(13))
    docs = spark.createDataFrame(
        [(1, f"{phrase} and more"), (2, "some other text"), (None, None), (1, "an id that comes twice")], "doc_id long, text string")
    items = spark.createDataFrame([("i", phrase)], "item_id string, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = drop_contaminated(docs, items)
        assert {tuple(r) for r in left.collect()} == {(2, "some other text"), (None, None), (1, "an id that comes twice")}
        assert "hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
