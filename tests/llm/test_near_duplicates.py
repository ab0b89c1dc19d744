import os
import random
import re

from leadflow.llm.components import connected_components
from leadflow.llm.near_duplicates import group_near_duplicates, keep_first_of_group
from leadflow.sources.tables import read_table


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute(docs):
    """Rows of (doc_id, n_shingles, component_id)."""
    sets = [shingles(t) for _, t in docs]
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    by_shingle = {}
    for i, s in enumerate(sets):
        for x in s:
            by_shingle.setdefault(x, []).append(i)
    pairs = {(a, b) for rows in by_shingle.values() for a in rows for b in rows if a < b}
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            root[find(b)] = find(a)
    groups = {}
    for i, (doc_id, _) in enumerate(docs):
        groups.setdefault(find(i), []).append(doc_id)
    least = {r: min((i for i in ids if i is not None), default=None) for r, ids in groups.items()}
    return [(i, len(s), least[find(k)] if s else i) for k, ((i, _), s) in enumerate(zip(docs, sets, strict=True))]


def check(docs):
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    got = sorted(map(tuple, group_near_duplicates(docs).collect()), key=str)
    assert got == sorted(brute(rows), key=str)
    return got


def test_equals_brute_force_on_tables(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    assert sum(i != c for i, _, c in check(docs)) > 20


def test_chains_of_edits(spark):
    """Texts a few edits apart are joined over others, also where the ends differ much."""
    rng = random.Random(8)
    docs = []
    for size in (6, 12, 30, 60, 300):
        for _ in range(6):
            words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
            for _ in range(12):
                docs.append((rng.randrange(10**6), " ".join(words)))
                for _ in range(rng.randrange(1, 2 + size // 40)):
                    words[rng.randrange(size)] = f"v{rng.randrange(10**6)}"
    check(spark.createDataFrame(docs, "doc_id long, text string"))


def test_odd_rows(odd_docs, no_docs):
    check(odd_docs)
    kept = keep_first_of_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert group_near_duplicates(no_docs).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 70)] + [(500, i) for i in range(400, 460)] + [(7, 7), (900, 901), (901, 900)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    names = {r.node: r.component for r in rows}
    assert names == {i: 1 for i in range(1, 71)} | {i: 400 for i in [*range(400, 460), 500]} | {900: 900, 901: 900}
