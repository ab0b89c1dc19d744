import random
import re
from collections import Counter, defaultdict

import pytest

from leadflow.llm.spelling_variants import Acceptor, near_words, spelling_variants


def one_edit(word, near):
    if len(word) > len(near):
        word, near = near, word
    if len(word) == len(near):
        return sum(a != b for a, b in zip(word, near)) == 1
    return any(near[:i] + near[i + 1 :] == word for i in range(len(near))) and len(near) == len(word) + 1


def plain_variants(texts):
    """The same result by comparing all words with each other."""
    runs = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter()
    for run, n in runs.items():
        counts["".join(c.lower() if "A" <= c <= "Z" else c for c in run)] += n
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = defaultdict(list)
    for a in counts:
        for b in counts:
            if abs(len(a) - len(b)) < 2 and one_edit(a, b):
                near[a].append(b)
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w))
        if counts[best] >= 2 * counts[word]:
            forms[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.add((word, form, root, n, len(near[word]), counts[form] if form else None))
    return rows


def made_up_texts(rng, n_words, alphabet, lengths):
    words = ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(n_words)]
    return [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(n_words)], k=60)) for _ in range(150)]


def test_acceptor_is_minimal_and_pairs_come_once():
    words = ["ab", "abc", "bb", "bbc", "", "b", "aab", "ccccc"]
    acceptor = Acceptor(words)
    assert len(acceptor.states) < len(Acceptor(["ab", "abc"]).states) + 12
    pairs = [frozenset(p) for p in acceptor.one_edit_apart()]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {frozenset((a, b)) for a in words for b in words if a < b and one_edit(a, b)}


@pytest.mark.parametrize("alphabet, lengths", [("ab", [5, 6, 7, 8]), ("abcdé", [5, 6]), ("aÀ×z", [4, 5, 6, 12])])
def test_equals_comparison_of_all_pairs(spark, alphabet, lengths):
    texts = made_up_texts(random.Random(len(alphabet)), 300, alphabet, lengths)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = spelling_variants(docs).collect()
    assert len(rows) == len({r.word for r in rows})
    assert {tuple(r) for r in rows} == plain_variants(texts)


def test_crowded_states_are_split(spark):
    rng = random.Random(1)
    words = {"".join(rng.choices("abc", k=rng.choice([7, 8, 9]))): rng.randint(3, 9) for _ in range(900)}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert set(near_words(table, max_words=5).collect()) == set(near_words(table).collect())


def test_odd_rows(spark, odd_docs, no_docs):
    assert spelling_variants(no_docs).count() == 0
    texts = [r.text for r in odd_docs.collect()]
    assert {tuple(r) for r in spelling_variants(odd_docs).collect()} == plain_variants(texts)
    # Very long words that differ by one letter.
    long = ["x" * 9000, "x" * 9001, "x" * 4000 + "y" + "x" * 4999]
    docs = spark.createDataFrame([(" ".join(long * 3),)], "text string")
    assert {r.word: r.n_near for r in spelling_variants(docs).collect()} == {long[0]: 2, long[1]: 1, long[2]: 1}
