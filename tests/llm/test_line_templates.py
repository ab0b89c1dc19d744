import os
from collections import defaultdict

from leadflow.llm.line_templates import drop_boilerplate
from leadflow.sources.tables import read_table


def cleaned(docs, min_docs):
    return {r.doc_id: r.text for r in drop_boilerplate(docs, min_docs).collect()}


def test_templates_with_variable_fields(spark):
    docs = []
    for i in range(6):
        docs.append((i, f"own line {'abcdef'[i]} of text\nPage {i} of 20 printed on 2026-01-0{i}\n\n"
                        f"This page was last edited by user {'ann bob cy dee eve fay'.split()[i]} from home\nthe end {'uvwxyz'[i] * 3}"))
    got = cleaned(spark.createDataFrame(docs, "doc_id long, text string"), 5)
    assert got[0] == docs[0][1]
    assert got[3] == "own line d of text\n\nthe end xxx"


def test_unrelated_lines_of_a_leaf_stay(spark):
    docs = [(i, f"We all saw {a} {b} {c} {d}") for i, (a, b, c, d) in enumerate(
        [w, w[::-1], w[1:] + w[:1], w[2:] + w[:2]][k] for w in (list("abcd"), list("efgh"), list("ijkl")) for k in range(4))]
    assert cleaned(spark.createDataFrame(docs, "doc_id long, text string"), 3) == dict(docs)


def test_fields_with_a_frequent_value(spark):
    """Two notices of one leaf; each has a frequent name and rare ones.  Names are made up for the test."""
    names = ["ann"] * 8 + "bob cy dee eve fay gus".split()
    ends = ["wrote this page and keeps it up to date", "may be asked by mail about the next meeting"]
    docs = [(20 * k + i, f"own {k} {i}\nThe member called {name} {end}") for k, end in enumerate(ends) for i, name in enumerate(names)]
    got = cleaned(spark.createDataFrame(docs, "doc_id long, text string"), 10)
    assert [i for i, text in got.items() if "member" in text] == [0, 20]


def test_numbers_are_not_a_template(spark):
    docs = [(i, f"table {'abcdefghijkl'[i]}\n{i} {i + 3} {i * 7}\n| {i} | {i + 5} |\nTotal {i * 9}\n0 0 0") for i in range(12)]
    got = cleaned(spark.createDataFrame(docs, "doc_id long, text string"), 10)
    assert got == {i: text if i == 0 else text.removesuffix("\n0 0 0") for i, text in docs}


def test_long_passages_of_two_documents(spark):
    passage = " ".join(f"{a}{b}" for a in "abcdef" for b in "klmnopqrs")
    docs = [(i, f"{start}\n{passage}\na short line of both") for i, start in enumerate(["one text", "another text"])]
    got = cleaned(spark.createDataFrame(docs, "doc_id long, text string"), 10)
    assert got == {0: docs[0][1], 1: "another text\na short line of both"}


def test_spacing_does_not_matter(spark):
    spaces = [" ", "  ", "\t"]
    docs = [(i, f"own {'abcdefghijkl'[i]}\nAll{spaces[i % 3]}rights of this{spaces[i % 3]}page are reserved") for i in range(12)]
    got = cleaned(spark.createDataFrame(docs, "doc_id long, text string"), 10)
    assert [i for i, text in got.items() if "rights" in text] == [0]


def test_copies_stay_whole(spark):
    docs = [(i, "a text that was copied\nwith all of its lines") for i in range(12)]
    assert cleaned(spark.createDataFrame(docs, "doc_id long, text string"), 10) == dict(docs)


def test_exact_lines_on_tables(spark):
    """Whatever the templates, a line without digits that many documents share stays in one only."""
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    before = {r.doc_id: r.text for r in docs.collect()}
    after = cleaned(docs, 10)
    holders, kept = defaultdict(set), defaultdict(set)
    for table, texts in ((holders, before), (kept, after)):
        for doc_id, text in texts.items():
            for line in text.split("\n"):
                if line.split():
                    table[" ".join(line.split())].add(doc_id)
    common = {x for x, ids in holders.items() if len(ids) >= 10}
    assert common
    assert all(len(kept[x]) <= 1 for x in common)
    assert sum(len(before[i]) - len(after[i]) for i in before) < 0.1 * sum(map(len, before.values()))
    assert all(set(after[i].split("\n")) <= set(before[i].split("\n")) | {""} for i in before)


def test_odd_rows(odd_docs, no_docs):
    result = drop_boilerplate(odd_docs, 2)
    assert result.columns == [*odd_docs.columns, "n_dropped"]
    assert result.count() == odd_docs.count()
    assert sorted(map(str, (r.text for r in drop_boilerplate(odd_docs).collect()))) == sorted(map(str, (r.text for r in odd_docs.collect())))
    assert drop_boilerplate(no_docs).count() == 0
