import re

from leadflow.llm.secrets import KINDS, STRONG, scan_secrets

#: Every credential below is made up for these tests.
ACCESS = "AKIA" + "ABCDEFGH12345678"


def spans(spark, text, reach=200):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    return [(KINDS[s.kind], text[s.start : s.end]) for s in scan_secrets(docs, reach=reach).first().spans]


def test_strong_parts_are_reported_alone(spark):
    text = f"é Password: 'hunter22x' x token=abc {ACCESS} {'0a' * 12} {'0a' * 11} secret:token:abcdef"
    assert spans(spark, text) == [
        ("assign", "Password: 'hunter22x"), ("access", ACCESS), ("hex", "0a" * 12)]


def test_weak_parts_need_their_complement(spark):
    key = "aB3" * 14
    assert spans(spark, f"username = maria and https://example.org/x and {'word ' * 9}") == []
    assert spans(spark, f"see {key} at https://example.org/x") == []
    found = spans(spark, f"username = maria key {key} at https://example.org/x")
    assert [k for k, _ in found] == ["account", "key", "endpoint"]
    assert spans(spark, f"username = maria {'word ' * 50} key {key}") == []
    assert len(spans(spark, f"username = maria {'word ' * 50} key {key}", reach=400)) == 2


def test_links_equal_a_pairwise_search(spark):
    from leadflow.llm.secrets import ROLES, find_spans

    unit = "login: user{} " + "pad " * 23 + "k9K" * 12 + " " + "pad " * 31 + "ftp://host{} "
    text = "".join(unit.format(i, i) + "pad " * (17 * i) for i in range(12))
    parts = sorted(find_spans(text))
    want = []
    for s, k, e in parts:
        near = {ROLES[KINDS[k2]] for s2, k2, _ in parts if abs(s2 - s) <= 150} - {"endpoint", ROLES[KINDS[k]]}
        if k < STRONG or len(near) >= (2 if k == 5 else 1):
            want.append((s, k, e))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = [tuple(s) for s in scan_secrets(docs, reach=150).first().spans]
    assert got == want
    assert 0 < len(got) < len(parts)


def test_odd_rows(odd_docs, no_docs):
    rows = scan_secrets(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(not r.spans for r in rows if r.doc_id != 9)
    assert scan_secrets(no_docs).count() == 0
    assert re.fullmatch("assign|access|hex", KINDS[0])
