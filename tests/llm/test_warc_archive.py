import hashlib

from leadflow.llm.warc_archive import archive_pages, read_archive, write_archive

LONG = "<p>" + "é" * 100


def test_round_trip(spark, out_dir):
    pages = [(5, "http://a.example/5", LONG), (3, "http://a.example/3", LONG), (9, None, LONG), (1, "u", "short"),
             (2, "u\r\nWARC-Type: fake", "short"), (4, "u", None), (6, "u", ""), (7, "u", "other" * 40),
             (None, "u", "lost id" * 30), (8, "u", "lost id" * 30), (3, "http://a.example/3", LONG)]
    df = spark.createDataFrame([(*p, 1, "x") for p in pages], "page_id long, url string, html string, digest int, payload string")
    write_archive(df, out_dir + "/archive")
    rows = read_archive(spark, out_dir + "/archive").collect()
    assert len(rows) == len(pages)
    payloads = spark.read.parquet(out_dir + "/archive/payloads")
    assert payloads.count() == len({p[2] or "" for p in pages})
    want = sorted(((p[0], (p[2] or "").encode()) for p in pages), key=str)
    assert sorted(((r.page_id, bytes(r.payload)) for r in rows), key=str) == want
    for r in rows:
        assert r.payload_digest == hashlib.sha256(r.payload).hexdigest()
        assert r.payload_bytes == len(r.payload)
        block = b"" if r.record_type == "revisit" else bytes(r.payload)
        assert bytes(r.record) == r.header.encode() + block + b"\r\n\r\n"
        assert f"Content-Length: {len(block)}\r\n" in r.header
        assert r.header.count("WARC-Type:") == 1 + (r.page_id == 2)
        assert r.header.count("\r\nWARC-Type:") == 1
    assert {(r.page_id, r.record_type, r.refers_to) for r in rows} == {
        (3, "response", None), (5, "revisit", 3), (9, "revisit", 3), (1, "response", None), (2, "response", None),
        (4, "response", None), (6, "response", None), (7, "response", None), (8, "response", None), (None, "revisit", 8)}


def test_no_pages(spark, out_dir):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), out_dir + "/archive")
    assert read_archive(spark, out_dir + "/archive").count() == 0


def test_records_are_rebuilt(spark, out_dir):
    pages = [(1, "http://a.example/1", LONG), (2, "http://a.example/2", LONG), (3, "http://a.example/3", "short")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(out_dir + "/pages.parquet")
    found = {r.page_id: r.record_sha256 for r in archive_pages(spark, out_dir, out_dir + "/archive").collect()}
    headers = {r.page_id: r.header for r in spark.read.parquet(out_dir + "/archive/headers").collect()}
    blocks = {1: LONG, 2: "", 3: "short"}
    assert found == {i: hashlib.sha256(f"{headers[i]}{blocks[i]}\r\n\r\n".encode()).hexdigest() for i in blocks}
