"""Secret scan with multipart credential linking.

A credential often comes in parts: an account or access identifier, a secret, and
the endpoint it opens.  Strong parts (an assigned secret, an access identifier, a
long hex string) are reported wherever they stand.  Weak parts (an account name, a
bare key-like string, an endpoint) are common in harmless text, so they are only
reported when their complementary parts start within ``reach`` characters of them in
the same text.  That test is an interval join: parts are summarised per cell of
``reach`` characters, and each weak part looks up its own and the two adjoining cells.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import read_texts, text_values
from leadflow.session import materialize

#: Kinds in reporting order; the first three are strong.
KINDS = ("assign", "access", "hex", "account", "key", "endpoint")
STRONG = 3
#: What each kind contributes to a credential.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret",
         "account": "identifier", "key": "secret", "endpoint": "endpoint"}

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
#: A maximal run is one match, so a minimum length equals dropping the shorter matches.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ACCOUNT = re.compile(
    r"""\b(?:user(?:name|_?id)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([\w.@+-]{3,})""",
    re.IGNORECASE | re.ASCII,
)
KEY = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}={0,2}(?![A-Za-z0-9+/_-])")
ENDPOINT = re.compile(r"\b[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+", re.ASCII)

SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))


def find_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind number, end) of every strong and weak part, in code points."""
    for m in ASSIGN.finditer(text):
        if len(m[2]) >= 6:
            yield m.start(), 0, m.end()
    for number, pattern in ((1, ACCESS), (2, HEX), (3, ACCOUNT), (5, ENDPOINT)):
        for m in pattern.finditer(text):
            yield m.start(), number, m.end()
    for m in KEY.finditer(text):
        if re.search("[0-9]", m[0]) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0]):
            yield m.start(), 4, m.end()


def scan_texts(texts: pa.Array) -> pa.Array:
    """The spans of each text of a batch."""
    rows = [
        [{"start": s, "kind": k, "end": e} for s, k, e in find_spans(text)]
        for text in text_values(texts)
    ]
    return pa.array(rows, SPANS_TYPE)


def role_of(kind: Column) -> Column:
    return F.element_at(F.array(*[F.lit(ROLES[k]) for k in KINDS]), kind + 1)


def linked_weak_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Weak parts whose complementary parts start within ``reach`` characters.

    An identifier needs a secret, a secret needs an identifier, an endpoint needs both.
    Within a cell only the first and last start of each role are kept: as a cell is
    narrower than the searched range, they tell exactly whether any start lies in it.
    """
    text = ["id", "text_hash"]
    spans = parts.select(*text, F.explode("spans").alias("s")).select(*text, "s.*").distinct()
    spans = spans.withColumn("role", role_of(F.col("kind")))
    cell = F.floor(F.col("start") / reach)
    cells = (
        spans.where(F.col("role") != "endpoint")
        .groupBy(*text, cell.alias("cell"), F.col("role").alias("other"))
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
    )
    weak = spans.where(F.col("kind") >= STRONG).select(
        *text, "start", "kind", "end", "role", F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell")
    )
    near = (
        weak.withColumnRenamed("id", "weak_id").join(
            cells.withColumnsRenamed({"id": "part_id", "text_hash": "part_hash", "cell": "part_cell"}),
            F.col("weak_id").eqNullSafe(F.col("part_id"))
            & (F.col("text_hash") == F.col("part_hash"))
            & (F.col("cell") == F.col("part_cell"))
            & (F.col("role") != F.col("other"))
            & (F.col("first") <= F.col("start") + reach)
            & (F.col("last") >= F.col("start") - reach),
        )
        .groupBy(F.col("weak_id").alias("id"), "text_hash", "start", "kind", "end", "role")
        .agg(F.count_distinct("other").alias("complements"))
    )
    needed = F.when(F.col("role") == "endpoint", 2).otherwise(1)
    return near.where(F.col("complements") >= needed).groupBy(*text).agg(
        F.collect_list(F.struct("start", "kind", "end")).alias("linked")
    )


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 200
) -> DataFrame:
    """``id_col`` and ``spans`` (start, kind, end; sorted) of every text, one row per input row.

    ``kind`` indexes ``KINDS``.  A null text has no spans.  Null and repeated ids are
    allowed: parts are only linked within one text.  Other columns are ignored.
    """
    scan = F.arrow_udf(scan_texts, "array<struct<start:bigint,kind:int,end:bigint>>")
    parts = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_hash"),
            scan(F.col(text_col)).alias("spans"),
        )
    )
    weak_texts = parts.where(F.exists("spans", lambda s: s["kind"] >= STRONG))
    linked = linked_weak_parts(weak_texts, reach).withColumnsRenamed(
        {"id": "linked_id", "text_hash": "linked_hash"}
    )
    strong = F.filter("spans", lambda s: s["kind"] < STRONG)
    same_text = F.col("id").eqNullSafe(F.col("linked_id")) & (F.col("text_hash") == F.col("linked_hash"))
    return parts.join(linked, same_text, "left").select(
        F.col("id").alias(id_col),
        F.sort_array(F.concat(strong, F.coalesce("linked", F.array()))).alias("spans"),
    )


def span_text(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])
    ))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per strong kind, a digest of the strong spans, all spans."""
    found = scan_secrets(read_texts(spark, tables_dir))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(span_text(F.filter("spans", lambda s: s["kind"] < STRONG)), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )
