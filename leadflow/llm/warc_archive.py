"""Content-addressed web archive.

Pages are archived as WARC records.  Payload bytes are stored once per distinct
payload under their SHA-256 digest; the exact header block of every record is stored
apart.  Full records are rebuilt by joining headers to payloads on the digest (the block
of a revisit record is empty, its payload is the one it refers to), and the digest of every payload is computed again when it is read.

Of records with an equal payload of at least ``MIN_SHARED_BYTES`` bytes, the one with
the smallest page id is a ``response`` and the others are ``revisit`` records that name it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import read_texts
from leadflow.session import new_work_dir

#: Smaller payloads are cheaper to repeat than to refer to.
MIN_SHARED_BYTES = 100
CRLF = "\r\n"


def header_line(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))


def record_header(captured_at: str) -> Column:
    """The header block of a record, up to and including the empty line."""
    page = F.col("page_id").cast("string")
    refers_to = F.col("first_page").cast("string")
    return F.concat(
        F.lit("WARC/1.1" + CRLF),
        header_line("WARC-Type", F.when(F.col("first_page").isNull(), "response").otherwise("revisit")),
        header_line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(page, F.lit("none")), F.lit(">"))),
        header_line("WARC-Date", F.lit(captured_at)),
        header_line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        header_line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), refers_to, F.lit(">"))),
        header_line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        header_line("Content-Type", F.lit("text/html; charset=utf-8")),
        header_line("Content-Length", F.when(F.col("first_page").isNull(), F.col("payload_bytes")).otherwise(0).cast("string")),
        F.lit(CRLF),
    )


def write_archive(pages: DataFrame, folder: str, captured_at: str = "2026-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as ``<folder>/headers`` and ``<folder>/payloads``.

    A null html is an empty payload; a null url gives no target line.  Pages that repeat
    an id are archived as often as they occur; a null id never makes a page the one that
    others refer to unless all pages of that payload lack an id, which are then responses.
    """
    records = pages.select(
        "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    ).withColumns({"digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload")})
    # One stored copy per digest: partial aggregation drops repeats before the shuffle.
    records.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")

    # From here on only ids, addresses and digests are shuffled.
    records = records.drop("payload")
    firsts = records.where(F.col("payload_bytes") >= MIN_SHARED_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first_page")
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_page")), F.col("first_page"))
    (
        records.join(firsts, "digest", "left")
        .withColumn("first_page", refers)
        .select("page_id", "digest", record_header(captured_at).alias("header"))
        .write.parquet(f"{folder}/headers")
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: its parsed header fields, payload and full bytes.

    Fails where a payload no longer has the digest it is stored under.  Columns that a
    caller leaves out (``payload``, ``record``) are never moved.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        F.col("digest").alias("stored_digest"),
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    payloads = payloads.withColumn(
        "payload_digest",
        F.when(F.col("payload_digest") == F.col("stored_digest"), F.col("payload_digest")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), "stored_digest"))
        ),
    )
    header = F.col("header")
    block = F.when(header.contains(f"{CRLF}WARC-Type: response{CRLF}"), F.col("payload")).otherwise(F.lit(b""))
    return spark.read.parquet(f"{folder}/headers").join(
        payloads, F.col("digest") == F.col("stored_digest")
    ).select(
        "page_id",
        "header",
        "payload",
        F.concat(F.encode("header", "UTF-8"), block, F.encode(F.lit(CRLF * 2), "UTF-8")).alias("record"),
        "payload_bytes",
        "payload_digest",
        F.regexp_extract(header, r"\r\nWARC-Type: (\w+)", 1).alias("record_type"),
        F.nullif(F.regexp_extract(header, r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>", 1), F.lit(""))
        .cast("long").alias("refers_to"),
    )


def archive_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Archive every page, rebuild each page's record from the archive, and report it with its digest."""
    folder = folder or new_work_dir(spark, "web-archive")
    write_archive(read_texts(spark, tables_dir, "pages"), folder)
    return read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", F.sha2("record", 256).alias("record_sha256")
    )
