"""Landed lead pages: one row per page holding an array of raw lead records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.schemas import RAW_SCALARS


def scan_lead_pages(pages: DataFrame) -> DataFrame:
    """One row per raw lead record with its page metadata, without deduplication.

    position is the record's 1-based index in its page; tags are the tag names
    in order (NULL names kept, NULL when the record has no tag list).
    """
    exploded = pages.select(
        "page_id", "client_slug", "landed_at", F.posexplode("leads").alias("_pos", "_r")
    )
    r = F.col("_r")
    return exploded.select(
        "page_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "client_slug",
        "landed_at",
        r["id"].alias("id"),
        r["name"].alias("name"),
        *[r[c].alias(c) for c in RAW_SCALARS if c != "id"],
        r["custom_fields_values"].alias("custom_fields_values"),
        F.transform(r["_embedded"]["tags"], lambda t: t["name"]).alias("tags"),
        r["client_id"].alias("record_client_id"),
        r["client_slug"].alias("record_client_slug"),
    )


def scan_lead_fields(pages: DataFrame, fields: list[str], page_columns: list[str] | None = None) -> DataFrame:
    """Like scan_lead_pages, but reading only the named record fields.

    Each field is taken as an array over the page's records (``leads.<field>``),
    which Parquet nested-column pruning can serve without reading the other
    fields; the arrays are zipped back into records and exploded with their
    1-based position.  record_client_id/record_client_slug name the record's own
    client_id/client_slug.
    """
    leads = F.col("leads")
    source = {
        "record_client_id": leads["client_id"],
        "record_client_slug": leads["client_slug"],
        "tags": leads["_embedded"]["tags"],
    }
    page_columns = page_columns or ["page_id", "client_slug", "landed_at"]
    zipped = F.arrays_zip(*[source.get(f, leads[f]).alias(f) for f in fields])
    exploded = pages.select(*page_columns, F.posexplode(zipped).alias("_pos", "_r"))

    def value(f: str) -> Column:
        if f == "tags":
            return F.transform(F.col("_r")["tags"], lambda t: t["name"]).alias("tags")
        return F.col("_r")[f].alias(f)

    return exploded.select(*page_columns, (F.col("_pos") + 1).cast("int").alias("position"), *[value(f) for f in fields])


def epoch_instant(seconds: Column) -> Column:
    """Epoch seconds as a timestamp; NULL outside years 1..9999."""
    in_range = seconds.between(-62135596800, 253402300799)
    return F.when(in_range, F.timestamp_seconds(seconds))


def leads_updated_in_range(records: DataFrame, since, until) -> DataFrame:
    """Records whose updated_at lies in [since, until]; with since None, up to until or NULL."""
    ts = epoch_instant(F.col("updated_at"))
    upper = ts <= F.lit(until).cast("timestamp")
    if since is None:
        cond = F.col("updated_at").isNull() | upper
    else:
        cond = (ts >= F.lit(since).cast("timestamp")) & upper
    return records.where(cond)
