"""Jobs over raw lead records of the landed pages.

Each job reads the landed pages (and tenant tables where needed) from
``tables_dir`` and returns one DataFrame.  The per-column jobs (clean_text,
detect_channel, ...) apply one cleaning rule to every record of every page, so a
data team can audit a single rule over the whole landing history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions.fields import PIVOT_SLOTS, with_custom_fields
from leadflow.functions.names import normalize_phone
from leadflow.functions.text import clean_text, repair_mojibake
from leadflow.functions.times import parse_since_bound
from leadflow.operators.flatten import epoch_text, flatten_records, with_name_parts
from leadflow.operators.tenants import attach_tenant
from leadflow.schemas import FLAT_COLUMNS
from leadflow.session import keep_on_disk, new_work_dir, use_utc
from leadflow.sinks.csv import write_bi_csv
from leadflow.functions.times import local_date
from leadflow.sources.pages import epoch_instant, leads_updated_in_range, scan_lead_fields, scan_lead_pages
from leadflow.sources.tables import deal_pages, read_table, spread_small_input

KEY = ["page_id", "position"]


def lead_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw lead record of every landed page, one row each, repeats kept."""
    use_utc(spark)
    return scan_lead_pages(spread_small_input(read_table(spark, tables_dir, "lead_pages")))


def lead_fields(spark: SparkSession, tables_dir: str, fields: list[str], page_columns=None) -> DataFrame:
    """Raw records with only the named fields read from the landed pages."""
    use_utc(spark)
    pages = spread_small_input(read_table(spark, tables_dir, "lead_pages"))
    return scan_lead_fields(pages, fields, page_columns)


def records_with_tenant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records with the page tenant (by trimmed slug) and its site marker attached."""
    use_utc(spark)
    records = scan_lead_pages(deal_pages(read_table(spark, tables_dir, "lead_pages")))
    tenants = read_table(spark, tables_dir, "tenants")
    settings = read_table(spark, tables_dir, "tenant_settings").select(
        F.col("client_id").alias("_sid"), "site_marker"
    )
    with_tenant = attach_tenant(records, tenants)
    return with_tenant.join(settings, with_tenant["tenant_id"] == settings["_sid"], "left").drop("_sid")


def flat_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record flattened to the 32-column layout, keyed by page_id and position."""
    flat = flatten_records(records_with_tenant(spark, tables_dir))
    return flat.withColumn("client_id", F.col("tenant_id"))


def scan_leads_updated_range(
    spark: SparkSession, tables_dir: str, since: datetime | str | None = None, until: datetime | str | None = None
) -> DataFrame:
    """Records changed within [since, until]; defaults cover the whole landing history."""
    records = lead_fields(spark, tables_dir, ["id", "updated_at"], ["page_id"])
    if until is None:
        until = "9999-12-31 23:59:59"
    kept = leads_updated_in_range(records, since, until)
    return kept.select(*KEY, "id", epoch_instant(F.col("updated_at")).alias("updated_at"))


def clean_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = lead_fields(spark, tables_dir, ["name"], ["page_id"])
    return records.select(*KEY, clean_text("name").alias("name_cleaned"))


def repair_mojibake_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = lead_fields(spark, tables_dir, ["name"], ["page_id"])
    return records.select(*KEY, repair_mojibake("name").alias("name_fixed"))


def _name_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_name_parts(lead_fields(spark, tables_dir, ["name"], ["page_id"]))


def detect_channel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _name_parts(spark, tables_dir).select(*KEY, "channel_from_name")


def extract_name_phone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _name_parts(spark, tables_dir).select(*KEY, "phone_from_name")


def clean_lead_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _name_parts(spark, tables_dir).select(*KEY, "name_clean")


def pivot_custom_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = lead_fields(spark, tables_dir, ["custom_fields_values"], ["page_id"])
    return with_custom_fields(records, "custom_fields_values").select(*KEY, *PIVOT_SLOTS)


def normalize_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from leadflow.functions.fields import normalize_tags

    records = lead_fields(spark, tables_dir, ["tags"], ["page_id"])
    return records.select(*KEY, normalize_tags("tags").alias("tags"))


def normalize_phones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-NULL value of every PHONE custom field, with its normalized form."""
    records = lead_fields(spark, tables_dir, ["custom_fields_values"], ["page_id"])
    fields = records.select(*KEY, F.posexplode("custom_fields_values").alias("_f", "f"))
    phones = fields.where(F.upper(F.col("f.field_code")) == "PHONE")
    values = phones.select(*KEY, (F.col("_f") + 1).cast("int").alias("field_no"), F.posexplode("f.values").alias("_v", "v"))
    values = values.where(F.col("v.value").isNotNull()).select(
        *KEY, "field_no", (F.col("_v") + 1).cast("int").alias("value_no"), F.col("v.value").alias("raw")
    )
    return values.withColumn("phone", normalize_phone("raw"))


def convert_epochs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = lead_fields(spark, tables_dir, ["created_at", "updated_at", "closed_at"], ["page_id"])
    return records.select(
        *KEY, epoch_text("created_at").alias("created_dt"), epoch_text("updated_at").alias("updated_dt"),
        epoch_text("closed_at").alias("closed_dt"),
    )


def attribute_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flat_leads(spark, tables_dir).select(*KEY, "source", "channel")


def export_flat_leads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flat layout for every raw record, keyed by page_id and position.

    The rows are also written as BI CSV, one folder per landing slug.
    """
    flat = keep_on_disk(flat_leads(spark, tables_dir).select(*KEY, *FLAT_COLUMNS))
    path = f"{out_dir or new_work_dir(spark, 'flat_csv')}/leads_flat"
    write_bi_csv(flat, path, FLAT_COLUMNS, "client_slug")
    return flat


def sink_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the flat leads as BI CSV per landing slug; one row per slug with rows and header."""
    flat = keep_on_disk(flat_leads(spark, tables_dir).select(*FLAT_COLUMNS))
    path = f"{out_dir or new_work_dir(spark, 'flat_csv')}/leads_flat"
    write_bi_csv(flat, path, FLAT_COLUMNS, "client_slug")
    counts = flat.groupBy("client_slug").agg(F.count("*").alias("data_rows"))
    return counts.select("client_slug", "data_rows", F.lit(";".join(FLAT_COLUMNS)).alias("header"))


def approx_distinct_contacts(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct contact phones per tenant and local month (HyperLogLog++ sketches).

    A record's phone is its PHONE custom field, else the phone in its title.
    The sketch per (tenant, month) has a fixed size, so a hot tenant costs no
    more memory than a quiet one.
    """
    records = records_with_tenant(spark, tables_dir).where(F.col("tenant_id").isNotNull() & (F.col("id") > 0))
    records = records.select(*KEY, "tenant_id", "tenant_tz", "name", "created_at", "custom_fields_values")
    with_phone = with_name_parts(with_custom_fields(records, "custom_fields_values"))
    phone = F.when(F.col("phone") != "", F.col("phone")).otherwise(F.col("phone_from_name"))
    month = F.trunc(local_date(epoch_instant(F.col("created_at")), F.col("tenant_tz")), "month")
    contacts = with_phone.select(F.col("tenant_id").alias("client_id"), month.alias("month"), phone.alias("p"))
    contacts = contacts.where(F.col("p") != "")
    return contacts.groupBy("client_id", "month").agg(F.approx_count_distinct("p", rsd).alias("contacts"))


def parse_timestamps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incremental lower bound each page was requested with, parsed to UTC."""
    use_utc(spark)
    pages = read_table(spark, tables_dir, "lead_pages").where(F.col("since_updated_at").isNotNull())
    parsed = pages.select("page_id", F.col("since_updated_at").alias("raw"), parse_since_bound(F.col("since_updated_at")).alias("since_utc"))
    return parsed.withColumn("valid", F.col("since_utc").isNotNull())


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing folder: pages, records, distinct (id, updated_at) versions and repeats."""
    use_utc(spark)
    pages = read_table(spark, tables_dir, "lead_pages")
    page_counts = pages.groupBy("client_slug").agg(F.count("*").alias("pages"))
    records = scan_lead_fields(pages, ["id", "updated_at"], ["client_slug"])
    rec = records.groupBy("client_slug").agg(
        F.count("*").alias("records"),
        F.count_distinct(F.struct("id", "updated_at")).alias("versions"),
        F.count_distinct("id").alias("leads"),
    )
    out = page_counts.join(rec, "client_slug", "left").fillna(0, ["records", "versions", "leads"])
    return out.select(
        "client_slug",
        "pages",
        F.col("records").cast("bigint").alias("records"),
        F.col("versions").cast("bigint").alias("versions"),
        (F.col("records") - F.col("versions")).cast("bigint").alias("repeated"),
        F.when(F.col("records") > 0, (F.col("records") - F.col("versions")) / F.col("records"))
        .otherwise(F.lit(0.0))
        .alias("repeated_share"),
        F.col("leads").cast("bigint").alias("leads"),
    )


def late_lead_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that landed after a newer version of the same lead had already landed.

    A window per lead (folder slug, id) ordered by landing time takes the
    greatest updated_at among records on strictly earlier pages.
    """
    records = lead_fields(spark, tables_dir, ["id", "updated_at"]).where(F.col("updated_at").isNotNull())
    w = (
        Window.partitionBy("client_slug", "id")
        .orderBy(F.unix_micros("landed_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    seen = records.withColumn("_newer", F.max("updated_at").over(w))
    late = seen.where(F.col("_newer") > F.col("updated_at"))
    return late.select(
        *KEY, "client_slug", "id",
        epoch_instant(F.col("updated_at")).alias("updated_at"),
        "landed_at",
        epoch_instant(F.col("_newer")).alias("newer_seen"),
    )


def check_tenant_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing folder, record tenant ids and slugs that differ from the folder's tenant."""
    from leadflow.operators.quality import strict_tenant_check

    records = lead_fields(spark, tables_dir, ["record_client_id", "record_client_slug"], ["client_slug"])
    tenants = read_table(spark, tables_dir, "tenants")
    return strict_tenant_check(records, tenants)

