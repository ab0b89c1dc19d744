"""Raw lead records to the flat lead layout and to lead fact rows.

Flattening is narrow (no shuffle): every output row depends only on its own
record plus the broadcast tenant settings.  The expensive text work is staged in
successive projections so that each cleaned value is computed once and reused.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.attribution import attribute
from leadflow.functions.fields import UTM_SLOTS, normalize_tags, with_custom_fields
from leadflow.functions.names import clean_lead_name, detect_channel, name_phone
from leadflow.functions.text import clean_text
from leadflow.schemas import FACT_SCHEMA, FACT_TEXT_COLUMNS
from leadflow.sources.pages import epoch_instant

UTC_TEXT = "yyyy-MM-dd HH:mm:ss"


def epoch_text(col: str):
    """Epoch seconds as 'yyyy-MM-dd HH:mm:ss' UTC text; '' for NULL or out-of-range values."""
    return F.coalesce(F.date_format(epoch_instant(F.col(col)), UTC_TEXT), F.lit(""))


def with_name_parts(records: DataFrame) -> DataFrame:
    """Add name (cleaned once, NULL as ''), _name2 (cleaned twice), channel_from_name,
    phone_from_name and name_clean."""
    df = records.withColumn("name", F.coalesce(clean_text("name"), F.lit("")))
    df = df.withColumn("_name2", clean_text("name"))
    df = df.withColumns(
        {"channel_from_name": detect_channel(F.col("_name2")), "phone_from_name": name_phone("_name2")}
    )
    return df.withColumn("name_clean", clean_lead_name(F.col("_name2"), F.col("phone_from_name")))


def flatten_records(records: DataFrame, site_marker_col: str = "site_marker") -> DataFrame:
    """Flatten scanned raw records (scan_lead_pages rows plus a site marker column).

    Adds the 18 derived text columns of the flat layout; raw scalars stay as they are.
    """
    df = records.withColumns(
        {
            "created_dt": epoch_text("created_at"),
            "updated_dt": epoch_text("updated_at"),
            "closed_dt": epoch_text("closed_at"),
            "tags": normalize_tags("tags"),
        }
    )
    df = with_custom_fields(df, "custom_fields_values")
    df = with_name_parts(df)
    df = df.withColumn("channel", F.col("channel_from_name"))
    df = attribute(df, "_name2", "name_clean", "source", "channel", UTM_SLOTS, "tags", site_marker_col)
    return df.drop("_name2", "channel_from_name")


def to_fact_rows(flat: DataFrame, loaded_at: datetime | str) -> DataFrame:
    """Flat records (with tenant_id and client_slug) to the 33 fact columns, loaded at one time."""
    return to_fact_columns(flat, F.lit(loaded_at).cast("timestamp"))


def to_fact_columns(flat: DataFrame, loaded: Column, extra: list[str] | None = None) -> DataFrame:
    """Flat records to fact columns, the load time given as a column.

    Times become UTC instants of the epoch values, '' text becomes NULL,
    is_deleted becomes 0/1 and version is updated_at or the load time.
    Columns named in extra are kept after the 33 fact columns.
    """
    values = {
        "client_id": F.col("tenant_id"),
        "client_slug": F.col("client_slug"),
        "lead_id": F.col("id"),
        "manager_id": F.col("responsible_user_id"),
        "created_at": epoch_instant(F.col("created_at")),
        "updated_at": epoch_instant(F.col("updated_at")),
        "closed_at": epoch_instant(F.col("closed_at")),
        "created_dt": epoch_instant(F.col("created_at")),
        "updated_dt": epoch_instant(F.col("updated_at")),
        "closed_dt": epoch_instant(F.col("closed_at")),
        "etl_loaded_at": loaded,
        "version": F.coalesce(epoch_instant(F.col("updated_at")), loaded),
        "is_deleted": F.when(F.col("is_deleted"), F.lit(1)).otherwise(F.lit(0)),
    }
    for c in FACT_TEXT_COLUMNS:
        values[c] = F.nullif(F.col(c), F.lit(""))
    for c in ["status_id", "pipeline_id", "loss_reason_id", "price", "account_id", "created_by", "updated_by", "score"]:
        values[c] = F.col(c)
    return flat.select(*[values[c].cast(t).alias(c) for c, t in FACT_SCHEMA], *(extra or []))
