"""Column layouts shared by the jobs: the flat lead export and the lead fact log."""

from __future__ import annotations

# The flat lead layout written for BI tools (32 columns, in this order).
FLAT_COLUMNS = [
    "client_id", "client_slug", "id", "name", "account_id", "pipeline_id", "status_id", "price",
    "created_at", "updated_at", "closed_at", "responsible_user_id", "created_by", "updated_by",
    "is_deleted", "loss_reason_id", "score", "created_dt", "updated_dt", "closed_dt",
    "phone", "email", "source", "utm_source", "utm_medium", "utm_campaign", "utm_content",
    "utm_term", "channel", "phone_from_name", "name_clean", "tags",
]

# Raw lead scalars copied unchanged into the flat layout.
RAW_SCALARS = [
    "id", "account_id", "pipeline_id", "status_id", "price", "created_at", "updated_at",
    "closed_at", "responsible_user_id", "created_by", "updated_by", "is_deleted",
    "loss_reason_id", "score",
]

# Lead fact log columns (33) with their Spark SQL types, in table order.
FACT_SCHEMA = [
    ("client_id", "bigint"), ("client_slug", "string"), ("lead_id", "bigint"), ("name", "string"),
    ("status_id", "bigint"), ("pipeline_id", "bigint"), ("loss_reason_id", "bigint"),
    ("price", "bigint"), ("account_id", "bigint"), ("created_by", "bigint"),
    ("updated_by", "bigint"), ("manager_id", "bigint"), ("created_at", "timestamp"),
    ("updated_at", "timestamp"), ("closed_at", "timestamp"), ("created_dt", "timestamp"),
    ("updated_dt", "timestamp"), ("closed_dt", "timestamp"), ("etl_loaded_at", "timestamp"),
    ("version", "timestamp"), ("score", "double"), ("is_deleted", "int"),
    ("utm_source", "string"), ("utm_medium", "string"), ("utm_campaign", "string"),
    ("utm_content", "string"), ("utm_term", "string"), ("source", "string"), ("phone", "string"),
    ("email", "string"), ("channel", "string"), ("phone_from_name", "string"),
    ("name_clean", "string"),
]
FACT_COLUMNS = [c for c, _ in FACT_SCHEMA]
FACT_TEXT_COLUMNS = [c for c, t in FACT_SCHEMA if t == "string" and c != "client_slug"]

# Required columns of landed CSV batches, by file kind.
REQUIRED_COLUMNS = {
    "leads_csv": [
        "client_slug", "id", "name", "account_id", "pipeline_id", "status_id",
        "responsible_user_id", "created_dt", "updated_dt", "closed_dt",
    ],
    "reasons_csv": [
        "client_id", "client_slug", "loss_reason_id", "loss_reason_name", "created_at",
        "updated_at", "sort",
    ],
    "statuses_csv": [
        "client_id", "client_slug", "pipeline_id", "pipeline_name", "status_id", "status_name",
        "sort", "is_final", "is_won", "is_lost", "updated_at",
    ],
}

STATUS_DIM_COLUMNS = [
    "client_id", "client_slug", "pipeline_id", "pipeline_name", "status_id", "status_name",
    "sort", "is_final", "is_won", "is_lost", "updated_at",
]
REASON_DIM_COLUMNS = [
    "client_id", "client_slug", "loss_reason_id", "loss_reason_name", "created_at", "updated_at",
    "sort",
]
SYNC_STATE_COLUMNS = ["client_id", "entity", "watermark_updated_at", "last_success_at", "last_error"]
