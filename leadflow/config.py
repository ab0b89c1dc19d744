"""Defaults that tenant tables may override."""

from __future__ import annotations

# Time zone of a tenant whose registry row has none.
DEFAULT_TIMEZONE = "Asia/Yekaterinburg"
# CRM status ids of won and lost deals, used when a tenant has no settings row.
DEFAULT_WON_STATUS = 142
DEFAULT_LOST_STATUS = 143
# Late-data allowance subtracted from the stored watermark, in minutes.
DEFAULT_OVERLAP_MINUTES = 10
# Report labels for lost deals whose reason is missing from the dictionary or not filled in.
REASON_NOT_FOUND = "Причина не найдена в справочнике"
REASON_NOT_FILLED = "Причины отказов не заполнены"
# Error text recorded, word for word, when a first lead run finds nothing to load.
EMPTY_FIRST_RUN_ERROR = "Валидация CSV лидов не пройдена, загрузка в ClickHouse отменена."
# Longest error text kept in the sync state; longer ones are cut and end in '...'.
MAX_ERROR_CHARS = 10_000
# Sync-state entity names.
ENTITY_LEADS = "leads"
ENTITY_REASONS = "loss_reasons"
ENTITY_STATUSES = "statuses"
FACT_TABLE = "leads_fact"
