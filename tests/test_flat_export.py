"""The flat export on a few made-up leads, with values worked out by hand from the rules."""

import os

from leadflow.plans import records
from leadflow.sources.tables import read_table


def field(code, name, *values):
    return {"field_code": code, "field_name": name, "values": [{"value": v} for v in values]}


def lead(number, name, fields=(), tags=(), **other):
    base = {"id": number, "name": name, "custom_fields_values": list(fields), "_embedded": {"tags": [{"name": t} for t in tags]},
            "created_at": 1704067200, "updated_at": 1704153600, "closed_at": None}
    return base | other


LEADS = [
    lead(1, "Новый лид: Анна &amp; Ко", [field("PHONE", None, "8 (000) 000-00-01"), field(None, "utm_source", "Ads")], ["Promo", "promo", "A"]),
    lead(2, "Сделка #12", [field(None, "Источник", "Рынок")]),
    lead(3, "Сделка по звонку 80000000002", closed_at=1704153601),
    lead(4, "Запрос whatsapp", [field("EMAIL", None, "a@example.org", "b@example.org")], ["Instagram"]),
    lead(5, None, [field(None, "utm_content", " ", "wash.example")]),
]
EXPECTED = {
    1: {"name": "Новый лид: Анна & Ко", "phone": "+70000000001", "utm_source": "Ads", "tags": "a; promo", "source": "",
        "created_dt": "2024-01-01 00:00:00", "updated_dt": "2024-01-02 00:00:00", "closed_dt": ""},
    2: {"source": "оффлайн", "channel": "", "phone": ""},
    3: {"source": "звонок", "channel": "звонок", "phone_from_name": "+70000000002", "name_clean": "", "closed_dt": "2024-01-02 00:00:01"},
    4: {"channel": "WhatsApp", "source": "instagram", "email": "a@example.org; b@example.org"},
    5: {"name": "", "utm_content": "wash.example", "source": "заявка с сайта", "channel": "заявка с сайта"},
}


def test_flat_leads(spark, data_dir, out_dir):
    tenant = read_table(spark, data_dir, "tenants").orderBy("id").first()
    schema = read_table(spark, data_dir, "lead_pages").schema
    page = dict.fromkeys(schema.names) | {"page_id": 1, "client_slug": tenant.client_slug.strip(), "page_no": 1, "leads": LEADS}
    spark.createDataFrame([page], schema).write.parquet(os.path.join(out_dir, "lead_pages.parquet"))
    marker = spark.createDataFrame([(tenant.id, "WASH.example", 142, 143)], read_table(spark, data_dir, "tenant_settings").schema)
    marker.write.parquet(os.path.join(out_dir, "tenant_settings.parquet"))
    for name in ("tenants", "slug_aliases", "crm_integrations"):
        read_table(spark, data_dir, name).write.parquet(os.path.join(out_dir, f"{name}.parquet"))
    rows = {r.position: r.asDict() for r in records.flat_leads(spark, out_dir).collect()}
    assert {k: {c: rows[k][c] for c in want} for k, want in EXPECTED.items()} == EXPECTED
