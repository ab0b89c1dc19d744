"""Whole-lead flattening: source, channel, phone and name from the ordered rules."""

from pyspark.sql import functions as F

from leadflow.operators.flatten import flatten_records

RECORD = (
    "page_id bigint, position int, name string, created_at bigint, updated_at bigint, closed_at bigint, "
    "custom_fields_values array<struct<field_code:string,field_name:string,values:array<struct<value:string>>>>, "
    "tags array<string>, site_marker string"
)

# Made-up lead titles and fields covering every rule, with the site host shop.example.
CASES = [
    ("Новый лид звонок с +70000000001", None, None, "звонок", "звонок", "+70000000001", "звонок с"),
    ("Сделка по звонку 80000000002", None, None, "звонок", "звонок", "+70000000002", ""),
    ("Новый лид написал в WhatsApp", "WhatsApp", None, "whatsapp", "WhatsApp", "", "написал в WhatsApp"),
    ("Форма [shop.example]", None, None, "заявка с сайта", "заявка с сайта", "", "Форма [shop.example]"),
    ("Новый лид: Telegram", None, None, "", "Telegram", "", "Telegram"),
    ("СДЕЛКА #12", "shop.example", None, "оффлайн", "", "", "СДЕЛКА #12"),
    ("Перезвонить", "SIP-1", None, "звонок-1", "Call", "", "Перезвонить"),
    ("Звонок shop.example", None, ["Instagram"], "instagram", "заявка с сайта", "", "Звонок shop.example"),
    ("Запись 2024-01-15", "gossip", None, "gosзвонок", "", "20240115", "Запись"),
]


def test_rules(spark):
    rows = []
    for i, (name, src, tags, *_rest) in enumerate(CASES):
        fields = [(None, "source", [(src,)])] if src else None
        rows.append((1, i + 1, name, 0, 0, None, fields, tags, "shop.example"))
    flat = flatten_records(spark.createDataFrame(rows, RECORD)).orderBy("position")
    got = [(r.source, r.channel, r.phone_from_name, r.name_clean) for r in flat.collect()]
    assert got == [tuple(c[3:]) for c in CASES]


def test_no_site_marker_turns_rule_off(spark):
    rows = [(1, 1, "Форма [shop.example]", 0, 0, None, None, None, None)]
    flat = flatten_records(spark.createDataFrame(rows, RECORD)).first()
    assert (flat.source, flat.channel) == ("", "")


def test_flat_text_never_null(spark):
    rows = [(1, 1, None, None, None, None, None, None, None)]
    flat = flatten_records(spark.createDataFrame(rows, RECORD))
    texts = ["name", "created_dt", "phone", "email", "source", "channel", "phone_from_name", "name_clean", "tags"]
    assert all(v == "" for v in flat.select(*texts).first())
    assert flat.select(F.col("updated_dt")).first()[0] == ""
