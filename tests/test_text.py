"""Cleaning rules on hand-made values."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadflow.functions.fields import normalize_tags, with_custom_fields
from leadflow.functions.names import clean_lead_name, detect_channel, name_phone, normalize_phone
from leadflow.functions.text import clean_text, repair_mojibake
from leadflow.functions.times import parse_reason_time, parse_since_bound, parse_status_time


def one(spark, col_fn, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col_fn(df.columns[0])).collect()]


# The values below are made up for the tests, including the deliberately garbled text.


def test_clean_text_examples(spark):
    got = one(spark, clean_text, ["<b>A</b>&nbsp;&amp; B", "&lt;i&gt;x", "&amp;amp;", None, "  a\n\t b ", "&notit; &amp x"])
    assert got == ["A & B", "x", "&amp;", None, "a b", "¬it; & x"]


def test_mojibake(spark):
    broken = "Привет".encode("utf-8").decode("latin-1")
    assert one(spark, repair_mojibake, [broken, "Ñandu", "Ðя", None]) == ["Привет", "Ñandu", "Ðя", None]


def test_phones(spark):
    assert one(spark, normalize_phone, ["8 (000) 000-00-01", "000 000 00 01", "none"]) == [
        "+70000000001", "0000000001", ""
    ]


def test_name_parts(spark):
    names = ["Новый лид звонок с +70000000001", "Новый лид: Telegram", "Сделка по звонку 80000000002", "Запись 2024-01-15"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    df = df.withColumn("p", name_phone("n"))
    rows = df.select("p", clean_lead_name(F.col("n"), F.col("p")).alias("c"), detect_channel(F.col("n")).alias("ch")).collect()
    assert [(r.p, r.c, r.ch) for r in rows] == [
        ("+70000000001", "звонок с", "Call"),
        ("", "Telegram", "Telegram"),
        ("+70000000002", "", "Call"),
        ("20240115", "Запись", ""),
    ]


def test_tags(spark):
    df = spark.createDataFrame([(["Promo", "promo", "Avito", None],), (["<br>", "a"],), (None,)], "t array<string>")
    assert [r[0] for r in df.select(normalize_tags("t")).collect()] == ["avito; promo", "; a", ""]


def test_custom_fields(spark):
    schema = "k int, f array<struct<field_code:string,field_name:string,values:array<struct<value:string>>>>"
    rows = [
        (1, [("PHONE", None, [("80000000001",), ("80000000002",)])]),
        (2, [("PHONE", None, [("none",)]), ("PHONE", None, [("80000000002",)])]),
        (3, [(None, "utm_source utm_medium", [("a",)]), (None, "utm_source utm_medium", [("b",)])]),
        (4, [(None, "Источник utm_source", [("Ads",)])]),
        (5, None),
        (6, [(None, "Colour", [("red",)]), ("PHONE", "utm_term", [(None,)]), None, ("phone", "UTM_term", [("1",)]),
             ("PHONE", "&#117;tm_term", [("<b>", ), ("2",)]), ("Email", None, None), ("EMAIL", None, [("&lt;",)])]),
    ]
    df = with_custom_fields(spark.createDataFrame(rows, schema), "f").orderBy("k").collect()
    assert df[0].phone == "8000000000180000000002"
    assert df[1].phone == "+70000000002"
    assert (df[2].utm_source, df[2].utm_medium) == ("a", "b")
    assert (df[3].utm_source, df[3].source) == ("Ads", "Ads")
    assert df[4].phone == "" and df[4].utm_term == ""
    assert (df[5].phone, df[5].utm_term, df[5].email, df[5].source) == ("1", "2", "<", "")


def test_time_dialects(spark):
    df = spark.createDataFrame([("22.04.2025 8:47", "2024-01-01T10:00:00+05:00")], "r string, s string")
    row = df.select(
        parse_reason_time(F.col("r")).cast("string"), parse_status_time(F.col("s")).cast("string"),
        parse_since_bound(F.col("s")).cast("string"),
    ).first()
    assert tuple(row) == ("2025-04-22 08:47:00", "2024-01-01 10:00:00", "2024-01-01 05:00:00")


def test_clean_text_more_examples(spark):
    """Pairs worked out by hand from the cleaning rules."""
    pairs = {
        "&#1055;&#x420;": "ПР", "a&nbsp;b\xa0c": "a b c", "x < y": "x < y", "<a href='q'>link</a>s": "link s",
        "&lt;b&gt;bold&lt;/b&gt;": "bold", "1 &copy 2": "1 © 2", "<>": "<>", " \n ": "", "tail <b": "tail <b",
        "&notin;": "∉", "R&D": "R&D",
    }
    assert one(spark, clean_text, list(pairs)) == list(pairs.values())


PLAIN = st.text(st.sampled_from("abcXYZ 019.,-яП"), max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(PLAIN, min_size=1, max_size=20))
def test_clean_text_properties(spark, values):
    """Plain text only loses spare spaces; markup around it makes no difference."""
    plain = [" ".join(v.split()) for v in values]
    assert one(spark, clean_text, values) == plain
    assert one(spark, clean_text, [f"<p>{v}</p>&nbsp;" for v in values]) == plain


def test_lower_bound_dialects(spark):
    want = {
        "20240101T100000Z": "2024-01-01 10:00:00", "2024-01-01T10": "2024-01-01 10:00:00",
        "\t2024-01-01 10:00:00": "2024-01-01 10:00:00", "0001704067200": "2024-01-01 00:00:00",
        "2024-01-01T10:00:00.123456789+0530": "2024-01-01 04:30:00.123456", "2024-01-01": "2024-01-01 00:00:00",
        "2024-13-01T10": None, "soon": None, "": None, "99999999999999999999": None,
    }
    assert one(spark, lambda c: parse_since_bound(F.col(c)).cast("string"), list(want)) == list(want.values())
