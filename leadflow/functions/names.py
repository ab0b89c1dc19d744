"""Phones, channels and readable names parsed out of lead titles.

CRM lead titles are generated text such as 'Новый лид звонок с +7 ...'.  These
expressions pull the contact channel and phone number out of a title and strip
the generated prefixes, using regular expressions evaluated by the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.text import clean_sql, let_sql, quote

# A phone-like run: optional '+', a digit, eight or more digits, whitespace,
# '-', '(' or ')', then a digit.  It also matches ISO dates and long deal numbers.
PHONE_RUN = r"(?U)\+?\d[\d\s\-()]{8,}\d"

# Prefixes the CRM puts in front of generated lead titles, tried in this order,
# case-sensitive; the first one the title starts with is removed.
CRM_TITLE_PREFIXES = [
    "Новый лид ",
    "Новый лид: ",
    "Новый лид - ",
    "Сделка по звонку ",
    "Новый лид звонок с ",
]

# Title keywords and the channel they name, first hit wins.
CHANNEL_KEYWORDS = [
    ("whatsapp", "WhatsApp"),
    ("telegram", "Telegram"),
    ("звон", "Call"),
]


def phone_sql(d: str) -> str:
    """Russian numbers to '+7' and ten digits, else the bare digits ('' without digits).

    d is a variable holding the text; only its decimal digits are kept.
    """

    def with_plus(e: str) -> str:
        return f"CASE WHEN length({e}) = 11 AND startswith({e}, '7') THEN concat('+', {e}) ELSE {e} END"

    def trunk_to_seven(e: str) -> str:
        return f"CASE WHEN length({e}) = 11 AND startswith({e}, '8') THEN concat('7', substr({e}, 2)) ELSE {e} END"

    digits = f"regexp_replace({d}, r'(?U)\\D', '')"
    return let_sql(let_sql(digits, trunk_to_seven), with_plus)


def normalize_phone_sql(x: str) -> str:
    """Normalize a raw phone value x: clean the text, keep its decimal digits, apply the +7 rule."""
    return let_sql(clean_sql(x), phone_sql)


def normalize_phone(column: str) -> Column:
    return F.expr(normalize_phone_sql(quote(column)))


def detect_channel(clean_name: Column) -> Column:
    """'WhatsApp', 'Telegram' or 'Call' from keywords in an already cleaned title, else ''."""
    low = F.lower(clean_name)
    expr = F.lit("")
    for keyword, channel in reversed(CHANNEL_KEYWORDS):
        expr = F.when(low.contains(keyword), F.lit(channel)).otherwise(expr)
    return expr


def name_phone(clean_name: str) -> Column:
    """The first phone-like run of a cleaned title column, normalized; '' when there is none.

    The run holds only digits, whitespace and '+-()', so cleaning it again would
    change nothing and is skipped.
    """
    run = f"regexp_extract({quote(clean_name)}, r'{PHONE_RUN}', 0)"
    return F.expr(let_sql(run, lambda r: f"CASE WHEN {r} = '' THEN '' ELSE {phone_sql(r)} END"))


def strip_title_prefix(clean_name: Column) -> Column:
    expr = clean_name
    for prefix in reversed(CRM_TITLE_PREFIXES):
        expr = F.when(
            clean_name.startswith(prefix), F.trim(F.substring(clean_name, len(prefix) + 1, 1 << 30))
        ).otherwise(expr)
    return expr


def clean_lead_name(clean_name: Column, phone_from_name: Column) -> Column:
    """Strip one CRM prefix; when the title holds a phone, remove every phone run too."""
    stripped = strip_title_prefix(clean_name)
    without_phones = F.regexp_replace(F.trim(F.regexp_replace(stripped, PHONE_RUN, "")), r"(?U)\s+", " ")
    return F.when(phone_from_name != "", without_phones).otherwise(stripped)
