"""Custom fields and tags of a raw lead, folded with Spark higher-order functions.

``custom_fields_values`` is an ordered array of fields, each with a code, a name
and a list of values.  The pivot fills eight text slots as a left-to-right fold would: a field may only
fill a UTM slot that earlier fields left empty, so eight independent "first
match" filters would not agree; see ``with_custom_fields``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.names import normalize_phone_sql
from leadflow.functions.text import clean_sql, let_sql, quote

# UTM slots in the order a field name is tested against them.
UTM_SLOTS = ["utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term"]
PIVOT_SLOTS = ["phone", "email", "source"] + UTM_SLOTS
# A field whose cleaned, lowercased name contains this word (or equals 'source')
# also fills the lead's source.
SOURCE_FIELD_WORD = "источник"


def _prepared_fields_sql(fields: str) -> str:
    """Fields that may fill a slot, each with its joined cleaned values v, uppercased code,
    lowercased clean name n, the phone form p of v for PHONE fields, and the 0-based position i.

    Codes and names are looked at first: the values of a field that fits no slot are not cleaned.
    """
    f, z, y, q, r, i = "_cf", "_cz", "_cy", "_cq", "_cr", "_ci"
    name = f"lower(transform(array(coalesce({f}.field_name, '')), {q} -> {clean_sql(q)})[0])"
    named = (
        f"transform({fields}, {f} -> named_struct('code', upper(coalesce({f}.field_code, '')), "
        f"'n', {name}, 'values', {f}.values))"
    )
    words = [*UTM_SLOTS, SOURCE_FIELD_WORD]
    fits = " OR ".join(
        [f"{r}.code IN ('PHONE', 'EMAIL')", f"{r}.n = 'source'"] + [f"contains({r}.n, '{w}')" for w in words]
    )
    value = (
        f"array_join(filter(transform(filter({r}.values, {z} -> {z}.value IS NOT NULL), "
        f"{z} -> {clean_sql(f'{z}.value')}), {y} -> {y} != ''), '; ')"
    )

    def prepared(v: str) -> str:
        phone = f"CASE WHEN {r}.code = 'PHONE' THEN {normalize_phone_sql(v)} END"
        return f"named_struct('v', {v}, 'code', {r}.code, 'n', {r}.n, 'p', {phone}, 'i', {i})"

    return f"transform(filter({named}, {r} -> {fits}), ({r}, {i}) -> {let_sql(value, prepared)})"


def _first_index(arr: Column, cond) -> Column:
    """0-based index of the first element satisfying cond, NULL when none does."""
    return F.array_min(F.transform(F.filter(arr, cond), lambda x: x["i"]))


def _utm_candidate(slot: str, taken: list[Column]):
    """Fields that may fill a UTM slot: other fields naming it that took no earlier slot."""

    def cond(x: Column) -> Column:
        c = x["n"].contains(slot)
        for t in taken:
            c = c & ~x["i"].eqNullSafe(t)
        return c

    return cond


def with_custom_fields(df: DataFrame, fields_col: str) -> DataFrame:
    """Add phone, email, source and the five UTM columns pivoted from a custom-field array.

    Folding the fields in order, a slot is filled by the first field eligible for
    it, and eligibility depends only on which earlier slots that field could
    take.  So each slot is found with one "first index" search over the array,
    in slot order, staged as separate projections so every search runs once:

    * phone: PHONE fields with a value take the phone slot while it is still
      '' (a value that normalizes to '' leaves it empty for the next one);
    * email: the first EMAIL field with a value;
    * every other field with a value is tested against the UTM slots in order
      and fills the first one its name mentions that no earlier field filled;
    * independently, it fills source if its name holds 'источник' or is 'source'.
    """
    tmp = ["_pf", "_g", "_e", "_po"] + [f"_f{k}" for k in range(len(UTM_SLOTS))] + ["_fs"]
    df = df.withColumn("_pf", F.expr(_prepared_fields_sql(quote(fields_col))))
    pf = F.col("_pf")
    df = df.withColumns(
        {
            "_g": _first_index(pf, lambda x: (x["v"] != "") & (x["code"] == "PHONE") & (x["p"] != "")),
            "_e": _first_index(pf, lambda x: (x["v"] != "") & (x["code"] == "EMAIL")),
        }
    )
    g, e = F.col("_g"), F.col("_e")

    def other(x: Column) -> Column:
        takes_phone = (x["code"] == "PHONE") & (g.isNull() | (x["i"] <= g))
        takes_email = (x["code"] == "EMAIL") & x["i"].eqNullSafe(e)
        return (x["v"] != "") & ~takes_phone & ~takes_email

    df = df.withColumn(
        "_po", F.transform(F.filter(pf, other), lambda x: F.struct(x["n"].alias("n"), x["i"].alias("i")))
    )
    po = F.col("_po")
    taken: list[Column] = []
    for k, slot in enumerate(UTM_SLOTS):
        df = df.withColumn(f"_f{k}", _first_index(po, _utm_candidate(slot, list(taken))))
        taken.append(F.col(f"_f{k}"))
    df = df.withColumn(
        "_fs", _first_index(po, lambda x: x["n"].contains(SOURCE_FIELD_WORD) | (x["n"] == "source"))
    )

    def value_at(idx: Column, part: str = "v") -> Column:
        return F.coalesce(F.get(pf, idx)[part], F.lit(""))

    values = {"phone": value_at(g, "p"), "email": value_at(e), "source": value_at(F.col("_fs"))}
    for k, slot in enumerate(UTM_SLOTS):
        values[slot] = value_at(F.col(f"_f{k}"))
    return df.withColumns(values).drop(*tmp)


def normalize_tags(tags_col: str) -> Column:
    """Tag names cleaned, lowercased, distinct, sorted by code point and joined by '; '.

    NULL and '' names are dropped before cleaning, so a name that cleans to ''
    still takes part.  No tags gives ''.
    """
    t = "_tag"
    kept = f"filter({quote(tags_col)}, {t} -> {t} IS NOT NULL AND {t} != '')"
    cleaned = f"transform({kept}, {t} -> lower({clean_sql(t)}))"
    return F.expr(f"coalesce(array_join(array_sort(array_distinct({cleaned})), '; '), '')")
