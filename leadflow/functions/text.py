"""Text cleaning as Spark SQL expressions.

Lead names, tag names and custom-field values arrive with HTML markup, character
references, irregular whitespace and Cyrillic text that was UTF-8 misread as
Latin-1.  The cleaning rules are generated as Spark SQL text and turned into a
Column with one ``F.expr`` call: the same expression built node by node from
Python would cost thousands of driver-to-JVM calls per cleaned column.  Every
expression uses only built-in functions, so the work stays inside the JVM, and
the generators compose inside SQL lambdas (``transform``/``filter``) over nested
arrays.

Generators take the SQL text of their input.  Inputs used more than once are
bound to a lambda variable first (``transform(array(x), v -> ...)[0]``), because
expressions inside higher-order lambdas get no common-subexpression elimination.
"""

from __future__ import annotations

import base64
import html.entities
import itertools
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() sees it: Unicode White_Space plus the
# information separators U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x{1C}-\x{1F}]+"
# An HTML tag as the cleaner removes it: '<', one or more non-'>' chars, '>'.
TAG_PATTERN = r"<[^>]+>"
# Mojibake markers: UTF-8 lead bytes of Cyrillic letters seen as Latin-1.
MOJIBAKE_MARKERS = r"[ÐÑ]"
LATIN1_ONLY = r"^[\x{00}-\x{FF}]*$"
# Characters that cleaning may change: a reference or tag start, a mojibake
# marker, or whitespace other than the plain space (one character class).
SPECIAL_CHARS = r"(?U)[[\s\x{1C}-\x{1F}&<ÐÑ]&&[^ ]]"

# Character-reference grammar (HTML5 tokenizer as implemented by Python's
# html.unescape): decimal, hexadecimal, or a name of up to 32 characters.
_DEC_REF = r"^&#([0-9]+);?"
_HEX_REF = r"^&#[xX]([0-9a-fA-F]+);?"
_NAMED_REF = r"^&([^\t\n\f <&#;]{1,32};?)"

# The reference table is split into this many strings; a lookup searches one.
_BUCKETS = 64

_names = itertools.count()


def _var(prefix: str) -> str:
    """A lambda variable name not used anywhere else in the generated text."""
    return f"_{prefix}{next(_names)}"


def let_sql(value: str, body) -> str:
    """Bind value to a fresh lambda variable and evaluate body(variable) once."""
    v = _var("v")
    return f"transform(array({value}), {v} -> {body(v)})[0]"


def _raw(pattern: str) -> str:
    """A regular expression as a raw SQL string literal."""
    if "'" in pattern:
        raise ValueError("pattern must not contain a single quote")
    return f"r'{pattern}'"


@lru_cache(maxsize=1)
def _entity_tables():
    """Named references from the HTML5 table shipped with Python's stdlib.

    Returns (names, values, legacy_names).  Legacy names are the entries that
    may appear without a trailing ';'; they are matched as the longest prefix.
    """
    table = html.entities.html5
    names = list(table.keys())
    values = [table[k] for k in names]
    legacy = sorted((k for k in names if not k.endswith(";")), key=lambda k: (-len(k), k))
    return names, values, legacy


def _bucket_of(name: str) -> int:
    """Bucket of a reference name; _bucket_sql computes the same in SQL."""
    first = ord(name[0]) if name else 0
    second = ord(name[1]) if len(name) > 1 else 0
    return (first + 31 * second + len(name)) % _BUCKETS


def _bucket_sql(name: str) -> str:
    return f"((ascii(substr({name}, 1, 1)) + 31 * ascii(substr({name}, 2, 1)) + length({name})) % {_BUCKETS})"


@lru_cache(maxsize=1)
def _buckets_sql() -> str:
    """The table as an array of strings of '\\x01name\\x02value' entries (base64 in the SQL text)."""
    names, values, _ = _entity_tables()
    buckets: list[list[str]] = [[] for _ in range(_BUCKETS)]
    for k, v in zip(names, values):
        buckets[_bucket_of(k)].append(f"\x01{k}\x02{v}")
    parts = []
    for b in buckets:
        encoded = base64.b64encode(("".join(b) + "\x01").encode("utf-8")).decode("ascii")
        parts.append(f"cast(unbase64('{encoded}') as string)")
    return "array(" + ", ".join(parts) + ")"


def _lookup_sql(table: str, name: str) -> str:
    """Value of a named reference (name is a variable or field), NULL if unknown.

    table is a variable bound to the bucket array.  The name's bucket string is
    searched for the delimited name; the value is the text after it up to the
    next entry.  Names and values never contain the delimiters U+0001 and U+0002.
    """
    b = _var("b")
    key = f"concat(chr(1), {name}, chr(2))"
    return let_sql(
        f"element_at({table}, {_bucket_sql(name)} + 1)",
        lambda s: f"transform(array(instr({s}, {key})), {b} -> "
        f"CASE WHEN {b} > 0 THEN substring_index(substr({s}, {b} + length({name}) + 2, 8), chr(1), 1) END)[0]",
    )


@lru_cache(maxsize=1)
def _overrides_sql() -> str:
    """Numeric references that HTML5 remaps: NUL, CR, and 0x80-0x9F as Windows-1252."""
    codes = [0x00, 0x0D]
    chars = ["�", "\r"]
    for n in range(0x80, 0xA0):
        try:
            ch = bytes([n]).decode("cp1252")
        except UnicodeDecodeError:
            ch = chr(n)
        codes.append(n)
        chars.append(ch)
    keys = ", ".join(str(c) for c in codes)
    vals = ", ".join(f"'\\u{ord(ch):04X}'" for ch in chars)
    return f"map_from_arrays(array({keys}), array({vals}))"


def _codepoint_sql(num: str) -> str:
    """Text of a referenced code point (num is a lambda variable)."""
    return (
        f"CASE WHEN {num} IN (0, 13) OR {num} BETWEEN 128 AND 159 THEN element_at({_overrides_sql()}, {num}) "
        f"WHEN {num} BETWEEN 55296 AND 57343 OR {num} > 1114111 THEN '\\uFFFD' "
        f"WHEN {num} BETWEEN 1 AND 8 OR {num} = 11 OR {num} BETWEEN 14 AND 31 OR {num} BETWEEN 127 AND 159 "
        f"OR {num} BETWEEN 64976 AND 65007 OR ({num} % 65536) >= 65534 THEN '' "
        f"ELSE decode(unhex(lpad(hex({num}), 8, '0')), 'UTF-32') END"
    )


def _number_sql(digits: str, base: int, max_len: int) -> str:
    """Digits to an int; more than max_len significant digits is out of range."""
    sig = f"regexp_replace({digits}, '^0+', '')"
    value = f"cast(conv({sig}, {base}, 10) as int)" if base != 10 else f"cast({sig} as int)"
    return f"CASE WHEN {sig} = '' THEN 0 WHEN length({sig}) > {max_len} THEN 1114112 ELSE {value} END"


def _decode_piece_sql(p: str) -> str:
    """Decode the reference at the start of a piece (a lambda variable) that begins with '&'."""
    _, _, legacy = _entity_tables()
    legacy_pattern = "^&(" + "|".join(legacy) + ")"
    r, n, nv = _var("r"), _var("n"), _var("nv")
    parts = (
        f"named_struct('d', regexp_extract({p}, {_raw(_DEC_REF)}, 1), "
        f"'dl', length(regexp_extract({p}, {_raw(_DEC_REF)}, 0)), "
        f"'h', regexp_extract({p}, {_raw(_HEX_REF)}, 1), "
        f"'hl', length(regexp_extract({p}, {_raw(_HEX_REF)}, 0)), "
        f"'n', regexp_extract({p}, {_raw(_NAMED_REF)}, 1), "
        f"'l', regexp_extract({p}, {_raw(legacy_pattern)}, 1))"
    )

    def rest(consumed: str) -> str:
        return f"substr({p}, {consumed} + 1)"

    def char(number: str) -> str:
        return f"transform(array({number}), {n} -> {_codepoint_sql(n)})[0]"

    named = let_sql(
        _buckets_sql(),
        lambda table: f"transform(array(named_struct('nv', {_lookup_sql(table, f'{r}.n')}, "
        f"'lv', {_lookup_sql(table, f'{r}.l')})), {nv} -> "
        f"CASE WHEN {nv}.nv IS NOT NULL THEN concat({nv}.nv, {rest(f'length({r}.n) + 1')}) "
        f"WHEN {r}.l != '' THEN concat({nv}.lv, {rest(f'length({r}.l) + 1')}) ELSE {p} END)[0]",
    )
    body = (
        f"CASE WHEN {r}.d != '' THEN concat({char(_number_sql(f'{r}.d', 10, 7))}, {rest(f'{r}.dl')}) "
        f"WHEN {r}.h != '' THEN concat({char(_number_sql(f'{r}.h', 16, 6))}, {rest(f'{r}.hl')}) "
        f"WHEN {r}.n = '' THEN {p} ELSE {named} END"
    )
    return f"transform(array({parts}), {r} -> {body})[0]"


def unescape_sql(x: str) -> str:
    """Decode HTML5 character references in x (a variable or column).

    The text is split before every '&' and the reference at the start of each
    piece is decoded; text without '&' skips the work.
    """
    p = _var("p")
    return (
        f"CASE WHEN contains({x}, '&') THEN array_join(transform(split({x}, '(?=&)'), {p} -> "
        f"CASE WHEN startswith({p}, '&') THEN {_decode_piece_sql(p)} ELSE {p} END), '') ELSE {x} END"
    )


def mojibake_sql(w: str) -> str:
    """Repair Cyrillic UTF-8 read as Latin-1 in w (a variable or column).

    Acts only when the text holds 'Ð' or 'Ñ', every character is in U+0000..U+00FF
    and those characters, taken as bytes, are valid UTF-8.  One pass is final:
    a repaired text always contains a character above U+00FF.
    """
    repaired = f"try_validate_utf8(cast(encode({w}, 'ISO-8859-1') as string))"
    return (
        f"CASE WHEN {w} RLIKE {_raw(MOJIBAKE_MARKERS)} AND {w} RLIKE {_raw(LATIN1_ONLY)} "
        f"THEN coalesce({repaired}, {w}) ELSE {w} END"
    )


def clean_sql(x: str) -> str:
    """Unescape references, turn tags into spaces, collapse whitespace, repair mojibake.

    x is referenced several times, so it must be a column, a lambda variable or
    a field of one.  NULL stays NULL.  Not idempotent: '&amp;amp;' gives '&amp;'.
    Text with no '&', '<', mojibake marker or irregular whitespace is returned
    as it is after one character-class test and a few substring checks.
    """
    collapsed = (
        f"trim(regexp_replace(regexp_replace({unescape_sql(x)}, {_raw(TAG_PATTERN)}, ' '), "
        f"{_raw(WHITESPACE_RUN)}, ' '))"
    )
    return f"CASE WHEN {needs_cleaning_sql(x)} THEN {let_sql(collapsed, mojibake_sql)} ELSE {x} END"


def needs_cleaning_sql(x: str) -> str:
    """True when clean_sql may change x: a special character, a double space, or a space at either end."""
    return (
        f"({x} RLIKE {_raw(SPECIAL_CHARS)} OR contains({x}, '  ') OR startswith({x}, ' ') OR endswith({x}, ' '))"
    )


def quote(column: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def clean_text(column: str) -> Column:
    """clean_text of a named column."""
    return F.expr(clean_sql(quote(column)))


def repair_mojibake(column: str) -> Column:
    """repair_mojibake of a named column."""
    return F.expr(mojibake_sql(quote(column)))
