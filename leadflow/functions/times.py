"""Timestamp dialects and tenant-local calendar days.

All parsers return NULL for text they do not accept; the strict loaders turn a
NULL from non-blank text into a refusal of the whole file.  Session time zone is
UTC, so zone-less text is read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.config import DEFAULT_TIMEZONE

UTC_TEXT = "yyyy-MM-dd HH:mm:ss"
# ISO-8601 date-times in extended or basic form: date, optional hour, minute, second and
# fraction, optional 'Z' or offset.
ISO_DATE_TIME = (
    r"^(\d{4})(-?)(\d{2})\2(\d{2})(?:[T ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?)?)?"
    r"(?:Z|([+-]\d{2}):?(\d{2})?)?$"
)
ALL_ASCII_DIGITS = r"^[0-9]+$"


def parse_utc_text(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' read as UTC, else NULL."""
    return F.try_to_timestamp(c, F.lit(UTC_TEXT))


def parse_since_bound(raw: Column) -> Column:
    """Lower bound of an extraction run: epoch digits, 'yyyy-MM-dd HH:mm:ss' prefix, or ISO-8601.

    Returns the UTC instant or NULL when the text is blank or unreadable.
    """
    s = F.regexp_replace(raw, r"^\s+|\s+$", "")
    epoch = _epoch_instant(s.try_cast("bigint"))
    prefix_ok = (~s.contains("T")) & (F.length(s) >= 19) & (F.substring(s, 11, 1) == " ")
    prefix = F.when(prefix_ok, parse_utc_text(F.substring(s, 1, 19)))
    iso = F.when(s.rlike(ISO_DATE_TIME), F.try_to_timestamp(_iso_text(s)))
    return (
        F.when(s == "", F.lit(None).cast("timestamp"))
        .when(s.rlike(ALL_ASCII_DIGITS), epoch)
        .otherwise(F.coalesce(prefix, iso))
    )


def _iso_text(s: Column) -> Column:
    """An ISO-8601 date-time written out in full, with microseconds and an offset."""

    def part(number: int, missing: str) -> Column:
        found = F.regexp_extract(s, ISO_DATE_TIME, number)
        return F.when(found == "", F.lit(missing)).otherwise(found)

    date = F.concat_ws("-", part(1, ""), part(3, ""), part(4, ""))
    clock = F.concat_ws(":", part(5, "00"), part(6, "00"), part(7, "00"))
    return F.concat(date, F.lit(" "), clock, F.lit("."), F.rpad(part(8, "0"), 6, "0"), part(9, "+00"), F.lit(":"), part(10, "00"))


def _epoch_instant(seconds: Column) -> Column:
    return F.when(seconds.between(-62135596800, 253402300799), F.timestamp_seconds(seconds))


def parse_reason_time(c: Column) -> Column:
    """Loss reason times: 'd.M.yyyy H:mm' or 'yyyy-MM-dd HH:mm:ss', UTC; NULL when unreadable."""
    return F.coalesce(F.try_to_timestamp(c, F.lit("d.M.yyyy H:mm")), parse_utc_text(c))


def parse_status_time(c: Column) -> Column:
    """Status times: 'T' as a space, text from the first '+' cut off (offset not applied)."""
    s = F.trim(F.split(F.regexp_replace(c, "T", " "), r"\+").getItem(0))
    return parse_utc_text(s)


def local_date(ts: Column, tz: Column) -> Column:
    """Calendar date of a UTC instant in an IANA zone (default zone when NULL)."""
    zone = F.coalesce(tz, F.lit(DEFAULT_TIMEZONE))
    return F.to_date(F.from_utc_timestamp(ts, zone))
