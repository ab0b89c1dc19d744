"""CRM account domains normalized to base URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_domain(raw: Column) -> Column:
    """Trim, drop trailing '/', add 'https://' unless an http(s) scheme is present in any case.

    Blank stays blank; the scheme's case is kept.  Applying it twice changes nothing.
    """
    s = F.regexp_replace(F.trim(F.coalesce(raw, F.lit(""))), "/+$", "")
    low = F.lower(s)
    has_scheme = low.startswith("https://") | low.startswith("http://")
    return F.when(s == "", F.lit("")).when(has_scheme, s).otherwise(F.concat(F.lit("https://"), s))
