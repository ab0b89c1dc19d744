"""Marketing source and channel attribution for a flattened lead.

The rules run in a fixed order and later rules override earlier ones:

1. a title that is only 'сделка #<digits>' is an offline deal;
2. a title mentioning a call makes both source and channel 'звонок';
3. the tenant's web-site host anywhere in the lead makes both 'заявка с сайта';
4. the source is cleaned, 'sip' and the word 'va' become 'звонок', then lowercased;
5. an 'instagram' tag forces the source to 'instagram';
6. the channel is cleaned.

The site host is a per-tenant column, so one expression serves every tenant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import clean_text, needs_cleaning_sql

# Labels the rules assign (Russian business vocabulary of the CRM reports).
OFFLINE = "оффлайн"
CALL = "звонок"
SITE_REQUEST = "заявка с сайта"
INSTAGRAM = "instagram"

OFFLINE_TITLE = r"(?iU)^\s*сделка\s*#\s*\d+\s*$"
CALL_WORDS = ["по звонку", "звонок"]
TELEPHONY_WORDS = r"(?iU)sip|\bva\b"


def attribute(
    df: DataFrame,
    name2: str,
    name_clean: str,
    source: str,
    channel: str,
    utms: list[str],
    tags: str,
    site_marker: str,
) -> DataFrame:
    """Replace the source and channel columns of df by the attributed values.

    name2 is the title cleaned twice (the stored name cleaned once more); all
    other text inputs are flattened values, never NULL.  Rules are staged as
    separate projections so each intermediate value is computed once.
    """
    low_name = F.lower(F.col(name2))
    is_call = F.lit(False)
    for word in CALL_WORDS:
        is_call = is_call | low_name.contains(word)
    # Rules 1 and 2.
    df = df.withColumns(
        {
            source: F.when(is_call, F.lit(CALL))
            .when(F.col(name2).rlike(OFFLINE_TITLE), F.lit(OFFLINE))
            .otherwise(F.col(source)),
            channel: F.when(is_call, F.lit(CALL)).otherwise(F.col(channel)),
        }
    )
    # Rule 3: the stored fields cleaned once more, joined by spaces, lowercased.  The
    # stored name cleaned again is name2; channel is one of the fixed labels here,
    # which cleaning leaves unchanged.  When no field needs cleaning (one regex
    # test over the fields joined by '|', where a '|' next to a space also
    # counts) the fields are joined as they are.
    recleaned = [name_clean, source, *utms, tags]
    slow = F.lower(
        F.concat_ws(" ", F.col(name2), *[clean_text(c) for c in [name_clean, source]], F.col(channel),
                    *[clean_text(c) for c in [*utms, tags]])
    )
    fast = F.lower(F.concat_ws(" ", F.col(name2), F.col(name_clean), F.col(source), F.col(channel),
                               *[F.col(c) for c in [*utms, tags]]))
    df = df.withColumn("_joined", F.concat_ws("|", *[F.col(c) for c in recleaned]))
    needs = F.expr(needs_cleaning_sql("_joined")) | F.col("_joined").contains("| ") | F.col("_joined").contains(" |")
    combined = F.when(needs, slow).otherwise(fast)
    marker = F.lower(F.col(site_marker))
    df = df.withColumn("_on_site", marker.isNotNull() & combined.contains(marker))
    on_site = F.col("_on_site")
    df = df.withColumns(
        {
            "_src3": F.when(on_site, F.lit(SITE_REQUEST)).otherwise(F.col(source)),
            channel: F.when(on_site, F.lit(SITE_REQUEST)).otherwise(F.col(channel)),
        }
    )
    chan = F.col(channel)
    # Rule 4.
    src = F.lower(F.regexp_replace(clean_text("_src3"), TELEPHONY_WORDS, CALL))
    # Rule 5.
    low_tags = F.lower(clean_text(tags))
    tag_list = F.transform(F.split(low_tags, ";"), lambda t: F.trim(t))
    tagged = low_tags.contains(INSTAGRAM) & F.array_contains(tag_list, INSTAGRAM)
    src = F.when(tagged, F.lit(INSTAGRAM)).otherwise(src)
    # Rule 6: the channel is a fixed label or the title keyword's label, already clean.
    return df.withColumns({source: src, channel: chan}).drop("_on_site", "_src3", "_joined")
