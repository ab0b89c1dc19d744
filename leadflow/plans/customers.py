"""Customers behind the leads, and the fact log without their contacts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators.groups import linked_groups, links_by_value
from leadflow.operators.mart import total, trimmed
from leadflow.operators.versions import LEAD_KEY
from leadflow.plans.mart import leads_of
from leadflow.schemas import FACT_COLUMNS
from leadflow.session import new_work_dir, use_utc
from leadflow.sinks.versions import read_last_version, write_new_version
from leadflow.sources.tables import read_table

PHONES = ("phone", "phone_from_name")


def contact_values(facts: DataFrame) -> DataFrame:
    """Every contact that any version of a lead had: client_id, lead_id and value.

    Phones and emails are kept apart by a mark in front; the case of emails does not matter.
    """
    values = [F.concat(F.lit("p"), trimmed(F.col(c))) for c in PHONES] + [F.concat(F.lit("e"), F.lower(trimmed(F.col("email"))))]
    return facts.select(*LEAD_KEY, F.explode(F.array(*values)).alias("value")).where("value IS NOT NULL").distinct()


def customer_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer: leads that share contacts, directly or through other leads of the tenant."""
    leads = leads_of(spark, tables_dir)
    groups = linked_groups(links_by_value(contact_values(read_table(spark, tables_dir, "lead_facts"))))
    won, created = F.col("outcome") == "won", F.col("created_date")
    return (
        leads.join(groups, LEAD_KEY, "left")
        .groupBy("client_id", F.coalesce("first_lead", "lead_id").alias("customer_id"))
        .agg(
            F.count("*").alias("leads"),
            F.count_if(won).alias("won"),
            total(F.when(won, F.col("budget"))).alias("revenue"),
            F.min(created).alias("first_date"),
            F.max(created).alias("last_date"),
            F.min_by("source", F.struct(created.isNull(), created, "lead_id")).alias("first_source"),
        )
    )


SHARED_COLUMNS = [c for c in FACT_COLUMNS if c not in ("name", "name_clean", *PHONES, "email")] + [*PHONES, "email"]


def keyed_token(text: Column, secret: str) -> Column:
    """A token that only the holder of the secret can compute: a keyed hash (HMAC with SHA-256).

    The secret is turned into the two padded keys here, so it stands in no plan in plain form.
    """
    key = secret.encode()
    if len(key) > 64:
        from hashlib import sha256

        key = sha256(key).digest()
    inner, outer = (F.lit(bytes(b ^ pad for b in key.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def share_leads(spark: SparkSession, tables_dir: str, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Publish the fact log without names, its contacts replaced by tokens.

    Equal contacts of a tenant have equal tokens under one ``secret``.  Without a secret a random
    one is used, so that tokens can't be compared with other runs.
    """
    import secrets

    use_utc(spark)
    secret = secret or secrets.token_hex(32)
    facts = read_table(spark, tables_dir, "lead_facts")

    def token(kind: str, value: Column) -> Column:
        return keyed_token(F.concat_ws(":", F.lit(kind), F.col("client_id"), value), secret)

    contacts = {c: F.when(trimmed(F.col(c)).isNotNull(), token("phone", trimmed(F.col(c)))) for c in PHONES}
    email = F.lower(trimmed(F.col("email")))
    shared = facts.withColumns({**contacts, "email": F.when(email.isNotNull(), token("email", email))}).select(*SHARED_COLUMNS)
    path = f"{out_dir or new_work_dir(spark, 'shared')}/shared_leads"
    write_new_version(shared, path, ["client_id"])
    return read_last_version(spark, path, shared.schema).select(*SHARED_COLUMNS)
