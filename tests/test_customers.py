import os
import random
from collections import defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from leadflow.operators.groups import linked_groups, links_by_value
from leadflow.plans.customers import customer_base, keyed_token, share_leads
from leadflow.plans.mart import leads_of
from leadflow.sources.tables import read_table


def contacts_of(row):
    phones = {("p", v.strip()) for v in (row.phone, row.phone_from_name) if v and v.strip()}
    return phones | ({("e", row.email.strip().lower())} if row.email and row.email.strip() else set())


def plain_customers(facts):
    """Groups of (client_id, lead_id) that share contacts, merged one row at a time."""
    group = {}
    holders = {}

    def root(lead):
        while group[lead] != lead:
            lead = group[lead]
        return lead

    for row in facts:
        lead = (row.client_id, row.lead_id)
        group.setdefault(lead, lead)
        for contact in contacts_of(row):
            other = holders.setdefault((row.client_id, *contact), lead)
            a, b = sorted((root(lead), root(other)))
            group[b] = a
    members = defaultdict(set)
    for lead in group:
        members[root(lead)].add(lead[1])
    return {(client, min(leads)): leads for (client, _), leads in members.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_customers_equal_plain_grouping(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    expected = plain_customers(read_table(spark, folder, "lead_facts").collect())
    leads = {(r.client_id, r.lead_id): r for r in leads_of(spark, folder).collect()}
    rows = customer_base(spark, folder).collect()
    assert {(r.client_id, r.customer_id) for r in rows} == expected.keys()
    for r in rows:
        own = [leads[r.client_id, lead] for lead in expected[r.client_id, r.customer_id]]
        won = [lead for lead in own if lead.outcome == "won"]
        first = min(own, key=lambda lead: (lead.created_date is None, str(lead.created_date), lead.lead_id))
        assert (r.leads, r.won, r.revenue, r.first_source) == (len(own), len(won), sum(lead.budget or 0 for lead in won), first.source)


def test_long_chain_and_very_common_phone(spark):
    # Made-up contacts: a chain of leads, each sharing one value with the next, and one number that all others share.
    chain = [(1, i, f"c{i + k}") for i in range(2000) for k in (0, 1)]
    common = [(1, 10_000 + i, "switchboard") for i in range(5000)] + [(2, 10_000, "switchboard")]
    values = spark.createDataFrame(chain + common, "client_id long, lead_id long, value string")
    groups = linked_groups(links_by_value(values)).groupBy("client_id", "first_lead").count().collect()
    assert {tuple(r) for r in groups} == {(1, 0, 2000), (1, 10_000, 5000)}


def test_random_contacts_equal_plain_grouping(spark):
    # Made-up contacts that few leads share.
    rng = random.Random(3)
    values = [(rng.randint(1, 2), rng.randint(1, 60), rng.choice("pe") + str(rng.randint(1, 70))) for _ in range(90)]
    rows = [SimpleNamespace(client_id=c, lead_id=i, phone=v[1:] if v[0] == "p" else None, phone_from_name=None, email=v[1:] if v[0] == "e" else None) for c, i, v in values]
    found = defaultdict(set)
    for r in linked_groups(links_by_value(spark.createDataFrame(values, "client_id long, lead_id long, value string").distinct())).collect():
        found[r.client_id, r.first_lead].add(r.lead_id)
    assert found == {key: leads for key, leads in plain_customers(rows).items() if len(leads) > 1}


def test_tokens(spark):
    import hashlib
    import hmac

    for secret in ("s", "a longer secret " * 8):
        row = spark.range(1).select(keyed_token(F.lit("phone:1:79001112233"), secret).alias("t")).first()
        assert row.t == hmac.new(secret.encode(), b"phone:1:79001112233", hashlib.sha256).hexdigest()


def test_shared_log_keeps_customers(spark, data_dir, tmp_path):
    facts = read_table(spark, data_dir, "lead_facts")
    shared = share_leads(spark, data_dir, "made-up secret", str(tmp_path))
    assert shared.count() == facts.count() and "name" not in shared.columns
    groups = plain_customers(shared.collect())
    assert groups == plain_customers(facts.collect())
    same = share_leads(spark, data_dir, "made-up secret", str(tmp_path))
    assert same.exceptAll(shared).isEmpty()
    phones = {r.phone for r in shared.select("phone").distinct().collect() if r.phone}
    other = {r.phone for r in share_leads(spark, data_dir, "another", str(tmp_path)).select("phone").distinct().collect() if r.phone}
    assert phones and len(phones) == len(other) and not phones & other
