"""Leads joined to groups by what they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.session import stored


def stored_links(rows: DataFrame) -> DataFrame:
    return stored(rows, "links")


def links_by_value(values: DataFrame) -> DataFrame:
    """Link every lead to the first lead with the same value: rows (client_id, a, b).

    ``values`` has client_id, lead_id and ``value``.  A value that very many leads share gives one
    link for each of them, not one for each pair.  First leads are stored before the join, so
    that Spark can send them to all tasks or split a frequent value.
    """
    firsts = stored_links(values.groupBy("client_id", "value").agg(F.min("lead_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n"))
    linked = values.join(firsts, ["client_id", "value"]).where("lead_id <> b")
    return linked.select("client_id", F.col("lead_id").alias("a"), "b").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """(client_id, lead_id, first_lead) for all linked leads: the smallest lead that links lead to.

    Every lead points to a smaller lead of its group.  In a round, a lead and the one it points to
    are offered what the lead's neighbours point to, and then each takes over where its target
    points.  Distances double, so a chain of a million leads takes some twenty rounds.
    """
    links = stored_links(links.select("client_id", "a", "b").union(links.select("client_id", "b", "a")).distinct())
    points = stored_links(links.groupBy("client_id", F.col("a").alias("lead")).agg(F.least("lead", F.min("b")).alias("to")))
    while True:
        ends = points.select("client_id", F.col("lead").alias("b"), F.col("to").alias("offer"))
        offers = stored_links(links.join(ends, ["client_id", "b"]).groupBy("client_id", F.col("a").alias("lead")).agg(F.min("offer").alias("offer")))
        better = points.join(offers, ["client_id", "lead"]).where("offer < to")
        offered = better.select("client_id", "lead", "offer").union(better.select("client_id", "to", "offer"))
        nearer = points.select("client_id", "lead", "to").union(offered).groupBy("client_id", "lead").agg(F.min("to").alias("to"))
        nearer = stored_links(nearer)
        targets = nearer.select("client_id", F.col("lead").alias("to"), F.col("to").alias("further"))
        following = stored_links(nearer.join(targets, ["client_id", "to"]).select("client_id", "lead", F.col("further").alias("to")))
        changed = following.join(points.withColumnRenamed("to", "before"), ["client_id", "lead"]).where("to <> before")
        points = following
        if changed.isEmpty():
            return points.select("client_id", F.col("lead").alias("lead_id"), F.col("to").alias("first_lead"))
