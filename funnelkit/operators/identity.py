"""Contact identity: group leads that share a phone or e-mail into persons.

Leads are never paired with each other (a phone shared by a huge number of
leads would otherwise produce a quadratic number of pairs).  First, each phone
makes its leads one group, named by the smallest lead id.  What is left to find
are the groups that an e-mail links, and most e-mails occur in one group only.
So only linked groups and their e-mails enter the rounds that follow.

Each round propagates the smallest id through the e-mails (two grouped
aggregates, pre-aggregated map-side, so a hot e-mail costs one row per
partition) and then jumps each label to its own label, which roughly halves the
remaining distance.  Each round's labels are checkpointed to the shared
checkpoint folder, so the lineage stays short and a lost executor only redoes a
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.phones import clean_phone, email_key
from funnelkit.operators.matching import attach
from funnelkit.session import materialize


def smallest_linked(edges: DataFrame) -> DataFrame:
    """id, label: for each id of ``edges`` (id, node) the smallest id that it is linked to, however far."""
    labels = materialize(edges.select("id").distinct().withColumn("label", F.col("id")))
    # Labels only ever fall, so this ends, however long a chain of contacts is.
    while True:
        # Stored before it is joined: Spark splits the rows of a hot node only if
        # neither side of the join is still an aggregate.
        via_nodes = materialize(edges.join(labels, "id").groupBy("node").agg(F.min("label").alias("label")))
        pulled = edges.join(via_nodes, "node").groupBy("id").agg(F.min("label").alias("pulled"))
        stepped = labels.join(pulled, "id", "left").select(
            "id", F.col("label").alias("old"), F.least("label", F.coalesce("pulled", "label")).alias("label")
        )
        stepped = materialize(stepped)
        # Pointer jump: adopt the label of my label.
        parent = stepped.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        jumped = stepped.join(parent, "label", "left").select(
            "id", "old", F.least("label", F.coalesce("grand", "label")).alias("label")
        )
        jumped = materialize(jumped)
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("id", "label")
        if changed == 0:
            return labels


def contact_components(leads: DataFrame) -> DataFrame:
    """lead_id, cluster_id (smallest lead_id of its component), cluster_size."""
    contacts = leads.select("lead_id", clean_phone("phone").alias("phone"), email_key("email").alias("node"))
    by_phone = contacts.where("phone <> ''")
    groups = by_phone.groupBy("phone").agg(F.min("lead_id").alias("id"))
    grouped = attach(by_phone, groups, ["phone"], "inner").select("lead_id", "node", "id")
    alone = contacts.where("phone = ''").select("lead_id", "node", F.col("lead_id").alias("id"))
    grouped = materialize(grouped.unionByName(alone))
    known = grouped.where(F.col("node").isNotNull()).select("id", "node")
    shared = known.groupBy("node").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    edges = materialize(attach(known, shared.select("node"), ["node"], "inner").distinct())
    found = attach(grouped.select("lead_id", "id"), smallest_linked(edges), ["id"])
    labels = found.select("lead_id", F.coalesce("label", "id").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return attach(labels, sizes, ["cluster_id"], "inner").select("lead_id", "cluster_id", "cluster_size")
