"""Connected components of the user and address graph.

Nodes are users and (trimmed) addresses; each event links its user to its
address. Labels start as the user id and spread by alternating minimum
steps (address takes the smallest label of its users, user the smallest of
its addresses). The user that was a user's label so far hears of the new
minimum too, and then every user takes its label's label, until no label
changes. Labels thus merge as whole trees, and a long chain settles in a few
rounds. Each step is two shuffled
aggregations over the distinct edges with map-side partial minimums, so a
user with many addresses, or an address with many users, never gathers
its rows in one task. The labels are checkpointed every round to keep the
lineage short and to survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import strip_ws
from adpulse.session import ensure_checkpoint_dir


def user_address_edges(silver: DataFrame) -> DataFrame:
    ip = strip_ws(F.col("ip_address"))
    return (
        silver.select("user_id", ip.alias("ip"))
        .filter(F.col("user_id").isNotNull() & F.col("ip").isNotNull() & (F.col("ip") != ""))
        .distinct()
    )


def user_ip_components(silver: DataFrame) -> DataFrame:
    """Per user: the smallest user id of its component and the component's size."""
    spark = silver.sparkSession
    ensure_checkpoint_dir(spark)
    edges = user_address_edges(silver).checkpoint()
    labels = edges.select("user_id", F.col("user_id").alias("label")).distinct()
    moved = 1
    while moved:
        ip_labels = edges.join(labels, "user_id").groupBy("ip").agg(F.min("label").alias("label"))
        proposed = edges.join(ip_labels, "ip").groupBy("user_id").agg(F.min("label").alias("label"))
        hooked = labels.toDF("user_id", "root").join(proposed, "user_id").select(F.col("root").alias("user_id"), "label")
        proposed = proposed.unionByName(hooked).groupBy("user_id").agg(F.min("label").alias("label"))
        stepped = labels.alias("o").join(proposed.alias("p"), "user_id").select(
            "user_id", F.col("o.label").alias("old"), F.least("o.label", "p.label").alias("label")
        )
        # Shortcut: a label is a user of the same component, so taking that
        # user's label too is safe and halves long chains every round.
        hop = stepped.select(F.col("user_id").alias("_via"), F.col("label").alias("_hop"))
        new = (
            stepped.join(hop, stepped["label"] == hop["_via"], "left")
            .select("user_id", F.least("label", F.coalesce("_hop", "label")).alias("label"), "old")
            .select("user_id", "label", (F.col("label") < F.col("old")).alias("moved"))
            .checkpoint()
        )
        moved = new.filter("moved").count()
        labels = new.select("user_id", "label")
    ip_labels = edges.join(labels, "user_id").groupBy("ip").agg(F.min("label").alias("component"))
    users = labels.groupBy(F.col("label").alias("component")).agg(F.count("*").alias("component_users"))
    addrs = ip_labels.groupBy("component").agg(F.count("*").alias("component_addresses"))
    return (
        labels.select("user_id", F.col("label").alias("component"))
        .join(users, "component")
        .join(addrs, "component")
        .select("user_id", "component", "component_users", "component_addresses")
    )
