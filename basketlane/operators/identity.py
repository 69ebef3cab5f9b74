"""Groups of user ids that belong to one person through shared emails, transitively.

Connected components of the bipartite graph user id -- normalised email, by iterative
minimum-label propagation with pointer jumping: every user starts with its own id as label;
each round an email takes the smallest label of its users, each user the smallest label of its
emails, and then each user takes its label's own label. Labels are always user ids of the same
component and only decrease; the jump shortens label chains geometrically, so a long chain of
shared emails needs a number of rounds that grows with the logarithm of its length rather than
with its length. The loop ends when a round changes no label, at which point every user holds
the smallest user id of its component. Each round's labels are checkpointed to the shared
folder, so lineage stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlane.functions.rules import strip
from basketlane.session import shared_dir


def email_links(users: DataFrame) -> DataFrame:
    """Distinct (user_id, email key) edges; the key ignores case and surrounding spaces."""
    key = F.lower(strip(F.col("email")))
    return users.select("user_id", key.alias("email_key")).where(F.col("email_key").isNotNull()).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(user_id, label): the smallest user id connected to each user through shared emails."""
    shared_dir(edges.sparkSession)
    edges = edges.checkpoint()
    labels = edges.groupBy("user_id").agg(F.min("user_id").alias("label")).checkpoint()
    while True:
        email_label = edges.join(labels, "user_id").groupBy("email_key").agg(F.min("label").alias("el"))
        hop = edges.join(email_label, "email_key").groupBy("user_id").agg(F.min("el").alias("label"))
        target = hop.select(F.col("user_id").alias("__t"), F.col("label").alias("__tl"))
        new = (
            hop.join(target, F.col("label") == F.col("__t"), "left")
            .select("user_id", F.least("label", F.coalesce("__tl", "label")).alias("label"))
            .checkpoint()
        )
        changed = (
            new.alias("n")
            .join(labels.alias("o"), "user_id")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            return labels


def duplicate_account_groups(users: DataFrame) -> DataFrame:
    """One row per user id in a group of two or more ids: group_id (smallest id), group_size."""
    labels = component_labels(email_links(users))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2)
    return labels.join(sizes, "label", "inner").select(
        "user_id", F.col("label").alias("group_id"), "group_size"
    )
