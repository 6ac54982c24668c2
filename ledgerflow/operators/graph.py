"""Connected components of the account-user mapping graph, by min-label propagation.

Each account starts labelled with itself. A round gives every user the smallest
label among its accounts, then every account the smallest label among its users
(and its own). Unless that changed nothing, each account then jumps to its label's own
label (a label is itself an account of the component). Jumping halves long chains each round, so
rounds grow with the logarithm of a chain's length rather than with it. Labels only
decrease, so rounds stop when none changes. Aggregates are partial before their shuffle,
and the accounts of one label are dealt over many tasks for the jump, so neither a user
with very many links nor a very large cluster lands whole in one task. Each round's labels are written as a table in
the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.storage import new_run_dir


# Tasks over which the accounts of one label are dealt for a jump.
SPREAD = 32


def jump_labels(labels: DataFrame) -> DataFrame:
    """Give each account (``account_num, label``) the label of its label's own account.

    Only labels that move take part, one row each, and these are repeated per part of a
    label's accounts.
    """
    moving = labels.filter("label < account_num").select(F.col("account_num").alias("label"), F.col("label").alias("_to"))
    moves = labels.select("label").distinct().join(moving, "label").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = labels.withColumn("_part", F.pmod(F.xxhash64("account_num"), F.lit(SPREAD)).cast("int"))
    return dealt.join(moves, ["label", "_part"], "left").select(
        "account_num", F.coalesce("_to", "label").alias("label"))


def account_components(mapping: DataFrame) -> DataFrame:
    """``account_num -> cluster_id`` (smallest account_num of its component, text order).

    Nodes are distinct stored account numbers and distinct non-NULL users; one edge
    per mapping row with a user.
    """
    spark = mapping.sparkSession
    folder = new_run_dir(spark, "components")

    def stage(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges = stage(mapping.filter(F.col("user_id").isNotNull()).select("account_num", "user_id").distinct(), "edges")
    labels = stage(mapping.select("account_num").distinct().withColumn("label", F.col("account_num")), "labels_0")
    for round_no in count(1):
        user_labels = (
            edges.join(labels, "account_num")
            .groupBy("user_id").agg(F.min("label").alias("label"))
        )
        offered = (
            edges.join(user_labels, "user_id")
            .groupBy("account_num").agg(F.min("label").alias("offered"))
        )
        proposed = stage(labels.join(offered, "account_num", "left").select(
            "account_num", F.least("label", "offered").alias("label"),
            F.coalesce(F.col("offered") < F.col("label"), F.lit(False)).alias("_changed"),
        ), f"proposed_{round_no}")
        if proposed.filter("_changed").isEmpty():
            return proposed.select("account_num", F.col("label").alias("cluster_id"))
        labels = stage(jump_labels(proposed.drop("_changed")), f"labels_{round_no}")


def component_sizes(mapping: DataFrame, components: DataFrame) -> DataFrame:
    """Per account: its cluster and the cluster's distinct account and user counts."""
    accounts = components.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("accounts"))
    users = (
        mapping.filter(F.col("user_id").isNotNull())
        .join(components, "account_num")
        .groupBy("cluster_id")
        .agg(F.countDistinct("user_id").alias("users"))
    )
    return (
        components.join(accounts, "cluster_id")
        .join(users, "cluster_id", "left")
        .select("account_num", "cluster_id", "accounts", F.coalesce("users", F.lit(0)).cast("long").alias("users"))
    )
