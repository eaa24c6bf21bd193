"""Typed links between cloud resources and principals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from ..session import materialize


def canonical_resource_links(links: DataFrame) -> DataFrame:
    """One row per (src_arn, link_type, dst_arn) with first/last sighting and latest kinds."""
    clean = (links.withColumn("link_type", F.upper(F.trim("link_type")))
                  .where(F.col("dst_arn").isNotNull() & (F.col("src_arn") != F.col("dst_arn"))))
    seen = F.struct(F.col("observed_at"), F.col("link_id"))

    def latest(kind):
        return F.max_by(F.col(kind), F.when(F.col(kind).isNotNull(), seen)).alias(kind)

    return (clean.groupBy("src_arn", "link_type", "dst_arn")
                 .agg(latest("src_kind"), latest("dst_kind"),
                      F.count(F.lit(1)).alias("n_observed"),
                      F.min("observed_at").alias("first_seen"),
                      F.max("observed_at").alias("last_seen")))


# Two-hop patterns: (name, first link src_kind, type, dst_kind, second link type, dst_kind).
PATH_PATTERNS = [
    ("lateral_movement", "ec2", "CONNECTS", "rds", "ACCESSIBLE_BY", "iam_role"),
    ("privilege_escalation", "iam_user", "ASSUMED_ROLE", "iam_role", "POLICY", "admin_policy"),
]


def typed_path_patterns(canon: DataFrame) -> DataFrame:
    out = None
    for name, a_src, a_type, a_dst, b_type, b_dst in PATH_PATTERNS:
        a = canon.where((F.col("src_kind") == a_src) & (F.col("link_type") == a_type)
                        & (F.col("dst_kind") == a_dst)).select(F.col("src_arn").alias("start_arn"),
                                                              F.col("dst_arn").alias("mid_arn"))
        b = canon.where((F.col("link_type") == b_type) & (F.col("dst_kind") == b_dst)).select(
            F.col("src_arn").alias("mid_arn"), F.col("dst_arn").alias("end_arn"))
        paths = a.join(b, "mid_arn").select(F.lit(name).alias("pattern"), "start_arn", "mid_arn", "end_arn")
        out = paths if out is None else out.unionByName(paths)
    return out.distinct()


def privilege_reach(canon: DataFrame, max_hops: int = 4) -> DataFrame:
    """(user_arn, policy_arn, hops): users reaching admin policies via role assumptions.

    Breadth-first over ASSUMED_ROLE links from each user, keeping the least
    hop count per (user, node) and dropping visited pairs, then one POLICY
    link to an admin policy.
    """
    assumed = materialize(canon.where(F.col("link_type") == "ASSUMED_ROLE").select("src_arn", "dst_arn", "src_kind"))
    policy = (canon.where((F.col("link_type") == "POLICY") & (F.col("dst_kind") == "admin_policy"))
                   .select(F.col("src_arn").alias("node"), F.col("dst_arn").alias("policy_arn")))
    frontier = materialize((assumed.where(F.col("src_kind") == "iam_user")
                       .select(F.col("src_arn").alias("user_arn"), F.col("dst_arn").alias("node"))
                       .distinct().withColumn("hops", F.lit(1))))
    visited = frontier
    for hop in range(2, max_hops):
        grown = Observation("frontier_size")
        nxt = materialize(frontier.join(assumed.withColumnRenamed("src_arn", "node"), "node")
                                  .select("user_arn", F.col("dst_arn").alias("node")).distinct()
                                  .join(visited.select("user_arn", "node"), ["user_arn", "node"], "left_anti")
                                  .withColumn("hops", F.lit(hop))
                                  .observe(grown, F.count(F.lit(1)).alias("n")), "frontier")
        if not grown.get.get("n"):
            break
        visited = materialize(visited.unionByName(nxt))
        frontier = nxt
    reached = (visited.join(policy, "node")
                      .select("user_arn", "policy_arn", (F.col("hops") + 1).alias("hops"))
                      .where(F.col("hops") <= max_hops))
    return reached.groupBy("user_arn", "policy_arn").agg(F.min("hops").cast("int").alias("hops"))
