"""Connected components of large graphs, by drawing links together into stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evmart.session import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every linked node with the least node of its component.

    In each round every node first points its higher neighbours at the least
    node it knows, then does the same with its lower neighbours. Paths shrink
    by about half each round, so a chain of thousands of links takes a dozen.
    Rounds go on until no link changes; each works on stored tables, and a
    node with any number of links is only a key of joins that can be split.

    Returns (node, component). Nodes without a link to another node are absent.
    """
    a, b = F.col(left), F.col(right)
    star = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("lower")).distinct())
    mark = _fingerprint(star)
    while True:
        both = star.unionByName(star.select(F.col("lower").alias("node"), F.col("node").alias("lower")))
        least = stored(both.groupBy("node").agg(F.least("node", F.min("lower")).alias("least")))
        higher = both.join(least, "node").where("lower > node").select(F.col("lower").alias("node"), F.col("least").alias("lower"))
        higher = stored(higher.distinct())
        least = stored(higher.groupBy("node").agg(F.min("lower").alias("least")))
        lower = higher.join(least, "node").select(F.col("lower").alias("node"), F.col("least").alias("lower"))
        star = stored(lower.where("node != lower").unionByName(least.withColumnRenamed("least", "lower")).distinct())
        before, mark = mark, _fingerprint(star)
        if mark == before:
            roots = star.select(F.col("lower").alias("node"), F.col("lower").alias("component")).distinct()
            return star.withColumnRenamed("lower", "component").unionByName(roots)


def _fingerprint(star: DataFrame) -> tuple:
    """Tells whether two tables of distinct links hold the same ones."""
    return tuple(star.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "lower"))).first())


def components_by_shared_group(memberships: DataFrame, group: str, node: str) -> DataFrame:
    """Label every node with the least node of its component, where nodes that share a group are linked.

    ``memberships`` has one row per (group, node). Each member is linked with
    the least one of its group, never with every other.

    Returns (node, label).
    """
    members = stored(memberships.select(F.col(group).alias("_group"), F.col(node).alias("_node")).distinct())
    least = stored(members.groupBy("_group").agg(F.min("_node").alias("_least")))
    found = connected_components(members.join(least, "_group"), "_node", "_least")
    nodes = members.select(F.col("_node").alias("node")).distinct()
    return nodes.join(found, "node", "left").select(
        F.col("node").alias(node), F.coalesce("component", "node").alias("label")
    )
