"""Links between members of the same groups, followed without listing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.session import materialize


def linked_counts(rows: DataFrame, group: str, member: str) -> DataFrame:
    """Every member with ``n_linked``, the number of others that share a group with it.

    Each task first drops the copies of a pair that it meets itself.
    """
    a = rows.select(group, member).distinct()
    b = a.withColumnRenamed(member, "__other")
    pairs = a.join(b, group).select(member, "__other").distinct()
    return pairs.groupBy(member).agg((F.count(F.lit(1)) - 1).alias("n_linked"))


def steps_from(rows: DataFrame, group: str, member: str, start: object) -> DataFrame:
    """Members that links reach from ``start``, with ``distance``, the fewest links needed.

    Members of the same ``group`` are linked.  The search goes outwards in steps: the
    groups of the members reached last, then the other members of those groups, which
    are never looked at again.  So a step joins the two ends of a membership instead
    of pairs of members, and all steps together read each membership once or twice.
    """
    rest = materialize(rows.select(F.col(group).alias("group"), F.col(member).alias("member")).distinct(), "memberships")
    edge = rest.where(F.col("member") == F.lit(start)).select("member").distinct()
    found, distance = edge.withColumn("distance", F.lit(0)), 0
    while True:
        groups = materialize(rest.join(edge, "member", "left_semi").select("group").distinct(), "reached-groups")
        if groups.isEmpty():
            return found.select(F.col("member").alias(member), "distance")
        distance += 1
        near = rest.join(groups, "group", "left_semi").select("member").distinct()
        edge = materialize(near.join(edge, "member", "left_anti"), "reached-members")
        found = found.union(edge.withColumn("distance", F.lit(distance)))
        rest = materialize(rest.join(groups, "group", "left_anti"), "memberships")


def connected_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for every end of a link, root being the smallest node that links lead to.

    Every round takes over the smallest root among a node's neighbours and then that
    root's own root, so paths shrink quickly.
    """
    ends = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = materialize(ends.union(ends.select("other", "node")).union(ends.select("node", "node")).union(ends.select("other", "other")).distinct(), "links")
    roots, known = both.groupBy("node").agg(F.min("other").alias("root")), None
    while True:
        roots = materialize(roots, "roots")
        state = roots.agg(F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == known:
            return roots
        known = state
        near = both.join(roots.select(F.col("node").alias("other"), "root"), "other").groupBy("node").agg(F.min("root").alias("via"))
        roots = near.join(roots.select(F.col("node").alias("via"), "root"), "via").select("node", "root")
