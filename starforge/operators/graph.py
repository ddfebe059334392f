"""Connected components of linked rows, as iterated DataFrame joins.

Links shrink to stars by alternating two steps: every node first points its larger neighbours, then
its smaller ones, to the smallest node it knows. The number of rounds grows with the logarithm of
the longest chain. Each round is checkpointed to the shared folder, so lineage stays one round long
and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import cut_lineage


def _point_to_smallest(links: DataFrame) -> DataFrame:
    """For rows (node, other): each `other` beside the smallest node known to `node`."""
    smallest = links.groupBy("node").agg(F.min("other").alias("other_min")).select(
        F.col("node").alias("at"), F.least("node", "other_min").alias("smallest"))
    return links.join(smallest, F.col("node") == F.col("at")).select("node", "other", "smallest")


def linked_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """node, component: the smallest node reachable from each node that has a link.

    Nodes may be of any type that can be ordered. Rows with a null on either side link nothing.
    """
    a, b = F.col(left), F.col(right)
    links = cut_lineage(links.where(a != b).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (_point_to_smallest(both).where("other > node")
                  .select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct())
        pointed = _point_to_smallest(larger)
        smaller = pointed.select(F.explode(F.array(
            F.struct(F.col("other").alias("node"), F.col("smallest").alias("other")),
            F.struct(F.col("node"), F.col("smallest").alias("other")))).alias("link")).select("link.*")
        links = cut_lineage(smaller.where("node <> other").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("other").alias("node")).distinct()
    return (links.select("node", F.col("other").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))


def connected_components(nodes: DataFrame, node: str, membership: DataFrame, group: str) -> DataFrame:
    """node, component (smallest node id of its component), component_size.

    `membership` holds (node, group) pairs; all nodes of a group are linked, each through the
    group's smallest node rather than to every other. A node in no group is its own component.
    """
    members = membership.select(F.col(node).alias("member"), F.col(group).alias("in_group")).where(
        "member IS NOT NULL AND in_group IS NOT NULL")
    heads = members.groupBy("in_group").agg(F.min("member").alias("head"))
    found = linked_components(members.join(heads, "in_group"), "member", "head")
    labels = (nodes.select(F.col(node)).join(found.withColumnRenamed("node", node), node, "left")
              .select(node, F.coalesce("component", node).alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(node, "component", "component_size")
