"""Follow links between rows to their ends, and find connected groups, in few rounds.

Every round doubles the steps taken, so a chain of a thousand links needs ten. All tables stay distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import stored


def chain_ends(links: DataFrame) -> DataFrame:
    """(node, last) for (node, next): where following ``next`` ends. Links must not form a circle."""
    ends = stored(links.select("node", F.col("next").alias("last")), "chain-ends")
    while True:
        ahead = ends.select(F.col("node").alias("last"), F.col("last").alias("further"))
        step = ends.join(ahead, "last", "left").select(
            "node", F.coalesce("further", "last").alias("last"), F.col("further").isNotNull().alias("moved")
        )
        step = stored(step, "chain-ends")
        ends = step.select("node", "last")
        if step.where("moved").isEmpty():
            return ends


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) links: the smallest node that links lead to.

    In each round every group joins the smallest group it has a link to, so at most half of the
    groups that still have links remain.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "both-ways")
    groups = stored(both.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct(), "groups")
    while True:
        one, two = groups.toDF("a", "next_a"), groups.toDF("b", "next_b")
        between = both.join(one, "a").join(two, "b").where("next_b < next_a")
        joined = stored(between.groupBy(F.col("next_a").alias("node")).agg(F.min("next_b").alias("next")), "joined-groups")
        if joined.isEmpty():
            return groups
        ends = chain_ends(joined).toDF("component", "last")
        groups = stored(groups.join(ends, "component", "left").select("node", F.coalesce("last", "component").alias("component")), "groups")
