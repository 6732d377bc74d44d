"""Connected components of a table of links.

Components come from alternating two steps until nothing changes: every node
points its larger neighbours at the smallest node it sees, then every node
points itself and its other smaller neighbours at the smallest one.  Links
shrink to stars around each component's smallest node.  Each step is a
minimum per node, combined before the shuffle, and a join that adaptive
execution can split, so a node with a large share of all links is no hot spot,
and nothing but a row count and a checksum reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.sources.workspace import saved


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that ``links`` connects to another one.

    The component is named by its smallest node.  Repeated links, links in both
    directions and links of a node to itself change nothing; links with a null
    end are ignored.  Nodes that appear in no link to another node are not
    returned.
    """
    ends = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    stars = saved(ends.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct())
    before = None
    while (now := _checksum(stars)) != before:
        before = now
        stars = saved(_point_self_down(_point_others_down(stars)))
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select("node", F.col("low").alias("component")).unionByName(roots)


def _checksum(stars: DataFrame) -> tuple:
    return tuple(stars.select(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def _point_others_down(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = both.groupBy("node").agg(F.min("low").alias("smallest"))
    smallest = smallest.select("node", F.least("node", "smallest").alias("smallest"))
    return (
        both.join(smallest, "node")
        .where(F.col("low") > F.col("node"))
        .select(F.col("low").alias("node"), F.col("smallest").alias("low"))
        .distinct()
    )


def _point_self_down(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("node").agg(F.min("low").alias("smallest"))
    others = links.join(smallest, "node").where(F.col("low") != F.col("smallest"))
    return (
        others.select(F.col("low").alias("node"), F.col("smallest").alias("low"))
        .unionByName(smallest.select("node", F.col("smallest").alias("low")))
        .distinct()
    )
