"""Connected components of a table of links, computed as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); component is its smallest connected node.

    In each round a node takes the smallest label among its neighbours and
    then that label's own label. So labels travel a multiple of the distance
    of the round before, and long chains end after logarithmically many
    rounds. Rows with a null or with a = b are left out; an empty table gives
    no rows.
    """
    links = links.where("a != b")
    ends = saved(links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a")).distinct())
    labels = saved(ends.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("component")))
    while True:
        near = ends.join(labels.select(F.col("node").alias("other"), "component"), "other").groupBy("node").agg(F.min("component").alias("low"))
        lower = labels.join(near, "node").select("node", F.least("component", "low").alias("to"), F.col("component").alias("before"))
        further = labels.select(F.col("node").alias("to"), F.col("component").alias("next"))
        labels = saved(lower.join(further, "to").select("node", F.least("to", "next").alias("component"), (F.least("to", "next") != F.col("before")).alias("moved")))
        if labels.where("moved").isEmpty():
            return labels.select("node", "component")
