"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component.

    ``links`` has two long columns, ``a`` and ``b``; their order, repeats and
    links of a node to itself do not matter, and links with a null end are
    ignored. Returns ``node`` and ``component`` for every node with a link to
    another one; no links give an empty result.

    Alternates the large-star and small-star steps: each node's neighbours are
    moved to the smallest node it knows, until every component is a star. A
    round only aggregates and joins on unique keys, so a hub with very many
    links is combined before the shuffle and split by skew-join handling.
    """
    edges = stored(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct(),
        "links",
    )
    while not _all_stars(edges):
        ends = edges.union(edges.select("low", "high")).toDF("node", "other")
        lowest = ends.groupBy("node").agg(F.min("other").alias("to")).select("node", F.least("node", "to").alias("to"))
        large = edges.join(lowest, edges.low == lowest.node).select("high", F.col("to").alias("low"))
        parents = large.groupBy("high").agg(F.min("low").alias("to"))
        moved = large.join(parents, "high").select(F.col("low").alias("high"), F.col("to").alias("low"))
        edges = stored(
            moved.union(parents.select("high", "to")).where("high != low").distinct(), "links"
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node either has a single link upwards or is a root."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("low", F.lit(0), F.lit(1))
    )
    roles = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.max("down").alias("down"))
    return roles.where("ups > 1 or (ups = 1 and down = 1)").isEmpty()
