"""Connected components of a link table, computed with joins and grouping only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.session import checkpointed


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest id reachable from every linked id, as (node, component).

    ``links`` holds undirected links between two id columns. Links with a null
    end and links of an id to itself are ignored, repeated links count once,
    and an empty table gives an empty result.

    Every round rewires links towards smaller ids (the large-star and
    small-star steps), so chains shorten by a constant factor per round. The
    minimum per id is pre-aggregated before each shuffle; no id's links are
    ever gathered in one place. Rounds are checkpointed in the shared folder.
    """
    edges = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    edges = checkpointed(edges.where("u > v").distinct())
    before = None
    while (state := _digest(edges)) != before:
        before = state
        edges = checkpointed(_small_star(_large_star(edges)))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _digest(edges: DataFrame) -> tuple:
    """Number of links and an order-free sum of their hashes."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of an id to the smallest id around that id."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    larger = edges.select(F.col("v").alias("u"), F.col("u").alias("far"))
    return larger.join(smallest, "u").select(F.col("far").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of an id, and the id itself, to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    kept = smallest.select("u", F.col("m").alias("v"))
    return moved.unionByName(kept).where("u > v").distinct()
