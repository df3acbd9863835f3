"""Linking ids that belong together: connected components of a graph kept as a table of edges.

Each round replaces the edges of a component by edges to ever smaller ids (alternating
large-star and small-star steps), so a chain of n ids takes about log n rounds and no task
ever holds a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id that has an edge to another id.

    ``edges`` has two columns of one type; ``component`` is the least id of the component.
    """
    a, b = edges.columns
    edges = checkpoint(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct())
    state = lambda: edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    before = state()
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # Every neighbour above an id moves to the least id around it.
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Every id and its neighbours below move to the least of them.
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
        edges = checkpoint(small)
        now = state()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = now


def connected_ids(links: DataFrame, ids: DataFrame) -> DataFrame:
    """Label every id with the least id of its component.

    ``links`` holds (id, link_key) pairs, ``ids`` every id (including ids without keys).
    Ids that share a key are joined through the key's least id. Returns (id, cluster_id).
    """
    links = links.select("id", "link_key")
    edges = (links.join(links.groupBy("link_key").agg(F.min("id").alias("first")), "link_key")
             .select("id", "first"))
    found = connected_components(edges)
    return (ids.select("id").distinct().join(found, "id", "left")
            .select("id", F.coalesce("component", "id").alias("cluster_id")))
