"""Connected components of a table of links, for any number of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.session import materialize


def _smallest(pairs: DataFrame) -> DataFrame:
    """Each ``u`` with the smallest of itself and its neighbours, joined back to its links."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("k"), F.least("u", "m").alias("m"))
    return pairs.join(least, F.col("u") == F.col("k")).select("u", "v", "m")


def component_roots(links: DataFrame) -> DataFrame:
    """Turn links ``(a, b)`` into ``(node, root)``, root being the smallest node reachable.

    Alternates two star contractions until the links no longer change: larger
    neighbours are moved to a node's smallest neighbour, then each node's smaller
    neighbours are.  Smallest neighbours are found by aggregation and joined back,
    so a node with very many links is never held in one task.  Every round is
    written to the checkpoint folder.  The roots themselves are not listed; links
    with a null end are ignored.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _smallest(large)
        pairs = small.select("u", F.col("m").alias("v")).union(small.where("v <> m").select("v", "m"))
        edges = materialize(pairs.distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
