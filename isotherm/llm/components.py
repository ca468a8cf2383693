"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.tables import stored


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edges."""
    row = edges.agg(
        F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    ).first()
    return tuple(row)


def _stars(edges: DataFrame) -> DataFrame:
    """Every edge's larger end ``a`` with the least neighbour of it as ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    kept = least.select("a", F.col("least").alias("b"))
    return moved.filter("a != b").union(kept).distinct()


def _hubs(edges: DataFrame) -> DataFrame:
    """Larger neighbours of every node linked to its least neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return (
        both.join(least, "a")
        .filter("b > a")
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
        .filter("a != b")
        .distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``; a component is named by
    its least node.

    ``edges`` has two long columns; direction, repeats and self-links do not
    matter, rows with a null are ignored, and an empty table gives an empty
    result. Alternates between linking each node's larger neighbours and its
    smaller neighbours to the least one until nothing changes, which takes a
    number of passes that grows with the logarithm of the longest chain. Each
    pass is a map-side combined minimum and a join, so a hub is not gathered.
    """
    u, v = (F.col(f"`{c}`").cast("long") for c in edges.columns[:2])
    edges = stored(
        edges.select(F.greatest(u, v).alias("a"), F.least(u, v).alias("b"))
        .filter(u.isNotNull() & v.isNotNull() & (u != v))
        .distinct(),
        "edges",
    )
    before = _fingerprint(edges)
    while before[0]:
        edges = stored(_stars(_hubs(edges)), "edges")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
