"""Connected components by alternating star contractions.

An edge list is contracted until every node points at the smallest node of
its component.  A *large star* links each node's larger neighbours to its
smallest neighbour, a *small star* links its smaller neighbours there.  Path
lengths shrink by a constant factor per pair of steps, so a chain of a million
records takes some tens of rounds.  The edges never outnumber the input's and
each step is a grouped minimum and a join.  All joins are merges: ids compress so well
that the stored tables look small enough to be sent through the driver when they are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchen_ledger.session import written


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    # written, so that adaptive execution can split a hub's rows in the join
    least = written(both.groupBy("a").agg(F.min("b").alias("m")), "components")
    return (
        both.join(least.hint("merge"), "a")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger to the smaller node."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least.hint("merge"), "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free hash sums of the edges; equal sets give equal values."""
    h = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(h.cast("decimal(20,0)")), F.bit_xor(h)).first())


def edge_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``edges(a, b)`` that has another node to link to.

    ``label`` is the smallest node reachable from ``node``.  Edges with a null
    end and self-links are ignored; nodes without any other edge are absent.
    """
    edges = written(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct(),
        "components",
    )
    before = _fingerprint(edges)
    while before[0]:
        edges = written(_small_star(_large_star(edges)), "components")
        now = _fingerprint(edges)
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return stars.union(edges.select("b", "b").distinct())


def min_label_components(links: DataFrame) -> DataFrame:
    """``(record, label)`` for every record of ``links(record, key)``.

    Records that share a key are linked; ``label`` is the smallest record id
    of the record's component.  Each key links its records to the smallest of
    them, so a key shared by very many records adds no pairs between them.
    """
    links = written(links.select("record", "key").distinct(), "components")
    leaders = written(links.groupBy("key").agg(F.min("record").alias("b")), "components")
    edges = links.join(leaders.hint("merge"), "key").select(F.col("record").alias("a"), "b")
    labels = edge_components(edges).withColumnRenamed("node", "record")
    return (
        links.select("record").distinct().join(labels.hint("merge"), "record", "left")
        .select("record", F.coalesce("label", "record").alias("label"))
    )
