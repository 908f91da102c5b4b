"""Connected components of a graph of links, held as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (long columns ``a``, ``b``);
    ``component`` is the smallest id that can be reached.

    Large-star and small-star steps alternate: each node hands its neighbours to
    the smallest one it knows, until every node hangs on its component's
    smallest id.  A node's neighbours are never gathered in one row; links
    shrink towards one per node, and the number of steps grows with the
    logarithm of the longest path.  Every step is stored, so a lost executor
    costs one step at most.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = materialize(links), None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = now
        links = materialize(_small_star(_large_star(links)))


def _large_star(links: DataFrame) -> DataFrame:
    """Joins every node's larger neighbours to the smallest of its neighbours
    and itself."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Joins every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least")).distinct()
