"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataudit.session import materialize


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node `a` to the smaller node `b`."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its least neighbour."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("root")).select("a", F.least("a", "root").alias("root"))
    return _ordered(both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("root").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = edges.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return _ordered(moved.unionAll(least.select("a", F.col("root").alias("b"))))


def components(edges: DataFrame) -> DataFrame:
    """The component of every node with an edge: `node` and `component`, the least node reachable.

    `edges` has two columns `a` and `b` of one orderable type; loops and repeats do no harm. Stars
    are formed by turns until nothing changes, which takes about as many rounds as the logarithm of
    the longest path. A hub's edges are joined to its minimum and never gathered in one row. Joins
    merge sorted rows, so that no table as long as the graph is sent to the driver.
    """
    stars, before = materialize(_ordered(edges), "edges"), None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
        stars = materialize(_small_star(_large_star(stars)), "edges")
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component")))
