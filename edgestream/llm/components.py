"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgestream.llm.storage import run_dir


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node with an edge to another.

    ``edges`` has columns ``a`` and ``b``, in any direction, repeats allowed.
    Each pass links every node's larger neighbours, then its smaller ones, to the
    smallest node it sees; the number of passes grows with the logarithm of the
    longest chain.  Passes end in a checkpoint, which survives lost executors.
    """
    run_dir(edges.sparkSession, "components")  # a local session gets its checkpoint folder here
    ordered = F.struct(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    stars = edges.where("a <> b").select(ordered.alias("e")).select("e.*").distinct().checkpoint()
    before = None
    while before != (now := _state(stars)):
        before = now
        stars = _small_stars(_large_stars(stars)).checkpoint()
    return stars


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _large_stars(stars: DataFrame) -> DataFrame:
    """Links the larger neighbours of each node to the smallest of its neighbours and itself."""
    both = stars.union(stars.select("root", "node"))
    smallest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("first"))
    return both.where("root > node").join(smallest, "node").select(
        F.col("root").alias("node"), F.col("first").alias("root")).distinct()


def _small_stars(stars: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    smallest = stars.groupBy("node").agg(F.min("root").alias("first"))
    others = stars.join(smallest, "node").where("root <> first").select(
        F.col("root").alias("node"), F.col("first").alias("root"))
    return others.union(smallest.select("node", F.col("first").alias("root"))).distinct()
