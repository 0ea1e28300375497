"""Connected components: over a distributed edge table, and over the edges one task holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import materialise


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest reachable node) for every node of an edge table.

    Alternates large-star and small-star steps: each round replaces a node's
    edges by edges to the smallest neighbour, so a hub of any degree is only
    ever aggregated and joined, never collected.  Every round is written to
    the shared folder, which cuts the lineage.  Nulls and self-links are
    ignored; an empty table gives an empty result.
    """
    edges = materialise(_pairs(edges.select(F.col(left).alias("a"), F.col(right).alias("b"))), "components")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialise(_pairs(large), "components")
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = materialise(_pairs(small.select("e.*")), "components")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _pairs(edges: DataFrame) -> DataFrame:
    """Each link once, larger node first."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest reachable node of each of ``n`` nodes, for edges held in memory."""
    label = np.arange(n)
    while len(left):
        low = np.minimum(label[left], label[right])
        after = label.copy()
        for end in (left, right):
            np.minimum.at(after, label[end], low)
            np.minimum.at(after, end, low)
        after = after[after]
        if np.array_equal(after, label):
            break
        label = after
        open_ = label[left] != label[right]
        if not open_.any():
            while not np.array_equal(label, label[label]):
                label = label[label]
            break
    return label
