"""Near-duplicate embeddings by a range join in subspaces, verified with the exact cosine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from churnwise.llm.components import connected_components, local_components
from churnwise.session import materialise
from churnwise.sources.tables import read_table

SUBSPACES = 4
# A label is cut into this many tiles at most, as each vector is sent to a task for every tile of its label ...
TILES = 4
# ... unless a tile would hold more vectors than this; labels of few vectors have fewer tiles.
MOST_IN_TILE, LEAST_IN_TILE = 1 << 17, 1 << 10
# Vectors compared at once with others, and links held until they are merged into groups.
ROWS, OTHERS, LINKS = 1 << 8, 1 << 13, 1 << 20


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation: it spreads every difference evenly over the subspaces."""
    return np.linalg.qr(np.random.Generator(np.random.PCG64(size)).standard_normal((size, size)))[0]


def _bounds(size: int) -> np.ndarray:
    return np.linspace(0, size, min(SUBSPACES, size) + 1).astype(int)


def _budget(size: int, least: float) -> float:
    """The squared distance that the closest subspace of two linked vectors may hold at most."""
    return 2 * (1 - least) / (len(_bounds(size)) - 1) + 1e-9


def _links(least: float):
    """Exact links between two tiles of a label, each pair counted in the subspace where it is closest.

    The closest of k subspaces holds at most a k-th of a pair's squared
    distance, so every link is found in exactly one subspace.  There, vectors
    are sorted by the first axis, and each meets those within that distance on it.
    """
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids, n, tile = (table[c].to_numpy() for c in ("vec_id", "n", "tile"))
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        unit = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1).astype(np.float64)
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        turned = unit @ rotation(unit.shape[1])
        bounds, budget = _bounds(unit.shape[1]), _budget(unit.shape[1], least)
        links, low, left, right = np.zeros(len(ids), np.int64), np.arange(len(ids)), [], []

        def merge() -> np.ndarray:
            ends = [np.concatenate([own, *more]) for own, more in ((np.arange(len(ids)), left), (low, right))]
            left.clear()
            right.clear()
            return local_components(len(ids), *ends)

        for subspace in range(len(bounds) - 1):
            part = turned[:, bounds[subspace]:bounds[subspace + 1]]
            one, two = (own[np.argsort(part[own, 0], kind="stable")] for own in (np.flatnonzero(tile == t) for t in (i, j)))
            axis, square = part[two, 0], (part**2).sum(1)[:, None]
            # The product of these rows is the squared distance; single precision only selects what is then checked.
            here = np.hstack([-2 * part, square, np.ones_like(square)])[one].astype(np.float32)
            there = np.hstack([part, np.ones_like(square), square])[two].astype(np.float32)
            for start in range(0, len(one), ROWS):
                ends = part[one[start:start + ROWS][[0, -1]], 0] + np.array([-1, 1]) * budget**0.5
                first, last = np.searchsorted(axis, ends)
                for at in range(start if i == j else first, last, OTHERS):
                    a, b = np.nonzero(here[start:start + ROWS] @ there[at:min(at + OTHERS, last)].T <= budget + 1e-5)
                    a, b = a + start, b + at
                    if i == j:
                        a, b = a[a < b], b[a < b]
                    for some in range(0, len(a), 1 << 16):
                        x, y = one[a[some:some + (1 << 16)]], two[b[some:some + (1 << 16)]]
                        close = np.einsum("ij,ij->i", unit[x], unit[y]) >= least
                        x, y = x[close], y[close]
                        nearest = np.add.reduceat((turned[x] - turned[y])**2, bounds[:-1], axis=1).argmin(axis=1)
                        x, y = x[nearest == subspace], y[nearest == subspace]
                        np.add.at(links, x, n[y])
                        np.add.at(links, y, n[x])
                        left.append(x)
                        right.append(y)
                    if sum(map(len, left)) > LINKS:
                        low = merge()
        low, used = merge(), np.flatnonzero(links)
        return pa.table({"vec_id": ids[used], "links": links[used], "low": ids[low[used]]})
    return link


def tile_pairs(vectors: DataFrame) -> DataFrame:
    """The vectors (vec_id, label, size, ...) once for each tile that theirs is compared with: tiles ``i`` and ``j`` meet."""
    count = F.count("*")
    tiles = vectors.groupBy("label", "size").agg(F.greatest(F.ceil(count / MOST_IN_TILE), F.least(
        F.ceil(count / LEAST_IN_TILE), F.lit(TILES))).cast("int").alias("tiles"))
    spread = vectors.join(tiles, ["label", "size"]).withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int"))
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return spread.withColumns({"i": F.least("tile", "other"), "j": F.greatest("tile", "other")}).drop("tiles", "other")


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links between vectors (vec_id, embedding, label) of equal label with a cosine of at least ``least``.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    to it), ``component_id`` (smallest id reachable through links) and
    ``kept`` (it is that vector).  A null, empty or zero vector, one with a
    null or non-finite component, and one without a label link with nothing;
    vectors of different length never link.

    Equal vectors of a label are compared once and counted as often as they
    occur.  A task compares two tiles of a label's vectors, so it holds a
    bounded number, and each vector is sent to a few tasks only.  Unit vectors
    are rotated and cut into subspaces; two that are close must be close in one
    of them, and each subspace is a range join.
    """
    if vectors.schema["embedding"].dataType != ArrayType(FloatType()):  # single precision is sent as it is, in half the bytes
        vectors = vectors.withColumn("embedding", F.col("embedding").cast("array<double>"))
    vectors = vectors.select("vec_id", "embedding", F.col("label").cast("long"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0)
    same = ["label", "hash1", "hash2"]
    rows = vectors.withColumns({
        "usable": F.coalesce(usable, F.lit(False)),
        "hash1": F.xxhash64("embedding"), "hash2": F.xxhash64(F.lit(1), "embedding")})
    classes = materialise(rows.where("usable").groupBy(*same).agg(
        F.min("vec_id").alias("first"), F.count("*").alias("n")), "vectors")
    heads = materialise(rows.where("usable").join(classes.withColumnRenamed("first", "vec_id"), [*same, "vec_id"]).dropDuplicates(
        [*same, "vec_id"]).select("vec_id", "label", "n", F.size("embedding").alias("size"), "embedding"), "vectors")
    found = materialise(tile_pairs(heads).groupBy("label", "size", "i", "j").applyInArrow(_links(least), "vec_id long, links long, low long"), "vectors")

    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "vec_id", "low").withColumnRenamed("node", "vec_id")
    classes = classes.withColumnRenamed("first", "vec_id").join(links, "vec_id", "left").join(groups, "vec_id", "left").select(
        *same, (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        F.coalesce("component", "vec_id").alias("component"), F.lit(True).alias("usable"))
    out = rows.select("vec_id", "usable", *same).join(classes, ["usable", *same], "left")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.93 within their label."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
