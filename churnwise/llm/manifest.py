"""Merkle manifest of a dataset: one root for all rows, and for each row the witness that ties it to the root.

Each language has a hash tree over its rows in order of their ids, and a last
tree joins the languages' roots.  A tree of any size grows by appending: tasks
append aligned blocks of neighbouring nodes, and the blocks' roots are
appended to the next tree in the same way.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.ranking import row_numbers
from churnwise.session import materialise
from churnwise.sources.tables import read_table

# Levels of a tree that one task builds: it appends up to 2**12 neighbouring nodes.
BLOCK_LEVELS = 12

_STEPS = "array<struct<left:string,right:string>>"


def _node(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


class GrowingTree:
    """A hash tree that grows by appending, with every leaf's witness as far as it is known.

    ``open`` holds the roots of the complete subtrees that wait for a sibling,
    largest first, with their level and first leaf.  When a subtree's sibling
    is complete, the witnesses of both gain the other's root as their next step.
    """

    def __init__(self):
        self.open: list[tuple[int, str, int]] = []
        self.steps: list[list[tuple[str | None, str | None]]] = []

    def append(self, digest: str) -> None:
        self.steps.append([])
        self._complete(0, digest, len(self.steps) - 1)

    def _complete(self, level: int, digest: str, first: int) -> None:
        while self.open and self.open[-1][0] == level:
            _, left, start = self.open.pop()
            self._extend(start, first, (None, digest))
            self._extend(first, len(self.steps), (left, None))
            level, digest, first = level + 1, _node(left, digest), start
        self.open.append((level, digest, first))

    def _extend(self, first: int, stop: int, step: tuple[str | None, str | None]) -> None:
        for steps in self.steps[first:stop]:
            steps.append(step)

    def close(self, levels: int = 0) -> str:
        """The root, on level ``levels`` at least; a last node without a sibling is hashed alone."""
        while len(self.open) > 1 or self.open[0][0] < levels:
            level, digest, first = self.open.pop()
            self._extend(first, len(self.steps), (None, None))
            self._complete(level + 1, _node(digest), first)
        return self.open[0][1]


def _append_block(levels: int) -> Callable[[pa.Table], pa.Table]:
    def append(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree = GrowingTree()
        for digest in block["digest"].to_pylist():
            tree.append(digest)
        # Only the block of a larger tree must reach the level on which it is a node.
        root = tree.close(levels if block["size"][0].as_py() > 1 << levels else 0)
        sides = zip(*chain.from_iterable(tree.steps)) if any(tree.steps) else ((), ())
        steps = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *map(len, tree.steps)]), pa.int32()),
            pa.StructArray.from_arrays([pa.array(s, pa.string()) for s in sides], ["left", "right"]))
        return block.append_column("steps", steps).append_column("root", pa.array([root] * len(block), pa.string()))
    return append


def _grow(nodes: DataFrame, levels: int) -> DataFrame:
    """Add ``steps`` and ``root`` to the nodes (tree, place from 0, size of the tree, digest, ...) of many trees."""
    block = F.shiftright("place", levels)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + f", steps {_STEPS}, root string"
    grown = materialise(nodes.groupBy("tree", block.alias("block")).applyInArrow(_append_block(levels), schema), "manifest")
    if not grown.where(F.col("size") > 1 << levels).take(1):
        return grown
    roots = grown.where(F.col("place") % (1 << levels) == 0).select(
        "tree", block.alias("place"), F.ceil(F.col("size") / (1 << levels)).alias("size"), F.col("root").alias("digest"))
    upper = _grow(roots, levels).select(
        F.col("tree").alias("upper_tree"), F.col("place").alias("upper"), F.col("steps").alias("more"), F.col("root").alias("top"))
    return grown.join(upper, F.col("tree").eqNullSafe(F.col("upper_tree")) & (block == F.col("upper"))).select(
        *[c for c in grown.columns if c not in ("steps", "root")], F.concat("steps", "more").alias("steps"), F.col("top").alias("root"))


def _trees(rows: DataFrame, order: list[str], levels: int) -> DataFrame:
    """Hash trees over ``rows`` (tree, digest, ...): one for each value of ``tree``, nodes in the given order."""
    placed = row_numbers(rows, ["tree"], order, "place").withColumn("place", F.col("place") - 1)
    sizes = placed.groupBy(F.col("tree").alias("sized")).agg(F.count("*").alias("size"))
    return _grow(placed.join(sizes, F.col("tree").eqNullSafe(F.col("sized"))).drop("sized"), levels)


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: each value as its length in bytes, a colon and the value as text; null as '-'."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def manifest(rows: DataFrame, leaf: str = "leaf", levels: int = BLOCK_LEVELS) -> DataFrame:
    """Manifest of ``rows`` (doc_id, lang, and the record's digest in ``leaf``; any other columns may be there).

    Returns ``row``, the input row as a struct; ``subroot``, the root of its
    language's tree; ``root``, that of the dataset; and ``witness``, the steps
    from the leaf to the root, each with the node's ``left`` or ``right``
    neighbour, or neither where the node was the last one and hashed alone.

    In a language's tree leaves stand by ascending id, rows without one first,
    and equal ids by leaf.  A missing language is one of its own and comes
    first.  Repeated rows are leaves of their own.  No rows give no manifest.
    """
    rows = materialise(rows.select(F.struct("*").alias("row"), F.col("lang").alias("tree"), F.col("doc_id").alias("id"),
                                   F.col(leaf).alias("digest")), "manifest")
    lower = _trees(rows, ["id", "digest"], levels)
    subroots = lower.where("place = 0").select(
        F.lit(0).alias("tree"), F.col("tree").alias("lang"), F.col("root").alias("digest"))
    upper = _trees(subroots, ["lang"], levels).select("lang", F.col("steps").alias("more"), F.col("root").alias("top"))
    return lower.join(upper, F.col("tree").eqNullSafe(F.col("lang"))).select(
        "row", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("steps", "more").alias("witness"))


def root_of(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    none = F.lit("")
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(
        F.coalesce(step.left, none), node, F.coalesce(step.right, none)).cast("binary"), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all neighbours on the way to the root."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: F.coalesce(s.left, s.right, F.lit(""))), "").cast("binary"), 256)


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against the dataset's manifest, with a seventh of them claiming one character too many.

    ``verified`` is false for the documents whose claimed record no longer
    leads to the root.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    record = lambda n_chars: record_digest(*map(F.col, ["doc_id", "source", "lang"]), n_chars, F.col("text"))
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    leaf = record(F.col("n_chars"))
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"),
                         F.when(altered, record(F.col("n_chars") + 1)).otherwise(leaf).alias("claimed"))
    checked = manifest(leaves).select(
        "row.doc_id", "row.leaf", "subroot", "root", witness_digest(F.col("witness")).alias("proof_sha256"),
        root_of(F.col("row.claimed"), F.col("witness")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
