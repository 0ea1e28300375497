"""Near-copy detection with b-bit MinHash signatures and an exact check on whole shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components, local_components
from churnwise.llm.words import Words, hash_words, mix, slices
from churnwise.session import materialise
from churnwise.sources.tables import read_table

SHINGLE_WORDS = 5
# 25 bands of 5 minima miss a pair at similarity 0.85 with a chance of 4e-7, one at 0.8 with 5e-5.
HASHES, BANDS, ROWS = 128, 25, 5
BITS = 4
# A pair stays a candidate down to this far below the threshold: over four standard errors of the estimate.
MARGIN = 0.15
# Members of a bucket that are compared with each other; a larger bucket becomes one candidate cluster.
BUCKET = 512
# Documents and shingles of a block of a candidate cluster; a task holds two blocks at most.
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 1 << 21

_SEEDS = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 32, size=(2, HASHES), dtype=np.uint32) | np.uint32(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SIGNATURES = ("doc_id long, n_shingles long, set_hash1 long, set_hash2 long, signature binary, "
               "bands array<long>")


def shingle_sets(words: Words, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer words has its whole sequence as the one shingle; a
    text without words has an empty set.
    """
    hashes = words.hashes
    runs = hashes[:max(len(hashes) - width + 1, 0)]
    for k in range(1, width):
        runs = mix(runs * _STEP + hashes[k:k + len(runs)])
    sets, start = [], 0
    for end in words.ends.tolist():
        if end - start >= width:
            found = np.sort(runs[start:end - width + 1])
            sets.append(found[np.r_[True, found[1:] != found[:-1]]])
        else:
            short = hashes[start:start + 1]
            for k in range(start + 1, end):
                short = mix(short * _STEP + hashes[k:k + 1])
            sets.append(short + np.uint64(end - start) if end > start else hashes[:0])
        start = end
    return sets


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each hash function over each non-empty set."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), HASHES), np.uint32)
    for k in range(HASHES):
        value = (flat ^ _SEEDS[0, k]) * _SEEDS[1, k]
        value ^= value >> np.uint32(15)
        value *= np.uint32(0x2C1B3C6D)
        out[:, k] = np.minimum.reduceat(value, starts)
    return out


def pack(low: np.ndarray) -> np.ndarray:
    """Signatures of the lowest four bits of each minimum, two to a byte."""
    low = (low & np.uint32(2**BITS - 1)).astype(np.uint8)
    return low[:, 0::2] | low[:, 1::2] << 4


def estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures from bit counts, corrected for equal low bits of unequal minima."""
    differ = left.view(np.uint64) ^ right.view(np.uint64)
    differ |= differ >> np.uint64(1)
    differ |= differ >> np.uint64(2)
    unequal = np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=1, dtype=np.int64)
    return 1 - unequal / HASHES / (1 - 2.0**-BITS)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        sets = shingle_sets(hash_words(part.column(1)))
        size = np.array([len(s) for s in sets])
        full = np.flatnonzero(size)
        signature, bands = [None] * len(sets), [None] * len(sets)
        one, two = np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.uint64)
        if len(full):
            kept = [sets[i] for i in full]
            low = minima(kept)
            key = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(full), 1), np.uint64)
            for k in range(ROWS):
                key = mix(key * _STEP + low[:, k:BANDS * ROWS:ROWS])
            for i, s, b, members in zip(full, pack(low), key.view(np.int64), kept):
                signature[i], bands[i] = s.tobytes(), b
                one[i], two[i] = members.sum(), mix(members ^ _STEP).sum()
        yield pa.record_batch([part.column(0), pa.array(size, pa.int64()), pa.array(one.view(np.int64)),
                               pa.array(two.view(np.int64)), pa.array(signature, pa.binary()),
                               pa.array(bands, pa.list_(pa.int64()))],
                              names=["doc_id", "n_shingles", "set_hash1", "set_hash2", "signature", "bands"])


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str],
            most: int | None = None) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Runs of whole groups of key-sorted batches, with each row's group number.

    A group of over ``most`` rows comes in parts that all start with its
    first ``most`` rows, so that memory stays bounded.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
        if not table.num_rows:
            continue
        change = np.zeros(table.num_rows, bool)
        for k in keys:
            value = table[k].to_numpy()
            change[1:] |= value[1:] != value[:-1]
        number = np.cumsum(change)
        last = int(np.searchsorted(number, number[-1]))
        if last:
            yield table.slice(0, last), number[:last]
        held = table.slice(last)
        if most and held.num_rows > 2 * most:
            yield held, np.zeros(held.num_rows, np.int64)
            held = held.slice(0, most)
    if held is not None and held.num_rows:
        yield held, np.zeros(held.num_rows, np.int64)


def _bucket_links(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Candidate links of bucket members, as edges to the smallest member of their cluster.

    Buckets up to BUCKET members are compared by signature.  Of a larger one
    every member is linked to one of them, which needs no memory and can
    only add candidates.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, number in _groups(batches, ["key"], BUCKET + 1):
            ids = table["doc_id"].to_numpy()
            signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(ids), -1)
            size = np.bincount(number)[number]
            first = np.searchsorted(number, number)
            large = np.flatnonzero(size > BUCKET)
            left, right = [large], [first[large]]
            for step in range(1, int(min(size.max(), BUCKET))):
                i = np.flatnonzero((number[step:] == number[:-step]) & (size[step:] <= BUCKET))
                near = i[estimate(signature[i], signature[i + step]) >= least]
                left.append(near)
                right.append(near + step)
            label = local_components(len(ids), np.concatenate(left), np.concatenate(right))
            linked = np.flatnonzero(label != np.arange(len(ids)))
            yield pa.record_batch([pa.array(ids[linked]), pa.array(ids[label[linked]])], names=["a", "b"])
    return link


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of the given sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column, keep = (np.cumsum(shared) - 1)[column], shared[column]
    order = np.argsort(column[keep], kind="stable")
    owner, column = owner[keep][order], column[keep][order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        lo, hi = np.searchsorted(column, [start, start + 4096])
        member = np.zeros((len(sets), 4096), np.float32)
        member[owner[lo:hi], column[lo:hi] - start] = 1
        total += member @ member.T
    return total.astype(np.int64)


def _exact_links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links of documents whose full sets are similar enough, as edges to the smallest linked member."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, number in _groups(batches, ["cluster", "i", "j"]):
            ids, packed = table["doc_id"].to_numpy(), table["shingles"]
            for start, end in zip(np.flatnonzero(np.diff(number, prepend=-1)),
                                  np.flatnonzero(np.diff(number, append=-1)) + 1):
                sets = [np.frombuffer(packed[i].as_buffer(), np.uint64) for i in range(start, end)]
                size = np.array([len(s) for s in sets])
                common = overlaps(sets)
                near = 100 * common >= percent * (size[:, None] + size[None, :] - common)
                member = ids[start:end]
                order = np.argsort(member)
                near, member = near[order][:, order], member[order]
                label = local_components(len(member), *np.nonzero(np.triu(near, 1)))
                linked = np.flatnonzero(label != np.arange(len(member)))
                yield pa.record_batch([pa.array(member[linked]), pa.array(member[label[linked]])], names=["a", "b"])
    return link


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        sets = shingle_sets(hash_words(part.column(1)))
        yield pa.record_batch([part.column(0), pa.array([s.tobytes() for s in sets], pa.binary())],
                              names=["doc_id", "shingles"])


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Group documents whose 5-word shingle sets are at least ``percent`` % similar, directly or through others.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest id of its group) and ``kept`` (it is that document).  Ids must
    be integers.  Texts are lower-cased (A-Z) and split at ASCII white space;
    null and empty texts have no shingles and stay alone.  Rows with a null id
    have no group and aren't kept.  Rows that share an id count as one
    document with several texts and give one row each.

    Equal sets are first reduced to one representative.  Band keys of the
    representatives' minima give buckets, packed low-bit signatures decide
    which bucket members stay candidates, and the full sets of each cluster
    of candidates are then compared in blocks of bounded size.  Only links to
    a group's smallest member leave a task, never all pairs.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    made = materialise(docs.mapInArrow(_signatures, _SIGNATURES), "near_copies")
    full = made.where("n_shingles > 0 and doc_id is not null")
    same = ["set_hash1", "set_hash2", "n_shingles"]
    classes = materialise(full.groupBy(*same).agg(F.min("doc_id").alias("first")), "near_copies")
    heads = full.join(classes.withColumnRenamed("first", "doc_id"), ["doc_id", *same], "left_semi")
    heads = materialise(heads.dropDuplicates(["doc_id", *same]), "near_copies")

    keys = heads.select("doc_id", F.explode("bands").alias("key"))
    keys = keys.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1").drop("n")
    buckets = keys.join(heads.select("doc_id", "signature"), "doc_id").repartition("key")
    candidates = buckets.sortWithinPartitions("key", "doc_id").mapInArrow(
        _bucket_links(percent / 100 - MARGIN), "a long, b long")
    clusters = connected_components(candidates)

    members = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")).join(
        heads.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles")), "doc_id")
    sizes = members.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    blocks = members.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    text = docs.join(blocks.select("doc_id"), "doc_id", "left_semi")
    compared = text.mapInArrow(_sets, "doc_id long, shingles binary").join(
        blocks.select("doc_id", "cluster", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")),
        "doc_id").select("cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                         "doc_id", "shingles")
    links = compared.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j").mapInArrow(
        _exact_links(percent), "a long, b long")
    groups = connected_components(links).select(F.col("node").alias("first"), "component")

    classes = classes.join(groups, "first", "left").withColumn("component", F.coalesce("component", "first"))
    out = made.select("doc_id", *same).join(classes.drop("first"), same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy group of every document, at 85 % similarity of whole shingle sets."""
    return near_copy_groups(read_table(spark, data_dir, "documents"), percent=85)
