"""Benchmark passages in training text, found with a distributed positional inverted index."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.words import ALPHANUMERIC, hash_words, slices
from churnwise.session import materialise
from churnwise.sources.tables import read_table

WINDOW_WORDS = 10
# Benchmark words searched at a time: bounds what each task holds (about 100 bytes a word).
BLOCK_WORDS = 1 << 20

_SEGMENT = "segment long, doc_ids array<long>, n_words array<int>, terms array<long>, sizes array<int>, positions array<int>"
_MATCH = "segment long, place int, doc_id long, n_words long, items array<string>, spans array<struct<start:int,length:int>>"


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        hashes, ends = hash_words(part.column(1), ALPHANUMERIC)
        yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(
            pa.array(np.r_[0, ends], pa.int32()), pa.array(hashes.view(np.int64)))], names=["item_id", "words"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 32
    for part in slices(batches, "text"):
        hashes, ends = hash_words(part.column(1), ALPHANUMERIC)
        order = np.argsort(hashes, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0][:len(order)])
        columns = [part.column(0), pa.array(np.diff(ends, prepend=0), pa.int32()),
                   pa.array(hashes[order[first]].view(np.int64)), pa.array(np.diff(np.r_[first, len(order)]), pa.int32()),
                   pa.array(order, pa.int32())]
        yield pa.record_batch([pa.array([segment]), *[
            pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]],
            names=["segment", "doc_ids", "n_words", "terms", "sizes", "positions"])
        segment += 1


def build_index(docs: DataFrame) -> DataFrame:
    """Positional inverted index of all words of ``docs`` (doc_id, text), written to the shared folder.

    It serves any number of benchmarks.  Each row is one segment: about a
    megabyte of documents with their ids and word counts, the segment's terms
    (64-bit word hashes) in ascending order, the length of each term's posting
    list, and all lists one after another.  A posting is the word's place in
    the segment, where consecutive documents are numbered on.
    """
    return materialise(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_index, _SEGMENT),
                       "decontamination")


class Phrases:
    """Phrases as word hashes, each with its words ordered from the rarest in the corpus."""

    def __init__(self, items: list[str], words: list[np.ndarray], width: int, terms: np.ndarray, counts: np.ndarray):
        item, rows = [], []
        for name, found in zip(items, words):
            size = min(width, len(found))
            for start in range(len(found) - size + 1 if size else 0):
                item.append(name)
                rows.append(found[start:start + size])
        self.names = sorted(set(item))
        self.item = np.searchsorted(np.array(self.names, object), np.array(item, object)) if item else np.zeros(0, int)
        self.length = np.array([len(r) for r in rows], np.int64)
        padded = np.zeros((len(rows), width), np.uint64)
        rarity = np.full((len(rows), width), np.iinfo(np.int64).max)
        for i, r in enumerate(rows):
            padded[i, :len(r)] = r
        if len(terms) and len(rows):
            at = np.minimum(np.searchsorted(terms, padded), len(terms) - 1)
            count = np.where(terms[at] == padded, counts[at], 0)
            real = np.arange(width)[None, :] < self.length[:, None]
            rarity[real] = count[real]
        self.offset = np.argsort(rarity, axis=1, kind="stable")
        self.term = np.take_along_axis(padded, self.offset, axis=1)
        # A phrase with a word that no document has can't match.
        alive = rarity.min(axis=1, initial=np.iinfo(np.int64).max) > 0
        by_anchor = np.flatnonzero(alive)[np.argsort(self.term[alive, 0], kind="stable")]
        self.item, self.length = self.item[by_anchor], self.length[by_anchor]
        self.offset, self.term = self.offset[by_anchor], self.term[by_anchor]


def _intersect(phrases: Phrases, terms: np.ndarray, sizes: np.ndarray, positions: np.ndarray,
               n_words: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrase number and start of every match in one segment.

    Starts with the posting list of each phrase's rarest word, shifted by the
    word's offset, and keeps what the shifted lists of its other words hold too.
    """
    ends = np.cumsum(sizes)
    anchor = np.minimum(np.searchsorted(terms, phrases.term[:, 0]), len(terms) - 1)
    hits = np.where(terms[anchor] == phrases.term[:, 0], sizes[anchor], 0)
    phrase = np.repeat(np.arange(len(hits)), hits)
    within = np.arange(len(phrase)) - np.repeat(np.cumsum(hits) - hits, hits)
    start = positions[(ends - sizes)[anchor[phrase]] + within] - phrases.offset[phrase, 0]
    last = start + phrases.length[phrase] - 1
    bounds = np.cumsum(n_words)
    doc = np.searchsorted(bounds, start, "right")
    ok = (start >= 0) & (last < bounds[-1]) & (doc == np.searchsorted(bounds, last, "right"))
    phrase, start = phrase[ok], start[ok]
    # One sorted key per posting: list number, then position.
    span = int(bounds[-1]) + 2 * slop + 1
    postings = np.repeat(np.arange(len(terms)), sizes) * span + positions + slop
    for k in range(1, phrases.term.shape[1]):
        more = phrases.length[phrase] > k
        wanted = phrases.term[phrase, k]
        at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
        low = at * span + start + phrases.offset[phrase, k]
        near = np.minimum(np.searchsorted(postings, low), len(postings) - 1)
        found = (terms[at] == wanted) & (postings[near] >= low) & (postings[near] <= low + 2 * slop)
        phrase, start = phrase[found | ~more], start[found | ~more]
    return phrase, start


def _search(shared, slop: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases: Phrases = shared.value
        names = np.array(phrases.names, object)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, n_words, terms, sizes, positions = (
                    np.asarray(batch.column(c)[row].values.to_numpy(zero_copy_only=False)) for c in range(1, 6))
                items, spans = [None] * len(n_words), [None] * len(n_words)
                if len(terms) and len(phrases.item):
                    phrase, start = _intersect(phrases, terms.view(np.uint64), sizes.astype(np.int64),
                                               positions.astype(np.int64), n_words, slop)
                    bounds = np.cumsum(n_words)
                    doc = np.searchsorted(bounds, start, "right")
                    for d in np.unique(doc):
                        own = doc == d
                        items[d] = names[np.unique(phrases.item[phrase[own]])].tolist()
                        spans[d] = [{"start": s, "length": n} for s, n in np.unique(np.stack(
                            [start[own] - bounds[d] + n_words[d], phrases.length[phrase[own]]], 1), axis=0).tolist()]
                yield pa.record_batch([
                    pa.repeat(batch.column(0)[row], len(n_words)), pa.array(np.arange(len(n_words)), pa.int32()),
                    batch.column(1)[row].values, pa.array(n_words, pa.int64()), pa.array(items, pa.list_(pa.string())),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))],
                    names=["segment", "place", "doc_id", "n_words", "items", "spans"])
    return search


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0,
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """Passages of benchmark items in documents: one row for each row of ``docs`` (doc_id, text).

    See :func:`search` for the passages; ids may be missing or repeated.
    """
    return search(build_index(docs), benchmark, width, slop, block_words)


def search(index: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0,
           block_words: int = BLOCK_WORDS) -> DataFrame:
    """Passages of benchmark items in the documents of an index, one row per indexed document.

    Every run of ``width`` consecutive words of an item (item_id, text) is
    searched; an item with fewer words is searched whole.  Words are runs of
    ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
    ``slop`` 0 finds exact phrases; above 0, every word may stand up to
    ``slop`` words away from its place after the phrase's rarest word.

    Returns ``doc_id``, ``n_words``, ``items`` (sorted distinct ids of the
    items found, as strings) and ``spans`` (start and length in words of each
    match); both arrays are null without a match.  Null and empty texts have
    no words.  An item without an id is reported as ''.  Items that share an
    id are searched separately and reported once.

    Items are searched in blocks of about ``block_words`` words, so a
    benchmark of any size fits in memory.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.col("text").cast("string"))
    items = materialise(items.mapInArrow(_item_words, "item_id string, words array<long>"), "decontamination")
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_words))
    spark, found = index.sparkSession, None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block).toArrow()
        words = [np.asarray(w.values).view(np.uint64) for w in rows["words"]]
        vocabulary = np.unique(np.concatenate(words)) if words else np.zeros(0, np.uint64)
        vocabulary = spark.createDataFrame(pa.table({"term": vocabulary.view(np.int64)}))
        pairs = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("p"))
        frequency = pairs.join(F.broadcast(vocabulary), F.col("p.terms") == F.col("term")).groupBy("term").agg(
            F.sum("p.sizes").alias("n")).toArrow()
        terms, counts = frequency["term"].to_numpy().view(np.uint64), frequency["n"].to_numpy()
        order = np.argsort(terms)
        phrases = Phrases(rows["item_id"].to_pylist(), words, width, terms[order], counts[order])
        part = index.mapInArrow(_search(spark.sparkContext.broadcast(phrases), slop), _MATCH)
        # The first block keeps the documents without a match.
        found = part if found is None else found.unionByName(part.where("items is not null"))
    if blocks > 1:
        gather = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c))))
        none_if_empty = lambda c: F.when(F.size(c) > 0, c)
        found = found.groupBy("segment", "place", "doc_id", "n_words").agg(
            none_if_empty(gather("items")).alias("items"), none_if_empty(gather("spans")).alias("spans"))
    return found.drop("segment", "place")


def contamination_report(matches: DataFrame) -> DataFrame:
    """Per document: its words, those inside a match, and how many and which items it holds (as a digest)."""
    ends = F.aggregate(
        F.coalesce("spans", F.array()), F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit")),
        lambda acc, s: F.struct(
            F.greatest(acc.end, s.start + s.length).alias("end"),
            (acc.hit + F.greatest(F.lit(0), s.start + s.length - F.greatest(acc.end, s.start))).alias("hit")))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return matches.select(
        "doc_id", "n_words", ends.hit.cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
        F.col("items").isNotNull().alias("contaminated"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words, or whole shorter items, in every document."""
    return contamination_report(benchmark_matches(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")))
