"""Ranked search: the highest-scoring documents of many queries, found in stages that each own a class of terms.

The corpus is indexed once, in segments.  A search sends bundles, one for each
segment, through the stages, from the owner of the rarest terms to that of the
most frequent ones.  A bundle carries the scores so far of its documents for
each query; a stage adds its terms' contributions and drops the documents that
the remaining terms can't lift into any list any more.  The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.words import ALPHANUMERIC, hash_words, slices, small_batches
from churnwise.session import materialise, settings
from churnwise.sources.tables import read_table

TOP = 10
# Most documents in a segment of the index, and about how many bytes of text.
SEGMENT_DOCS, SEGMENT_BYTES = 1 << 10, 1 << 22
# Each stage owns the terms that up to this share of the documents hold; the last one owns the rest.
STAGES = [0.005, 0.05, 0.25]
# Words of queries that are searched for at a time, where each query counts as at least this many.
BLOCK_WORDS, LEAST_WORDS = 1 << 18, 1 << 6
# A row holds megabytes, so rows are written, read and sent to Python few at a time; by default tasks gather hundreds.
LARGE_ROWS = {"parquet.block.size": 1 << 25, "parquet.page.size.row.check.min": 1}
FEW_READ, ONE_SENT = {"spark_sql_parquet_columnarReaderBatchSize": 1}, {"spark_sql_execution_arrow_maxRecordsPerBatch": 1}
# More than any term contributes to a score for each unit of its weight.
MOST_IMPACT = 1_000_000

_SEGMENT = ("segment long, n_docs long, n_terms long, doc_ids array<long>, lengths array<int>, terms array<long>, "
            "sizes array<int>, docs array<int>, counts array<int>")
_POSTINGS = "segment long, terms array<int>, sizes array<int>, docs array<int>, impacts array<int>"
_BUNDLE = "segment long, doc_ids array<long>, queries array<int>, docs array<int>, scores array<long>"


def _row(schema: str, *values) -> pa.RecordBatch:
    """One row of scalars and arrays under the names of a schema."""
    names = [field.split()[0] for field in schema.split(", ")]
    columns = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) if isinstance(v, np.ndarray)
               else pa.array([v], pa.int64()) for v in values]
    return pa.record_batch(columns, names=names)


def _arrays(row: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Array columns of a table's only row."""
    return [row[name][0].values.to_numpy(zero_copy_only=False) for name in names]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of many ranges, one range after another."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 32
    for part in slices(batches, "text", SEGMENT_BYTES):
        for first in range(0, part.num_rows, SEGMENT_DOCS):
            rows = part.slice(first, SEGMENT_DOCS)
            words = hash_words(rows.column(1), ALPHANUMERIC)
            lengths = words.counts()
            order = np.argsort(words.hashes, kind="stable")
            term, doc = words.hashes[order], np.repeat(np.arange(len(lengths)), lengths)[order]
            new_term = np.r_[True, term[1:] != term[:-1]][:len(term)]
            posting = np.flatnonzero(new_term | np.r_[True, doc[1:] != doc[:-1]][:len(term)])
            first_posting = np.flatnonzero(new_term[posting])
            yield _row(_SEGMENT, segment, int((lengths > 0).sum()), int(lengths.sum()),
                       rows.column(0).to_numpy(zero_copy_only=False), lengths.astype(np.int32),
                       term[posting[first_posting]].view(np.int64),
                       np.diff(np.r_[first_posting, len(posting)]).astype(np.int32), doc[posting].astype(np.int32),
                       np.diff(np.r_[posting, len(term)]).astype(np.int32))
            segment += 1


def build_index(docs: DataFrame) -> DataFrame:
    """Index of all terms of ``docs`` (doc_id, text), written to the shared folder; it serves any number of searches.

    Each row is a segment of documents: their ids and lengths in terms, the
    segment's terms as 64-bit hashes in ascending order, how many of its
    documents hold each, and for each term those documents and its
    occurrences in them.  Terms are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lower-cased.
    """
    small_batches(docs.sparkSession, SEGMENT_DOCS)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    return materialise(rows.mapInArrow(_index, _SEGMENT), "search_index", **LARGE_ROWS)


class Corpus(NamedTuple):
    """Documents with a term, and all their terms."""

    documents: int
    terms: int

    def weight(self, holding: np.ndarray) -> np.ndarray:
        """Weight of terms by how many documents hold them."""
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def impact(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term adds for each unit of its weight, by its occurrences in a document and the document's length."""
        size = 25 + 75 * lengths.astype(np.int64) * self.documents // max(self.terms, 1)
        return 1_000_000_000 * counts.astype(np.int64) // (1000 * counts.astype(np.int64) + 8 * size)


class Owner(NamedTuple):
    """Terms of one stage, in ascending order, each with the queries that hold it and its weight there."""

    terms: np.ndarray
    queries: list[np.ndarray]
    weights: list[np.ndarray]


def _owners(words: list[np.ndarray], terms: np.ndarray, holding: np.ndarray, corpus: Corpus) -> tuple[list[Owner], np.ndarray]:
    """The stages' terms, and for each stage and query the most that all later stages can add."""
    term, query, repeats = [], [], []
    for i, found in enumerate(words):
        own, counts = np.unique(found, return_counts=True)
        known = np.isin(own, terms)
        term.append(own[known])
        query.append(np.full(known.sum(), i))
        repeats.append(counts[known])
    term, query, repeats = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (term, query, repeats))
    at = np.searchsorted(terms, term)
    weight = corpus.weight(holding)[at] * repeats if len(at) else np.zeros(0, np.int64)
    stage = np.searchsorted(np.array(STAGES) * corpus.documents, holding, "left")
    owners, later = [], np.zeros((len(STAGES) + 1, len(words)), np.int64)
    for s in range(len(STAGES) + 1):
        own = np.flatnonzero(stage[at] == s) if len(at) else np.zeros(0, int)
        own = own[np.argsort(at[own], kind="stable")]
        np.add.at(later, (slice(0, s), query[own]), weight[own] * MOST_IMPACT)
        cuts = np.flatnonzero(np.diff(at[own])) + 1
        owners.append(Owner(terms[stage == s], np.split(query[own], cuts), np.split(weight[own], cuts)))
    return owners, later


def _postings(owner, corpus: Corpus) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each segment's postings of the owner's terms, with their impacts."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = owner.value.terms
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                terms, sizes, docs, counts, lengths = _arrays(row, "terms", "sizes", "docs", "counts", "lengths")
                _, here, there = np.intersect1d(terms.view(np.uint64), own, assume_unique=True, return_indices=True)
                place = _ranges((np.cumsum(sizes) - sizes)[here], sizes[here])
                yield _row(_POSTINGS, row["segment"][0].as_py(), there.astype(np.int32), sizes[here], docs[place],
                           corpus.impact(counts[place], lengths[docs[place]]).astype(np.int32))
    return select


def _add(owner, later: np.ndarray, least: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Add a stage's contributions to a bundle; keep what may still reach its query's ``least`` score."""
    def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        doc_ids, query, doc, score = _arrays(bundle, "doc_ids", "queries", "docs", "scores")
        total = np.zeros((len(later), len(doc_ids)), np.int64)
        total[query, doc] = score
        terms, sizes, docs, impacts = _arrays(postings, "terms", "sizes", "docs", "impacts")
        end = 0
        for term, size in zip(terms.tolist(), sizes.tolist()):
            start, end = end, end + size
            rows = owner.value.queries[term], docs[start:end]
            total[np.ix_(*rows)] += np.multiply.outer(owner.value.weights[term], impacts[start:end].astype(np.int64))
        query, doc = np.nonzero((total > 0) & (total + later[:, None] >= least[:, None]))
        return pa.Table.from_batches([_row(_BUNDLE, bundle["segment"][0].as_py(), doc_ids, query.astype(np.int32),
                                           doc.astype(np.int32), total[query, doc])])
    return add


def _best(top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``top`` best documents of each query among all bundles of a task."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            for i in range(batch.num_rows):
                doc_ids, query, doc, score = _arrays(batch.slice(i, 1), "doc_ids", "queries", "docs", "scores")
                query, doc, score = (np.concatenate(x) for x in zip(kept, (query, doc_ids[doc], score)))
                order = np.lexsort((doc, -score, query))
                query, doc, score = query[order], doc[order], score[order]
                high = np.arange(len(query)) - np.searchsorted(query, query) < top
                kept = [query[high], doc[high], score[high]]
        yield pa.record_batch([pa.array(x.astype(np.int64)) for x in kept], names=["query", "doc_id", "score"])
    return best


def ranked_documents(index: DataFrame, queries: DataFrame, top: int = TOP, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The ``top`` highest-scoring documents of ``index`` for each row of ``queries`` (item_id, text).

    A document's score sums, over the query's terms with repeats, the term's
    weight (the rarer, the higher) times a value that rises with its
    occurrences in the document and falls with the document's length; all in
    whole numbers.  Returns ``item_id``, ``rank`` from 1, ``doc_id`` and
    ``score``; equal scores are ranked by ascending doc_id.  Documents with a
    score of 0, and those without an id, are not ranked.  A query without a
    known term has no rows; equal queries count once, and different texts
    under one id are ranked each on their own.

    Queries are searched in blocks of about ``block_words`` words, which bounds
    what the driver and each task hold; documents are never gathered.
    """
    spark = index.sparkSession
    context, found = spark.sparkContext, None
    corpus = Corpus(*(int(x or 0) for x in index.agg(F.sum("n_docs"), F.sum("n_terms")).first()))
    items = queries.select(F.col("item_id"), F.col("text").cast("string").alias("text")).dropDuplicates()
    items = materialise(items.withColumn("size", F.greatest(F.lit(LEAST_WORDS), F.length("text") / 4)), "search")
    blocks = max(1, math.ceil((items.agg(F.sum("size")).first()[0] or 0) / block_words))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).drop("size").toArrow()
        hashes, ends = hash_words(rows["text"].combine_chunks(), ALPHANUMERIC)
        words = np.split(hashes, ends[:-1]) if len(ends) else []
        vocabulary = spark.createDataFrame(pa.table({"term": np.unique(hashes).view(np.int64)}))
        with settings(spark, **FEW_READ):
            held = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).select("t.terms", "t.sizes").join(
                F.broadcast(vocabulary), F.col("terms") == F.col("term")).groupBy("term").agg(F.sum("sizes").alias("n")).toArrow()
        terms, holding = held["term"].to_numpy().view(np.uint64), held["n"].to_numpy()
        order = np.argsort(terms)
        owners, later = _owners(words, terms[order], holding[order], corpus)
        none = F.array().cast("array<int>")
        bundles = index.select("segment", "doc_ids", none.alias("queries"), none.alias("docs"),
                               F.array().cast("array<long>").alias("scores"))
        least = np.zeros(len(words), np.int64)
        for stage, owner in enumerate(owners):
            shared = context.broadcast(owner)
            postings = index.select("segment", "terms", "sizes", "docs", "counts", "lengths").mapInArrow(
                _postings(shared, corpus), _POSTINGS)
            with settings(spark, **FEW_READ, **ONE_SENT):
                bundles = materialise(bundles.groupBy("segment").cogroup(postings.groupBy("segment")).applyInArrow(
                    _add(shared, later[stage], least), _BUNDLE), "search", **LARGE_ROWS)
                best = materialise(bundles.mapInArrow(_best(top), "query long, doc_id long, score long"), "search")
            if stage < len(owners) - 1:  # the last of a full list so far is the least that counts from now on
                full = best.groupBy("query").agg(F.sort_array(F.collect_list("score"), False).alias("s")).where(
                    F.size("s") >= top).select("query", F.col("s")[top - 1].alias("least")).toArrow()
                least[full["query"].to_numpy()] = full["least"].to_numpy()
        names = spark.createDataFrame(pa.table({"query": np.arange(len(words)), "item_id": rows["item_id"]}))
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id"))
        part = best.withColumn("rank", rank).where(F.col("rank") <= top).join(F.broadcast(names), "query").select(
            "item_id", "rank", "doc_id", "score")
        found = part if found is None else found.unionByName(part)
    return found


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for the text of each benchmark item."""
    return ranked_documents(build_index(read_table(spark, data_dir, "documents")), read_table(spark, data_dir, "benchmark"))
