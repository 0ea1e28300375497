"""Language-model scores from a Bloom filter of quantised n-gram counts."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.words import Words, hash_words, mix, slices
from churnwise.session import materialise, run_dir
from churnwise.sources.tables import read_table

# Most bits of one block of the filter, which one task builds; a larger corpus has more blocks.
BLOCK_BITS = 1 << 25
# Bits of the filter that every worker holds at a time.
HELD_BITS = 1 << 28
BITS_PER_ENTRY, PROBES = 10, 4
# Counts are kept as powers of this base.
BASE = 1.5
LEVELS = 64
# Share of the pair estimate in a word's probability; the rest is the single-word estimate.
PAIR_WEIGHT = 0.3
# Most frequent words whose exact counts every worker holds; the others' counts are joined.
HEAD_WORDS = 1 << 18
# Tokens that a task gathers before it passes them on.
GATHER = 1 << 20
# What a text is used for.
SCORED, LEARNT, BOTH = range(3)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_END = np.uint64(0x5851F42D4C957F2D)


def tokens_of(column: pa.Array) -> Words:
    """Hashes of each text's words with one end token after them."""
    hashes, ends = hash_words(column)
    return Words(np.insert(hashes, ends, _END), ends + np.arange(1, len(ends) + 1))


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """Odd keys of each token with the one before it; a text's first word follows an end token."""
    return mix(np.r_[_END, tokens[:-1]] * _STEP + tokens) | np.uint64(1)


def words_of(tokens: np.ndarray) -> np.ndarray:
    """Even keys of single tokens."""
    return tokens & ~np.uint64(1)


def level_of(counts: np.ndarray) -> np.ndarray:
    """Quantised counts: 1 for a single occurrence, then one more for each power of the base."""
    return np.minimum(1 + np.floor(np.log(counts) / np.log(BASE) + 1e-9), LEVELS).astype(np.int64)


# Mean of the whole counts of each level; 0 for level 0.
_COUNT_AT = np.r_[0.0, [(np.ceil(BASE**q) + np.ceil(BASE**(q + 1)) - 1) / 2 for q in range(LEVELS)]]


def _entries(keys: np.ndarray, level: int) -> np.ndarray:
    """Hashes of the filter entries of n-grams at a level."""
    return mix(keys + np.array(level, np.uint64) * _STEP)


def _place(entries: np.ndarray, probe: int, size: int) -> np.ndarray:
    """Bit number of one of an entry's probes in a block of ``size`` bits."""
    one, two = entries & np.uint64(0xFFFFFFFF), (entries >> np.uint64(32)) | np.uint64(1)
    return ((one + np.uint64(probe) * two) % np.uint64(size)).astype(np.int64)


def _block(keys: np.ndarray, blocks: int) -> np.ndarray:
    """Block of each key; grows with the key."""
    return ((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


class CountFilter(NamedTuple):
    """Bloom filter in which an n-gram of level q is a member once for every level from 1 to q."""

    bits: np.ndarray
    size: int

    @classmethod
    def of(cls, keys: np.ndarray, levels: np.ndarray) -> CountFilter:
        """A filter as large as the n-grams' entries need."""
        size = max(64, int(levels.sum()) * BITS_PER_ENTRY)
        bits = np.zeros(size, bool)
        for q in range(1, int(levels.max(initial=0)) + 1):
            keys, levels = keys[levels >= q], levels[levels >= q]
            entries = _entries(keys, q)
            for probe in range(PROBES):
                bits[_place(entries, probe, size)] = True
        return cls(np.packbits(bits, bitorder="little"), size)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each n-gram, found by probing level after level until one is missing."""
        level, live = np.zeros(len(keys), np.uint8), np.arange(len(keys))
        for q in range(1, LEVELS + 1):
            entries = _entries(keys[live], q)
            for probe in range(PROBES):
                place = _place(entries, probe, self.size)
                found = (self.bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
                live, entries = live[found], entries[found]
            if not len(live):
                break
            level[live] = q
        return level


def _pack(tokens: np.ndarray) -> tuple[bytes, bytes]:
    """Distinct tokens, the most frequent first, and the compressed places of all tokens among them."""
    words, place, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.argsort(order).astype("<u4")
    # Byte by byte of the places, since nearly all high bytes are zero.
    planes = rank[place].view(np.uint8).reshape(-1, 4).T.tobytes()
    return words[order].tobytes(), pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(words: bytes, places: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(places, 4 * n, codec="zstd", asbytes=True), np.uint8)
    return np.frombuffer(words, np.uint64)[planes.reshape(4, -1).T.copy().view("<u4").ravel()]


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of texts of the same use with about GATHER tokens, each packed in one row."""
    held: dict[int, list[tuple[pa.Array, Words]]] = {}

    def flush(use: int) -> pa.RecordBatch:
        ids, words = zip(*held.pop(use))
        tokens, sizes = np.concatenate([w.hashes for w in words]), np.concatenate([w.counts() for w in words])
        ids = pa.concat_arrays(ids)
        row = [pa.array([use], pa.int32()), pa.array([len(tokens)], pa.int64()),
               pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
               pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.array(np.cumsum(sizes), pa.int32())),
               *(pa.array([part], pa.binary()) for part in _pack(tokens))]
        return pa.record_batch(row, names=["use", "n", "ids", "ends", "words", "places"])

    for part in slices(batches, "text"):
        uses = part.column(2).to_numpy()
        for use in np.unique(uses).tolist():
            rows = part.filter(pa.array(uses == use))
            held.setdefault(use, []).append((rows.column(0), tokens_of(rows.column(1))))
            if sum(len(words.hashes) for _, words in held[use]) >= GATHER:
                yield flush(use)
    for use in list(held):
        yield flush(use)


def _pack_keys(keys: np.ndarray) -> bytes:
    """Steps between ascending keys, byte by byte: their high bytes are zero and compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def _ngrams(tokens: np.ndarray) -> np.ndarray:
    """Keys of all single tokens, then of all pairs."""
    return np.r_[words_of(tokens), pairs_of(tokens)]


def _split(blocks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of the distinct n-grams of each run of texts, in one row for each block of the filter."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                n, words, places = (batch.column(c)[i].as_py() for c in range(3))
                keys, counts = np.unique(_ngrams(_unpack(words, places, n)), return_counts=True)
                counts = counts.astype(np.uint32)
                cuts = np.searchsorted(_block(keys, blocks), np.arange(blocks + 1))
                part = [(b, _pack_keys(keys[lo:hi]), counts[lo:hi].tobytes())
                        for b, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])) if hi > lo]
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                    zip(*part), (pa.int32(), pa.binary(), pa.binary()))], names=["block", "keys", "counts"])
    return split


def _fill(table: pa.Table) -> pa.Table:
    """The bits of one block, from the summed counts of its n-grams."""
    keys, place = np.unique(np.concatenate([_unpack_keys(k) for k in table["keys"].to_pylist()]), return_inverse=True)
    counts = np.bincount(place, np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32), len(keys))
    made = CountFilter.of(keys, level_of(counts))
    return pa.table({"block": table["block"].slice(0, 1), "size": pa.array([made.size], pa.int64()),
                     "bits": pa.array([made.bits.tobytes()], pa.binary())})


def _probe(shared: Broadcast[dict[int, CountFilter]], blocks: int, first: int,
           last: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Levels of each run's distinct n-grams that belong to the blocks from ``first`` to ``last``."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                run, n, words, places = (batch.column(c)[i].as_py() for c in range(4))
                keys = _ngrams(_unpack(words, places, n))
                block = _block(keys, blocks)
                keys = np.unique(keys[(block >= first) & (block <= last)])
                cuts = np.searchsorted(_block(keys, blocks), np.arange(first, last + 2))
                levels = np.zeros(len(keys), np.uint8)
                for b, made in shared.value.items():
                    part = slice(cuts[b - first], cuts[b - first + 1])
                    levels[part] = made.levels(keys[part])
                yield pa.record_batch([pa.array([run], pa.int64()), pa.array([first], pa.int32()),
                                       pa.array([levels.tobytes()], pa.binary())], names=["run", "first", "levels"])
    return probe


def build_filter(runs: DataFrame, blocks: int) -> DataFrame:
    """The filter of the n-grams of ``runs`` (n, words, places), by hash range: ``block``, ``size`` and ``bits``.

    Counts are summed and turned into bits block by block; only the bits are kept.
    """
    counts = runs.select("n", "words", "places").mapInArrow(_split(blocks), "block int, keys binary, counts binary")
    return materialise(counts.groupBy("block").applyInArrow(_fill, "block int, size long, bits binary"), "ngram_filter")


def ngram_levels(runs: DataFrame, bits: int = BLOCK_BITS, held_bits: int = HELD_BITS) -> DataFrame:
    """Levels of the distinct n-grams of every scored run, in order of their keys, as a list of parts.

    The filter has an entry for every level of every n-gram learnt, so it
    grows with the corpus.  It is built once and broadcast in turns: each
    turn sends the next blocks, ``held_bits`` and at most one block more, and
    every run asks them for its n-grams of that hash range.
    """
    spark = runs.sparkSession
    learnt, scored = runs.where(F.col("use") != SCORED), runs.where(F.col("use") != LEARNT)
    tokens = learnt.agg(F.sum("n")).first()[0] or 0
    # An n-gram has no more entries than occurrences.
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(2 * tokens * BITS_PER_ENTRY / bits))
    made = build_filter(learnt, blocks)
    sizes = np.zeros(blocks, np.int64)
    for row in made.select("block", "size").toLocalIterator():
        sizes[row.block] = row.size
    turn = (np.cumsum(sizes) - sizes) // held_bits
    starts = np.flatnonzero(np.diff(turn, prepend=-1))
    path = run_dir(spark, "ngram_levels")
    for first, last in zip(starts.tolist(), [*(starts[1:] - 1).tolist(), blocks - 1]):
        chosen = made.where(F.col("block").between(first, last)).toLocalIterator()
        shared = spark.sparkContext.broadcast(
            {row.block: CountFilter(np.frombuffer(row.bits, np.uint8), row.size) for row in chosen})
        found = scored.select("run", "n", "words", "places").mapInArrow(
            _probe(shared, blocks, first, last), "run long, first int, levels binary")
        found.write.mode("append").parquet(path)
        shared.destroy()
    found = spark.read.schema("run long, first int, levels binary").parquet(path)
    return found.groupBy("run").agg(F.array_sort(F.collect_list(F.struct("first", "levels"))).levels.alias("levels"))


def count_words(texts: DataFrame) -> DataFrame:
    """Exact count ``c`` of every token of ``texts`` (text), by 64-bit hash ``word``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0
        for part in slices(batches, "text"):
            held.append(tokens_of(part.column(0)).hashes)
            size += len(held[-1])
            if size >= GATHER:
                yield flush(held)
                size = 0
        if held:
            yield flush(held)

    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts, pa.int64())], names=["word", "c"])

    return texts.mapInArrow(count, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


def score_texts(docs: DataFrame, training: DataFrame | Column, id_col: str = "doc_id", text_col: str = "text",
                bits: int = BLOCK_BITS, held_bits: int = HELD_BITS, head_words: int = HEAD_WORDS) -> DataFrame:
    """Log10 probabilities of every row's whole text under models learnt from the rows of ``training``.

    ``training`` is a table, or a condition that chooses rows of ``docs``.

    Tokens are the words between ASCII white space, A-Z lower-cased, then one
    end token; a null or empty text has just that.  Returns the id,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (single words with exact counts, 0.1 added to each) and
    ``score``: pairs of words smoothed with single words, both with counts
    from a Bloom filter that grows with the training texts.  With no training
    rows every word is unknown.  Rows repeated or without an id are scored each.
    """
    spark = docs.sparkSession
    ids, text = docs.schema[id_col].dataType.simpleString(), F.col(text_col).cast("string").alias("text")
    if isinstance(training, Column):
        texts = docs.select(F.col(id_col).alias("id"), text, F.when(training, BOTH).otherwise(SCORED).alias("use"))
        training = docs.where(training).select(text)
    else:
        training = training.select(text)
        texts = docs.select(F.col(id_col).alias("id"), text, F.lit(SCORED).alias("use")).unionByName(
            training.select(F.lit(None).cast(ids).alias("id"), "text", F.lit(LEARNT).alias("use")))
    words = materialise(count_words(training), "word_counts")
    spread = words.groupBy("c").agg(F.count("*").alias("n")).orderBy(F.desc("c")).collect()
    total, distinct = sum(r.c * r.n for r in spread), sum(r.n for r in spread)
    held, common = 0, float("inf")
    for row in spread:
        held += row.n
        if held > head_words:
            break
        common = row.c
    head = words.where(F.col("c") >= F.lit(common)).toArrow() if held and common < float("inf") else words.limit(0).toArrow()
    head_hash, head_count = head["word"].to_numpy().view(np.uint64), head["c"].to_numpy()
    order = np.argsort(head_hash)
    scale = float(np.log10(total + 0.1 * (distinct + 1)))
    shared = spark.sparkContext.broadcast((head_hash[order], head_count[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, exact = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                yield score_run(known, exact, batch.column(0)[i].values, *(batch.column(c)[i].as_py() for c in range(1, 6)))

    def score_run(known: np.ndarray, exact: np.ndarray, ids: pa.Array, ends: list[int], n: int, packed: bytes,
                  places: bytes, levels: list[bytes]) -> pa.RecordBatch:
        tokens, ends = _unpack(packed, places, n), np.array(ends)
        starts = np.r_[0, ends[:-1]]
        unique, word = np.unique(tokens, return_inverse=True)
        at = np.minimum(np.searchsorted(known, unique), max(len(known) - 1, 0))
        found = known[at] == unique if len(known) else np.zeros(len(unique), bool)
        base = np.where(found, np.log10((exact[at] if len(known) else 0) + 0.1), 0.0)
        place = np.unique(_ngrams(tokens), return_inverse=True)[1]
        count = _COUNT_AT[np.frombuffer(b"".join(levels), np.uint8)][place]
        first = count[:n]
        alone = (first + 0.1) / 10**scale
        before = np.r_[first[-1:], first[:-1]]
        pair = np.minimum(count[n:], before)
        model = np.log10(PAIR_WEIGHT * pair / np.maximum(before, 1) + (1 - PAIR_WEIGHT) * alone)
        rare = ~found[word]
        rare_ends = np.cumsum(rare)[ends - 1]
        return pa.record_batch([
            ids, pa.array(ends - starts, pa.int64()),
            pa.array(np.add.reduceat((~rare).astype(np.int64), starts)),
            pa.array(np.add.reduceat(base[word], starts)), pa.array(np.add.reduceat(model, starts)),
            pa.ListArray.from_arrays(pa.array(np.r_[0, rare_ends], pa.int32()), pa.array(tokens[rare].view(np.int64)))],
            names=["id", "n_tokens", "n_head", "head_sum", "score", "rare"])

    runs = materialise(texts.mapInArrow(
        _gather, f"use int, n long, ids array<{ids}>, ends array<int>, words binary, places binary").withColumn(
        "run", F.monotonically_increasing_id()), "token_runs")
    scored = runs.join(ngram_levels(runs, bits, held_bits), "run").select("ids", "ends", "n", "words", "places", "levels").mapInArrow(
        score, f"id {ids}, n_tokens long, n_head long, head_sum double, score double, rare array<long>")
    scored = materialise(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("row").agg(
        F.count("c").alias("n_rare"), F.sum(F.log10(F.coalesce("c", F.lit(0)) + F.lit(0.1))).alias("rare_sum"))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_head") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("head_sum") + F.coalesce("rare_sum", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"), "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with models learnt from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
