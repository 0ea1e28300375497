"""Language identification by cross-parsing: the language whose text explains a document in fewest phrases."""

from __future__ import annotations

from functools import lru_cache
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.words import ALPHANUMERIC, hash_spans, slices, small_batches, text_bytes, word_spans
from churnwise.sources.tables import read_table

# Most labelled documents per language, and the characters after which no further one is taken: bounds the models.
SAMPLE_DOCS, SAMPLE_CHARS = 64, 1 << 15
# Documents up to this many characters are sampled alike, longer ones only where there are too few of them.
SHORT_DOC = 1 << 11
UNKNOWN = "und"
# Parsed words a worker remembers, about 150 bytes each.
CACHE_WORDS = 1 << 18


def letters(word: str) -> str:
    return "".join(filter(str.isalpha, word.lower()))


class SuffixAutomaton:
    """All substrings of a text, one transition per character."""

    def __init__(self, text: str):
        self.next: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for c in text:
            state = len(self.next)
            self.next.append({})
            link.append(0)
            length.append(length[last] + 1)
            p = last
            while p >= 0 and c not in self.next[p]:
                self.next[p][c] = state
                p = link[p]
            if p >= 0:
                q = self.next[p][c]
                if length[q] == length[p] + 1:
                    link[state] = q
                else:
                    copy = len(self.next)
                    self.next.append(dict(self.next[q]))
                    link.append(link[q])
                    length.append(length[p] + 1)
                    while p >= 0 and self.next[p].get(c) == q:
                        self.next[p][c] = copy
                        p = link[p]
                    link[q] = link[state] = copy
            last = state
        self.size = len(text)

    def phrases(self, text: str) -> int:
        """Number of phrases when each is the longest match with the automaton's text, or one unseen character."""
        step, state, count = self.next, 0, 1
        for c in text:
            following = step[state].get(c)
            if following is None:
                count += 1
                following = step[0].get(c, 0)
            state = following
        return count


class CrossParser:
    """Phrase counts of documents against a text of each language.

    A phrase never crosses a word's end, so each distinct word is parsed once
    and remembered by a 64-bit hash.
    """

    def __init__(self, texts: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in texts]
        self._automata = [SuffixAutomaton(text) for _, text in texts]
        # Naming a phrase takes its place in the language's text: the shorter the text, the fewer bits.
        self.bits = np.array([log2(a.size + 2) for a in self._automata])
        self._known: dict[int, bytes] = {}

    def _parse(self, word: str) -> bytes:
        word = letters(word)
        counts = [a.phrases(f" {word} ") if word else 0 for a in self._automata]
        return np.array([len(word), *counts], np.int32).tobytes()

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Per text: its letters, then its phrases in each language."""
        data, bounds = text_bytes(texts)
        starts, ends = word_spans(data, bounds, ALPHANUMERIC)
        out = np.zeros((len(texts), len(self.languages) + 1), np.int64)
        if not len(starts):
            return out
        keys, at, word = np.unique(
            hash_spans(data.lower(), starts, ends), return_index=True, return_inverse=True)
        if len(self._known) > CACHE_WORDS:
            self._known.clear()
        keys = keys.tolist()
        for i, key in enumerate(keys):
            if key not in self._known:
                self._known[key] = self._parse(data[starts[at[i]]:ends[at[i]]].decode())
        counts = np.frombuffer(b"".join(map(self._known.__getitem__, keys)), np.int32).reshape(len(keys), -1)
        last = np.searchsorted(starts, bounds[1:], "left")
        full = np.flatnonzero(np.diff(last, prepend=0))
        out[full] = np.add.reduceat(counts[word].astype(np.int64), np.r_[0, last][full], axis=0)
        return out


@lru_cache(maxsize=2)
def _parser(texts: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(texts)


def sample_languages(labelled: DataFrame, docs: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> tuple:
    """Text of each language from up to ``docs`` labelled rows (doc_id, text, lang), each taken whole.

    One row is chosen by hash in each of ``docs`` slots, so the choice covers
    the whole table and doesn't depend on order; short documents go first.
    Rows are taken until they hold ``chars`` characters.  Repeated rows share
    a slot and count once.
    """
    rows = labelled.where("lang is not null and text is not null").select(
        "lang", "text", F.xxhash64("doc_id", "text").alias("hash"), F.length("text").alias("size"))
    order = F.struct(F.greatest("size", F.lit(SHORT_DOC)).alias("long"), "hash")
    chosen = rows.groupBy("lang", F.pmod("hash", F.lit(docs))).agg(
        F.min_by(F.struct("text", "size"), order).alias("doc"), F.min(order).alias("order"))
    before = F.coalesce(F.sum("doc.size").over(
        Window.partitionBy("lang").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    texts = chosen.withColumn("before", before).where(F.col("before") < chars).orderBy("lang", "order").select("lang", "doc.text")
    joined: dict[str, str] = {}
    for row in texts.collect():
        joined[row.lang] = joined.get(row.lang, " ") + "".join(w + " " for w in map(letters, row.text.split()) if w)
    return tuple(sorted((language, text) for language, text in joined.items() if text.strip()))


def predicted_language(spark: SparkSession, languages: tuple, text: Column | str) -> Column:
    """Language of each whole text and how sure it is: a struct of ``lang_pred`` and ``score``.

    ``lang_pred`` is the language with the fewest phrases, each weighed by the
    bits it takes to name it; the first in alphabetical order among equals.
    ``score`` is that language's share of the probability that these code
    lengths imply, from 0 to 1.  A null text, a text without a letter, and
    every text when no language was learnt, is 'und' with score 0.
    """
    small_batches(spark)
    shared = spark.sparkContext.broadcast(languages)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        parser = _parser(shared.value)
        names = np.array([*parser.languages, UNKNOWN], object)
        parts = [parser(part.column(0)) for part in slices([pa.record_batch([texts], names=["text"])], "text")]
        counts = np.concatenate(parts) if parts else np.zeros((0, len(names)), np.int64)
        known = (counts[:, 0] > 0) & (len(parser.languages) > 0)
        best, score = np.full(len(counts), len(names) - 1), np.zeros(len(counts))
        if known.any():
            length = counts[known, 1:] * parser.bits
            best[known] = length.argmin(axis=1)
            score[known] = 1 / np.exp2(length.min(axis=1, keepdims=True) - length).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang_pred", "score"])

    # Else a filter on the result would have every text parsed twice.
    return predict.asNondeterministic()(text)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    languages = sample_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(spark, languages, "text").alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score")
