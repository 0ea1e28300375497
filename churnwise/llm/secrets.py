"""Credentials in text: fixed patterns, and formats learnt from what the patterns find."""

from __future__ import annotations

import re
from math import log, log2, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.words import small_batches
from churnwise.sources.tables import read_table

KINDS = ["assign", "access", "hex", "format"]
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_LEAST = {"assign": 8, "access": 16, "hex": 32}
# Candidates for learnt formats: whole runs of credential characters with letters and digits.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{8,}")
_LETTER = re.compile(r"[A-Za-z]")
# Texts that none of the patterns can match are told apart without leaving Arrow.
_ANY = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]|[0-9a-f]{32}|[0-9][A-Za-z+/_=-]|[A-Za-z+/_=-][0-9]"

# A candidate of this length may be part of a longer credential; shorter ones need a format as short.
PART = 16
# Labelled credentials per kind from which the formats are learnt.
SAMPLE = 400

MASK = "[secret]"

_SPAN = "struct<start:int,kind:int,stop:int,value:string>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32()), ("value", pa.string())]))


class FormatAutomaton:
    """Probabilistic automaton of one credential format, learnt by merging compatible prefix-tree states.

    Two states merge when, by Hoeffding's bound at ``alpha``, neither their
    ending and next-character frequencies nor those of the states they lead
    to differ.
    """

    def __init__(self, samples: list[str], alpha: float = 0.01):
        self._next: list[dict[str, int]] = [{}]
        self._count: list[dict[str, int]] = [{}]
        self._ends, self._visits = [0], [0]
        for text in samples:
            state = 0
            self._visits[0] += 1
            for c in text:
                if c not in self._next[state]:
                    self._next[state][c] = len(self._next)
                    self._next.append({})
                    self._count.append({})
                    self._ends.append(0)
                    self._visits.append(0)
                self._count[state][c] = self._count[state].get(c, 0) + 1
                state = self._next[state][c]
                self._visits[state] += 1
            self._ends[state] += 1
        self._bound = sqrt(log(2 / alpha) / 2)
        self._merge()
        self.alphabet = len({c for text in samples for c in text}) or 1
        scores = sorted(map(self.score, samples))
        # What nearly all labelled credentials reach.
        self.least = scores[len(scores) // 100] if scores else float("inf")
        self.shortest = min([PART, *map(len, samples)])

    def _merge(self) -> None:
        kept = [0]
        open_ = [(0, c) for c in sorted(self._next[0])]
        while open_:
            # The most visited open state has the best-known frequencies.
            open_.sort(key=lambda edge: self._visits[self._next[edge[0]][edge[1]]])
            parent, c = open_.pop()
            state = self._next[parent][c]
            for target in kept:
                if self._compatible(target, state):
                    self._next[parent][c] = target
                    self._fold(target, state)
                    break
            else:
                kept.append(state)
            known = set(kept)
            open_ = [(s, c) for s in kept for c in sorted(self._next[s]) if self._next[s][c] not in known]

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > self._bound * (1 / sqrt(n) + 1 / sqrt(m))

    def _compatible(self, one: int, two: int) -> bool:
        pairs = [(one, two)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._visits[a], self._visits[b]
            if self._differ(self._ends[a], n, self._ends[b], m):
                return False
            for c in self._count[a].keys() | self._count[b].keys():
                if self._differ(self._count[a].get(c, 0), n, self._count[b].get(c, 0), m):
                    return False
                if c in self._next[a] and c in self._next[b]:
                    pairs.append((self._next[a][c], self._next[b][c]))
        return True

    def _fold(self, target: int, state: int) -> None:
        """Add a subtree's counts to the automaton from ``target`` on."""
        pairs = [(target, state)]
        while pairs:
            a, b = pairs.pop()
            self._visits[a] += self._visits[b]
            self._ends[a] += self._ends[b]
            for c, child in self._next[b].items():
                self._count[a][c] = self._count[a].get(c, 0) + self._count[b][c]
                if c in self._next[a]:
                    pairs.append((self._next[a][c], child))
                else:
                    self._next[a][c] = child

    def score(self, text: str) -> float:
        """Mean log2 probability of the text's characters and its end."""
        state, total = 0, 0.0
        for c in text:
            seen = self._count[state].get(c, 0)
            total += log2((seen + 0.01) / (self._visits[state] + 0.01 * self.alphabet))
            state = self._next[state].get(c, 0)
        total += log2((self._ends[state] + 0.01) / (self._visits[state] + 0.01 * self.alphabet))
        return total / (len(text) + 1)

    def accepts(self, text: str) -> bool:
        return len(text) >= self.shortest and self.score(text) >= self.least


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind, end and credential of each match of the fixed patterns, by start and kind."""
    found = []
    for kind, pattern, group in ((0, _ASSIGN, 2), (1, _ACCESS, 0), (2, _HEX, 0)):
        for m in pattern.finditer(text):
            if len(m[group]) >= _LEAST[KINDS[kind]]:
                found.append((m.start(), kind, m.end(), m[group]))
    return sorted(found)


def _candidates(text: str, base: list[tuple]) -> list[tuple[int, int, int, str]]:
    return [(m.start(), 3, m.end(), m[0]) for m in _CANDIDATE.finditer(text)
            if _LETTER.search(m[0]) and not any(s < m.end() and m.start() < e for s, _, e, _ in base)]


def find_spans(texts: pa.Array, formats: list[FormatAutomaton]) -> pa.Array:
    """Secrets of each text: fixed matches, and candidates that one of the formats accepts."""
    out: list[list] = [[] for _ in range(len(texts))]
    for i in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, _ANY), False).to_numpy(zero_copy_only=False)):
        text = texts[int(i)].as_py()
        base = base_spans(text)
        more = [c for c in _candidates(text, base) if any(f.accepts(c[3]) for f in formats)] if formats else []
        out[i] = [dict(zip(("start", "kind", "stop", "value"), s)) for s in sorted(base + more)]
    return pa.array(out, _SPANS)


def learn_formats(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE) -> list[FormatAutomaton]:
    """One format per kind of credential that the fixed patterns find in any row of ``docs``.

    Each is learnt on up to ``sample`` credentials, chosen by hash.
    """
    small_batches(docs.sparkSession)

    @F.arrow_udf(f"array<{_SPAN}>")
    def scan(texts: pa.Array) -> pa.Array:
        return find_spans(texts, [])

    found = docs.select(F.explode(scan(F.col(text_col).cast("string"))).alias("s")).select("s.kind", "s.value")
    rows = found.groupBy("kind", F.pmod(F.xxhash64("value"), F.lit(sample)).alias("slot")).agg(
        F.min("value").alias("value")).orderBy("kind", "slot").collect()
    return [FormatAutomaton([r.value for r in rows if r.kind == kind]) for kind in sorted({r.kind for r in rows})]


def secret_spans(spark: SparkSession, formats: list[FormatAutomaton], text: Column | str) -> Column:
    """Secrets of each whole text, as structs of start, kind number, stop and value.

    Kinds 0 to 2 are assignments, access keys and long hex strings, found by
    fixed patterns.  Kind 3 is any other candidate that a learnt format
    accepts.  Places count code points, stop exclusive; spans are ordered by
    start, then kind.  Null and empty texts have none.
    """
    small_batches(spark)
    shared = spark.sparkContext.broadcast(formats)

    @F.arrow_udf(f"array<{_SPAN}>")
    def spans(texts: pa.Array) -> pa.Array:
        return find_spans(texts, shared.value)

    return spans(text)


def masked(text: Column, secrets: Column) -> Column:
    """The text with every secret span replaced by a mark; overlapping spans are masked once."""
    cut = F.aggregate(
        secrets, F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        lambda acc, s: F.struct(
            F.when(s.start >= acc.end, F.concat(acc.text, F.substring(text, acc.end + 1, s.start - acc.end), F.lit(MASK)))
            .otherwise(acc.text).alias("text"), F.greatest(acc.end, s.stop).alias("end")))
    return F.when(F.size(secrets) > 0, F.concat(cut.text, F.substring(text, cut.end + 1, F.length(text)))).otherwise(text)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by fixed pattern, a digest of those, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", secret_spans(spark, learn_formats(docs), "text").alias("secrets"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s.kind], s.start, s.stop)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id", *[count(i).alias(f"n_{KINDS[i]}") for i in range(3)],
        F.sha2(listed(F.filter("secrets", lambda s: s.kind < 3)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
