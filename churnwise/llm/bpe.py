"""Byte-level BPE encoding and decoding: a perfect hash for whole words, merges over linked bytes for the rest."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.units import UnitEncoder
from churnwise.llm.words import small_batches
from churnwise.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The published split pattern of the rank files: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_MASK = 2**64 - 1


class PerfectHash:
    """Minimal perfect hash of byte strings: n keys fill n slots, and a lookup compares one key.

    Keys fall into buckets of about four; each bucket stores the first
    displacement that sends its keys to free slots, buckets of one key their
    slot itself.  Full buckets are placed first.
    """

    def __init__(self, keys: list[bytes]):
        n = len(keys)
        self._hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)
        self.buckets = n // 4 + 1
        self.shift = [0] * self.buckets
        bucket = self._hashes % np.uint64(self.buckets)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        free = np.ones(n, bool)
        slot_of = np.zeros(n, np.int64)
        for group in sorted(groups, key=len, reverse=True):
            if len(group) == 1:
                break
            first = 0
            while True:
                tries = np.arange(first, first + 256, dtype=np.uint64)
                slots = self._slots(self._hashes[group][None, :], tries[:, None], n)
                ordered = np.sort(slots, axis=1)
                good = np.flatnonzero(free[slots].all(1) & (ordered[:, 1:] != ordered[:, :-1]).all(1))
                if len(good):
                    break
                first += 256
            self.shift[int(bucket[group[0]])] = first + int(good[0])
            slot_of[group] = slots[good[0]]
            free[slot_of[group]] = False
        left = iter(np.flatnonzero(free).tolist())
        for group in groups:
            if len(group) == 1:
                slot_of[group] = slot = next(left)
                self.shift[int(bucket[group[0]])] = -1 - slot
        self.keys: list[bytes] = [b""] * n
        self.values = [0] * n
        for i, slot in enumerate(slot_of.tolist()):
            self.keys[slot], self.values[slot] = keys[i], i
        del self._hashes

    @staticmethod
    def _slots(hashes, shift, n):
        moved = hashes + shift * np.uint64(0x9E3779B97F4A7C15)
        return ((moved ^ (moved >> np.uint64(29))) % np.uint64(n)).astype(np.int64)

    def get(self, key: bytes) -> int | None:
        """Position of the key in the list the hash was built from, or None."""
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shift[h % self.buckets]
        if shift < 0:
            slot = -1 - shift
        else:
            moved = (h + shift * 0x9E3779B97F4A7C15) & _MASK
            slot = (moved ^ (moved >> 29)) % len(self.keys)
        return self.values[slot] if self.keys[slot] == key else None


class BytePairCodec:
    """Encodes texts to ranks and ranks to bytes, for a rank file's contents."""

    def __init__(self, rank_file: bytes, split: str = SPLIT):
        pairs = [line.split() for line in rank_file.splitlines() if line]
        self.rank = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.rank.items()}
        keys = list(self.rank)
        self._ranks = list(self.rank.values())
        self._whole = PerfectHash(keys)
        self._split = regex.compile(split)
        self.encode_texts = UnitEncoder(self._units)

    def _units(self, units: list[str]) -> Iterator[bytes]:
        for unit in units:
            ids: list[int] = []
            for word in self._split.findall(unit):
                piece = word.encode()
                at = self._whole.get(piece)
                ids.extend(self.merge(piece) if at is None else (self._ranks[at],))
            yield np.array(ids, "<i4").tobytes()

    def merge(self, piece: bytes) -> list[int]:
        """Ranks after joining neighbours, lowest rank first and leftmost among equals.

        Parts form a linked list over the bytes: ``after[i]`` is where the part
        that starts at i ends, ``before[i]`` where the part in front of it
        starts.  The heap holds joinable pairs; one whose parts have changed
        since is skipped.
        """
        rank, n = self.rank, len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank.get(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            middle = after[i]
            if middle < 0 or middle >= n or after[middle] != end:
                continue
            after[i], after[middle] = end, -1
            if end < n:
                before[end] = i
                if (r := rank.get(piece[i:after[end]])) is not None:
                    heappush(heap, (r, i, after[end]))
            if (left := before[i]) >= 0 and (r := rank.get(piece[left:end])) is not None:
                heappush(heap, (r, left, end))
        out, i = [], 0
        while i < n:
            out.append(rank[piece[i:after[i]]])
            i = after[i]
        return out

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> BytePairCodec:
    """The codec of a rank file, kept with its cache for later tasks of the same worker."""
    return BytePairCodec(rank_file)


class BytePairColumns:
    """Column functions of one vocabulary; the rank file is read once and sent to the workers."""

    def __init__(self, spark: SparkSession, rank_path: str):
        small_batches(spark)
        with open(rank_path, "rb") as file:
            shared = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return _codec(shared.value).encode_texts(texts)

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            codec = _codec(shared.value)
            return pa.array([codec.decode(row.values.to_numpy().tolist()) if row.is_valid else None for row in ids],
                            pa.binary())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column | str) -> Column:
        """Token ids of a string column, without special tokens; null and empty texts have none."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """UTF-8 bytes of a column of token ids; null stays null.  An id outside the vocabulary is an error."""
        return self._decode(ids)


def bpe_roundtrip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document's whole text, decode the ids, and give digests of both."""
    bpe = BytePairColumns(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = read_table(spark, data_dir, "documents").select("doc_id", bpe.encode("text").alias("ids"))
    # Column functions that feed each other directly are run as one, which would encode a second time.
    ids = F.coalesce("ids", F.array().cast("array<int>"))
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(ids), 256).alias("decoded_sha256"))
