"""BPE encoding and decoding as streams: tokens leave as soon as no later text can change them.

How far a later byte can reach back is a property of the merge list.  The
encoder computes it once, keeps little more than that many bytes of a word,
and so encodes texts and words of any length in constant memory.
"""

from __future__ import annotations

import codecs
import json
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.words import small_batches
from churnwise.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
# The published split pattern of byte-level BPE; its longest contraction has three characters.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTRACTION = 3
# What may continue a word, by the class of its last character.
CLASSES = [regex.compile(c) for c in (r"\p{L}+", r"\p{N}+", r"[^\s\p{L}\p{N}]+", r"\s+")]
# Characters of text taken at a time, and of a word that is encoded as a stream of its own.
CHUNK, LONG_WORD = 1 << 14, 1 << 10
# Words up to this many bytes are searched for their next merge as a whole; longer ones keep their pairs in a heap.
SHORT_WORD = 48
# Encoded words that a worker remembers, about 200 bytes each.
CACHE_WORDS = 1 << 18
# Ids decoded at a time.
DECODED = 1 << 12


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeList:
    """The merges of a byte-level BPE vocabulary, and the lookahead that suffices to apply them."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        bytes_of = byte_characters()
        self.byte_ids = [0] * 256
        for character, byte in bytes_of.items():
            self.byte_ids[byte] = vocabulary[character]
        self.tokens = {i: bytes(map(bytes_of.__getitem__, token)) for token, i in vocabulary.items()}
        self.ranks = {(vocabulary[left], vocabulary[right]): rank for rank, (left, right) in enumerate(merges)}
        self.joined = [vocabulary[left + right] for left, right in merges]
        self.lookahead = self._sufficient_lookahead()

    def _sufficient_lookahead(self) -> int:
        """Most bytes after a place that decide whether two tokens are joined there.

        A merge (x, y) needs y whole.  Only an earlier merge can have taken y's
        end away, by joining y, or a token that ends y, to what follows it; and
        that merge again depends on earlier ones only.  So one pass over the
        merges, in order, finds the longest chain.
        """
        reach: dict[int, int] = {}  # by left token: the farthest that a merge of it so far depends on
        ending: dict[int, int] = {}  # the token that ends a merged one
        made = set(self.byte_ids)
        for (left, right), joined in zip(self.ranks, self.joined):
            if left not in made or right not in made:
                raise ValueError("a merge uses a token that no earlier merge makes")
            farthest, end = 0, right
            while end is not None:
                farthest = max(farthest, reach.get(end, 0))
                end = ending.get(end)
            reach[left] = max(reach.get(left, 0), len(self.tokens[right]) + farthest)
            made.add(joined)
            ending[joined] = right
        return max(reach.values(), default=0)

    def encode(self, word: bytes) -> list[int]:
        """Token ids after all merges, earliest in the list first and leftmost among equals."""
        ids = [self.byte_ids[b] for b in word]
        return self._merge_short(ids) if len(ids) <= SHORT_WORD else self._merge_long(ids)

    def _merge_short(self, ids: list[int]) -> list[int]:
        find, none = self.ranks.get, len(self.joined)
        ranks = [find(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            ids[i] = joined = self.joined[best]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = find((ids[i - 1], joined), none)
            if i < len(ranks):
                ranks[i] = find((joined, ids[i + 1]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        n, find = len(ids), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i) for i, pair in enumerate(zip(ids, ids[1:])) if (rank := find(pair)) is not None]
        heapify(heap)
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= n or find((ids[i], ids[j])) != rank:
                continue  # one of the two has been merged since
            joined = self.joined[rank]
            ids[i], ids[j] = joined, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := find((joined, ids[k]))) is not None:
                    heappush(heap, (rank, i))
            if (h := before[i]) >= 0 and (rank := find((ids[h], joined))) is not None:
                heappush(heap, (rank, h))
        return [i for i in ids if i >= 0]


class WordStream:
    """Encodes one word of any length: keeps the bytes whose tokens may still change."""

    def __init__(self, merges: MergeList):
        self._merges = merges
        self._open = b""
        self._window = 4 * merges.lookahead + 256

    def feed(self, data: bytes) -> list[int]:
        """The ids that have become final."""
        out: list[int] = []
        for start in range(0, len(data), self._window):
            self._open += data[start:start + self._window]
            final, length = len(self._open) - self._merges.lookahead, 0
            if len(self._open) < self._window:
                continue
            for token in self._merges.encode(self._open):
                size = len(self._merges.tokens[token])
                if length + size > final:
                    break
                out.append(token)
                length += size
            # What follows a final token's end is encoded as if it stood alone.
            self._open = self._open[length:]
        return out

    def close(self) -> list[int]:
        out, self._open = self._merges.encode(self._open), b""
        return out


class _Words(dict):
    """Packed ids of the words met lately."""

    def __init__(self, merges: MergeList):
        super().__init__()
        self._merges = merges

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[word] = packed = pack(self._merges.encode(word.encode()))
        return packed


def pack(ids: list[int]) -> bytes:
    return np.array(ids, "<i4").tobytes()


class TextStream:
    """Turns pieces of a text into packed token ids; ``close`` ends the text and readies the stream for another."""

    def __init__(self, merges: MergeList):
        self._merges, self._words = merges, _Words(merges)
        self._split = regex.compile(SPLIT)
        self._held = ""
        self._long: WordStream | None = None

    def feed(self, text: str) -> bytes:
        """Ids of all words that later text can't change, and the final part of a long one."""
        text = self._held + text
        start = b""
        if self._long:
            start, text = self._continue(text)
            if self._long:
                self._held = text
                return start
        words, held = self._split.findall(text), 0
        # The last word may go on, and a contraction before it may not be complete.
        while words and held < CONTRACTION:
            held += len(words.pop())
        self._held = text[len(text) - held:]
        out = start + b"".join(map(self._words.__getitem__, words))
        if held > LONG_WORD:
            first = self._split.match(self._held)
            if first.end() == held:  # one long word, so far
                self._long = WordStream(self._merges)
                self._class = next(c for c in CLASSES if c.match(self._held[-1]))
                start, self._held = self._continue(self._held, self._held[0] == " " and self._class is not CLASSES[3])
                out += start
        return out

    def _continue(self, text: str, space: bool = False) -> tuple[bytes, str]:
        """Feed what belongs to the long word; the last white space of a run may belong to the next word."""
        more = self._class.match(text, 1 if space else 0)
        end = more.end() if more else 0
        ends = end < len(text)
        if self._class is CLASSES[3]:
            end = max(end - 1, 0)
        ids = self._long.feed(text[:end].encode())
        if ends:
            ids += self._long.close()
            self._long = None
        return pack(ids), text[end:]

    def close(self) -> bytes:
        if self._long:
            out = pack(self._long.feed(self._held.encode()) + self._long.close())
        else:
            out = b"".join(map(self._words.__getitem__, self._split.findall(self._held)))
        self._held, self._long = "", None
        return out


class Transducer:
    """Encoder and decoder of a tokenizer file.  Added tokens, such as an end mark, are one token wherever they occur."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        merges = MergeList(spec["model"]["vocab"], spec["model"]["merges"])
        self.lookahead = merges.lookahead
        self._stream = TextStream(merges)
        self._added = {t["content"]: pack([t["id"]]) for t in spec["added_tokens"]}
        names = sorted(self._added, key=len, reverse=True)
        self._marks = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self._tokens = merges.tokens | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        parts = self._marks.split(text) if self._marks else [text]
        out = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(self._added[part])
                continue
            for start in range(0, len(part), CHUNK):
                out.append(self._stream.feed(part[start:start + CHUNK]))
            out.append(self._stream.close())
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """Text of a list of ids, a run at a time; bytes that are no UTF-8 become replacement characters.

        The state between runs is that of an incremental UTF-8 decoder: at most three bytes of an open character.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        runs = (b"".join(map(self._tokens.__getitem__, ids[i:i + DECODED].tolist())) for i in range(0, len(ids), DECODED))
        return "".join(map(machine.decode, runs)) + machine.decode(b"", True)


@lru_cache(maxsize=2)
def _transducer(tokenizer_json: str) -> Transducer:
    """The transducer of a tokenizer file, kept with its words for later tasks of the same worker."""
    return Transducer(tokenizer_json)


class StreamedTokens:
    """Column functions of one tokenizer; its file is read once and sent to the workers."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        small_batches(spark)
        with open(tokenizer_path, encoding="utf-8") as file:
            shared = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            codec = _transducer(shared.value)
            return pa.array((codec.encode(t.as_py() or "") for t in texts), pa.binary())

        @F.arrow_udf("string")
        def decode(packed: pa.Array) -> pa.Array:
            codec = _transducer(shared.value)
            return pa.array((codec.decode(np.frombuffer(p.as_py(), "<i4")) if p.is_valid else None for p in packed), pa.string())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column | str) -> Column:
        """Token ids of a string column as little-endian 32-bit integers, four bytes each; null and '' have none."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Text of a column of packed ids; null stays null.  An id outside the vocabulary is an error."""
        return self._decode(ids)


def streamed_roundtrip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document's whole text as a stream, decode the ids, and give digests of both."""
    tokens = StreamedTokens(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    docs = read_table(spark, data_dir, "documents").select("doc_id", tokens.encode("text").alias("ids"))
    # Column functions that feed each other directly are run as one, which would encode a second time.
    ids = F.coalesce("ids", F.lit(b""))
    return docs.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tokens.decode(ids).cast("binary"), 256).alias("decoded_sha256"))
