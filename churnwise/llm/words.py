"""Vectorised words of Arrow text columns: spans and 64-bit hashes, without a Python step per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

# Bytes of text worked on at a time; bounds a task's memory whatever the batch size.
SLICE_BYTES = 1 << 20
# A word up to this many bytes is hashed in vectorised steps of eight bytes, a longer one by xxh3.
LONG_WORD = 64

# Words are runs of anything but ASCII white space.
NON_SPACE = bytes(b not in b" \t\n\x0b\x0c\r" for b in range(256))
# Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = bytes(b >= 128 or chr(b).isalnum() for b in range(256))


class Words(NamedTuple):
    """Words of a run of texts: ``hashes`` of all words in order; text i's words end at ``ends[i]``."""

    hashes: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)


def text_bytes(column: pa.Array) -> tuple[bytes, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 text boundaries in them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    data = memoryview(data)[bounds[0]:bounds[-1]].tobytes() if data is not None else b""
    return data, bounds - bounds[0]


def word_spans(data: bytes, bounds: np.ndarray, inside: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a word never crosses a text boundary."""
    is_word = np.frombuffer(b"\0" + data.translate(inside) + b"\0", np.bool_)
    edges = np.flatnonzero(is_word[1:] != is_word[:-1])
    cuts = np.unique(bounds[1:-1])
    cuts = cuts[is_word[cuts] & is_word[cuts + 1]]
    if len(cuts):  # a text that ends in a word, followed by one that starts with a word
        edges = np.sort(np.concatenate([edges, cuts, cuts]))
    return edges[0::2], edges[1::2]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes."""
    padded = data + bytes(8)
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    out = lengths.astype(np.uint64)
    rows, at, left = slice(None), starts, lengths
    for _ in range(LONG_WORD // 8):
        part = eight[at] & (np.uint64(2**64 - 1) >> (8 * np.maximum(8 - left, 0)).astype(np.uint64))
        out[rows] = mix(out[rows] * np.uint64(0x9E3779B97F4A7C15) ^ part)
        more = np.flatnonzero(left > 8)
        if not len(more):
            break
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    for i in np.flatnonzero(lengths > LONG_WORD):
        out[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]])
    return out


def hash_words(column: pa.Array, inside: bytes = NON_SPACE) -> Words:
    """Hashes of all words of a string column, lower-casing A-Z only."""
    data, bounds = text_bytes(column)
    starts, ends = word_spans(data, bounds, inside)
    return Words(hash_spans(data.lower(), starts, ends), np.searchsorted(starts, bounds[1:], "left"))


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send whole texts to Python in batches of few rows from now on in this session.

    Spark's default of 10,000 rows makes batches of long texts, and their
    copies in the JVM and in Python, take hundreds of megabytes a task.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``size`` bytes of text; a longer text comes alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
        totals = np.cumsum(lengths.to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            before = totals[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(totals, before + size, "right")))
            yield batch.slice(first, last - first)
            first = last
