"""Encoding of text columns for byte-level BPE vocabularies, with each distinct unit of text encoded once."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from churnwise.llm.words import hash_spans, slices, text_bytes

# Encoded units that a worker remembers, about 150 bytes each.
CACHE_UNITS = 1 << 19
# Texts encoded at a time hold about this many bytes.
SLICE_BYTES = 1 << 21

# The split patterns of byte-level BPE always cut between a space that
# non-space follows and what stands before it, and between an ASCII letter or
# digit and one of these signs.  Bytes that may start a non-ASCII white-space
# character count as white space here: a cut left out only makes a longer unit.
_SPACE = bytes(b in b" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\xc2\xe1\xe2\xe3" for b in range(256))
_ALNUM = bytes(b < 128 and chr(b).isalnum() for b in range(256))
_SIGN = bytes(b in b",.;:!?" for b in range(256))


def unit_starts(data: bytes, bounds: np.ndarray) -> np.ndarray:
    """Where the separately encodable units of the texts begin."""
    if not data:
        return np.zeros(0, np.int64)
    flags = lambda table: np.frombuffer(data.translate(table), np.bool_)
    start = np.zeros(len(data) + 1, bool)
    start[:-2] = (np.frombuffer(data, np.uint8)[:-1] == 32) & ~flags(_SPACE)[1:]
    start[1:-1] |= flags(_ALNUM)[:-1] & flags(_SIGN)[1:]
    start[bounds] = True
    return np.flatnonzero(start[:-1])


class UnitEncoder:
    """Encodes a column of texts to token-id lists; ``encode_many`` gets units not seen lately, once each.

    Units are remembered by a 64-bit hash.
    """

    def __init__(self, encode_many: Callable[[list[str]], Iterable[bytes]]):
        self._encode_many = encode_many
        self._known: dict[int, bytes] = {}

    def __call__(self, texts: pa.Array, end: bytes = b"") -> pa.ListArray:
        """Lists of int32 ids, each closed by the packed ids ``end``; a null or empty text has no others."""
        parts, sizes = [], []
        for part in slices([pa.record_batch([texts], names=["text"])], "text", SLICE_BYTES):
            ids, size = self._encode(*text_bytes(part.column(0)), end)
            parts.append(ids)
            sizes.append(size)
        offsets = np.cumsum(np.concatenate([[0], *sizes])) if sizes else np.zeros(1)
        values = np.concatenate(parts) if parts else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))

    def _encode(self, data: bytes, bounds: np.ndarray, end: bytes) -> tuple[np.ndarray, np.ndarray]:
        starts = unit_starts(data, bounds)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        keys, at, unit = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._known) > CACHE_UNITS:
            self._known.clear()
        known, keys = self._known, keys.tolist()
        new = [i for i, key in enumerate(keys) if key not in known]
        spans = zip(starts[at[new]].tolist(), ends[at[new]].tolist())
        known.update(zip([keys[i] for i in new], self._encode_many([data[a:b].decode() for a, b in spans])))
        packed = [known[key] for key in keys] + [end]
        length = np.array([len(p) // 4 for p in packed])
        values = np.frombuffer(b"".join(packed), "<i4")
        # The end ids follow each text's units.
        last = np.searchsorted(starts, bounds[1:], "left")
        unit = np.insert(unit, last, len(packed) - 1)
        size = length[unit]
        total = np.cumsum(size)
        index = np.repeat((np.cumsum(length) - length)[unit] - total + size, size) + np.arange(int(size.sum()))
        text_end = total[last + np.arange(len(last))]
        return values[index], np.diff(text_end, prepend=0)
