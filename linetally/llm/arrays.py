"""Text columns as NumPy arrays: bytes, words and 64-bit hashes of runs of tokens.

Everything works on a whole batch of texts at once. Positions refer to the
batch's bytes (or words) laid end to end; ``offsets`` holds where each text
starts, and the end of the last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space between words: space and the control characters 0x09 to 0x0D.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: One random 64-bit value per byte, and the odd base of the polynomial hashes.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15 | 1

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64; kept for the next call unless long."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, 1 << 16), base % 2**64, np.uint64)
        factors[0] = 1
        known = np.cumprod(factors, dtype=np.uint64)
        if n <= 1 << 22:
            _powers[base] = known
    return known[:n]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = hashes ^ (hashes >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class PrefixHashes:
    """Polynomial hashes of any run of tokens, in constant time each.

    tokens: one 64-bit value per token. Equal runs hash alike wherever they stand.
    """

    def __init__(self, tokens: np.ndarray, base: int = BASE):
        self.sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * powers(base, len(tokens)), out=self.sums[1:])
        self.shift_back = powers(pow(base, -1, 2**64), len(tokens) + 1)

    def every(self, length: int) -> np.ndarray:
        """The hash of each run of ``length`` tokens, by its start."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.shift_back[:n]

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self.sums[starts + lengths] - self.sums[starts]) * self.shift_back[starts]


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its texts; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def parts(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``limit`` bytes together, or of one longer text."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends, and the offsets of the texts counted in words."""
    solid = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1] | edge[1:-1]
    last[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, limit: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of each byte slice data[start:end]; slices in order, none empty."""
    out = np.empty(len(starts), np.uint64)
    cuts = np.append(starts, ends[-1] if len(ends) else 0)
    for i, j in parts(cuts, limit):
        own = data[cuts[i] : ends[j - 1]]
        sums = np.zeros(len(own) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[own] * powers(BASE, len(own)), out=sums[1:])
        a, b = starts[i:j] - cuts[i], ends[i:j] - cuts[i]
        out[i:j] = (sums[b] - sums[a]) * powers(pow(BASE, -1, 2**64), len(own))[a]
    return mix(out)


def lists(kind: pa.DataType, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A list column from the values of all lists and where each list starts."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, kind))


def blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column holding values[offset:next offset] of each row."""
    size = values.dtype.itemsize
    ends = pa.py_buffer((offsets * size).astype(np.int64))
    whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, ends, pa.py_buffer(np.ascontiguousarray(values))])
    return whole.cast(pa.binary())


def unpack(column: pa.ChunkedArray | pa.Array, kind: type | str) -> tuple[np.ndarray, np.ndarray]:
    """What blobs() packed: all values, and where each row's start."""
    data, offsets = utf8(column)
    return data.view(kind), offsets // np.dtype(kind).itemsize
