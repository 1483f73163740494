"""Remove byte strings that an earlier document already holds.

The runs of windows that meet at a key form a small text of their own. Its
suffixes are sorted by merging; two suffixes are compared by a binary search for
their common extension over prefix hashes, so a comparison takes a logarithmic
number of steps. Neighbours in the order that agree over a whole window are then
compared byte by byte: a hash collision shows there, and the sort is repeated
with another hash base.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linetally.llm.arrays import BASE, BYTE_VALUES, PrefixHashes, blobs, spread, utf8
from linetally.llm.windows import WindowSearch, cut_repeated_windows


class Suffixes:
    """Compares the suffixes of a text by their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int, base: int):
        self.data, self.length = data, length
        self.hashes = PrefixHashes(BYTE_VALUES[data], base)
        self.whole = self.hashes.every(length)
        padded = np.append(data, np.zeros(8, np.uint8))
        self.eight = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes suffixes a and b share, where they differ within ``length``."""
        same, step = np.zeros(len(a), np.int64), 1 << (self.length.bit_length() - 1)
        while step:
            longer = np.minimum(same + step, self.length - 1)
            same = np.where(self.hashes.at(a, longer) == self.hashes.at(b, longer), longer, same)
            step >>= 1
        return same

    def precedes(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        out = or_equal.copy()
        differ = np.flatnonzero(self.whole[a] != self.whole[b])
        first, second = self.eight[a[differ]], self.eight[b[differ]]
        out[differ] = first < second
        # The first eight bytes settle most comparisons.
        differ = differ[first == second]
        a, b = a[differ], b[differ]
        at = self.common_extension(a, b)
        out[differ] = self.data[a + at] < self.data[b + at]
        return out


def sort_suffixes(text: Suffixes, suffixes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Merge sort the suffixes within each group.

    groups: where each group starts, and the end of the last. All groups are merged
    at once: an element's place is its own rank plus its rank in the other run.
    """
    sizes = np.diff(groups)
    start = np.repeat(groups[:-1], sizes)
    size = np.repeat(sizes, sizes)
    out, width = suffixes.copy(), 1
    active = np.flatnonzero(size > 1)
    while len(active):
        rank = active - start[active]
        run = rank // width
        other = start[active] + (run ^ 1) * width
        low = np.minimum(other, start[active] + size[active])
        high = np.minimum(other + width, start[active] + size[active])
        base, second, own = low.copy(), run % 2 == 1, out[active]
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            # Of equal suffixes, those of the first run come first.
            before = text.precedes(out[middle], own[open_], second[open_])
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        place = start[active] + (run & ~1) * width + rank % width + low - base
        out[place] = own
        width *= 2
        active = active[size[active] > width]
    return out


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    same = np.ones(len(a), bool)
    eight = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,)).copy() if length >= 8 else data
    step = 8 if length >= 8 else 1
    for i in [*range(0, length - step + 1, step), length - step]:
        same &= eight[a + i] == eight[b + i]
    return same


def held_by_smaller(data: np.ndarray, offsets: np.ndarray, owners: np.ndarray, length: int, gram: int, base: int = BASE) -> np.ndarray:
    """For each window of each run: does a run with a smaller owner hold it too?"""
    sizes = np.diff(offsets)
    out = np.zeros(int((sizes - length + 1).sum()), bool)
    if not len(out):
        return out
    given = data, offsets, owners
    # All windows of a run share their smallest gram; runs of equal grams are laid side by side.
    ends = np.column_stack([offsets[:-1], offsets[:-1] + length - gram + 1]).ravel()
    grams = np.append(PrefixHashes(BYTE_VALUES[data]).every(gram), np.uint64(0))
    smallest = np.minimum.reduceat(grams, ends)[::2]
    order = np.argsort(smallest, kind="stable")
    smallest, sizes = smallest[order], sizes[order]
    told = np.append(0, np.cumsum(np.diff(offsets) - length + 1))[order]
    data = data[spread(offsets[:-1][order], sizes)]
    begins = np.cumsum(sizes) - sizes
    windows = sizes - length + 1
    starts = spread(begins, windows)

    # Only windows with the smallest gram at the same place can be equal: they form a group.
    grams = PrefixHashes(BYTE_VALUES[data]).every(gram)
    found = np.flatnonzero(grams == np.repeat(smallest, sizes)[: len(grams)])
    place = found[np.searchsorted(found, starts)] - starts
    rank = np.cumsum(np.append(0, smallest[1:] != smallest[:-1]))
    group = np.repeat(rank * length, windows) + place
    by_group = np.argsort(group, kind="stable")
    group = group[by_group]
    heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))

    text = Suffixes(data, length, base)
    suffixes = sort_suffixes(text, starts[by_group], np.append(heads, len(starts)))
    alike = text.whole[suffixes[:-1]] == text.whole[suffixes[1:]]
    alike[heads[1:] - 1] = False
    pairs = np.flatnonzero(alike)
    if not _same_bytes(data, suffixes[pairs], suffixes[pairs + 1], length).all():
        return held_by_smaller(*given, length, gram, base * BASE % 2**64)
    index = np.empty(len(data), np.int64)
    index[starts] = np.arange(len(starts))
    heads = np.flatnonzero(np.append(True, ~alike))
    owner = np.repeat(owners[order], windows)[index[suffixes]]
    least = np.minimum.reduceat(owner, heads)
    out[spread(told, windows)[index[suffixes]]] = owner > np.repeat(least, np.diff(np.append(heads, len(suffixes))))
    return out


def _finish(table: pa.Table, covered: np.ndarray) -> pa.Table:
    data, offsets = utf8(table["text"])
    change = np.diff(covered.astype(np.int8), prepend=0, append=0)
    # A span ends with its document.
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    inner = np.unique(inner[covered[inner] & covered[inner - 1]]) if len(inner) else inner
    starts = np.sort(np.append(np.flatnonzero(change > 0), inner))
    ends = np.sort(np.append(np.flatnonzero(change < 0), inner))
    spans = np.searchsorted(starts, offsets)
    begin = np.repeat(offsets[:-1], np.diff(spans)) if len(starts) else starts
    pairs = pa.StructArray.from_arrays([pa.array(starts - begin), pa.array(ends - begin)], ["start", "end"])
    kept = np.append(0, np.cumsum(~covered))
    return pa.table({
        "id": table["id"],
        "row": table["row"],
        "n_bytes": np.diff(offsets),
        "removed": pa.ListArray.from_arrays(pa.array(spans.astype(np.int32)), pairs),
        "kept": blobs(data[~covered], kept[offsets]),
    })


def remove_earlier_strings(docs: DataFrame, id_column: str, text_column: str, length: int = 50, gram: int = 24) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts in a document of a smaller id.

    Returns one row per input row: ``id``, ``row`` (the other columns as a struct, null if
    there are none), ``n_bytes``, ``removed`` (spans of bytes, start to end, in order) and ``kept``
    (the remaining UTF-8 bytes, which may begin or end within a character).

    Null and empty texts have no bytes and keep nothing. Rows of equal ids count as one
    document, so they take nothing from each other; a null id counts as larger than any.
    Texts shorter than ``length`` bytes stay whole. An empty table gives an empty result.
    """
    search = WindowSearch(length, gram, lambda t: utf8(t["text"]), held_by_smaller, True, _finish)
    found = "n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"
    return cut_repeated_windows(docs, id_column, text_column, search, found)
