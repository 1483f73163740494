"""Remove long passages of words that occur more than once in a corpus.

Each task indexes the passages of its keys in an FM-index and streams them through
it backwards; passages of at least the wanted length that occur again are cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linetally.llm.arrays import SPACE, blobs, slice_hashes, utf8, words
from linetally.llm.fm_index import FMIndex
from linetally.llm.windows import WindowSearch, cut_repeated_windows


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(table["text"])
    starts, ends, by_text = words(data, offsets)
    return slice_hashes(data, starts, ends), by_text


def occurs_again(passages: np.ndarray, offsets: np.ndarray, copies: np.ndarray, length: int, gram: int) -> np.ndarray:
    """For each window of ``length`` words of each passage: does it occur more than once?"""
    return FMIndex(passages, offsets, copies, length).statistics() > 1 if len(copies) else np.zeros(0, bool)


def _finish(table: pa.Table, covered: np.ndarray) -> pa.Table:
    data, offsets = utf8(table["text"])
    starts, ends, by_text = words(data, offsets)
    # Kept words, each followed by a space but for a text's last.
    keep = np.flatnonzero(~covered)
    edges = np.zeros(len(data) + 2, np.int8)
    edges[starts[keep]] += 1
    edges[ends[keep]] -= 1
    inside = np.cumsum(edges[: len(data) + 1], dtype=np.int8) > 0
    kept_before = np.append(0, np.cumsum(~covered))[by_text]
    after = np.ones(len(keep), bool)
    after[kept_before[1:][np.diff(kept_before) > 0] - 1] = False
    spaced = ends[keep[after]]
    data = np.append(data, np.uint8(0x20))
    data[spaced] = 0x20
    # Where two texts touch, the byte after a word may be the next text's first; it is only a text's last word then.
    inside[spaced] = True
    sizes = np.append(0, np.cumsum(inside))
    removed = np.append(0, np.cumsum(covered))[by_text]
    return pa.table({
        "id": table["id"],
        "row": table["row"],
        "n_words": np.diff(by_text),
        "n_removed": np.diff(removed),
        "kept": blobs(data[inside], sizes[offsets]).cast(pa.string()),
    })


def remove_repeated_passages(docs: DataFrame, id_column: str, text_column: str, length: int = 35, gram: int = 10) -> DataFrame:
    """Cut every word covered by a window of ``length`` words that occurs anywhere else.

    All occurrences go, also those within one document. Words are separated by spaces,
    tabs and line ends and compared as they are. Returns one row per input row: ``id``,
    ``row`` (the other columns as a struct, null if there are none), ``n_words``,
    ``n_removed`` and ``kept`` (the remaining words, joined by single spaces).

    Null and empty texts have no words and keep an empty text. Texts shorter than
    ``length`` words stay whole. Repeated rows are documents of their own, so long ones
    take each other out. An empty table gives an empty result.
    """
    search = WindowSearch(length, gram, _read, occurs_again, False, _finish)
    return cut_repeated_windows(docs, id_column, text_column, search, "n_words bigint, n_removed bigint, kept string")
