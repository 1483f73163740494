"""Find stretches of words that repeat with a period, and cut their repetitions.

Every run has a root that is a Lyndon word: smaller than all its own suffixes, under the
order of the words or under its reverse. The grouping that begins Baier's suffix sorter
gives the longest Lyndon word at each place directly, without a suffix array. Roots that
stand twice in a row are extended to both sides as far as the period holds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linetally.llm.arrays import PrefixHashes, mix
from linetally.llm.frames import map_texts

Run = tuple[int, int, int]


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place. codes: 0 to k - 1, each in use.

    Suffixes are grouped by the Lyndon word they are known to start with, at first one letter.
    From the highest group down, each suffix of a group lengthens the word of the nearest
    place before it that is still open. Places lengthened alike form a new group above their old one.
    """
    n, k = len(codes), int(codes.max()) + 1
    group = codes.tolist()
    members: list[list[int]] = [[] for _ in range(k)]
    for i, g in enumerate(group):
        members[g].append(i)
    lower, upper = list(range(-1, k - 1)), list(range(1, k + 1))
    # Open neighbours of each place; the last slot stands for both ends of the text.
    before, after = list(range(-1, n)), [*range(1, n + 1), 0]
    lengths = [0] * n
    g = k - 1
    while g >= 0:
        heads: dict[tuple[int, int], list[int]] = {}
        head, times = -1, 0
        for i in members[g]:
            if group[i] != g:
                continue
            p, q = before[i], after[i]
            lengths[i] = q - i
            after[p], before[q] = q, p
            if p == head:
                times += 1
                continue
            if head >= 0:
                heads.setdefault((group[head], times), []).append(head)
            head, times = p, 1
        if head >= 0:
            heads.setdefault((group[head], times), []).append(head)
        # Of one old group, those lengthened more often come higher.
        for old, times in sorted(heads, reverse=True):
            new, above = len(members), upper[old]
            moved = heads[old, times]
            for p in moved:
                group[p] = new
            members.append(moved)
            lower.append(old)
            upper.append(above)
            upper[old] = new
            lower[above] = new
        members[g] = []
        g = lower[g]
    return np.array(lengths)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common prefix."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        end = min(at + step, n)
        other = a[at:end] != b[at:end]
        if other.any():
            return at + int(other.argmax())
        at, step = end, step * 2
    return n


def _runs_of(codes: np.ndarray, min_length: int, min_repeats: int) -> set[Run]:
    codes = np.unique(codes, return_inverse=True)[1]
    n, found = len(codes), set()
    hashes = PrefixHashes(mix(codes.astype(np.uint64) + np.uint64(1)))
    for ordered in (codes, codes.max() - codes):
        periods = lyndon_lengths(ordered)
        roots = np.flatnonzero(np.arange(n) + 2 * periods <= n)
        periods = periods[roots]
        twice = hashes.at(roots, periods) == hashes.at(roots + periods, periods)
        keys = np.sort(periods[twice] * (n + 1) + roots[twice])
        at = 0
        while at < len(keys):
            period, i = divmod(int(keys[at]), n + 1)
            end = i + period + _common(codes[i:], codes[i + period :])
            start = i - _common(codes[:i][::-1], codes[: i + period][::-1])
            if end - start >= max(min_length, min_repeats * period):
                found.add((start, end - start, period))
            # Roots that stand twice within this run tell nothing new.
            at = max(at + 1, int(np.searchsorted(keys, period * (n + 1) + end - 2 * period, side="right")))
    return found


def find_runs(words: Sequence[object], min_length: int = 24, min_repeats: int = 3) -> list[Run]:
    """All runs of a text as (start, length, period), ordered by start, then period."""
    gram = min_length - -(-2 * min_length // min_repeats) + 1
    if len(words) < min_length:
        return []
    numbers: dict[object, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    # Each so many words of a long enough run occur in it again, so only such stretches need a look.
    every = PrefixHashes(mix(codes.astype(np.uint64) + np.uint64(1))).every(gram)
    _, which, copies = np.unique(every, return_inverse=True, return_counts=True)
    again = np.concatenate([[0], copies[which] > 1, [0]]).astype(np.int8)
    starts, ends = np.flatnonzero(np.diff(again) == 1), np.flatnonzero(np.diff(again) == -1) + gram - 1
    found = []
    for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
        if b - a >= min_length:
            found += [(a + start, length, period) for start, length, period in _runs_of(codes[a:b], min_length, min_repeats)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, text_column: str, columns: Sequence[str], min_length: int = 24, min_repeats: int = 3) -> DataFrame:
    """Find every run of each text and cut what repeats its first period.

    A run is a longest stretch in which words a smallest period apart are the same, of at least
    ``min_length`` words and ``min_repeats`` (3 or more) periods. Words are separated by spaces, tabs and
    line ends and compared as they are. Returns ``row`` (a struct of ``columns``), ``n_words``,
    ``runs`` (start, length and period in words, by start, then period) and ``collapsed``: the words
    that no run holds behind its first period, joined by single spaces.

    Null and empty texts have no words, no runs and an empty ``collapsed``. Rows are taken one by
    one, so repeated rows get equal results and an empty table gives an empty one. A text is
    searched in one task; memory grows with its own length.
    """
    if min_repeats < 3 or min_length < min_repeats:
        raise ValueError("a run has at least 3 periods of at least one word")

    def collapse(data: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
        whole, sizes, runs, ends, texts = data.tobytes(), [], [], [0], []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            words = whole[a:b].split()
            own = find_runs(words, min_length, min_repeats)
            sizes.append(len(words))
            runs += own
            ends.append(len(runs))
            if own:
                kept = np.ones(len(words), bool)
                for start, length, period in own:
                    kept[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            texts.append(b" ".join(words))
        fields = [pa.array(list(f), pa.int64()) for f in zip(*runs, strict=True)] or [pa.array([], pa.int64())] * 3
        return {
            "n_words": np.array(sizes, np.int64),
            "runs": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
            "collapsed": pa.array(texts, pa.binary()).cast(pa.string()),
        }

    result = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return map_texts(docs, text_column, columns, collapse, result)
