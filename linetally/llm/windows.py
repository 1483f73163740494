"""Find the windows of L tokens that a corpus holds more than once, and cut them out.

Every window has a key made from its content alone: the smallest hash among its
short grams. Neighbouring windows mostly share the key, so a text falls into runs
of windows, and equal windows always fall into runs of equal keys. That lets a
corpus be searched in two steps without moving all its windows:

1. Only the keys travel. Keys found once in the whole corpus are dropped.
2. The runs with the other keys travel with their tokens to the task of their
   key, where an index of all of them tells which windows are repeated.

Texts are worked on in blocks of a few megabytes, and what blocks tell each other
is packed into arrays. Copies of a run within a block travel once. The windows of
a very common key are dealt out by their own hash instead, so no task gets all
texts around a common passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linetally.llm.arrays import BYTE_VALUES, PrefixHashes, blobs, mix, spread, unpack

#: Bytes of text in a block, and windows hashed at a time.
BLOCK_BYTES = 4 << 20
STEP = 1 << 18

#: A key with more runs than this is dealt out by window.
COMMON = 5_000

LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)


@dataclass(frozen=True)
class WindowSearch:
    """What to look for, and how.

    length: tokens in a window; gram: tokens hashed for its key, fewer than length.
    read: gives the tokens (bytes, or one 64-bit hash each) of a table's texts and their offsets.
    judge: tells which windows of one key's runs are repeated, see ``_judge_runs``.
    earlier_only: a window counts as repeated only where a smaller id holds it too.
    finish: makes the result rows from a table, its tokens' offsets and the covered tokens.
    """

    length: int
    gram: int
    read: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    judge: Callable[[np.ndarray, np.ndarray, np.ndarray, int, int], np.ndarray]
    earlier_only: bool
    finish: Callable[[pa.Table, np.ndarray], pa.Table]


def hashed(tokens: np.ndarray) -> np.ndarray:
    """The 64-bit value of each token: bytes have one from a table."""
    return BYTE_VALUES[tokens] if tokens.dtype == np.uint8 else tokens


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def window_runs(tokens: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and key of each run of windows of one key."""
    marks = np.zeros(len(tokens) + 1, np.int8)
    long = np.diff(offsets) >= length
    marks[offsets[:-1][long]] += 1
    marks[offsets[1:][long] - length + 1] -= 1
    inside = np.cumsum(marks, dtype=np.int8) > 0
    out = []
    for i in range(0, len(tokens) - length + 1, STEP):
        j = min(i + STEP, len(tokens) - length + 1)
        grams = PrefixHashes(hashed(tokens[i : j + length - 1])).every(gram)
        keys = _smallest(grams, length - gram + 1)
        own, change = inside[i:j], np.ones(j - i + 1, bool)
        change[1:-1] = keys[1:] != keys[:-1]
        change[1:-1] |= own[1:] != own[:-1]
        # A run ends where its smallest gram leaves the window, so it can't hold a window twice.
        change[1:-1] |= grams[: j - i - 1] == keys[:-1]
        first = np.flatnonzero(change[:-1] & own)
        last = np.flatnonzero(change[1:] & own)
        out.append((first + i, last - first + 1, mix(keys[first])))
    if not out:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _span_hashes(tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The hash of each run of tokens; starts in order, runs may overlap."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = int(np.searchsorted(starts, starts[i] + STEP, side="right"))
        end = int((starts[i:j] + lengths[i:j]).max())
        out[i:j] = PrefixHashes(hashed(tokens[starts[i] : end])).at(starts[i:j] - starts[i], lengths[i:j])
        i = j
    return out


def _addressed(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of a key in the upper half, its other bits in the lower."""
    return ((keys & LOW) % np.uint64(buckets)) << HALF | keys >> HALF


def _by_bucket(sorted_addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets present, and where each one's entries start."""
    buckets = (sorted_addresses >> HALF).astype(np.int64)
    first = np.flatnonzero(np.diff(buckets, prepend=-1))
    return buckets[first], np.append(first, len(buckets))


def _sorted(table: pa.Table) -> pa.Table:
    return table.sort_by("id") if len(table) > 1 else table


def _ids(table: pa.Table) -> np.ndarray:
    """Ids as integers; a missing id counts as larger than any."""
    return table["id"].fill_null(np.iinfo(np.int64).max).to_numpy()


def _send_keys(search: WindowSearch, buckets: int) -> Callable[[pa.Table], pa.Table]:
    def send(table: pa.Table) -> pa.Table:
        tokens, offsets = search.read(table)
        _, _, keys = window_runs(tokens, offsets, search.length, search.gram)
        addresses, counts = np.unique(_addressed(keys, buckets), return_counts=True)
        own, first = _by_bucket(addresses)
        return pa.table({
            "bucket": own,
            "block": np.full(len(own), table["block"][0].as_py()),
            "keys": blobs((addresses & LOW).astype(np.uint32), first),
            "counts": blobs(np.minimum(counts, 255).astype(np.uint8), first),
        })

    return send


def _shared_keys(table: pa.Table) -> pa.Table:
    """Answer each block which of its keys occur more than once, and which are common."""
    keys, offsets = unpack(table["keys"], np.uint32)
    counts, _ = unpack(table["counts"], np.uint8)
    _, group = np.unique(keys, return_inverse=True)
    totals = np.bincount(group, counts)[group] if len(keys) else np.empty(0)
    kept = totals >= 2
    offsets = np.append(0, np.cumsum(kept))[offsets]
    some = np.diff(offsets) > 0
    out = pa.table({
        "block": table["block"],
        "bucket": table["bucket"],
        "keys": blobs(keys[kept], offsets),
        "marks": blobs((totals[kept] > COMMON).astype(np.uint8), offsets),
    })
    return out.filter(pa.array(some))


@dataclass
class Runs:
    """Runs of windows whose keys occur elsewhere, and the distinct ones among them."""

    start: np.ndarray
    windows: np.ndarray
    address: np.ndarray
    distinct: np.ndarray
    first: np.ndarray
    copies: np.ndarray


def _repeated_runs(search: WindowSearch, buckets: int, tokens: np.ndarray, offsets: np.ndarray, shared: pa.Table) -> Runs:
    start, windows, keys = window_runs(tokens, offsets, search.length, search.gram)
    known, at = unpack(shared["keys"], np.uint32)
    marks, _ = unpack(shared["marks"], np.uint8)
    known = np.repeat(shared["bucket"].to_numpy().astype(np.uint64), np.diff(at)) << HALF | known
    order = np.argsort(known)
    known, marks = known[order], marks[order]
    address = _addressed(keys, buckets)
    place = np.searchsorted(known, address)
    held = np.append(known, np.uint64(0))[place] == address
    held[place == len(known)] = False
    start, windows, address, common = start[held], windows[held], address[held], marks[place[held]] > 0
    if common.any():
        # One run for each window, addressed by the window's own hash.
        each = np.where(common, windows, 1)
        single = np.repeat(common, each)
        start = spread(start, each)
        windows = np.where(single, 1, np.repeat(windows, each))
        address = np.repeat(address, each)
        address[single] = _addressed(mix(_span_hashes(tokens, start[single], np.full(single.sum(), search.length))), buckets)
    content = _span_hashes(tokens, start, windows + search.length - 1)
    identity = mix(content ^ mix(address + windows.astype(np.uint64)))
    _, first, distinct, copies = np.unique(identity, return_index=True, return_inverse=True, return_counts=True)
    return Runs(start, windows, address, distinct, first, copies)


def _send_runs(search: WindowSearch, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def send(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(table) or not len(shared):
            return RUNS.empty_table()
        table = _sorted(table)
        tokens, offsets = search.read(table)
        runs = _repeated_runs(search, buckets, tokens, offsets, shared)
        order = np.argsort(runs.address[runs.first], kind="stable")
        rows = runs.first[order]
        own, first = _by_bucket(runs.address[rows])
        lengths = runs.windows[rows] + search.length - 1
        ends = np.append(0, np.cumsum(lengths))
        if search.earlier_only:
            owners = _ids(table)[np.searchsorted(offsets, runs.start[rows], side="right") - 1]
        else:
            owners = runs.copies[order]
        return pa.table({
            "bucket": own,
            "block": np.full(len(own), table["block"][0].as_py()),
            "runs": blobs(order.astype(np.uint32), first),
            "owners": blobs(owners.astype(np.int64), first),
            "lengths": blobs(lengths.astype(np.uint32), first),
            "tokens": blobs(tokens[spread(runs.start[rows], lengths)], ends[first]),
        }).cast(RUNS)

    return send


def _judge_runs(search: WindowSearch) -> Callable[[pa.Table], pa.Table]:
    """Answer each block which windows of its runs are repeated.

    ``search.judge`` gets all tokens, the offsets of the runs, the owner of each
    (its id, or its number of copies), the window length and the gram length.
    """

    def judge(table: pa.Table) -> pa.Table:
        tokens, _ = unpack(table["tokens"], np.uint8 if search.earlier_only else np.uint64)
        lengths, rows = unpack(table["lengths"], np.uint32)
        owners, _ = unpack(table["owners"], np.int64)
        offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
        repeated = search.judge(tokens, offsets, owners, search.length, search.gram)
        windows = np.append(0, np.cumsum(lengths.astype(np.int64) - search.length + 1))
        return pa.table({"block": table["block"], "runs": table["runs"], "repeated": blobs(repeated.astype(np.uint8), windows[rows])})

    return judge


def _cut(search: WindowSearch, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = _sorted(table)
        tokens, offsets = search.read(table)
        covered = np.zeros(len(tokens), bool)
        shared = answers.filter(answers["keys"].is_valid())
        if len(shared):
            runs = _repeated_runs(search, buckets, tokens, offsets, shared)
            judged = answers.filter(answers["runs"].is_valid())
            order, _ = unpack(judged["runs"], np.uint32)
            told, _ = unpack(judged["repeated"], np.uint8)
            # Where the answer for each distinct run starts, then for each of its copies.
            size = runs.windows[runs.first]
            place = np.empty(len(size), np.int64)
            place[order] = np.append(0, np.cumsum(size[order]))[:-1]
            repeated = told[spread(place[runs.distinct], runs.windows)] > 0
            if search.earlier_only:
                owner = _ids(table)[np.searchsorted(offsets, runs.start, side="right") - 1]
                repeated |= np.repeat(owner > owner[runs.first][runs.distinct], runs.windows)
            starts = np.zeros(len(tokens) + 1, np.int32)
            hit = spread(runs.start, runs.windows)[repeated]
            starts[hit] += 1
            starts[hit + search.length] -= 1
            covered = np.cumsum(starts[:-1]) > 0
        return search.finish(table, covered)

    return cut


RUNS = pa.schema({"bucket": pa.int64(), "block": pa.int64(), "runs": pa.binary(), "owners": pa.binary(), "lengths": pa.binary(), "tokens": pa.binary()})


def cut_repeated_windows(docs: DataFrame, id_column: str, text_column: str, search: WindowSearch, found: str) -> DataFrame:
    """Apply a search to all texts. ``search.finish`` sees the columns id, text and ``row``.

    ``row`` holds the other input columns as a struct, so that no name can clash.
    found: what ``search.finish`` returns after ``id`` and ``row``, as a DDL string.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text_column}`")))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_column, text_column)]
    row = T.StructType([f for f in docs.schema if f.name not in (id_column, text_column)]) if others else T.BooleanType()
    result = T.StructType([T.StructField("id", T.LongType()), T.StructField("row", row), *T.StructType.fromDDL(found)])
    texts = docs.select(
        F.col(f"`{id_column}`").cast("long").alias("id"),
        F.col(f"`{text_column}`").alias("text"),
        (F.struct(*others) if others else F.lit(None).cast("boolean")).alias("row"),
    ).withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))

    in_blocks = texts.groupBy("block")
    keys = in_blocks.applyInArrow(_send_keys(search, blocks), "bucket long, block long, keys binary, counts binary")
    shared = keys.groupBy("bucket").applyInArrow(_shared_keys, "block long, bucket long, keys binary, marks binary")
    runs = in_blocks.cogroup(shared.groupBy("block")).applyInArrow(
        _send_runs(search, blocks), "bucket long, block long, runs binary, owners binary, lengths binary, tokens binary"
    )
    judged = runs.groupBy("bucket").applyInArrow(_judge_runs(search), "block long, runs binary, repeated binary")
    answers = shared.unionByName(judged, allowMissingColumns=True)
    return in_blocks.cogroup(answers.groupBy("block")).applyInArrow(_cut(search, blocks), result)
