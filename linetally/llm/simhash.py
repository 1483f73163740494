"""Near-duplicate texts by SimHash fingerprints of 64 bits.

Fingerprints are compared by the numbers of ones in their two-bit segments. The
Manhattan distance between such counts is never above the number of differing
bits, so close fingerprints lie in the same or a neighbouring cell of the grid of
counts. With at most three differing bits, one half of the bits differs in at
most one place: each half has a grid of its own, and fingerprints meet in a cell
where that half's counts are equal or one apart. There they are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.frames import map_texts
from linetally.operators.components import connected_components
from linetally.plans.common import materialise

SEED = 42
SEGMENTS = 16

#: Shingles hashed at once, and fingerprints of a cell up to which all its pairs are compared.
CHUNK = 1 << 16
SMALL_CELL = 32


def _bits_set(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit i is one if it is set in over half of the hashes of the text's word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, CHUNK):
        own = words[i : i + CHUNK + shingle - 1]
        joined = map(b" ".join, zip(*(own[k:] for k in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
        ones += _bits_set(np.array([xxhash.xxh64_intdigest(x, SEED) for x in joined], np.uint64))
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, text_column: str, columns: Sequence[str], shingle: int) -> DataFrame:
    """``row`` (a struct of ``columns``) and ``fingerprint``, 64 bits as a long.

    Null, empty and blank texts have the fingerprint 0; texts of fewer words than a
    shingle are hashed whole.
    """

    def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        whole = data.tobytes()
        made = [fingerprint(whole[a:b], shingle) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        return {"fingerprint": np.array(made, np.uint64).view(np.int64)}

    return map_texts(docs, text_column, columns, measure, "fingerprint bigint")


def _cells(fingerprints: DataFrame) -> DataFrame:
    """Each fingerprint in its own cell of either half's grid, and in the next cell up along each axis."""
    halves = []
    for half in (0, 1):
        bits = F.expr(f"shiftrightunsigned(fingerprint, {32 * half}) & {2**32 - 1}")
        counts = bits - F.expr(f"shiftrightunsigned(fingerprint, {32 * half + 1}) & {0x55555555}")
        up = [F.when(F.expr(f"shiftright(counts, {2 * i}) & 3") < 2, F.col("counts") + 4**i) for i in range(SEGMENTS)]
        own = fingerprints.withColumn("counts", counts)
        cells = F.filter(F.array(F.col("counts"), *up), lambda c: c.isNotNull())
        halves.append(own.select("fingerprint", "counts", F.explode(cells).alias("cell"), F.lit(half).alias("half")))
    return halves[0].union(halves[1]).select(
        "fingerprint", (F.col("cell") == F.col("counts")).alias("home"), (F.col("cell") * 2 + F.col("half")).alias("cell")
    )


def _close(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= distance


def _reach(points: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all points within reach of each other, one for each point at most.

    Points already reached are not compared again, so a cloud of near copies costs little.
    """
    rest, ends = points, []
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            point = front.pop()
            near = _close(rest, point, distance)
            found, rest = rest[near], rest[~near]
            ends.append((found, np.full(len(found), point)))
            front.extend(found)
    return tuple(np.concatenate(x) for x in zip(*ends, strict=True)) if ends else (points[:0], points[:0])


def link_cells(cells: np.ndarray, points: np.ndarray, home: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the points of each cell that connect all within the distance."""
    order = np.lexsort((points, cells))
    cells, points, home = cells[order], points[order], home[order]
    heads = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    sizes = np.diff(np.append(heads, len(cells)))
    # Pairs of guests meet in the cell that is one's own.
    used = np.maximum.reduceat(home, heads) & (sizes > 1)
    few = np.repeat(used & (sizes <= SMALL_CELL), sizes)
    some_cells, some, out = cells[few], points[few], []
    for step in range(1, SMALL_CELL):
        pairs = np.flatnonzero(some_cells[step:] == some_cells[:-step])
        if not len(pairs):
            break
        pairs = pairs[_close(some[pairs], some[pairs + step], distance)]
        out.append((some[pairs], some[pairs + step]))
    for k in np.flatnonzero(used & (sizes > SMALL_CELL)):
        out.append(_reach(points[heads[k] : heads[k] + sizes[k]], distance))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (points[:0], points[:0])


def link_fingerprints(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that connect all within ``distance`` bits, 3 at most."""
    if distance > 3:
        raise ValueError("fingerprints may differ in three bits at most")

    def link(table: pa.Table) -> pa.Table:
        points = table["fingerprint"].to_numpy().view(np.uint64)
        a, b = link_cells(table["cell"].to_numpy(), points, table["home"].to_numpy(), distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    # Some hundred thousand cells a task at a time; more fingerprints make more groups.
    groups = fingerprints.count() // 5_000 + 1
    cells = _cells(fingerprints).withColumn("group", F.pmod(F.xxhash64("cell"), F.lit(groups)))
    return cells.groupBy("group").applyInArrow(link, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, id_column: str, text_column: str, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The fingerprint of every text and the group of near copies it belongs to.

    Returns ``id``, ``fingerprint`` (a long holding 64 bits) and ``component``: the smallest
    id that can be reached over fingerprints of at most ``distance`` differing bits.

    Null, empty and blank texts share the fingerprint 0 and are linked like any other.
    Repeated rows come back as often as they came; a null id joins the group of its text but
    never names it, so a group of null ids only has a null component. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    made = add_fingerprints(docs, text_column, [id_column], shingle)
    made = materialise(spark, made.select(F.col(f"row.`{id_column}`").cast("long").alias("id"), "fingerprint"), "fingerprints")
    first = made.groupBy("fingerprint").agg(F.min("id").alias("first"))
    tied = connected_components(link_fingerprints(first.select("fingerprint"), distance))
    labels = first.join(tied, first["fingerprint"] == tied["id"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("label")
    )
    least = labels.groupBy("label").agg(F.min("first").alias("component"))
    found = materialise(spark, labels.join(least, "label").select("fingerprint", "component"), "components")
    return made.join(found, "fingerprint").select("id", "fingerprint", "component")
