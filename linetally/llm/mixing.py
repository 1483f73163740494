"""Sample documents so that sources, languages and topics get the shares they should have.

Shares are counted in words. The weights of all combinations of source, language and
topic are raked: scaled to the wanted share of each source, then of each language,
then of each topic, again and again until all three fit. A document is then kept
with the probability of its combination.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linetally.llm.arrays import lists, parts, words
from linetally.llm.centroids import BUCKETS, cluster, folded_words, vectors
from linetally.llm.frames import map_texts, row_of
from linetally.plans.common import materialise

DIMENSIONS = ("source", "language", "topic")

#: Fitting ends where a sweep moves no share by more than this part of the tolerance.
SETTLED = 1e-3

#: One as a fixed-point number, and grams compared with the topics at once.
ONE = 2**20
GRAMS = 1 << 18


def _grams(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each text's words as a sorted list of numbers: how often a bucket occurs, times BUCKETS, plus the bucket."""
    bucket, owner = folded_words(data, offsets)
    found, times = np.unique(owner * BUCKETS + bucket, return_counts=True)
    return lists(pa.int64(), times * BUCKETS + found % BUCKETS, np.searchsorted(found, np.arange(len(offsets)) * BUCKETS))


def _unlist(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column without nulls, and where each list starts."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(), np.append(0, np.cumsum(pc.list_value_length(column).to_numpy(), dtype=np.int64))


def _nearest(column: pa.Array, centres: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Some texts at a time: the nearest centre and the length of each, and the owner and bucket of each gram with its weight.

    Products are summed as integers, so a text gets the same centre whatever it is read with.
    """
    grams, offsets = _unlist(column)
    whole = np.rint(centres.T * ONE).astype(np.int64)
    for i, j in parts(offsets, GRAMS):
        own, at = grams[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        bucket, weight = own % BUCKETS, np.log1p(own // BUCKETS)
        filled = np.flatnonzero(np.diff(at))
        nearest, likeness, length = np.zeros(j - i, np.int64), np.zeros(j - i), np.ones(j - i)
        if len(filled) and len(centres):
            products = np.add.reduceat(np.rint(weight * ONE).astype(np.int64)[:, None] * whole[bucket], at[filled])
            length[filled] = np.sqrt(np.add.reduceat(weight**2, at[filled]))
            nearest[filled], likeness[filled] = products.argmax(axis=1), products.max(axis=1) / ONE**2 / length[filled]
        owner = np.repeat(np.arange(j - i), np.diff(at))
        yield nearest, likeness, nearest[owner] * BUCKETS + bucket, weight / length[owner]


def learn_topics(texts: DataFrame, topics: int = 8, first_texts: int = 2_000) -> np.ndarray:
    """Cluster all texts by their words, given as ``grams``.

    The centroids start from about ``first_texts`` distinct texts, chosen by hash. Each round then
    moves them to the mean of all texts nearest to them, until texts are hardly nearer than before.
    """
    texts = texts.where("size(grams) > 0").select("grams", F.xxhash64("grams").alias("draw"))
    distinct = texts.agg(F.approx_count_distinct("draw")).first()[0]

    def start(table: pa.Table) -> pa.Table:
        grams, offsets = _unlist(table.sort_by("draw")["grams"])
        points = np.zeros((len(table), BUCKETS), np.int64)
        points[np.repeat(np.arange(len(table)), np.diff(offsets)), grams % BUCKETS] = grams // BUCKETS
        return pa.table({"centre": cluster(vectors(points, np.ones(BUCKETS)), topics).tolist()})

    some = texts.where((F.col("draw") / F.lit(2.0**64) + 0.5) * distinct < first_texts).distinct()
    found = some.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(start, "centre array<double>").collect()
    centres, before = np.array([r.centre for r in found]).reshape(len(found), BUCKETS), 0

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centres.size + 1)
        for batch in batches:
            for _, likeness, cell, weight in _nearest(batch.column("grams"), centres):
                # Whole numbers add up to the same in any order.
                sums[:-1] += np.bincount(cell, np.rint(weight * ONE), centres.size)
                sums[-1] += np.rint(likeness * ONE).sum()
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(sums)), "total": sums.astype(np.int64)})

    while len(centres):
        summed = texts.select("grams").mapInArrow(total, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total").alias("total"))
        summed = summed.toArrow().sort_by("cell")["total"].to_numpy()  # a number for each topic and bucket
        sums = summed[:-1].reshape(centres.shape) / ONE
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-9), centres)
        if summed[-1] <= before * 1.001:
            break
        before = summed[-1]
    return centres


def _describe(data: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
    return {"words": np.diff(words(data, offsets)[2]), "grams": _grams(data, offsets)}


def _with_topics(described: DataFrame, topics: np.ndarray) -> DataFrame:
    """The nearest topic of each text instead of its grams."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = [np.zeros(0, np.int64), *(found[0] for found in _nearest(batch.column("grams"), topics))]
            yield batch.drop_columns("grams").append_column("topic", pa.array(np.concatenate(nearest)))

    return described.mapInArrow(assign, T.StructType([*described.drop("grams").schema, T.StructField("topic", T.LongType())]))


def _rake_in_memory(cells: pa.Table, close: float) -> pa.Table:
    """``rake``'s sweeps over few combinations."""
    most, weight = cells["words"].to_numpy().astype(float), cells["weight"].to_numpy()
    places, wanted = [], []
    for name in DIMENSIONS:
        places.append(cells[name].combine_chunks().dictionary_encode("encode").indices.to_numpy())
        wanted.append(np.zeros(places[-1].max() + 1))
        wanted[-1][places[-1]] = cells[f"{name}_words"].to_numpy()
    off = [np.full(len(cells), np.inf)] * len(DIMENSIONS)
    while True:
        for own, words in zip(places, wanted, strict=True):
            held = np.bincount(own, weight)
            weight = np.minimum(most, weight * np.divide(words, held, out=np.ones(len(held)), where=held > 0)[own])
        before, off = off, []
        for own, words in zip(places, wanted, strict=True):
            off.append((np.divide(np.bincount(own, weight), words, out=np.ones(len(words)), where=words > 0) - 1)[own])
        if np.abs(off).max() <= close or np.abs(np.subtract(off, before)).max() <= close * SETTLED:
            break
    fitted = {f"{name}_off": o for name, o in zip(DIMENSIONS, off, strict=True)}
    return pa.table({**{c: cells[c] for c in (*DIMENSIONS, "words")}, "weight": weight, **fitted})


def _given_shares(sizes: DataFrame, given: Mapping[object, float]) -> DataFrame:
    """Give named values their shares as ``size``; the others divide the rest as they did before."""
    named = F.lit(None).cast("double")
    for value, wanted in given.items():
        named = F.when(F.col("value").eqNullSafe(F.lit(value)), F.lit(float(wanted))).otherwise(named)
    sizes = sizes.withColumn("named", named)
    others = sizes.agg(F.sum(F.when(F.col("named").isNull(), F.col("size")))).first()[0] or 1.0
    rest = F.col("size") / others * max(0.0, 1 - sum(given.values()))
    return sizes.select("value", F.coalesce("named", rest).alias("size"))


def rake(
    cells: DataFrame,
    evenness: float,
    share: float,
    close: float = 0.01,
    in_memory: int = 500_000,
    targets: Mapping[str, Mapping[object, float]] | None = None,
) -> DataFrame:
    """Fit the weights of combinations to the wanted shares of every dimension.

    cells: source, language, topic and ``words``. A value that holds the share s of the
    words should hold one in proportion to s ** ``evenness``: 1 keeps the shares, 0 makes
    them all equal. ``targets`` sets shares instead, as in ``{"source": {"web": 0.5}}``: values that it
    doesn't name divide the rest by that rule. Together the weights hold ``share`` of all words, and none holds more
    words than there are. Adds ``weight`` (words to keep), ``probability`` and ``off``: by what
    part of itself the share of the row's source, language and topic misses the wanted one.

    Stops when no share of any dimension is off by more than ``close`` of itself. Where the words
    for that are missing, it stops when further sweeps change nothing, and ``off`` tells what remains.
    Up to ``in_memory`` combinations are fitted on the driver, more of them by Spark.
    """
    spark = cells.sparkSession
    total = cells.agg(F.sum("words")).first()[0] or 0
    for name in DIMENSIONS:
        sizes = cells.groupBy(F.col(name).alias("value")).agg(F.pow(F.sum("words"), F.lit(evenness)).alias("size"))
        if targets and targets.get(name):
            sizes = _given_shares(sizes, targets[name])
        whole = sizes.agg(F.sum("size")).first()[0] or 1.0
        sizes = sizes.select("value", (F.col("size") / whole * share * total).alias(f"{name}_words"))
        cells = cells.join(sizes, cells[name].eqNullSafe(sizes["value"])).drop("value")
    cells = materialise(spark, cells.withColumn("weight", F.col("words") * F.lit(float(share))), "cells")
    if 0 < cells.count() <= in_memory:
        cells = materialise(spark, spark.createDataFrame(_rake_in_memory(cells.toArrow(), close)), "cells")
    else:
        cells = cells.withColumns({f"{name}_off": F.lit(float("inf")) for name in DIMENSIONS})
        while True:
            for name in DIMENSIONS:
                ratio = F.try_divide(F.col(f"{name}_words"), F.sum("weight").over(Window.partitionBy(name)))
                cells = cells.withColumn("weight", F.least(F.col("words"), F.col("weight") * F.coalesce(ratio, F.lit(1.0))))
            for name in DIMENSIONS:
                held = F.try_divide(F.sum("weight").over(Window.partitionBy(name)), F.col(f"{name}_words"))
                cells = cells.withColumn(f"{name}_before", F.col(f"{name}_off")).withColumn(f"{name}_off", F.coalesce(held - 1, F.lit(0.0)))
            cells = materialise(spark, cells, "cells")
            off = F.greatest(*[F.abs(f"{name}_off") for name in DIMENSIONS])
            moved = F.greatest(*[F.abs(F.col(f"{name}_off") - F.col(f"{name}_before")) for name in DIMENSIONS])
            most_off, most_moved = cells.agg(F.max(off), F.max(moved)).first()
            if (most_off or 0.0) <= close or most_moved <= close * SETTLED:
                break
    probability = F.coalesce(F.try_divide("weight", "words"), F.lit(1.0)).alias("probability")
    return cells.select(*DIMENSIONS, "words", "weight", probability, F.struct(*[F.col(f"{name}_off").alias(name) for name in DIMENSIONS]).alias("off"))


def mix_sources(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    source_column: str,
    language_column: str,
    columns: Sequence[str],
    evenness: float = 0.7,
    share: float = 0.8,
    seed: int = 7,
    targets: Mapping[str, Mapping[object, float]] | None = None,
    tokens_column: str | None = None,
) -> DataFrame:
    """Decide for every document whether it belongs to the mix.

    Returns ``row`` (a struct of ``columns``), ``words``, ``topic``, ``probability``, ``off`` and
    ``kept``. ``off`` holds by what part of itself the share of the document's source, language and
    topic misses the wanted one: at most 0.01 unless the words for it are missing. The decision depends on the id and the seed alone, so it is the same on every run, and
    repeated rows stay or go together.

    ``targets`` sets the shares of sources, languages and topics, see :func:`rake`. Texts weigh as many
    words as they have between white space, or the number in ``tokens_column``: give their encoded
    tokens there if some scripts write without spaces. ``words`` then holds that number.

    Rows without an id are drawn by their text. Null sources and languages are values of their own. Texts without words weigh nothing:
    they share their combination's probability, or stay if it has no words at all. An empty
    table gives an empty result.
    """
    spark, key = docs.sparkSession, F.col(f"`{id_column}`")
    own = docs.select(
        F.col(f"`{source_column}`").cast("string").alias("source"),
        F.col(f"`{language_column}`").cast("string").alias("language"),
        F.xxhash64(F.lit(seed), key, F.when(key.isNull(), F.col(f"`{text_column}`"))).alias("draw"),
        (F.col(f"`{tokens_column}`") if tokens_column else F.lit(None)).cast("long").alias("tokens"),
        F.col(f"`{text_column}`").alias("text"),
        row_of(columns),
    )
    # Written once, so that no text is split into words again.
    described = map_texts(own, "text", ["source", "language", "draw", "tokens", "row"], _describe, "words bigint, grams array<bigint>")
    weight = F.coalesce("tokens", F.lit(0)) if tokens_column else F.col("words")
    described = described.select("row.*", "words", "grams").withColumn("words", weight).drop("tokens")
    described = materialise(spark, described, "described")
    topics = learn_topics(described)
    found = _with_topics(described, topics)
    cells = _with_topics(described.select("source", "language", "words", "grams"), topics).groupBy(*DIMENSIONS).agg(F.sum("words").alias("words"))
    fitted = rake(materialise(spark, cells, "cells"), evenness, share, targets=targets)
    fitted = fitted.select(*[F.col(c).alias(f"of_{c}") for c in DIMENSIONS], "probability", "off")
    same = [found[c].eqNullSafe(fitted[f"of_{c}"]) for c in DIMENSIONS]
    drawn = F.col("draw") / F.lit(2.0**64) + 0.5
    return found.join(fitted, same).select("row", "words", "topic", "probability", "off", (drawn < F.col("probability")).alias("kept"))
