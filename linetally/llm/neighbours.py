"""Nearest neighbours by largest inner product, found along space-filling curves.

Vectors are projected to a few dimensions and ordered along Hilbert curves, each of
another projection and shift. Ranges of each order are blocks; a query is compared
with the blocks around its own. How many blocks that takes depends on the data: it
is measured on some queries whose true neighbours are searched among all vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.llm.places import with_places

CURVES = 4
DIMENSIONS = 6
BITS = 5

#: Vectors in a block, and queries whose true neighbours are searched to set the width.
BLOCK = 8192
MEASURED = 100

#: Bytes of queries compared with a block in one task.
QUERY_BYTES = 64 << 20


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (one row of integers of ``bits`` bits) along the Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    bit = top
    while bit > 1:
        low = bit - 1
        for axis in x:
            swap = np.where(axis & bit, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(axis & bit, low, swap)
            axis ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    bit = top
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level) & 1
    return key


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _place(vectors: DataFrame, size: int, longest: float) -> DataFrame:
    """Each vector on each curve, as columns id, vector, curve and key."""

    def place(batches):
        for batch in batches:
            points = _matrix(batch.column("vector"), size)
            # With the length made up by one more axis, the largest inner product is the smallest angle.
            rest = np.sqrt(np.maximum(longest**2 - (points**2).sum(axis=1), 0))
            points = np.column_stack([points, rest]) / longest
            for curve in range(CURVES):
                random = np.random.default_rng(curve)
                axes = np.linalg.qr(random.normal(size=(size + 1, size + 1)))[0][:, : min(DIMENSIONS, size)]
                spots = points @ axes * np.sqrt(size + 1) / 6 + 0.5 + random.uniform(-0.05, 0.05, axes.shape[1])
                cells = np.clip(spots * 2**BITS, 0, 2**BITS - 1).astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id"),
                    "vector": batch.column("vector"),
                    "curve": np.full(len(points), curve),
                    "key": hilbert_keys(cells, BITS),
                })

    return vectors.mapInArrow(place, "id bigint, vector array<double>, curve bigint, key bigint")


def best_in_block(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> dict[str, np.ndarray]:
    """The k nearest points of each query, without itself; of equal ones, those of smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, points = ids[order], points[order]
    # Of equal vectors only the k + 1 of the smallest ids can be among the nearest.
    _, same = np.unique(points, axis=0, return_inverse=True)
    by_copy = np.argsort(same, kind="stable")
    heads = np.flatnonzero(np.append(True, np.diff(same[by_copy]) != 0))
    copy = np.empty(len(ids), np.int64)
    copy[by_copy] = np.arange(len(ids)) - np.repeat(heads, np.diff(np.append(heads, len(ids))))
    ids, points = ids[copy <= k], points[copy <= k]
    out = []
    for i in range(0, len(queries), 512):
        own, own_ids = queries[i : i + 512], query_ids[i : i + 512]
        rough = own @ points.T
        rough[own_ids[:, None] == ids[None, :]] = -np.inf
        bound = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.inf)
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(bound), bound, 0)))
        q, v = np.nonzero((rough >= (bound - slack)[:, None]) & (rough > -np.inf))
        score = (own[q] * points[v]).sum(axis=1)
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        out.append((own_ids[q[rank < k]], ids[v[rank < k]], score[rank < k]))
    return dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True))


def _deal(blocks: DataFrame, asked: DataFrame, query_size: int, query_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Split the queries of each block into chunks, and send the block's vectors to each of its chunks."""
    chunks = asked.groupBy("block").agg(F.ceil(F.count("*") * query_size / query_bytes).alias("chunks"))
    asked = asked.join(chunks, "block").withColumn("chunk", F.pmod(F.xxhash64("id", "vector"), "chunks")).drop("chunks")
    return blocks.join(chunks, "block").withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))).drop("chunks"), asked


def _search(blocks: DataFrame, asked: DataFrame, size: int, k: int, query_bytes: int) -> DataFrame:
    """Compare the queries sent to each block with its vectors; keep each query's k nearest."""

    def compare(table: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(table) or not len(queries):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        points, wanted = _matrix(table["vector"], size), _matrix(queries["wanted"], size)
        return pa.table(best_in_block(table["id"].to_numpy(), points, queries["query"].to_numpy(), wanted, k))

    blocks, asked = _deal(blocks.select("id", "vector", "block"), asked.select("id", "vector", "block"), size * 8, query_bytes)
    asked = asked.select(F.col("id").alias("query"), F.col("vector").alias("wanted"), "block", "chunk")
    found = blocks.groupBy("block", "chunk").cogroup(asked.groupBy("block", "chunk"))
    found = found.applyInArrow(compare, "query_id bigint, id bigint, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_neighbours(
    vectors: DataFrame, id_column: str, vector_column: str, queries: Column, k: int = 20, recall: float = 0.95,
    query_bytes: int = QUERY_BYTES, block: int = BLOCK,
) -> DataFrame:
    """The k nearest other vectors of every row for which ``queries`` holds.

    Returns ``query_id``, ``rank`` (from 1, ties to the smaller id), ``id`` and ``score``, the inner
    product. ``recall`` is the share of true neighbours that the searched blocks must hold on
    the measured queries. Where vectors have no structure to follow, that widens the search
    to nearly all blocks; it never misses for lack of width. A task compares about
    ``query_bytes`` of queries with a block of about ``block`` vectors, however many there are. Blocks
    follow from the vectors' exact places on the curves, so every run gives the same result.
    Rows that repeat an id are found once each while their scores differ.

    Vectors that are null, zero, of another length than most, or hold nulls or non-finite
    numbers take no part, nor do null ids. With fewer than k others, all are returned.
    """
    spark = vectors.sparkSession
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    rows = vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), vector.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector")))
    size = rows.agg(F.mode(F.size("vector"))).first()[0] or 1
    rows = rows.where(F.size("vector") == size)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    count, longest = rows.agg(F.count("*"), F.max(length)).first()
    placed = _place(rows.select("id", "vector"), size, longest or 1.0)
    if not count:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    per_curve = -(-count // block)
    # Equal vectors can lie in several blocks: the id splits them.
    placed = with_places(placed, "curve", ["key", "id", "vector"])
    own = F.floor(F.col("place") * per_curve / F.col("count"))
    blocks = placed.select("id", "vector", "curve", (F.col("curve") * per_curve + own).alias("block"))
    asking = rows.where("asks").select("id")

    places = blocks.select("id", "curve", "block")
    some = blocks.where("curve = 0").join(asking.orderBy(F.xxhash64("id")).limit(MEASURED), "id").select("id", "vector")
    every = F.sequence(F.lit(0).cast("long"), F.lit(per_curve - 1).cast("long"))
    everywhere = some.select("id", "vector", F.explode(every).alias("block"))
    truth = _search(blocks.where("curve = 0"), everywhere, size, k, query_bytes)
    apart = truth.join(places.withColumnRenamed("id", "query_id").withColumnRenamed("block", "own"), "query_id").join(places, ["id", "curve"])
    apart = apart.groupBy("query_id", "id").pivot("curve", list(range(CURVES))).agg(F.min(F.abs(F.col("block") - F.col("own"))))
    reach = [F.least(*[F.col(str(c)) for c in range(n)], F.lit(2**40)) for n in range(1, CURVES + 1)]
    widths = apart.agg(*[F.percentile(r, F.lit(recall)) for r in reach]).first()
    cost = [n * min(2 * int(np.ceil(w or 0)) + 1, per_curve) for n, w in enumerate(widths, 1)]
    curves = int(np.argmin(cost)) + 1
    width = int(np.ceil(widths[curves - 1] or 0))

    first = F.col("curve") * per_curve
    near = F.sequence(F.greatest(first, F.col("block") - width), F.least(first + per_curve - 1, F.col("block") + width))
    asked = blocks.where(F.col("curve") < curves).join(asking, "id")
    asked = asked.select("id", "vector", F.explode(near).alias("block")).distinct()
    return _search(blocks.where(F.col("curve") < curves), asked, size, k, query_bytes).select("query_id", "rank", "id", "score")
