"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Every row is a leaf. Leaves with the same group value form a tree, in which neighbours are
hashed in pairs until one digest remains; the trees' digests form a last tree. A proof
holds what a leaf lacks to compute the root.

Leaves are dealt out in blocks of neighbours. A block needs few digests from elsewhere, since
its leaves share most of them: those are worked out from its place alone, fetched once, and
the proofs of all its leaves follow from them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linetally.llm.places import with_places
from linetally.plans.common import materialise

#: A block holds 2**BLOCK_BITS leaves.
BLOCK_BITS = 13

_NODE = "tree string, level int, place bigint, count bigint, digest string"
_PROOF = "array<struct<left:boolean,digest:string>>"


def leaf_digest(columns: Sequence[Column | str]) -> Column:
    """The digest of a row: each value as text behind its number of bytes and a colon, null as '-'."""
    values = [(F.col(f"`{c}`") if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to. Compare it with the manifest's root to verify the row."""

    def up(own: Column, other: Column) -> Column:
        pair = F.when(other["left"], F.concat(other["digest"], own)).otherwise(F.concat(own, F.coalesce(other["digest"], F.lit(""))))
        return F.sha2(pair, 256)

    return F.aggregate(proof, leaf, up)


def missing_nodes(first: int, last: int, count: int) -> Iterator[tuple[int, int]]:
    """Level and place of all nodes that leaves first..last of a tree of ``count`` leaves need from elsewhere."""
    level = 0
    while count > 1:
        if first % 2:
            yield level, first - 1
        if not last % 2 and last + 1 < count:
            yield level, last + 1
        first, last, count, level = first // 2, last // 2, (count + 1) // 2, level + 1


def _parents(digests: list[str], first: int = 0) -> list[str]:
    """The digests one level up; ``first`` is the place of the first one. One without a neighbour is hashed alone."""
    pairs = [digests[:1]] if first % 2 else []
    pairs += [digests[i : i + 2] for i in range(first % 2, len(digests), 2)]
    return [sha256("".join(p).encode()).hexdigest() for p in pairs]


def prove_block(leaves: Sequence[str], first: int, count: int, fetched: dict[tuple[int, int], str]) -> tuple[list[np.ndarray], str]:
    """For each level the neighbour's digest of every leaf of a block (None without one), and the root.

    first: the place of the first leaf in its tree of ``count`` leaves. fetched: the missing nodes.
    """
    own, levels, places, level = list(leaves), [], first + np.arange(len(leaves)), 0
    while count > 1:
        start = first >> level
        # Fetched neighbours stand at the ends of what the block has of a level.
        if start % 2:
            own.insert(0, fetched[level, start - 1])
            start -= 1
        if (start + len(own)) % 2 and start + len(own) < count:
            own.append(fetched[level, start + len(own)])
        levels.append(np.array([*own, None], object)[np.minimum((places >> level ^ 1) - start, len(own))])
        own, count, level = _parents(own), (count + 1) // 2, level + 1
    return levels, own[0]


def _parents(digests: Sequence[str]) -> list[str]:
    """The digests one level up; one without a neighbour is hashed alone."""
    return [sha256("".join(digests[i : i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]


def _climb(nodes: DataFrame, bits: int) -> DataFrame:
    """The nodes up to ``bits`` levels above the given ones of a level, which hold tree, level, place, count and digest."""

    def climb(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree, level, place, count = (table[c][0].as_py() for c in ("tree", "level", "place", "count"))
        digests, found = table["digest"].to_pylist(), []
        for _ in range(bits):
            if count == 1:
                break
            digests, level, place, count = _parents(digests), level + 1, place // 2, (count + 1) // 2
            # Below the tops of the first blocks, each block has all it needs.
            if level >= bits or count == 1:
                found += [{"tree": tree, "level": level, "place": place + i, "count": count, "digest": d} for i, d in enumerate(digests)]
        return pa.Table.from_pylist(found, table.schema)

    nodes = nodes.select("tree", "level", "place", "count", "digest")
    return nodes.groupBy("tree", F.shiftright("place", bits)).applyInArrow(climb, _NODE)


def _plant(leaves: DataFrame, order: Sequence[str], bits: int) -> tuple[DataFrame, DataFrame]:
    """Give each leaf its place in its tree, and work out the nodes that blocks need from each other.

    leaves: tree, digest and more. Returns them with ``place`` and ``count``, the number of leaves of
    the tree, and all nodes from the tops of the blocks up, the root of each tree included.
    """
    spark, placed = leaves.sparkSession, with_places(leaves, "tree", [*order, "digest"])
    level, nodes = 0, placed.withColumn("level", F.lit(0))
    largest = placed.agg(F.max("count")).first()[0] or 0
    found = [nodes.where("count = 1").select("tree", "level", "place", "count", "digest")]
    while largest > 1:
        above = _climb(nodes.where("count > 1"), bits)
        level, largest = level + bits, -(-largest >> bits)
        above = materialise(spark, above, "nodes")
        found.append(above)
        nodes = above.where(f"level = {level}")
    return placed, reduce(DataFrame.unionByName, found)


def _prove(placed: DataFrame, nodes: DataFrame, bits: int) -> DataFrame:
    """The columns of the leaves, ``proof``, and ``top``, the root of the leaf's tree."""
    blocks = placed.withColumn("block", F.shiftright("place", bits))
    fetched = _wanted(blocks.select("tree", "block", "count").distinct(), bits).join(nodes.drop("count"), ["tree", "level", "place"])
    schema = T.StructType([*placed.schema, *T.StructType.fromDDL(f"top string, proof {_PROOF}")])

    def prove(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place").drop_columns("block")
        first = leaves["place"][0].as_py()
        known = {(r["level"], r["place"]): r["digest"] for r in fetched.to_pylist()}
        levels, top = prove_block(leaves["digest"].to_pylist(), first, leaves["count"][0].as_py(), known)
        places, n, height = first + np.arange(len(leaves)), len(leaves), len(levels)
        left = [(places >> level) % 2 == 1 for level in range(height)]
        flat = [np.stack(x, axis=1).ravel() if height else [] for x in (left, levels)]
        entries = pa.StructArray.from_arrays([pa.array(flat[0], pa.bool_()), pa.array(flat[1], pa.string())], ["left", "digest"])
        proof = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * height, pa.int32()), entries)
        return leaves.append_column("top", pa.array([top] * n)).append_column("proof", proof)

    return blocks.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(prove, schema)


def _wanted(blocks: DataFrame, bits: int) -> DataFrame:
    """The nodes that each block lacks: tree, block, level, place."""

    def want(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"tree": b["tree"], "block": b["block"], "level": level, "place": place}
                for b in batch.to_pylist()
                for level, place in missing_nodes(b["block"] << bits, min((b["block"] + 1) << bits, b["count"]) - 1, b["count"])
            ]
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"tree": pa.string(), "block": pa.int64(), "level": pa.int32(), "place": pa.int64()}))

    return blocks.mapInArrow(want, "tree string, block bigint, level int, place bigint")


def build_manifest(
    rows: DataFrame, group_column: str, order_columns: Sequence[str], leaf: Column, columns: Sequence[str], bits: int = BLOCK_BITS
) -> DataFrame:
    """One row per input row: ``row`` (a struct of ``columns``), ``leaf``, ``subroot``, ``root`` and ``proof``.

    leaf: the digest of a row, as :func:`leaf_digest` gives it. Rows with the same group value, null being
    one too, form a tree in the order of ``order_columns``, nulls first; rows equal in these are ordered
    by their digest. ``subroot`` is the digest of that tree; subroots in the order of their group
    values lead to ``root``. ``proof`` lists, level by level, the neighbour's digest (null if there is
    none) and whether it stands to the left; :func:`fold_proof` computes the root from it.

    Nulls and long texts only enter the leaf's digest. Repeated rows are leaves of their own. An empty
    table gives an empty result.
    """
    spark = rows.sparkSession
    group = F.col(f"`{group_column}`").cast("string")
    order = {f"order{i}": F.col(f"`{c}`") for i, c in enumerate(order_columns)}
    kept = F.struct(*[F.col(f"`{c}`") for c in columns]) if columns else F.struct(F.lit(None).cast("boolean").alias("none"))
    # Behind a mark, texts keep their order and null comes first.
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))
    leaves = rows.select(tree.alias("tree"), leaf.alias("digest"), kept.alias("row"), *[c.alias(name) for name, c in order.items()])
    # Written once, so that ordering the leaves doesn't read the rows again.
    placed, nodes = _plant(materialise(spark, leaves, "leaves"), list(order), bits)
    subroots = nodes.where("count = 1").select(F.lit("").alias("tree"), "digest", F.col("tree").alias("group"))
    trees = materialise(spark, _prove(*_plant(subroots, ["group"], bits), bits), "trees")
    trees = trees.select(F.col("group").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("upper"))
    return _prove(placed.drop(*order), nodes, bits).join(trees, "tree").select(
        "row", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("proof", "upper").alias("proof")
    )
