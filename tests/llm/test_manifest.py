"""The manifest against a tree built plainly, on small rows made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from linetally.llm.manifest import build_manifest, fold_proof, leaf_digest, missing_nodes

SCHEMA = "id bigint, part string, text string, leaf string, tree string"
COLUMNS = ["id", "part", "text"]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def root_of(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [digest("".join(digests[i : i + 2])) for i in range(0, len(digests), 2)]
    return digests[0]


def made_up_rows() -> list[tuple]:
    rows = [(i, "a" if i % 3 else "b", f"text é {i}", "x", None) for i in range(61)]
    rows += [(7, "a", "again", None, None), (7, "a", "again", None, "y"), (None, None, None, None, None), (3, None, "", None, None)]
    return rows + [(None, "a", "no id", None, None), (1, "日本", "t" * 10**5, None, None), (2, "", "no name", None, None)]


@pytest.mark.parametrize("bits", [1, 2, 13])
def test_manifest_matches_a_plain_tree(spark, bits):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaves = {r: digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:3])) for r in rows}
    groups: dict[str | None, list] = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    subroots = {}
    for part, own in groups.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaves[r]))
        subroots[part] = root_of([leaves[r] for r in own])
    root = root_of([subroots[p] for p in sorted(groups, key=lambda p: (p is not None, (p or "").encode()))])

    proved = build_manifest(docs, "part", ["id"], leaf_digest(COLUMNS), docs.columns, bits)
    found = proved.withColumn("folded", fold_proof(F.col("leaf"), F.col("proof"))).withColumn("wrong", fold_proof(F.sha2("leaf", 256), F.col("proof"))).collect()
    assert sorted(map(str, (tuple(r.row) for r in found))) == sorted(map(str, rows))
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.folded) == (leaves[tuple(r.row)], subroots[r.row.part], root, root)
        assert r.wrong != root


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, None, "only", None, None)], SCHEMA)
    (row,) = build_manifest(docs, "part", ["id"], leaf_digest(COLUMNS), []).collect()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert build_manifest(docs.where("id > 1"), "part", ["id"], leaf_digest(COLUMNS), ["id"]).collect() == []


def test_missing_nodes_are_the_fewest():
    for count in range(1, 20):
        for first in range(count):
            for last in range(first, count):
                had = {(0, i) for i in range(first, last + 1)}
                wanted, level, size = set(), 0, count
                while size > 1:
                    own = {i for lv, i in had if lv == level}
                    wanted |= {(level, i ^ 1) for i in own if i ^ 1 < size and i ^ 1 not in own}
                    level, size = level + 1, (size + 1) // 2
                    had |= {(level, i // 2) for i in own}
                assert sorted(missing_nodes(first, last, count)) == sorted(wanted)
