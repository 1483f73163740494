"""Deduplication against brute force, on small texts made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import xxhash

from linetally.llm.passage_dedup import remove_repeated_passages
from linetally.llm.simhash import link_cells, near_duplicates
from linetally.llm.suffix_dedup import held_by_smaller, remove_earlier_strings

SCHEMA = "doc_id bigint, text string, block string, id string"


def made_up_texts() -> list[tuple]:
    random = np.random.default_rng(5)
    words = ["a", "bb", "été", "the", "Of", "x" * 30, "日本"]
    shared = " ".join(random.choice(words, 60))
    rows = []
    for i in range(40):
        own = " ".join(random.choice(words, random.integers(0, 80)))
        text = own + ("\n" + shared[: random.integers(0, len(shared))] if i % 3 else "") + own[:40]
        rows.append((i, text))
    rows += [(40, None), (41, ""), (42, " \t\n"), (43, "aa " * 200), (44, "z" * 500), (45, rows[3][1]), (46, shared * 3)]
    return [(i, t, "b", None) for i, t in rows]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3)


def test_earlier_strings_match_brute_force(texts):
    first: dict[bytes, int] = {}
    rows = [(i, (t or "").encode()) for i, t, *_ in made_up_texts()]
    for i, data in rows:
        for s in range(len(data) - 49):
            first.setdefault(data[s : s + 50], i)
    for row in remove_earlier_strings(texts, "doc_id", "text").collect():
        data = dict(rows)[row.id]
        cut = np.zeros(len(data), bool)
        for s in range(len(data) - 49):
            if first[data[s : s + 50]] < row.id:
                cut[s : s + 50] = True
        assert row.n_bytes == len(data)
        assert bytes(row.kept) == bytes(b for b, c in zip(data, cut, strict=True) if not c)
        assert sum(s.end - s.start for s in row.removed) == cut.sum()
        assert row.row.block == "b"


def test_repeated_passages_match_brute_force(texts):
    rows = {i: (t or "").encode().split() for i, t, *_ in made_up_texts()}
    count = Counter(tuple(w[s : s + 35]) for w in rows.values() for s in range(len(w) - 34))
    for row in remove_repeated_passages(texts, "doc_id", "text").collect():
        words, cut = rows[row.id], [False] * len(rows[row.id])
        for s in range(len(words) - 34):
            if count[tuple(words[s : s + 35])] > 1:
                cut[s : s + 35] = [True] * 35
        assert (row.n_words, row.n_removed) == (len(words), sum(cut))
        assert row.kept.encode() == b" ".join(w for w, c in zip(words, cut, strict=True) if not c)


def test_near_duplicates_match_brute_force(texts):
    prints = {}
    for i, text, *_ in made_up_texts():
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:  # as often as the longest chain can be
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    found = near_duplicates(texts, "doc_id", "text").collect()
    assert {r.id: (r.fingerprint % 2**64, r.component) for r in found} == {i: (prints[i], group[i]) for i in prints}


def test_crowded_cells_are_connected_without_all_pairs():
    base = np.uint64(0x0123456789ABCDEF)
    cloud = base ^ (np.uint64(1) << np.arange(60, dtype=np.uint64))
    a, b = link_cells(np.zeros(60, np.int64), cloud, np.ones(60, bool), 3)
    assert len(a) == 59 and set(a) | set(b) == set(cloud)


def test_long_runs_of_one_byte_are_told_apart_by_owner():
    data = np.full(120, 97, np.uint8)
    found = held_by_smaller(data, np.array([0, 60, 120]), np.array([7, 3]), 50, 24)
    assert found.tolist() == [True] * 11 + [False] * 11


@pytest.mark.parametrize("function", [remove_earlier_strings, remove_repeated_passages])
def test_odd_columns_ride_along(spark, function):
    rows = [(1, "word " * 60, (5, ["x"])), (2, None, None)]
    docs = spark.createDataFrame(rows, "`the id` bigint, `a text` string, `some struct` struct<`a field`:int,`b,c`:array<string>>")
    found = {r.id: r.row["some struct"] for r in function(docs, "the id", "a text").collect()}
    assert found == {1: (5, ["x"]), 2: None}
    assert [r.row for r in function(docs.drop("some struct"), "the id", "a text").collect()] == [None, None]


@pytest.mark.parametrize("function", [remove_earlier_strings, remove_repeated_passages, near_duplicates])
def test_empty_tables_and_missing_ids(spark, function):
    assert function(spark.createDataFrame([], SCHEMA), "doc_id", "text").collect() == []
    rows = [(None, "word " * 60, None, None), (None, None, None, None), (1, "word " * 60, None, None), (1, "word " * 60, None, None)]
    assert function(spark.createDataFrame(rows, SCHEMA), "doc_id", "text").count() == 4
