"""Runs and Lyndon words against brute force, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from linetally.llm.periodic_runs import collapse_runs, find_runs, lyndon_lengths


def runs_by_brute_force(words: list, min_length: int, min_repeats: int) -> list[tuple]:
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, s in enumerate(same):
            if s:
                continue
            length = i - start + period
            if i > start and length >= max(min_length, min_repeats * period):
                own = words[start : i + period]
                if not any(all(own[j] == own[j + q] for j in range(length - q)) for q in range(1, period)):
                    found.append((start, length, period))
            start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_lengths_match_brute_force():
    chance = random.Random(1)
    for _ in range(500):
        codes = np.unique([chance.randrange(3) for _ in range(chance.randrange(1, 14))], return_inverse=True)[1]
        text, n = codes.tolist(), len(codes)
        longest = [max(k for k in range(1, n - i + 1) if all(text[i : i + k] < text[i + j : i + k] for j in range(1, k))) for i in range(n)]
        assert lyndon_lengths(codes).tolist() == longest


@pytest.mark.parametrize("min_length, min_repeats", [(24, 3), (6, 3), (9, 4)])
def test_runs_match_brute_force(min_length, min_repeats):
    chance = random.Random(2)
    for _ in range(400):
        words: list[str] = []
        while len(words) < chance.randrange(150):
            part = chance.choices("abcd"[: chance.randrange(1, 5)], k=chance.randrange(1, 12))
            words += part * chance.choice([1, 1, 2, 3, 5]) + part[: chance.randrange(len(part))]
        assert find_runs(words, min_length, min_repeats) == runs_by_brute_force(words, min_length, min_repeats)


def test_texts_lose_repetitions_only(spark):
    repeated = "start " + "one two three " * 9 + "one end"
    texts = [None, "", " \t", "a b c", repeated, repeated, "no " * 50_000, "a\vb　c " * 10]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "`an id` bigint, text string, runs string")
    found = {r.row["an id"]: r for r in collapse_runs(docs, "text", ["an id", "runs"]).collect()}
    assert [found[i].n_words for i in range(8)] == [0, 0, 0, 3, 30, 30, 50_000, 20]
    assert [[tuple(run) for run in found[i].runs] for i in range(4, 7)] == [[(1, 28, 3)]] * 2 + [[(0, 50_000, 1)]]
    assert [found[i].collapsed for i in (0, 3, 4, 6)] == ["", "a b c", "start one two three end", "no"]
    assert collapse_runs(docs.limit(0), "text", []).collect() == []
