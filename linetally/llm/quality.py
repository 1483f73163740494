"""Judge the quality of texts by rules that vote, without any labels.

Each rule votes that a text is good or bad, or abstains. How far each rule can be
trusted is estimated by expectation maximisation: the votes of all texts are
counted by pattern, and a model with a hidden quality explains the counts. A
text's verdict is the probability of good quality given its votes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.arrays import SPACE, PrefixHashes, mix, slice_hashes, words
from linetally.llm.frames import map_texts, per_text

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), list(range(65, 91)))
MARKS = np.isin(np.arange(256), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])
LOWER = np.isin(np.arange(256), list(range(97, 123)))
MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " n_lines bigint, n_upper bigint, n_lower bigint, n_exclaims bigint, n_marks bigint, n_echoes bigint"
)
WINDOW = 5

#: Chance, at most, that a rule votes against a good text.
MOST_WRONG = 0.005

#: Name, measure, and the bounds from which a text looks bad and up to which it looks good.
RULES = (
    ("symbols", "n_symbols / n_words", 0.1, 0.02),
    ("marks", "n_marks / word_chars", 0.18, 0.1),
    ("repeated words", "n_repeat_words / n_words", 0.2, 0.05),
    ("echoed words", "n_echoes / n_words", 0.2, 0.05),
    ("repeated lines", "n_dup_lines / n_lines", 0.5, 0.05),
    ("capitals", "n_upper / (n_upper + n_lower)", 0.5, 0.2),
    ("exclamation marks", "n_exclaims / n_words", 0.2, 0.02),
    ("long words", "word_chars / n_words", 15.0, 10.0),
    ("short words", "n_words / word_chars", 0.5, 0.34),
    ("few words", "1.0 / n_words", 0.1, 0.04),
)


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which hashes occur more than once for the same owner; the order number of each among its equals."""
    keys = mix(hashes ^ mix(owner.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    heads = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])) if len(keys) else np.empty(0, np.int64)
    sizes = np.diff(np.append(heads, len(keys)))
    place = np.empty((2, len(keys)), np.int64)
    place[0, order] = np.repeat(sizes, sizes)
    place[1, order] = np.arange(len(keys)) - np.repeat(heads, sizes)
    return place


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    starts, ends, by_text = words(data, offsets)
    n_words = np.diff(by_text)
    owner = np.repeat(np.arange(len(n_words)), n_words)

    edge = np.zeros(len(data) + 1, bool)
    edge[offsets[:-1]] = True
    edge[np.flatnonzero(data == 10) + 1] = True
    edge[len(data)] = False
    line = np.flatnonzero(edge)
    line_ends = np.append(line[1:], len(data))[: len(line)]
    has_word = np.diff(np.searchsorted(starts, np.append(line, len(data)))) > 0
    line, line_ends = line[has_word], line_ends[has_word]
    line_owner = np.searchsorted(offsets, line, side="right") - 1
    # Compare lines without their line end; the last may have none.
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(line) else line_ends
    earlier = _repeats(_line_hashes(data, line, line_ends), line_owner)[1] > 0

    repeated, echoes = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    hashes = slice_hashes(data, starts, ends)
    echoes[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    if len(starts) >= WINDOW:
        grams = PrefixHashes(hashes).every(WINDOW)
        inside = np.flatnonzero(owner[: len(grams)] == owner[WINDOW - 1 :])
        twice = inside[_repeats(grams[inside], owner[inside])[0] > 1]
        for i in range(WINDOW):
            repeated[twice + i] = True
    return {
        "n_words": n_words,
        "word_chars": per_text(~SPACE[data] & (data & 0xC0 != 0x80), offsets),
        "n_symbols": per_text(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_owner[earlier], minlength=len(n_words)),
        "n_repeat_words": per_text(repeated, by_text),
        "n_lines": np.bincount(line_owner, minlength=len(n_words)),
        "n_upper": per_text(UPPER[data], offsets),
        "n_lower": per_text(LOWER[data], offsets),
        "n_exclaims": per_text(data == 33, offsets),
        "n_marks": per_text(MARKS[data], offsets),
        "n_echoes": per_text(echoes, by_text),
    }


def _line_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return PrefixHashes(mix(data.astype(np.uint64) + np.uint64(1))).at(starts, ends - starts)


def votes() -> list[Column]:
    """One column per rule: 2 for good, 0 for bad, 1 where the rule abstains."""
    out = []
    for _, measured, bad, good in RULES:
        value = F.expr(f"try_divide({', '.join(measured.split(' / '))})")
        out.append(F.when(value >= bad, 0).when(value <= good, 2).otherwise(1))
    return out


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Log odds of good quality: of any text, and what each vote of each rule adds.

    patterns: one row of votes per pattern; counts: texts with it. Starts from the
    belief that a single vote for bad makes a text doubtful. Without labels, either
    side of the hidden quality could be called good: it is the one that every rule
    seldom votes against.
    """
    good = np.where((patterns == 0).any(axis=1), 0.2, 0.95)
    cast = np.stack([patterns == v for v in range(3)], axis=2).astype(float)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - good), counts * good])
        # One imagined text for each vote keeps the odds finite.
        chance = np.einsum("yp,prv->yrv", weight, cast) + 1
        chance /= chance.sum(axis=2, keepdims=True)
        chance[1, :, 0] = np.minimum(chance[1, :, 0], MOST_WRONG)
        prior = np.log((weight[1].sum() + 1) / (weight[0].sum() + 1))
        added = np.log(chance[1] / chance[0])
        odds = prior + np.einsum("rv,prv->p", added, cast)
        good = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return float(prior), added


def judge_quality(docs: DataFrame, text_column: str, columns: Sequence[str]) -> DataFrame:
    """Measures, votes and the probability of good quality of every text.

    Returns ``row`` (a struct of ``columns``), the measures, ``base_failed`` (under 10
    words, or over a fifth of the words in repeated 5-word windows), ``quality`` (0 to 1) and
    ``kept`` (quality of at least a half and not base_failed).

    Null and empty texts have no words, so they fail. An empty table gives an empty
    result. Repeated rows are judged alike.
    """
    counted = map_texts(docs, text_column, [], measure, MEASURES).groupBy(F.array(*votes()).alias("votes")).count()
    # At most 3 ** len(RULES) patterns, however large the corpus.
    found = counted.collect()
    patterns = np.array([r.votes for r in found]).reshape(len(found), len(RULES))
    prior, added = estimate(patterns, np.array([r["count"] for r in found], float))
    weights = [F.element_at(F.array(*[F.lit(float(x)) for x in own]), vote + 1) for own, vote in zip(added, votes(), strict=True)]
    odds = reduce(lambda a, b: a + b, weights, F.lit(prior))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = map_texts(docs, text_column, columns, measure, MEASURES)
    return judged.withColumns({"base_failed": failed, "quality": 1 / (1 + F.exp(-odds))}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)
    )
