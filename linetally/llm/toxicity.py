"""Score texts for toxicity by their worst sentences, learned from labels of whole texts.

A text is toxic if any of its sentences is: with p the probability that a sentence
is toxic, a text's is 1 - (1 - p1)(1 - p2)... Training on whole texts therefore
also teaches which sentences offend.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.arrays import slice_hashes, utf8, words
from linetally.llm.centroids import FOLD
from linetally.llm.frames import map_texts

#: Words are weighted in this many buckets.
WEIGHTS = 1 << 18

#: Bytes of the beginnings of longer words that count as words too: languages inflect.
STEMS = (4, 5, 6)

#: Likelihood ratio from which a word counts as telling, met by chance once in 100,000 words.
TELLING = 20.0
SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?\n"))


@dataclass
class Sentences:
    """The bucket of every word and word stem, its sentence, and the text of every sentence with its bytes."""

    word: np.ndarray
    sentence: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def split_sentences(data: np.ndarray, offsets: np.ndarray) -> Sentences:
    """Sentences end at . ! ? and line ends; those without a letter are left out."""
    folded = FOLD[data]
    starts, ends, by_text = words(folded, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(by_text))
    stops = np.cumsum(SENTENCE_ENDS[data])[starts] if len(starts) else np.empty(0, np.int64)
    first = np.append(True, (stops[1:] != stops[:-1]) | (owner[1:] != owner[:-1]))[: len(starts)]
    heads = np.flatnonzero(first)
    tails = np.append(heads[1:], len(starts))[: len(heads)] - 1
    sentence = (np.cumsum(first) - 1).astype(np.int32)
    hashes, sentences = [slice_hashes(folded, starts, ends)], [sentence]
    for size in STEMS:
        longer = ends - starts > size
        hashes.append(slice_hashes(folded, starts[longer], starts[longer] + size) + np.uint64(size))
        sentences.append(sentence[longer])
    bucket = (np.concatenate(hashes) % np.uint64(WEIGHTS)).astype(np.int32)
    return Sentences(bucket, np.concatenate(sentences), owner[heads], starts[heads], ends[tails])


def _chances(found: Sentences, weights: np.ndarray, bias: float, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each sentence, and each text, is toxic."""
    sums = np.bincount(found.sentence, weights[found.word], len(found.text)) + bias
    own = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
    return own, -np.expm1(np.bincount(found.text, np.log1p(-own), texts))


def telling_words(found: Sentences, toxic: np.ndarray) -> np.ndarray:
    """The buckets of words that are found in toxic texts more often than chance explains.

    Measured by the likelihood ratio of texts with and without the word; other words
    would only teach the training texts by heart.
    """
    texts = max(len(toxic), 1)
    pairs = np.sort(found.word.astype(np.int64) * texts + found.text[found.sentence])
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]]
    word, text = pairs // texts, pairs % texts
    held, bad = np.bincount(word, minlength=WEIGHTS), np.bincount(word, toxic[text] > 0, WEIGHTS)
    base = np.clip((toxic > 0).mean() if len(toxic) else 0.5, 1e-6, 1 - 1e-6)
    rate = np.clip(bad / np.maximum(held, 1), 1e-9, 1 - 1e-9)
    ratio = 2 * (bad * np.log(rate / base) + (held - bad) * np.log((1 - rate) / (1 - base)))
    return (ratio >= TELLING) & (rate > base)


def fit(data: np.ndarray, offsets: np.ndarray, toxic: np.ndarray, rounds: int = 150, rate: float = 0.2, shrink: float = 1e-5) -> np.ndarray:
    """Word weights and, last, the bias, by gradient ascent with Adam on the texts' likelihood."""
    found, texts = split_sentences(data, offsets), len(toxic)
    kept = telling_words(found, toxic)[found.word]
    found.word, found.sentence = found.word[kept], found.sentence[kept]
    values, mean, square = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)
    values[-1] = -5.0
    for step in range(1, rounds + 1):
        own, whole = _chances(found, values, values[-1], texts)
        pull = np.where(toxic > 0, (1 - whole) / np.maximum(whole, 1e-9), -1.0)[found.text] * own / texts
        slope = np.bincount(found.word, pull[found.sentence], WEIGHTS + 1) - shrink * values
        slope[-1] = pull.sum()
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        values += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return values


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, most_texts: int = 8_000) -> np.ndarray:
    """Learn from labelled texts: at most ``most_texts``, chosen by the hash of their id.

    Rows without an id or label teach nothing. Without any label the model calls nothing toxic.
    """
    known = labels.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{label_column}`").cast("int").alias("toxic")).dropna()
    chosen = known.groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(most_texts)
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").select("text", "toxic", F.lit(0).alias("all"))  # most_texts rows of two numbers

    def learn(table: pa.Table) -> pa.Table:
        # Copies of a text are one example.
        table = table.group_by("text").aggregate([("toxic", "max")]).rename_columns(["text", "toxic"]).sort_by("text")
        return pa.table({"weights": [fit(*utf8(table["text"]), table["toxic"].to_numpy()).tolist()]})

    found = sample.groupBy("all").applyInArrow(learn, "weights array<double>").collect()
    return np.array(found[0].weights) if found else np.append(np.zeros(WEIGHTS), -30.0)


def score_toxicity(docs: DataFrame, text_column: str, columns: Sequence[str], model: np.ndarray) -> DataFrame:
    """The probability that each text is toxic, and the sentences that make it so.

    Returns ``row`` (a struct of ``columns``), ``score`` (0 to 1) and ``offending``: the texts of
    all sentences that are toxic by themselves, in order. Null texts and texts without a letter
    have no sentences and score 0.
    """

    def judge(data: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        found = split_sentences(data, offsets)
        own, whole = _chances(found, model, model[-1], len(offsets) - 1)
        bad = np.flatnonzero(own >= 0.5)
        lists = np.searchsorted(found.text[bad], np.arange(len(offsets))).astype(np.int32)
        sentences = [data[found.start[i] : found.end[i]].tobytes().decode() for i in bad]
        return {"score": whole, "offending": pa.ListArray.from_arrays(pa.array(lists), pa.array(sentences, pa.string()))}

    return map_texts(docs, text_column, columns, judge, "score double, offending array<string>")
