"""Texts as normalised TF-IDF vectors of hashed grams, and clusters of them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.arrays import mix, slice_hashes, utf8, words

#: Grams are counted in this many buckets.
BUCKETS = 4096

#: Texts held as vectors at once.
TEXTS = 1024

#: Letters in lower case; other ASCII characters become spaces, the bytes of others stay.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[[i for i in range(128) if not chr(i).isalpha()]] = 0x20

Grams = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def letter_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every three neighbouring bytes, spaces included."""
    folded = FOLD[data].astype(np.uint64)
    grams = folded[:-2] | folded[1:-1] << np.uint64(8) | folded[2:] << np.uint64(16)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = np.flatnonzero((owner[:-2] == owner[2:]) & ~((grams & np.uint64(0xFFFF)) == np.uint64(0x2020)))
    return (mix(grams[inside]) % np.uint64(BUCKETS)).astype(np.int64), owner[inside]


def folded_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word, in lower case and without punctuation."""
    folded = FOLD[data]
    starts, ends, by_text = words(folded, offsets)
    return (slice_hashes(folded, starts, ends) % np.uint64(BUCKETS)).astype(np.int64), np.repeat(np.arange(len(offsets) - 1), np.diff(by_text))


def counts(grams: Grams, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each bucket occurs in each text: one row per text."""
    n = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((n, BUCKETS), np.int64)
    bucket, owner = grams(data, offsets)
    return np.bincount(owner * BUCKETS + bucket, minlength=n * BUCKETS).reshape(n, BUCKETS)


def vectors(found: np.ndarray, idf: np.ndarray) -> np.ndarray:
    made = (np.log1p(found) * idf).astype(np.float32)
    return made / np.maximum(np.linalg.norm(made, axis=1, keepdims=True), 1e-9)


def in_chunks(data: np.ndarray, offsets: np.ndarray):
    """The texts in groups that fit as vectors."""
    for i in range(0, len(offsets) - 1, TEXTS):
        own = offsets[i : i + TEXTS + 1]
        yield data[own[0] : own[-1]], own - own[0]


def inverse_frequencies(docs: DataFrame, text_column: str, grams: Grams) -> np.ndarray:
    """The weight of each bucket: the rarer among all documents, the heavier."""

    def count(batches):
        present, texts = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for data, offsets in in_chunks(*utf8(batch.column(0))):
                present += (counts(grams, data, offsets) > 0).sum(axis=0)
                texts += len(offsets) - 1
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS + 1), "texts": np.append(present, texts)})

    counted = docs.select(F.col(f"`{text_column}`").cast("string")).mapInArrow(count, "bucket bigint, texts bigint")
    found = np.zeros(BUCKETS + 1)
    for bucket, texts in counted.groupBy("bucket").agg(F.sum("texts")).collect():  # one row per bucket
        found[bucket] = texts
    return np.log((found[-1] + 1) / (found[:-1] + 1)) + 0.1


def cluster(points: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Centroids of unit vectors by cosine; starts from points far from each other."""
    chosen = [0]
    near = points @ points[0]
    while len(chosen) < min(k, len(points)):
        chosen.append(int(np.argmin(near)))
        near = np.maximum(near, points @ points[chosen[-1]])
    centres = points[chosen]
    for _ in range(rounds):
        nearest = np.argmax(points @ centres.T, axis=1)
        sums = np.stack([points[nearest == i].sum(axis=0) if (nearest == i).any() else centres[i] for i in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres
