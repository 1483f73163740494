"""Tell the language of texts by the nearest centroid of letter grams."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.arrays import utf8
from linetally.llm.centroids import cluster, counts, in_chunks, inverse_frequencies, letter_grams, vectors
from linetally.llm.frames import map_texts

UNKNOWN = "und"


class LanguageModel:
    """Several centroids for each language, and how near a text of it must be."""

    def __init__(self, idf: np.ndarray, languages: Sequence[str], centres: np.ndarray, least: np.ndarray):
        self.idf, self.languages, self.centres, self.least = idf, list(languages), centres, least

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        texts = len(offsets) - 1
        near, best = np.zeros(texts), np.zeros(texts, np.int64)
        done = 0
        for own, at in in_chunks(data, offsets) if len(self.languages) else ():
            likeness = vectors(counts(letter_grams, own, at), self.idf) @ self.centres.T
            rows = slice(done, done + len(at) - 1)
            best[rows], near[rows] = likeness.argmax(axis=1), likeness.max(axis=1)
            done += len(at) - 1
        ascii_letters = (data | 32) - np.uint8(97) < 26
        lettered = np.diff(np.append(0, np.cumsum(ascii_letters))[offsets]) > 0
        for i in np.flatnonzero(~lettered):
            lettered[i] = any(c.isalpha() for c in data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace"))
        lettered &= bool(self.languages)
        names = np.array([*self.languages, UNKNOWN], object)
        return {
            "language": pa.array(names[np.where(lettered, best, len(self.languages))], pa.string()),
            "score": np.where(lettered, np.clip(near, 0, 1), 0.0),
            "rejected": ~lettered | (near < np.append(self.least, 0.0)[best if len(self.languages) else best * 0]),
        }


def learn_languages(docs: DataFrame, text_column: str, language_column: str, centroids: int = 4, texts_per_language: int = 1500) -> LanguageModel:
    """Cluster the texts of each language.

    The weights of the grams come from all given texts. The centroids are fitted on about
    ``texts_per_language`` texts of each language, chosen by the hash of the text. Texts
    nearer to no centroid than all but the farthest hundredth of them are rejected later.
    Rows without a text or a language teach nothing.
    """
    known = docs.select(F.col(f"`{text_column}`").alias("text"), F.col(f"`{language_column}`").cast("string").alias("language")).dropna()
    idf = inverse_frequencies(known, "text", letter_grams)
    sizes = known.groupBy("language").count()
    share = (F.xxhash64("text") / F.lit(2.0**64) + 0.5) * F.col("count") < texts_per_language
    sample = known.join(F.broadcast(sizes), "language").where(share)  # one row per language

    def fit(table: pa.Table) -> pa.Table:
        data, offsets = utf8(table["text"])
        points = np.concatenate([vectors(counts(letter_grams, *own), idf) for own in in_chunks(data, offsets)])
        centres = cluster(points, centroids)
        least = float(np.quantile((points @ centres.T).max(axis=1), 0.01))
        return pa.table({"language": [table["language"][0].as_py()] * len(centres), "centre": centres.tolist(), "least": [least] * len(centres)})

    found = sample.groupBy("language").applyInArrow(fit, "language string, centre array<double>, least double").collect()
    found.sort(key=lambda r: (r.language, r.centre))
    return LanguageModel(idf, [r.language for r in found], np.array([r.centre for r in found], np.float32), np.array([r.least for r in found]))


def identify_languages(docs: DataFrame, text_column: str, columns: Sequence[str], model: LanguageModel) -> DataFrame:
    """The likeliest language of every text.

    Returns ``row`` (a struct of ``columns``), ``language``, ``score`` (cosine to the nearest
    centroid, 0 to 1) and ``rejected``: true where the text is farther from it than the
    language's own texts are. Null texts and texts without a letter are ``und``, score 0 and
    rejected, as are all texts under a model that learned from nothing.
    """
    return map_texts(docs, text_column, columns, model.predict, "language string, score double, rejected boolean")
