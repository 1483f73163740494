"""Phrases of a corpus: neighbouring words that occur together more often than chance would have it."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import word_tokens


def word_pair_counts(lines: DataFrame, text: str = "line") -> DataFrame:
    """How often a word is followed by another on its line: ``first_word``, ``second_word``, ``n``."""
    words = lines.select(word_tokens(text).alias("words")).where(F.size("words") > 1)
    follower = F.slice("words", 2, F.size("words"))
    # The last word has no follower, so its entry holds a null.
    pairs = words.select(F.explode(F.arrays_zip(F.col("words").alias("a"), follower.alias("b"))).alias("pair"))
    pairs = pairs.where("pair.b is not null").select(F.col("pair.a").alias("first_word"), F.col("pair.b").alias("second_word"))
    return pairs.groupBy("first_word", "second_word").agg(F.count("*").alias("n"))


def _cell(seen: Column, expected: Column) -> Column:
    return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)


def find_phrases(counts: DataFrame, least: int = 5, score: float = 10.83) -> DataFrame:
    """Pairs of words that attract each other: ``first_word``, ``second_word``, ``n``, ``score``.

    counts: as from :func:`word_pair_counts`. The score is Dunning's log-likelihood ratio of the table
    "first word or another" by "second word or another"; independent words reach 10.83 once in a thousand
    times. Kept are pairs found ``least`` times or more, and more often than expected.

    Only pairs of sufficient count meet the totals of their words. These totals are joined by word, so
    Spark broadcasts them where they are small and splits the rows of a frequent word where they aren't.
    """
    firsts = counts.groupBy("first_word").agg(F.sum("n").cast("double").alias("r"))
    seconds = counts.groupBy("second_word").agg(F.sum("n").cast("double").alias("c"))
    total = counts.agg(F.sum("n").cast("double")).scalar()
    found = counts.where(F.col("n") >= least).join(firsts, "first_word").join(seconds, "second_word").withColumn("total", total)
    n, r, c, total = F.col("n").cast("double"), F.col("r"), F.col("c"), F.col("total")
    cells = [
        (n, r * c / total),
        (r - n, r * (total - c) / total),
        (c - n, (total - r) * c / total),
        (total - r - c + n, (total - r) * (total - c) / total),
    ]
    scored = found.where(n > r * c / total).withColumn("score", 2 * reduce(add, [_cell(*cell) for cell in cells]))
    return scored.where(F.col("score") >= score).select("first_word", "second_word", "n", "score")
