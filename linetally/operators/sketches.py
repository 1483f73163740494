"""Approximate summaries of the corpus: distinct words and heavy hitters.

Distinct words use Spark's HyperLogLog++ (``approx_count_distinct``), whose
registers merge across tasks without shuffling any word.

Heavy hitters use Spark's frequent-item sketches. A sketch is built in every task and
merged in two steps, first within buckets of tasks, so no task merges them all. Only
sketches cross the shuffle, however many distinct words the corpus holds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import word_tokens


def approx_distinct_words(lines: DataFrame, text: str = "line", rsd: float = 0.005) -> DataFrame:
    """One row: ``distinct_words``, an estimate with relative standard deviation ``rsd``."""
    words = lines.select(F.explode(word_tokens(text)).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def heavy_words(
    lines: DataFrame, text: str = "line", min_share: float = 0.001, max_error: float = 0.00005, buckets: int = 256
) -> DataFrame:
    """Frequent words with estimated shares: ``word``, ``share``.

    Estimates are off by at most ``max_error``. Every word whose share is at least
    ``min_share`` appears, and none below ``min_share - 2 * max_error`` does.
    """
    # A sketch with m counters is off by at most 3.5 / m, and uses three quarters of them.
    tracked = math.ceil(0.75 * 3.5 / max_error)
    most = math.ceil(1 / (min_share - 2 * max_error))
    words = lines.select(F.explode(word_tokens(text)).alias("word"))
    sketches = words.groupBy((F.spark_partition_id() % buckets).alias("bucket")).agg(
        F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch"), F.count("*").alias("n")
    )
    # Grouped, because there is no sketch to estimate from without any word.
    whole = sketches.groupBy(F.lit(0).alias("all")).agg(F.expr("approx_top_k_combine(sketch)").alias("sketch"), F.sum("n").alias("n"))
    found = whole.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {most})")).alias("found"), "n")
    shares = found.select(F.col("found.item").alias("word"), (F.col("found.count") / F.col("n")).alias("share"))
    return shares.where(F.col("share") >= min_share - max_error)
