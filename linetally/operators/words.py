"""Word counting: tokenisation, counts and mergeable partial counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import word_tokens


def tokenize(df: DataFrame, text: str = "line", keep: Sequence[str] = ("file_path", "byte_offset")) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``pos`` (0-based) and ``word``.

    Null text and lines of only delimiters give no rows.
    """
    return df.select(*keep, F.posexplode(word_tokens(text)).alias("pos", "word"))


def word_counts_by(df: DataFrame, keys: Sequence[str] = (), text: str = "line") -> DataFrame:
    """Occurrences of each word per group of ``keys``: ``keys``, ``word``, ``n``.

    Counting is pre-aggregated in every task before the shuffle, so a word that
    makes up a tenth of the corpus costs one shuffled row per task.
    """
    words = df.select(*keys, F.explode(word_tokens(text)).alias("word"))
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def word_count(df: DataFrame, text: str = "line") -> DataFrame:
    """Occurrences of each word of ``text``: ``word``, ``n``."""
    return word_counts_by(df, (), text)


def merge_counts(partials: DataFrame, keys: Sequence[str] = ("word",), count: str = "n") -> DataFrame:
    """Add up partial counts sharing ``keys``: ``keys``, ``n``.

    Merging is associative and commutative, so partial counts per file, day or
    split can be stored and combined in any grouping.
    """
    return partials.groupBy(*keys).agg(F.sum(count).cast("bigint").alias("n"))


def word_weights(counts: DataFrame, document: str) -> DataFrame:
    """Weigh each word of a document by its rarity (tf-idf): ``document``, ``word``, ``n``, ``docs``, ``weight``.

    counts: ``document``, ``word``, ``n``, one row per document and distinct word. docs is the number of
    documents that hold the word, and weight is n x ln(all documents / docs). Counts of documents are
    joined back by word; Spark splits the rows of a word that most documents hold.
    """
    held = counts.groupBy("word").agg(F.count("*").alias("docs"))
    total = counts.agg(F.count_distinct(document)).first()[0]
    weight = F.col("n") * F.log(F.lit(total) / F.col("docs"))
    return counts.join(held, "word").select(document, "word", "n", "docs", weight.alias("weight"))
