"""Word-count queries over the corpus folder (``corpus_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally import jobs
from linetally.functions.layouts import word_count_lines
from linetally.operators import phrases, sketches, words
from linetally.plans.common import (
    input_path,
    stored_partials,
    visible,
    with_file_day,
)


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence: file_path, byte_offset, pos, word."""
    return words.tokenize(visible(spark, data_dir, "corpus"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word in the visible corpus: word, n."""
    return words.word_count(visible(spark, data_dir, "corpus"))


def word_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial counts per corpus file, the mergeable summary: file_path, word, n."""
    return words.word_counts_by(visible(spark, data_dir, "corpus"), ["file_path"])


def _lines_with_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_file_day(spark, data_dir, visible(spark, data_dir, "corpus")).withColumnRenamed("batch_day", "day")


def word_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial counts per UTC day on which files were written: day, word, n."""
    return words.word_counts_by(_lines_with_day(spark, data_dir), ["day"])


def merge_word_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Corpus totals merged from stored partial counts, one partition per day: word, n.

    With a ``state_dir``, later calls count only files that were not counted there before.
    """
    partials = stored_partials(
        spark, "word_counts_by_day", _lines_with_day(spark, data_dir),
        lambda lines: words.word_counts_by(lines, ["day"]), "day date, word string, n bigint", ["day"], state_dir,
    )
    return words.merge_counts(partials)


def text_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word count job's text lines: word TAB n."""
    return word_count_lines(word_count(spark, data_dir)).select("line")


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words: distinct_words."""
    return sketches.approx_distinct_words(visible(spark, data_dir, "corpus"))


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words with share >= 0.001, from mergeable sketches: word, share."""
    return sketches.heavy_words(visible(spark, data_dir, "corpus"))


def word_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words that occur together far more often than by chance: first_word, second_word, n, score."""
    return phrases.find_phrases(phrases.word_pair_counts(visible(spark, data_dir, "corpus")))


def word_count_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, num_files: int = 1) -> DataFrame:
    """Count words and write ``word<TAB>n`` text files sorted by word; returns (word, n)."""
    return jobs.count_words(visible(spark, data_dir, "corpus"), output_dir, num_files, [input_path(data_dir, "corpus")])


def in_mapper_word_count_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, num_files: int = 1
) -> DataFrame:
    """Word count through partial counts per file merged by addition; same output as the plain job."""
    inputs = [input_path(data_dir, "corpus")]
    return jobs.count_words(visible(spark, data_dir, "corpus"), output_dir, num_files, inputs, by_file=True)
