"""Word counts over a table of documents (``documents.text``, grouped by ``source``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import words
from linetally.plans.common import materialise
from linetally.sources.lines import read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("source", "text")


def documents_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all documents: word, n."""
    return words.word_count(_documents(spark, data_dir), "text")


def documents_word_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial word counts per source (null source its own group): source, word, n."""
    return words.word_counts_by(_documents(spark, data_dir), ["source"], "text")


def merge_document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals merged from a stored table of per-source partial counts: word, n."""
    partials = materialise(spark, documents_word_counts_by_source(spark, data_dir), "document_word_counts_by_source")
    return words.merge_counts(partials)


def document_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each word sets a document apart from the others: doc_id, word, n, docs, weight."""
    # Dealt out by document, texts move once and whole: their words are counted where they lie.
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").repartition("doc_id")
    # Stored once: both the documents that hold a word and their number come from the same counts.
    counts = materialise(spark, words.word_counts_by(docs, ["doc_id"], "text"), "document_words")
    return words.word_weights(counts, "doc_id")
