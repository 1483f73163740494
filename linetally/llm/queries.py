"""The corpus operators applied to the tables of a data folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.language import identify_languages, learn_languages
from linetally.llm.mixing import mix_sources
from linetally.llm.neighbours import nearest_neighbours
from linetally.llm.passage_dedup import remove_repeated_passages
from linetally.llm.pieces import decode_texts, encode_texts
from linetally.llm.quality import judge_quality
from linetally.llm.simhash import near_duplicates
from linetally.llm.suffix_dedup import remove_earlier_strings
from linetally.llm.token_counts import length_histogram
from linetally.llm.toxicity import learn_toxicity, score_toxicity
from linetally.llm.word_merges import decode_words, encode_words
from linetally.sources.lines import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def earlier_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that earlier documents hold."""
    found = remove_earlier_strings(read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to train on, so that no source, language or topic dominates."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, "doc_id", "text", "source", "lang", ["doc_id", "source", "lang"]).select(
        "row.*", "words", "topic", "probability", "off", "kept"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(4, 2))
    model = learn_languages(docs.where("not held_out"), "text", "lang")
    found = identify_languages(docs, "text", ["doc_id", "held_out"], model)
    return found.select("row.*", F.col("language").alias("lang_pred"), "score", "rejected")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on each document's quality, and the measures behind it."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), "text", ["doc_id"])
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"]
    return judged.select("row.doc_id", *measures)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 35-word passages that occur again."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id", "text")
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    found = nearest_neighbours(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def token_lengths(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The corpus's tokens under every context limit."""
    docs = read_table(spark, data_dir, "documents")
    return length_histogram(docs, "text", tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near copies it belongs to."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def encoded_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document as vocabulary pieces, and the text that they spell."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    encoded = encode_texts(read_table(spark, data_dir, "documents"), "text", ["doc_id"], model).select("row.doc_id", "ids")
    return decode_texts(encoded, "ids", ["doc_id", "ids"], model).select("row.*", "text")


def toxic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is and which of its sentences are, learned from the labels of four fifths."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(5, 0))
    labels = read_table(spark, data_dir, "labels").where(~held_out(5, 0))
    model = learn_toxicity(docs, labels, "doc_id", "text", "toxic")
    found = score_toxicity(docs, "text", ["doc_id", "held_out"], model)
    return found.select("row.*", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def merged_words(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The tokens of each document in a word-level vocabulary, and digests of them and of the text they decode to."""
    vocabulary = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    encoded = encode_words(read_table(spark, data_dir, "documents"), "text", ["doc_id"], vocabulary).select("row.doc_id", "ids")
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
    encoded = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"))
    decoded = decode_words(encoded, "ids", ["doc_id", "n_tokens", "ids_sha256"], vocabulary)
    return decoded.select("row.*", F.sha2("text", 256).alias("decoded_sha256"))
