"""Turn raw documents into token ids for training, stage by stage.

Each stage takes the documents that the one before it kept and returns a DataFrame.
``run`` writes each stage's result to the folder named by ``spark.checkpoint.dir`` and
reads it back, so a later stage never computes an earlier one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.mixing import mix_sources
from linetally.llm.passage_dedup import remove_repeated_passages
from linetally.llm.pieces import encode_texts
from linetally.llm.quality import judge_quality
from linetally.llm.queries import tokenizer_file
from linetally.llm.simhash import near_duplicates
from linetally.plans.common import materialise
from linetally.sources.lines import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules vote down."""
    return judge_quality(docs, "text", docs.columns).where("kept").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, keep one row: that of the smallest id. Null ids come last.

    Rows are told apart by a key of their own, so those that share an id or have none count as copies too.
    """
    # Written once: a key computed again could land on another row.
    keyed = materialise(spark, docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row")), "keyed")
    groups = near_duplicates(keyed.select("key", "row.text"), "key", "text").select(F.col("id").alias("key"), "component")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = keyed.select("key", "row.doc_id").join(groups, "key").groupBy("component").agg(F.min(order).alias("first"))
    return keyed.join(first.select("first.key"), "key", "left_semi").select("row.*")


def cut_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once; drop documents of which nothing is left. Other texts stay as they are.

    Near copies are gone by now, so what several documents still share is boilerplate, and no copy of it stays.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole")
    found = remove_repeated_passages(docs.select("doc_id", "text", whole), "doc_id", "text")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.whole.text"))
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return found.where("n_removed = 0 or n_removed < n_words").select(
        *[new.get(c, F.col(f"row.whole.`{c}`")).alias(c) for c in docs.columns]
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that no source, language or topic dominates."""
    return mix_sources(docs, "doc_id", "text", "source", "lang", docs.columns).where("kept").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text by the ids of its pieces."""
    others = [c for c in docs.columns if c != "text"]
    return encode_texts(docs, "text", others, tokenizer_file("piece_bpe_32k.model")).select("row.*", "ids")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("shared passages", cut_shared_passages),
    ("source mix", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(spark, stage(spark, docs, data_dir), "corpus")
    return docs
