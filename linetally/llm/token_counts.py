"""How many tokens a corpus holds under every context limit, from one exact histogram."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.llm.frames import map_texts
from linetally.plans.common import materialise

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as the pattern knows it, in runs too long for it.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

#: Lengths summed together before the sums run on.
STRIDE = 1024


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def count_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """The number of tokens of a text. A long run of white space is one piece, but for a last character before a word."""
    count, at = 0, 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        count += len(encoding.encode_ordinary(text[at : run.start()])) + len(encoding._encode_single_piece(text[run.start() : end].encode()))
        at = end
    return count + len(encoding.encode_ordinary(text[at:]))


def add_token_counts(docs: DataFrame, text_column: str, columns: list[str], rank_file: str) -> DataFrame:
    """``row`` (a struct of ``columns``) and ``n_tokens``; null and empty texts have none."""
    with open(rank_file, "rb") as file:
        ranks = file.read()

    def count(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        encoding, whole = _encoding(ranks), data.tobytes()
        return {"n_tokens": np.array([count_tokens(encoding, whole[a:b].decode()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], np.int64)}

    return map_texts(docs, text_column, columns, count, "n_tokens bigint")


def length_histogram(docs: DataFrame, text_column: str, rank_file: str) -> DataFrame:
    """One row for each encoded length that occurs, with what a context of that length holds.

    Returns ``n_tokens``, ``documents`` of that length, ``documents_up_to`` and ``tokens_up_to`` it,
    ``quantile`` (the share of documents up to it) and ``truncated_tokens``: the tokens of the
    whole corpus if every document is cut to that length. Between two lengths L1 < L2 that
    occur, the truncated total grows by the number of longer documents for each token.

    Null and empty texts count as documents of no tokens. An empty table gives an empty result.
    """
    lengths = add_token_counts(docs, text_column, [], rank_file).groupBy("n_tokens").agg(F.count("*").alias("documents"))
    # Written once, so that no text is encoded twice.
    lengths = materialise(docs.sparkSession, lengths, "lengths")
    lengths = lengths.withColumn("stride", F.floor(F.col("n_tokens") / STRIDE))
    # Sums run within strides; a stride starts from the total of those before it.
    before = Window.orderBy("stride").rowsBetween(Window.unboundedPreceding, -1)
    strides = lengths.groupBy("stride").agg(F.sum("documents").alias("d"), F.sum(F.col("documents") * F.col("n_tokens")).alias("t"))
    strides = strides.select(
        "stride",
        F.coalesce(F.sum("d").over(before), F.lit(0)).alias("documents_before"),
        F.coalesce(F.sum("t").over(before), F.lit(0)).alias("tokens_before"),
        F.sum("d").over(Window.orderBy("stride").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("all"),
    )
    within = Window.partitionBy("stride").orderBy("n_tokens")
    summed = lengths.join(strides, "stride").withColumns({
        "documents_up_to": F.col("documents_before") + F.sum("documents").over(within),
        "tokens_up_to": F.col("tokens_before") + F.sum(F.col("documents") * F.col("n_tokens")).over(within),
    })
    longer = F.col("all") - F.col("documents_up_to")
    return summed.select(
        "n_tokens",
        "documents",
        "documents_up_to",
        "tokens_up_to",
        (F.col("documents_up_to") / F.col("all")).alias("quantile"),
        (F.col("tokens_up_to") + longer * F.col("n_tokens")).alias("truncated_tokens"),
    )
