"""Encoding by merges against the tokenizers library, on texts made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from linetally.llm.word_merges import Vocabulary, decode_words, encode_words

ODD = ["ab", "the", "ing", "a", "aa", "é", "日本", "1", "23", "'s", "!!", "Ab", "<|endoftext|>", "w>", "</w>", "ﬁ", "é", " ", "　", "\n", "\x1c", "\x85", "İ"]


@pytest.fixture(scope="module")
def vocabulary_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_joined_parts_equal_the_whole(vocabulary_file):
    with open(vocabulary_file, encoding="utf-8") as file:
        spec = file.read()
    library, vocabulary, chance = Tokenizer.from_str(spec), Vocabulary(spec, long=8), random.Random(4)
    texts = ["".join(chance.choices(chance.sample(ODD, 5), k=chance.randrange(60))) for _ in range(2000)]
    texts += ["".join(chance.choices("abcdeinthgs", k=chance.randrange(20, 300))) for _ in range(2000)]
    texts += [f"{chr(c)}a{chr(c)} {chr(c)}B, {chr(c)}'s" for c in range(0x21, 0x2000)]
    texts += ["a" * 1001, "ab" * 700, "<|endoftext|>" * 20]
    for text in texts:
        assert vocabulary.encode(text.encode()).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_texts_encode_and_decode_as_in_the_library(spark, vocabulary_file):
    library = Tokenizer.from_file(vocabulary_file)
    texts = [None, "", " \n", "The cat's <|endoftext|> hat", "z" * 50_000, " " * 10**6, "word " * 1000, "The cat's <|endoftext|> hat"]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], "`doc id` bigint, text string, ids string, row string")
    encoded = encode_words(docs, "text", ["doc id", "ids"], vocabulary_file)
    decoded = decode_words(encoded, "ids", ["row", "ids"], vocabulary_file).collect()
    assert len(decoded) == len(texts)
    for r in decoded:
        ids = library.encode(texts[r.row.row["doc id"]] or "", add_special_tokens=False).ids
        assert (r.row.ids, r.text) == (ids, library.decode(ids, skip_special_tokens=False))


def test_decoding_skips_nulls_and_survives_empty_tables(spark, vocabulary_file):
    lists = spark.createDataFrame([([320, None],), ([],), (None,)], "ids array<int>")
    assert [r.text for r in decode_words(lists, "ids", [], vocabulary_file).collect()] == ["a</w>", "", ""]
    docs = spark.createDataFrame([], "text string")
    assert encode_words(docs, "text", [], vocabulary_file).collect() == decode_words(lists.limit(0), "ids", [], vocabulary_file).collect() == []
