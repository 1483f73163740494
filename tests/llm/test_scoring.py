"""Quality, language, toxicity, mixing and token counts on small texts made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linetally.llm.language import identify_languages, learn_languages
from linetally.llm.mixing import BUCKETS, DIMENSIONS, learn_topics, mix_sources, rake
from linetally.llm.neighbours import _deal, hilbert_keys, nearest_neighbours
from linetally.llm.pieces import decode_texts, encode_texts
from linetally.llm.quality import judge_quality
from linetally.llm.token_counts import _encoding, add_token_counts, count_tokens, length_histogram
from linetally.llm.toxicity import learn_toxicity, score_toxicity

ODD = [None, "", " \t\n", "123 !!", "ä", "\x00\x01", "two  spaces ", "▁x▁ y", "日本語 🙂", "line\n\nline\nline\n \n"]
SYLLABLES = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "ung", "ver"], "zz": ["eau", "oi", "que", "ment"]}


def prose(random, language: str, words: int) -> str:
    """Words of a made-up language."""
    return " ".join("".join(random.choice(SYLLABLES[language], random.integers(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    random = np.random.default_rng(3)
    rows = []
    for i in range(300):
        language = "xyz"[i % 3] * 2
        text = prose(random, language, int(random.integers(20, 120))) + "."
        toxic = i % 5 == 0
        # An invented insult marks the texts labelled as toxic.
        rows.append((i, text + (" you blorgface " if toxic else " you friend ") + prose(random, language, 30), language, f"s{i % 2 * i % 4}", int(toxic)))
    rows += [(1000 + i, t, None, None, None) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, toxic int").repartition(4)


def test_quality_measures_match_their_definitions(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in judge_quality(docs, "text", ["doc_id", "source"]).collect():
        text = texts[row.row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = Counter(line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c"))
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_repeat_words == len(again) and row.n_dup_lines == sum(lines.values()) - len(lines)
        assert row.kept == (row.quality >= 0.5 and not row.base_failed)


def test_quality_rejects_junk_and_keeps_prose(spark):
    random = np.random.default_rng(4)
    good = [(i, prose(random, "yy", 60)) for i in range(200)]
    junk = [(1000 + i, prose(random, "yy", 60).replace(" ", "*** ")) for i in range(10)]
    judged = judge_quality(spark.createDataFrame(good + junk, "doc_id bigint, text string"), "text", ["doc_id"])
    assert {r.row.doc_id for r in judged.where("kept").collect()} == {i for i, _ in good}


def test_languages_are_told_apart_on_held_out_texts(docs):
    model = learn_languages(docs.where("doc_id % 4 <> 2"), "text", "lang")
    found = identify_languages(docs, "text", ["doc_id", "lang"], model).collect()
    held = [r for r in found if r.row.lang and r.row.doc_id % 4 == 2]
    assert np.mean([r.language == r.row.lang for r in held]) > 0.95
    unlettered = {r.row.doc_id - 1000 for r in found if r.language == "und"}
    assert unlettered == {0, 1, 2, 3, 5}


def test_toxic_texts_and_sentences_are_found_on_held_out_texts(docs):
    labels = docs.select("doc_id", "toxic")
    model = learn_toxicity(docs, labels.where("doc_id % 4 <> 0"), "doc_id", "text", "toxic")
    found = {r.row.doc_id: r for r in score_toxicity(docs, "text", ["doc_id", "toxic"], model).collect()}
    held = [r for i, r in found.items() if i % 4 == 0 and r.row.toxic is not None]
    assert all((r.score >= 0.5) == bool(r.row.toxic) for r in held)
    assert all("blorgface" in s for r in held for s in r.offending)
    assert found[1000].score == 0 and found[1000].offending == []


def test_mix_moves_shares_towards_even_ones(docs):
    found = mix_sources(docs, "doc_id", "text", "source", "lang", ["doc_id", "source"], evenness=0.0, share=0.5).cache()
    assert found.count() == docs.count()
    assert found.where("probability < 0 or probability > 1").count() == 0
    expected = found.where("words > 0 and row.source is not null").groupBy("row.source").agg(F.sum(F.col("words") * F.col("probability")), F.sum("words"))
    after, before = np.array([(r[1], r[2]) for r in expected.collect()]).T
    assert after.std() / after.mean() < before.std() / before.mean()


def test_topics_are_the_means_of_all_texts_not_of_the_first(spark):
    random = np.random.default_rng(10)
    # Three kinds of texts with 40 words of their own each, as bucket numbers that occur once.
    kinds = random.permutation(BUCKETS)[:120].reshape(3, 40)
    rows = [(sorted(int(BUCKETS + b) for b in random.choice(kinds[i % 3], 12, replace=False)),) for i in range(900)]
    centres = learn_topics(spark.createDataFrame(rows, "grams array<bigint>").repartition(3), topics=3, first_texts=30)
    points = np.zeros((len(rows), BUCKETS))
    for point, (grams,) in zip(points, rows, strict=True):
        point[np.array(grams) - BUCKETS] = 1
    nearest = (points @ centres.T).argmax(axis=1)
    for i, centre in enumerate(centres):
        mean = points[nearest == i].sum(axis=0)
        assert np.allclose(centre, mean / np.linalg.norm(mean), atol=1e-3)


@pytest.mark.parametrize("in_memory", [0, 1000])
def test_raking_fits_every_dimension(spark, in_memory):
    random = np.random.default_rng(9)
    # Languages and topics depend on each other, sources on neither.
    pairs = random.integers(1, 10, (4, 6)) ** 3
    rows = [(f"s{s}", f"l{k}", t, int(1000 * (s + 1) * pairs[k, t])) for s in range(3) for k in range(4) for t in range(6)]
    cells = spark.createDataFrame(rows, "source string, language string, topic bigint, words bigint")
    fitted = rake(cells, 0.7, 0.3, in_memory=in_memory).toPandas()
    for name in DIMENSIONS:
        sums = fitted.groupby(name)[["words", "weight"]].sum()
        wanted = sums.words**0.7 / (sums.words**0.7).sum() * 0.3 * fitted.words.sum()
        assert (abs(sums.weight / wanted - 1) <= 0.0101).all()


def test_raking_tells_what_remains_where_words_are_missing(spark):
    # Equal shares of nearly all words can't be had from unequal sources.
    rows = [(f"s{s}", f"l{k}", t, 1000 * (s + 1) * (k + t + 1)) for s in range(3) for k in range(2) for t in range(2)]
    cells = spark.createDataFrame(rows, "source string, language string, topic bigint, words bigint")
    short = rake(cells, 0.0, 0.9).toPandas()
    held = short.groupby("source").weight.sum() / (0.3 * short.words.sum()) - 1
    assert held.min() < -0.1
    assert all(abs(r.off["source"] - held[r.source]) < 1e-6 for r in short.itertuples())


@pytest.mark.parametrize("in_memory", [0, 1000])
def test_raking_fits_given_shares(spark, in_memory):
    rows = [(s, f"l{k}", t, 1000 * (k + t + 1)) for s in ("a", "b", None) for k in range(3) for t in range(2)]
    cells = spark.createDataFrame(rows, "source string, language string, topic bigint, words bigint")
    targets = {"source": {"a": 0.5, None: 0.2}, "topic": {1: 0.4, 0: 0.6}}
    fitted = rake(cells, 1.0, 0.3, in_memory=in_memory, targets=targets).toPandas()
    shares = {name: fitted.groupby(name, dropna=False).weight.sum() / fitted.weight.sum() for name in DIMENSIONS}
    assert shares["source"].tolist() == pytest.approx([0.5, 0.3, 0.2], rel=0.01)
    assert shares["topic"].tolist() == pytest.approx([0.6, 0.4], rel=0.01)
    assert shares["language"].tolist() == pytest.approx([3 / 15, 5 / 15, 7 / 15], rel=0.01)


def test_mix_weighs_given_tokens(spark):
    # Texts of one word each, so of one topic; those in Japanese have three times the tokens.
    rows = [(i, "日本語", "ja" if i % 2 else "en", 30 if i % 2 else 10) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, `n tokens` int")
    targets = {name: {"ja": 0.3} for name in ("source", "language")}
    found = mix_sources(docs, "doc_id", "text", "lang", "lang", [], share=0.25, targets=targets, tokens_column="n tokens")
    chances = {r.words: r.probability for r in found.select("words", "probability").distinct().collect()}
    assert chances == {30: pytest.approx(0.1, rel=0.01), 10: pytest.approx(0.7, rel=0.01)}


def test_rows_without_ids_are_drawn_by_text(spark):
    docs = spark.createDataFrame([(None, f"text {i // 2}", "s", "l") for i in range(200)], "id bigint, text string, source string, lang string")
    kept = mix_sources(docs, "id", "text", "source", "lang", ["text"], share=0.5).where("kept").groupBy("row.text").count().collect()
    assert 20 < len(kept) < 80 and {r["count"] for r in kept} == {2}


def test_token_histogram_sums(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    lengths = [r.n_tokens for r in add_token_counts(docs, "text", [], ranks).collect()]
    rows = length_histogram(docs, "text", ranks).collect()
    assert sum(r.documents for r in rows) == len(lengths)
    for r in rows:
        assert r.documents_up_to == sum(n <= r.n_tokens for n in lengths)
        assert r.tokens_up_to == sum(n for n in lengths if n <= r.n_tokens)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)


def test_pieces_spell_the_text_again(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(docs, "text", ["doc_id", "text"], model).select("row.*", "ids")
    for r in decode_texts(encoded, "ids", ["text"], model).collect():
        assert r.text == (r.row.text or "")


def test_decoding_passes_over_nulls_and_takes_any_columns(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = encode_texts(spark.createDataFrame([("two words",)], "t string"), "t", [], model).first().ids
    rows = [(1, [None, *ids, None]), (2, None), (3, [])]
    encoded = spark.createDataFrame(rows, "`an id` int, `the ids` array<int>")
    found = decode_texts(encoded, "the ids", ["an id"], model).collect()
    assert {r.row["an id"]: r.text for r in found} == {1: "two words", 2: "", 3: ""}
    assert sorted(r.text for r in decode_texts(encoded, "the ids", [], model).collect()) == ["", "", "two words"]


def test_queries_of_a_block_are_split(spark):
    vectors = spark.range(1000).select("id", F.array(F.col("id").cast("double")).alias("vector"), (F.col("id") % 2).alias("block"))
    blocks, asked = _deal(vectors, vectors, 8, 400)
    assert asked.count() == 1000 and asked.groupBy("block", "chunk").count().agg(F.max("count")).first()[0] < 100
    assert {r["count"] for r in blocks.groupBy("block", "chunk").count().collect()} == {500}


@pytest.mark.parametrize("query_bytes", [64 << 20, 200])
def test_neighbours_match_brute_force(spark, query_bytes):
    random = np.random.default_rng(6)
    points = random.normal(size=(400, 8)).round(2)
    points[100:160] = points[7]  # copies tie
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4), (904, [1.0]), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows, "id bigint, vector array<double>")
    found: dict[int, list[int]] = {}
    for r in nearest_neighbours(vectors, "id", "vector", F.col("id") % 20 == 0, k=5, query_bytes=query_bytes).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.id)
    assert sorted(found) == list(range(0, 400, 20))
    for q, ids in found.items():
        score = (points * points[q]).sum(axis=1)
        assert ids == [i for i in np.lexsort((np.arange(400), -score)) if i != q][:5]


def test_neighbours_over_many_blocks_are_repeatable(spark):
    random = np.random.default_rng(7)
    points = random.normal(size=(30, 16))[random.integers(0, 30, 4000)] + random.normal(size=(4000, 16)) / 4
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id bigint, vector array<double>")
    first, again = (
        sorted(map(tuple, nearest_neighbours(v, "id", "vector", F.col("id") % 20 == 0, k=10, block=200).collect()))
        for v in (vectors, vectors.repartition(7))
    )
    assert first == again
    found = {(q, i) for q, _, i, _ in first}
    true = {(q, i) for q in range(0, 4000, 20) for i in np.argsort(-(points @ points[q]), kind="stable")[:11] if i != q}
    assert len(found & true) / (200 * 10) >= 0.9


def test_long_white_space_is_counted():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = _encoding(file.read())
    for space in (" ", "\n", " \u3000", "\t \xa0"):
        for text in (f"a{space * 3000}b", f"a{space * 3000}'s", space * 3000, f"{space * 1500}a{space * 800}\x1c", f"a {space * 2000} b{space * 1200}"):
            assert count_tokens(encoding, text) == len(encoding.encode_ordinary(text))
    assert count_tokens(encoding, "a" + " " * 2_000_000 + "b") == 2_000_001


def test_hilbert_neighbours_are_adjacent():
    cells = np.stack(np.meshgrid(range(8), range(8), range(8)), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert judge_quality(none, "text", ["doc_id"]).count() == 0
    assert identify_languages(docs, "text", ["doc_id"], learn_languages(none, "text", "lang")).where("language <> 'und'").count() == 0
    assert score_toxicity(docs, "text", [], learn_toxicity(docs, none, "doc_id", "text", "toxic")).where("score >= 0.5").count() == 0
    assert mix_sources(none, "doc_id", "text", "source", "lang", ["doc_id"]).count() == 0
    assert nearest_neighbours(spark.createDataFrame([], "id bigint, v array<float>"), "id", "v", F.lit(True)).count() == 0
