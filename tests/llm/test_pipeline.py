"""Stages of the corpus pipeline together, on small texts made up for the tests."""

from __future__ import annotations

import numpy as np

from corpus_pipeline import cut_shared_passages, keep_one_of_near_copies


def test_one_row_of_repeated_texts_outlives_the_passage_stage(spark):
    random = np.random.default_rng(8)
    texts = [" ".join(str(n) for n in random.integers(0, 10**6, 60)) for _ in range(5)]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1]), (3, texts[2]), (2, texts[2]), (None, texts[2]), (2, texts[3]), (None, texts[4])]
    schema = "doc_id bigint, text string, n_chars bigint, text_before string"
    docs = spark.createDataFrame([(i, t, len(t), "as it was") for i, t in rows], schema).repartition(3)
    left = cut_shared_passages(spark, keep_one_of_near_copies(spark, docs, ""), "")
    assert left.columns == docs.columns
    assert {r.text_before for r in left.collect()} == {"as it was"}
    found = sorted(((r.doc_id, r.text) for r in left.collect()), key=str)
    assert found == sorted([(1, texts[0]), (None, texts[1]), (2, texts[2]), (2, texts[3]), (None, texts[4])], key=str)
