"""Each query over the line tables equals its DuckDB statement, on small and odd data."""

import math
import os

import duckdb
import pytest

from linetally.plans import access, corpus, documents, intake, lines, purchases
from linetally.plans.reference import reference_sql

TABLES = ["corpus_lines", "access_log_lines", "purchase_lines", "friend_lines", "input_files", "documents"]

QUERIES = {
    "read_visible_lines": lines.read_visible_lines,
    "tokenize_words": corpus.tokenize_words,
    "word_count": corpus.word_count,
    "word_counts_by_file": corpus.word_counts_by_file,
    "text_word_counts": corpus.text_word_counts,
    "parse_access_log": access.parse_access_log,
    "rejected_log_lines": access.rejected_log_lines,
    "host_mean_bytes": access.host_mean_bytes,
    "host_bytes_state_by_file": access.host_bytes_state_by_file,
    "merge_host_means": access.merge_host_means,
    "parse_sequences": purchases.parse_sequences,
    "neighbour_pairs": purchases.neighbour_pairs,
    "pair_counts": purchases.pair_counts,
    "anchor_totals": purchases.anchor_totals,
    "relative_freq_pairs": purchases.relative_freq_pairs,
    "stripe_counts": purchases.stripe_counts,
    "relative_freq_stripes": purchases.relative_freq_stripes,
    "pairs_to_stripes": purchases.pairs_to_stripes,
    "next_item_suggestions": purchases.next_item_suggestions,
    "next_item_hit_rate": purchases.next_item_hit_rate,
    "host_visits": access.host_visits,
    "host_busiest_hour": access.host_busiest_hour,
    "input_intake": intake.input_intake,
    "documents_word_count": documents.documents_word_count,
    "documents_word_counts_by_source": documents.documents_word_counts_by_source,
}
# Queries that state the same result as another query's statement.
SAME_AS = {
    "merge_word_counts": (corpus.merge_word_counts, "word_count"),
    "word_count_job": (corpus.word_count_job, "word_count"),
    "in_mapper_word_count_job": (corpus.in_mapper_word_count_job, "word_count"),
    "host_mean_bytes_job": (access.host_mean_bytes_job, "host_mean_bytes"),
    "in_mapper_host_mean_bytes_job": (access.in_mapper_host_mean_bytes_job, "host_mean_bytes"),
    "merge_stripes": (purchases.merge_stripes, "stripe_counts"),
    "relative_freq_pairs_job": (purchases.relative_freq_pairs_job, "pair_shares"),
    "clustered_sorted_pairs": (purchases.clustered_sorted_pairs, "pair_shares_ranked"),
    "relative_freq_stripes_job": (purchases.relative_freq_stripes_job, "relative_freq_stripes"),
    "relative_freq_hybrid_job": (purchases.relative_freq_hybrid_job, "pairs_to_stripes"),
    "merge_document_word_counts": (documents.merge_document_word_counts, "documents_word_count"),
}


def norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2:
            return tuple(sorted((k, norm(x)) for k, x in v))
        return tuple(norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.fixture(scope="module")
def con(data_dir):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return c


def test_document_word_weights_equal_reference(spark, data_dir, con):
    got = {(r.doc_id, r.word): tuple(r)[2:] for r in documents.document_word_weights(spark, data_dir).collect()}
    expected = con.execute(reference_sql("document_word_weights")).fetchall()
    assert len(got) == len(expected)
    for doc_id, word, n, docs, weight in expected:
        # The two logarithms may differ in the last bit.
        assert got[doc_id, word] == (n, docs, pytest.approx(weight, rel=1e-12))


def test_word_phrases_equal_reference(spark, data_dir, con):
    got = {(r.first_word, r.second_word): (r.n, r.score) for r in corpus.word_phrases(spark, data_dir).collect()}
    expected = con.execute(reference_sql("word_phrases")).fetchall()
    assert got == {(a, b): (n, pytest.approx(score, rel=1e-9)) for a, b, n, score in expected}


def test_unknown_dataset_is_rejected(spark, data_dir):
    with pytest.raises(ValueError):
        lines.read_visible_lines(spark, data_dir, "mail")


def test_clustered_sorted_pairs_layout(spark, data_dir):
    shares = {(r.u, r.v): r.freq for r in purchases.relative_freq_pairs(spark, data_dir).collect()}
    for num_files in (1, 3):
        got = purchases.clustered_sorted_pairs(spark, data_dir, num_files=num_files).collect()
        assert {(r.u, r.v): r.freq for r in got} == shares
        files = {}
        for r in got:
            files.setdefault(r.file_no, []).append(r)
        assert len({r.u: r.file_no for r in got}) == len({r.u for r in got})
        for rs in files.values():
            rs.sort(key=lambda r: r.pos)
            assert [r.pos for r in rs] == list(range(len(rs)))
            assert [(r.u, r.v) for r in rs] == sorted((r.u, r.v) for r in rs)
    with pytest.raises(ValueError):
        purchases.clustered_sorted_pairs(spark, data_dir, num_files=0)


def test_text_layouts_match_python_rendering(spark, data_dir):
    from tests.test_functions import java_text

    fr = {(r.u, r.v): r.freq for r in purchases.relative_freq_pairs(spark, data_dir).collect()}
    expected = sorted(f"({u}:{v})\t{java_text(f)}" for (u, v), f in fr.items())
    assert sorted(r.line for r in purchases.text_pair_shares(spark, data_dir).collect()) == expected

    def stripe_text(m):
        if not m:
            return " }"
        entries = sorted(m.items(), key=lambda kv: kv[0].encode("utf-8"))
        return "{ " + ", ".join(f"{v}={java_text(x)}" for v, x in entries) + " }"

    st = {r.u: r.stripe for r in purchases.relative_freq_stripes(spark, data_dir).collect()}
    expected = sorted(f"{u}\t{stripe_text(m)}" for u, m in st.items())
    assert sorted(r.line for r in purchases.text_stripes(spark, data_dir).collect()) == expected

    hm = {r.host: r.avg_bytes for r in access.host_mean_bytes(spark, data_dir).collect()}
    expected = sorted(f"{h}\t{java_text(a)}" for h, a in hm.items())
    assert sorted(r.line for r in access.text_host_means(spark, data_dir).collect()) == expected


def test_approximate_words_within_stated_bounds(spark, data_dir):
    exact = {r.word: r.n for r in corpus.word_count(spark, data_dir).collect()}
    est = corpus.approx_distinct_words(spark, data_dir).collect()[0].distinct_words
    assert abs(est - len(exact)) <= 0.02 * len(exact)
    total = sum(exact.values())
    heavy = {r.word: r.share for r in corpus.approx_heavy_words(spark, data_dir).collect()}
    for word, share in heavy.items():
        assert exact[word] / total >= 0.0005
        assert abs(share - exact[word] / total) <= 0.1 * exact[word] / total
    for word, n in exact.items():
        if n / total >= 0.001:
            assert word in heavy
