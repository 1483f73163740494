from linetally.operators import sketches, words
from tests.conftest import lines_df

# A small corpus of six lines.
SAMPLE = [
    "one six three",
    "two three five",
    "two six four six five",
    "three six four",
    "four five five six",
    "four five six",
]


def test_word_count_sample(spark):
    got = {r.word: r.n for r in words.word_count(lines_df(spark, SAMPLE)).collect()}
    assert got == {"five": 5, "four": 4, "one": 1, "six": 6, "three": 3, "two": 2}


def test_word_count_edge_cases(spark):
    df = lines_df(spark, ["The the, the", "", "   ", None, "a b a\u000bb\ta"])
    got = {r.word: r.n for r in words.word_count(df).collect()}
    assert got == {"The": 1, "the,": 1, "the": 1, "a b": 1, "a\u000bb": 1, "a": 1}


def test_tokenize_positions(spark):
    rows = words.tokenize(lines_df(spark, ["  x y\tz "])).orderBy("pos").collect()
    assert [(r.pos, r.word) for r in rows] == [(0, "x"), (1, "y"), (2, "z")]


def test_merge_counts_equals_one_pass(spark):
    df = lines_df(spark, SAMPLE[:3], "c/a.txt").unionByName(lines_df(spark, SAMPLE[3:], "c/b.txt"))
    merged = words.merge_counts(words.word_counts_by(df, ["file_path"]))
    assert sorted(merged.collect()) == sorted(words.word_count(df).collect())


def test_approx_distinct_words_within_two_percent(spark):
    text = [" ".join(f"w{i * 37 + j}" for j in range(37)) for i in range(400)]
    est = sketches.approx_distinct_words(lines_df(spark, text)).collect()[0].distinct_words
    assert abs(est - 400 * 37) <= 0.02 * 400 * 37


def test_heavy_words_bounds(spark):
    # A heavy head and a long tail of made-up words.
    lines = []
    for i in range(2000):
        lines.append("the the and " + " ".join(f"t{(i * 7 + j) % 5000}" for j in range(10)))
    df = lines_df(spark, lines)
    exact = {r.word: r.n for r in words.word_count(df).collect()}
    total = sum(exact.values())
    got = {r.word: r.share for r in sketches.heavy_words(df).collect()}
    for w, n in exact.items():
        share = n / total
        if share >= 0.001:
            assert w in got and abs(got[w] - share) <= 0.1 * share
        if share < 0.0005:
            assert w not in got


def test_heavy_words_of_no_words(spark):
    assert sketches.heavy_words(lines_df(spark, ["", " "])).collect() == []
    assert sketches.heavy_words(lines_df(spark, ["a b a a"])).count() == 2


def test_word_weights_move_each_document_once(spark, tmp_dir, monkeypatch):
    from linetally.plans import documents

    spark.createDataFrame([(1, "a b a"), (2, "b"), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    counted = []
    monkeypatch.setattr(documents, "materialise", lambda _, df, name: counted.append(df) or df)
    got = {(r.doc_id, r.word): (r.n, r.docs) for r in documents.document_word_weights(spark, tmp_dir).collect()}
    assert got == {(1, "a"): (2, 1), (1, "b"): (1, 2), (2, "b"): (1, 2)}
    # Texts are dealt out by document; the words counted from them need no exchange of their own.
    plan = counted[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
