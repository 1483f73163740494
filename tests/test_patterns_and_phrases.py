import random
from itertools import combinations

from linetally.operators.patterns import frequent_patterns
from linetally.operators.phrases import find_phrases, word_pair_counts
from tests.conftest import lines_df


def patterns(spark, histories, percent):
    found = frequent_patterns(spark.createDataFrame([(h,) for h in histories], "items array<string>"), percent)
    return {tuple(r.pattern): (r.length, r.histories, r.confidence) for r in found.collect()}


def test_patterns_match_every_subsequence(spark):
    draw = random.Random(5)
    histories = [[draw.choice("AAABCDé") for _ in range(draw.randrange(9))] for _ in range(150)] + [["", "A"]] * 12
    held = {}
    for h in histories:
        for found in {c for n in range(1, len(h) + 1) for c in combinations(h, n)}:
            held[found] = held.get(found, 0) + 1
    total = sum(map(bool, histories))
    expected = {p: (len(p), n, n / held.get(p[:-1], total)) for p, n in held.items() if 100 * n >= 7 * total}
    assert patterns(spark, histories, 7) == expected
    assert ("", "A") in expected


def test_patterns_at_the_very_threshold_are_kept(spark):
    # 7 of 100 is a fraction that floating-point numbers can't hold exactly.
    assert patterns(spark, [["A"]] * 93 + [["B"]] * 7, 7) == {("A",): (1, 93, 0.93), ("B",): (1, 7, 0.07)}
    assert patterns(spark, [["A"]] * 94 + [["B"]] * 6, 7) == {("A",): (1, 94, 0.94)}


def test_no_histories_give_no_patterns(spark):
    assert patterns(spark, [[], None], 1) == {}


def test_pairs_of_words_stay_on_their_line(spark):
    counts = word_pair_counts(lines_df(spark, ["a b  a b", "b", "", None, " a\tb "]))
    assert {(r.first_word, r.second_word): r.n for r in counts.collect()} == {("a", "b"): 3, ("b", "a"): 1}


def test_phrases_attract_each_other(spark):
    draw = random.Random(3)
    rows = [" ".join(draw.choice("abcdefgh") for _ in range(20)) for _ in range(60)] + ["new york"] * 6 + ["rare pair"] * 4
    found = {(r.first_word, r.second_word) for r in find_phrases(word_pair_counts(lines_df(spark, rows))).collect()}
    assert ("new", "york") in found and ("rare", "pair") not in found
    assert find_phrases(word_pair_counts(lines_df(spark, ["x"]))).count() == 0
