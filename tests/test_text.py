"""Word statistics: top-k with ties, heavy hitters, sketches, tokens (made-up lines)."""

from collections import Counter

from conftest import data_dir

from kestrel.operators import text as ops
from kestrel.plans import text as plans
from kestrel.plans.streams import sliding_word_count


def lines(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id long, line string")


def test_top_words_keeps_ties_at_the_cut(spark):
    df = lines(spark, ["a a a b b c c d d e", "f"])
    got = {r["word"]: (r["n"], r["rank"]) for r in ops.top_words(ops.word_count(df), k=2).collect()}
    assert got == {"a": (3, 1), "b": (2, 2), "c": (2, 2), "d": (2, 2)}
    got = {r["word"]: r["rank"] for r in ops.top_words(ops.word_count(df), k=5).collect()}
    assert got == {"a": 1, "b": 2, "c": 2, "d": 2, "e": 5, "f": 5}


def test_tokens_positions_and_copies(spark):
    df = spark.createDataFrame([(1, "Hi, there!"), (1, "Hi, there!"), (2, ""), (3, None), (4, "x")],
                               "line_id long, line string")
    got = sorted(map(tuple, ops.tokenize_lines(df).collect()))
    assert got == [(1, 0, "hi"), (1, 0, "hi"), (1, 1, "there"), (1, 1, "there"), (4, 0, "x")]


def test_heavy_hitters_and_distinct_estimate_against_exact(spark):
    where = data_dir("sf0.01")
    exact = {r["word"]: r["n"] for r in plans.word_count(spark, where).collect()}
    total = sum(exact.values())
    heavy = {r["word"]: r["n"] for r in plans.heavy_hitter_words(spark, where).collect()}
    assert {w for w, n in exact.items() if n >= 0.001 * total} <= set(heavy)
    assert all(exact[w] >= 0.0005 * total and abs(n - exact[w]) <= 0.0005 * total for w, n in heavy.items())
    estimate = plans.approx_distinct_words(spark, where).first()["distinct_words"]
    assert abs(estimate - len(exact)) <= 0.05 * len(exact)


def test_sliding_word_windows_sum_to_three_times_the_count(spark):
    where = data_dir("sf0.001")
    windows = sliding_word_count(spark, where).collect()
    exact = Counter({r["word"]: r["n"] for r in plans.word_count(spark, where).collect()})
    totals = Counter()
    for r in windows:
        totals[r["word"]] += r["n"]
    assert totals == Counter({w: 3 * n for w, n in exact.items()})


def test_words_are_counted_across_lines(spark):
    df = lines(spark, ["Rain, rain--and more RAIN!", "", "It's 7 o'clock; more_or_less.", "no rain\tat 7"])
    counts = {r["word"]: r["n"] for r in ops.word_count(df).collect()}
    assert counts == {"rain": 4, "and": 1, "more": 1, "it": 1, "s": 1, "7": 2, "o": 1, "clock": 1, "more_or_less": 1, "no": 1, "at": 1}


def test_heavy_hitter_share_is_inclusive_and_exact(spark):
    # made-up counts: the total is 3000, so 3 occurrences are exactly 0.1 %
    counts = spark.createDataFrame([("a", 3), ("b", 2), ("c", 2995)], "word string, n long")
    assert sorted(r["word"] for r in ops.heavy_hitters(counts).collect()) == ["a", "c"]
