"""URL filters, centroid clustering and periodic runs on small rows, against brute force."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import clustering, repeats, urlfilter

RULES = [("org", "/", "allow"), ("shop.org", "/b", "block"), ("com", "/x/", "block"), ("good.com", "/x/", "allow")]


def verdicts(spark, pages, links=None):
    frame = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    links = urlfilter.page_links(frame) if links is None else spark.createDataFrame(links, "url string, alias string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urlfilter.judge(frame, rules, links).collect()}


def test_the_longest_rule_of_a_host_and_its_parents_decides(spark):
    got = verdicts(spark, [(1, "http://A.Shop.ORG/bag?q=/x/", None), (2, "http://shop.org/a", ""), (3, "http://shop.org", ""), (4, "ftp://workshop.org/b", ""),
                           (5, None, None), (6, "shop.org/b", ""), (7, "http://bad.com/x/1#f", ""), (8, "http://bad.com/X/1", ""), (9, "http://my.good.com/x/", "")])
    assert got == {1: ("a.shop.org", "/bag", "shop.org/b", "block"), 2: ("shop.org", "/a", "org/", "allow"), 3: ("shop.org", "", None, "allow"),
                   4: ("workshop.org", "/b", "org/", "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
                   7: ("bad.com", "/x/1", "com/x/", "block"), 8: ("bad.com", "/X/1", None, "allow"), 9: ("my.good.com", "/x/", "good.com/x/", "allow")}


def test_aliases_share_a_block_unless_one_is_allowed(spark):
    # Made-up pages: 1 to 4 lead to one blocked address, 5 and 6 to a blocked and an allowed one.
    pages = [(1, "http://one.net/a", '<link rel="canonical" href="https://www.bad.com/x/9.html">'), (2, "http://two.net/", "<META http-equiv='refresh' content='0; url=//one.net/a'>"),
             (3, "https://m.two.net/?utm_source=feed#top", ""), (4, "http://bad.com/x/9", ""), (5, "http://five.net/", "<link href=http://bad.com/x/5 rel=canonical>"),
             (6, "http://six.org/6", "<link rel=canonical href='http://five.net'>"), (7, "http://one.net/b", "<link rel=stylesheet href=http://bad.com/x/9>")]
    assert {i: v[3] for i, v in verdicts(spark, pages).items()} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow"}
    assert urlfilter.judge(spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], "host string, path string, verdict string"),
                           spark.createDataFrame([], "url string, alias string")).count() == 0


def plain_clusters(vectors, centroids, rounds):
    for turn in range(rounds + 1):
        distances = ((vectors[:, None, :] - centroids[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([vectors[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else old for c, old in enumerate(centroids)])
    return nearest, distances.min(axis=1), centroids


@pytest.mark.parametrize("spread", [0, 3, 1000])
def test_clusters_equal_those_of_full_scans(spark, spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (600, 4)) + 40 * rng.integers(0, 6, (600, 1))
    first = np.concatenate([vectors[:6], vectors[:1], [[10 ** 6] * 4]])  # one twice, and one that stays empty
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None)], "id long, vector array<long>")
    found, centroids, scans = clustering.cluster(frame, first, rounds=6)
    nearest, distances, want = plain_clusters(vectors, first, 6)
    assert sorted((r.id, r.cluster, r.distance) for r in found.collect()) == list(zip(range(600), nearest.tolist(), distances.tolist(), strict=True))
    assert (centroids == want).all()
    assert scans[0] == 600 and scans[-1] < 300  # most vectors keep their gap


def test_only_whole_finite_vectors_are_clustered(spark):
    rows = [(1, [0.5, -0.001]), (2, [0.5]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [])]
    frame = spark.createDataFrame(rows, "id long, v array<double>").select("id", clustering.whole_vector(F.col("v"), 256, 2).alias("vector"))
    assert {r.id: r.vector for r in frame.collect()} == {1: [128, -1], **dict.fromkeys(range(2, 8))}
    assert clustering.cluster(frame.limit(0), np.zeros((1, 2)), 2)[0].count() == 0
    with pytest.raises(Exception, match="components must be below"):
        spark.createDataFrame([(1, [1e300, 0.0])], "id long, v array<double>").select(clustering.whole_vector(F.col("v"), 256, 2)).collect()


def plain_runs(words):
    """Every maximal stretch with equal words at each distance, kept at its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for same, group in groupby(range(len(words) - period), lambda i, q=period: words[i] == words[i + q]):
            start, length = next(group), 1 + sum(1 for _ in group)
            if same and length + period >= max(6, 4 * period):
                found.setdefault((start, start + length + period), period)
    return sorted(((s, e, q) for (s, e), q in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    rng = random.Random(7)
    for _ in range(3000):
        words: list[int] = []
        for _ in range(rng.randint(0, 8)):
            unit = [rng.randrange(3) for _ in range(rng.randint(1, 6))]
            words += rng.choice([unit * rng.randint(1, 7), words[-rng.randint(1, 9):] * rng.randint(1, 5), unit[:1]])
        assert repeats.find_runs(words) == plain_runs(words), words


def test_long_periodic_texts_take_no_square_time():
    a, b = [0], [0, 1]
    while len(b) < 100_000:
        a, b = b, b + a
    assert repeats.find_runs([0] * 100_000) == [(0, 100_000, 1)]
    assert repeats.find_runs(b) == []  # a Fibonacci word never repeats anything four times
    parts = [(k * 30_001, k * 30_001 + 30_000, 1) for k in range(4)]
    assert repeats.find_runs(([0] * 30_000 + [1]) * 4) == [parts[0], (0, 120_004, 30_001), *parts[1:]]


def test_texts_keep_one_period_of_each_run(spark):
    texts = [None, "", " \t\n", "a b", "x " + "a b " * 5 + "y", "A a A a A a", "ha ha ha ha", "no\n" * 7 + "end", "é é é é é é é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: tuple(r.f) for r in docs.select("doc_id", repeats.periodic_runs(F.col("text")).alias("f")).collect()}
    assert got[0] == got[1] == got[2] == ([], [], [], "") and got[3] == ([], [], [], "a b")
    assert got[4] == ([1], [10], [2], "x a b y") and got[5] == ([], [], [], "A a A a A a")
    assert got[6][3] == "ha ha ha ha" and got[7] == ([0], [7], [1], "no end") and got[8] == ([0], [7], [1], "é")
