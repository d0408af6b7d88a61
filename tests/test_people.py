"""Ranks, response times and running totals against direct computations (mails are made up)."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators.mail import newcomer_retention
from kestrel.operators.ranking import reply_rank
from kestrel.operators.responses import thread_response_times
from kestrel.operators.scan import running
from kestrel.operators.terms import monthly_key_terms
from kestrel.schemas import MAIL


@pytest.mark.parametrize("edges", [
    [("a", "b", 3), ("b", "a", 1), ("c", "a", 2), ("c", "c", 1), (None, "a", 1), ("a", None, 5), ("", "d", 1)],  # d never replies
    [(f"p{i}", f"p{i + 1}", 1) for i in range(40)],
    [("x", "x", 7)],
])
def test_ranks_solve_the_equation(spark, edges):
    people = sorted({p for a, b, _ in edges for p in (a, b)}, key=str)
    at, n = {p: i for i, p in enumerate(people)}, len(people)
    votes = np.zeros((n, n))
    for replier, author, count in edges:
        votes[at[author], at[replier]] += count
    sent = votes.sum(axis=0)
    votes = np.where(sent > 0, votes / np.maximum(sent, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * votes, np.full(n, 0.15 / n))
    graph = spark.createDataFrame(edges, "replier string, author string, n long")
    for factor in (1, 10):
        got = {r.address: r["rank"] for r in reply_rank(graph.withColumn("n", F.col("n") * factor)).collect()}
        assert set(got) == set(people) and sum(got.values()) == pytest.approx(1)
        assert all(got[p] == pytest.approx(want[at[p]], rel=1e-3) for p in people)
    assert reply_rank(graph.limit(0)).count() == 0


def plain_times(mails, bots):
    address = lambda s: None if s is None else s.rpartition("<")[2].rpartition(">")[0] if "<" in s else ""
    mails = [m for m in mails if address(m[2]) not in bots]
    time = lambda m: datetime.strptime(m[1], "%Y-%m-%d-%H:%M:%S")
    months = defaultdict(lambda: [0, []])
    for m in set(mails):
        if m[5] in (None, "", "null"):
            found = [time(r) for r in mails if r[5] == m[0] and address(r[2]) != address(m[2]) and time(r) >= time(m)]
            months[m[1][:7]][0] += 1
            if found:
                months[m[1][:7]][1].append(int((min(found) - time(m)).total_seconds() // 60))
    return {month: (n, len(waits), sorted(waits)[(len(waits) - 1) // 2] if waits else None) for month, (n, waits) in months.items()}


def test_response_times_equal_brute_force_with_ties_and_copies(spark):
    rng = random.Random(9)
    people = ["A <a@x>", "Other <a@x>", "B <b@x>", "c@x", None, "Bot <bot@x>"]
    for _ in range(3):
        mails = []
        for i in range(500):  # a few ids hold most mails, and are used again and again
            sent = datetime(2024, 1, 1) + timedelta(minutes=rng.randrange(90 * 24 * 60) if rng.random() < 0.5 else rng.randrange(60), seconds=rng.choice([0, 59]))
            parent = rng.choice([None, "", "null", "m0", "m1", f"m{i}", f"m{rng.randrange(40)}", "gone"])
            mails.append((f"m{rng.choice([0, 1, i % 40])}", sent.strftime("%Y-%m-%d-%H:%M:%S"), rng.choice(people), rng.choice(["s", None]), "b", parent))
        mails += rng.choices(mails, k=60)
        found = thread_response_times(spark.createDataFrame(mails, MAIL), bots=["bot@x"]).collect()
        assert {r.month: tuple(r)[1:] for r in found} == plain_times(mails, {"bot@x"})
    assert thread_response_times(spark.createDataFrame([], MAIL)).count() == 0
    with pytest.raises(Exception, match="invalid sent_at"):
        thread_response_times(spark.createDataFrame([("m", "2024-02-30-00:00:00", "Bot <bot@x>", "", "", None)], MAIL), bots=["bot@x"]).collect()


def test_running_totals_cross_ranges(spark):
    rng = random.Random(2)
    rows = [(rng.choice("aaaab"), i, rng.choice([None, rng.randrange(100)])) for i in range(700)]
    got = running(spark.createDataFrame(rows, "g string, i int, v int"), ["g"], ["i"],
                  {"total": ("sum", F.col("v")), "least": ("min", F.col("v")), "most": ("max", F.col("v"))}, parts=9).collect()
    seen = defaultdict(list)
    want = Counter()
    for g, i, v in rows:
        known = seen[g]
        want[g, i, v, sum(known) if known else None, min(known, default=None), max(known, default=None)] += 1
        if v is not None:
            known.append(v)
    assert Counter(tuple(r) for r in got) == want


def mail(month, sender, body=""):
    return ("m", f"{month}-05-10:00:00", sender, "s", body, None)


def test_newcomers_are_followed_over_the_turn_of_the_year(spark):
    mails = [mail("2024-11", "A <a@x>"), mail("2024-11", "A <a@x>"), mail("2025-01", "Other <a@x>"), mail("2024-11", None), mail("2024-12", None),
             mail("2024-12", "no address"), mail("2025-12", "<b@x>"), mail("2024-10", "Bot <bot@x>")]
    for rows in (mails, mails * 2):
        found = newcomer_retention(spark.createDataFrame(rows, MAIL), bots=["bot@x"]).collect()
        assert sorted(tuple(r) for r in found) == [("2024-11", 0, 2, 2), ("2024-11", 1, 2, 1), ("2024-11", 2, 2, 1), ("2024-12", 0, 1, 1), ("2025-12", 0, 1, 1)]
    assert newcomer_retention(spark.createDataFrame([], MAIL)).count() == 0


def test_key_terms_set_a_month_apart(spark):
    mails = [mail("2024-01", "<a@x>", "Join the JOIN, join"), mail("2024-01", "<a@x>", "join the b"), mail("2024-01", None, None), mail("2024-01", "<a@x>"),
             mail("2024-02", "<a@x>", "the a"), mail("2024-02", "<a@x>", "the z"), mail("2024-02", "Bot <bot@x>", "join bot")]
    found = monthly_key_terms(spark.createDataFrame(mails, MAIL), k=2, bots=["bot@x"]).collect()
    # Four of six mails are of January, so 4/3 of the two mails with "join" are expected there.
    score = lambda m, e: m * math.log(m / e) - m + e
    want = [("2024-01", 1, "join", 2, score(2, 4 / 3)), ("2024-01", 2, "b", 1, score(1, 2 / 3)),
            ("2024-02", 1, "a", 1, score(1, 1 / 3)), ("2024-02", 2, "z", 1, score(1, 1 / 3))]
    assert [tuple(r)[:4] for r in sorted(found)] == [w[:4] for w in want]
    assert [r.score for r in sorted(found)] == pytest.approx([w[4] for w in want])
    assert monthly_key_terms(spark.createDataFrame([], MAIL)).count() == 0
    with pytest.raises(Exception, match="invalid sent_at"):
        monthly_key_terms(spark.createDataFrame([("m", "2024-13-01-00:00:00", "Bot <bot@x>", "", "", None)], MAIL), bots=["bot@x"]).collect()
