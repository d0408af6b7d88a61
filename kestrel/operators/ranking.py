"""Ranks of the people in a reply graph.

A reply is a vote for the author it answers, and votes of well-ranked people weigh more.
The ranks solve

    rank(a) = (1 - d) / N + d * (votes for a + waiting / N),

where everybody divides their rank among those they replied to and ``waiting`` is the rank
of the people who never reply.  They are found by putting ranks into the right side until
nothing moves.  If no rank moves by more than e * (1 - d) / N, every rank is within the
share e of the solution: what is missing solves the same equation with the moves in place
of (1 - d) / N, and is therefore at most e times the ranks themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import work_root


def _node(address: Column) -> Column:
    """A key for every address, null being one as well."""
    return F.coalesce(F.concat(F.lit("="), address), F.lit(""))


def reply_rank(graph: DataFrame, damping: float = 0.85, error: float = 5e-4, steps: int = 4) -> DataFrame:
    """address, rank of everybody in a table of ``replier, author, n``.

    Ranks add up to 1.  Each is within the share ``error`` of the exact solution.
    ``steps`` rounds run as one job, which ends in the checkpoint folder."""
    work_root(graph.sparkSession)
    edges = graph.select(_node(F.col("replier")).alias("node"), _node(F.col("author")).alias("author"), "n")
    sent = edges.groupBy("node").agg(F.sum("n").alias("sent"))
    votes = edges.join(sent, "node").select("node", "author", (F.col("n") / F.col("sent")).alias("share")).checkpoint()
    people = votes.select("node").union(votes.select("author")).distinct()
    people = people.join(votes.select("node").distinct().withColumn("replies", F.lit(True)), "node", "left").fillna(False)
    count = people.count()
    if not count:
        return graph.select(F.col("author").alias("address"), F.lit(0.0).alias("rank"))
    rest = (1 - damping) / count
    ranks = people.select("node", "replies", F.lit(1 / count).alias("rank"), F.lit(0.0).alias("moved")).checkpoint()
    while True:
        for _ in range(steps):
            waiting = F.broadcast(ranks.agg(F.sum(F.when(~F.col("replies"), F.col("rank")).otherwise(0.0)).alias("waiting")))  # one row
            got = (votes.join(ranks, "node").groupBy("author").agg(F.sum(F.col("rank") * F.col("share")).alias("got"))
                   .withColumnRenamed("author", "node"))
            new = rest + damping * (F.coalesce("got", F.lit(0.0)) + F.col("waiting") / count)
            ranks = (ranks.join(got, "node", "left").join(waiting, how="cross")
                     .select("node", "replies", new.alias("rank"), F.abs(new - F.col("rank")).alias("moved")))
        ranks = ranks.checkpoint()
        if ranks.agg(F.max("moved")).first()[0] <= error * rest:
            return ranks.select(F.when(F.col("node") != "", F.substring("node", 2, 2 ** 31 - 1)).alias("address"), "rank")
