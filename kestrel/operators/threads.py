"""Mail threads: the first mail of every thread, found by following reply links.

Threads are forests of message ids.  The root of every id is found by pointer
jumping: each round, every id whose root is still unknown replaces its ancestor
pointer by that ancestor's own pointer, doubling the distance it covers.  A thread
of depth D needs about log2(D) rounds, each one distributed equi-join; ids whose
path runs into a cycle never reach a root and are reported with null root and depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import work_root


def parents(mails: DataFrame) -> DataFrame:
    """message_id and parent for every distinct id (parent null for thread starters).

    The parent is the smallest reply_to among the id's rows that names another
    existing id; self-references, unknown ids and the text ``null`` do not count.
    """
    ids = mails.select("message_id").distinct()
    links = mails.select("message_id", "reply_to").filter(
        F.col("reply_to").isNotNull() & (F.col("reply_to") != F.col("message_id")))
    known = ids.select(F.col("message_id").alias("reply_to"))
    links = links.join(known, "reply_to", "left_semi")
    best = links.groupBy("message_id").agg(F.min("reply_to").alias("parent"))
    return ids.join(best, "message_id", "left")


def thread_roots(mails: DataFrame) -> DataFrame:
    """message_id, root_id and depth (0 for a root) of every distinct id."""
    spark = mails.sparkSession
    work_root(spark)
    nodes = parents(mails)
    # state: id, up (ancestor pointer), d (distance to it), root/depth once known.
    state = nodes.select(
        F.col("message_id").alias("id"),
        F.col("parent").alias("up"),
        F.when(F.col("parent").isNotNull(), F.lit(1)).alias("d"),
        F.when(F.col("parent").isNull(), F.col("message_id")).alias("root"),
        F.when(F.col("parent").isNull(), F.lit(0)).alias("depth"),
    ).checkpoint()
    # Ids whose root is known are never written again; each round adds its own.
    done, todo = state.filter(F.col("root").isNotNull()), state.filter(F.col("root").isNull())
    open_before = todo.count()
    while open_before:
        anc = done.unionByName(todo).select(F.col("id").alias("a_id"), F.col("up").alias("a_up"), F.col("d").alias("a_d"),
                                            F.col("root").alias("a_root"), F.col("depth").alias("a_depth"))
        step = todo.alias("t").join(anc, F.col("t.up") == F.col("a_id"))
        finished = F.col("a_root").isNotNull()
        moved = step.select(
            F.col("id"),
            F.when(finished, F.lit(None).cast("string")).otherwise(F.col("a_up")).alias("up"),
            F.when(finished, F.lit(None).cast("int")).otherwise(F.col("d") + F.col("a_d")).alias("d"),
            F.when(finished, F.col("a_root")).alias("root"),
            F.when(finished, F.col("d") + F.col("a_depth")).alias("depth"),
        ).checkpoint()
        done = done.unionByName(moved.filter(F.col("root").isNotNull()))
        todo = moved.filter(F.col("root").isNull())
        open_now = todo.count()
        if open_now == open_before:
            break  # the rest lie on or below a cycle
        open_before = open_now
    state = done.unionByName(todo)
    return state.select(F.col("id").alias("message_id"), F.col("root").alias("root_id"),
                        F.col("depth").cast("int").alias("depth"))


def thread_sizes(mails: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """root_id, mails, max_depth, first_sent_at, last_sent_at for every thread."""
    roots = roots if roots is not None else thread_roots(mails)
    span = mails.groupBy("message_id").agg(F.min("sent_at").alias("first"), F.max("sent_at").alias("last"))
    tree = roots.filter(F.col("root_id").isNotNull()).join(span, "message_id")
    return tree.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("mails"),
        F.max("depth").cast("int").alias("max_depth"),
        F.min("first").alias("first_sent_at"),
        F.max("last").alias("last_sent_at"))
