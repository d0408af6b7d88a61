"""Mixing sources to target weights by hash-threshold histograms.

Every source gets a budget of words.  A source takes whole copies of all its documents as
long as the budget lasts, and one more copy of those documents whose hash lies below a
threshold, plus the one that best completes the budget.  The threshold comes from histograms: sizes are summed by source and hash
bucket, the running total finds the bucket in which the budget ends, and only that bucket
is divided further.  Nothing is sorted, a larger budget always keeps what a smaller one
took, and the same documents give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.common import stored

LEVEL_BITS = 10
LEVELS = 6  # 60 bits of the hash; documents that share them are taken together


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float], most: float = 3.0) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size``, one row per source.

    Sources in code-point order, null last, get the weights in turn and share the total
    size by weight.  No target exceeds ``most`` times its source's size; what is over is
    shared among the others by weight.  This is solved at once: in order of size per
    weight, the capped sources are those whose cap lies below their share of what the
    earlier ones left."""
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    capped = sizes.withColumn("weight", turn).withColumn("cap", most * F.col("source_size"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    # Only what lies before a source in this order is capped when it is the first open one.
    so_far, all_rows = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("cap").over(so_far), F.lit(0.0))) / (
        F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(so_far), F.lit(0.0)))
    shared = capped.withColumns({"level": left, "place": F.row_number().over(by_cap)})
    level = F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct("place", "level"))).over(all_rows)["level"]
    return shared.select("source", "source_size",
                         F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"))


def _hash(key: Column) -> Column:
    return F.xxhash64(F.lit("mix"), key)


def _prefix(level: int, hashed: Column) -> Column:
    """The first ``level`` times LEVEL_BITS bits of a hash."""
    return F.shiftrightunsigned(hashed, 64 - LEVEL_BITS * level) if level else F.lit(0).cast("long")


@dataclass(frozen=True)
class Mix:
    """What to take: per source (``of``) the size, target, number of ``whole`` copies and the
    hash prefix ``below`` which documents get one more, and the ids that complete budgets."""

    sources: DataFrame
    last: DataFrame
    level: int

    def taken(self, docs: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
        """``row, source_size, target, copies``: how often the mix takes each row of ``docs``.

        The row is a struct, so its columns may have any names."""
        rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"))
        extra = _prefix(self.level, _hash(F.col("id"))) < F.col("below")
        last = self.last.select(F.col("of").alias("last_of"), "last")
        found = (rows.join(self.sources, F.col("source").eqNullSafe(F.col("of")))
                 .join(last, (F.col("id") == F.col("last")) & F.col("source").eqNullSafe(F.col("last_of")), "left"))
        return found.select("row", "source_size", "target", (F.col("whole") + (F.coalesce(extra, F.lit(False)) | F.col("last").isNotNull()).cast("long")).alias("copies"))

    def copies(self, docs: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
        """The rows with ``source_size``, ``target`` and ``copies``."""
        return self.taken(docs, id_col, source_col).select("row.*", "source_size", "target", "copies")


def sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``id_col, source_col, size``: the number of words of every document."""
    return stored(docs.select(id_col, source_col, word_count(F.col(text_col)).alias("size")), "mix-sizes")


def plan(sized: DataFrame, weights: Sequence[float], id_col: str = "doc_id", source_col: str = "source", most: int = 3) -> Mix:
    """Find out how often to take each document of a table with ``size``: from 0 to
    ``most`` times.

    A source's taken words come as close to its target as one more whole document can
    bring them.  A null source is a source of its own; rows that repeat an id are taken
    together; sources without any word are not taken."""
    rows = sized.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), "size")
    goal = stored(targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
                  .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
                  .withColumnRenamed("source", "of"), "mix-targets")
    # The bucket in which each source's budget ends, refined level by level: ``rest`` is what
    # is left of the budget for the documents whose hash starts with ``prefix``.
    edge = goal.select("of", F.lit(0).cast("long").alias("prefix"),
                       (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"))
    own_source = F.col("source").eqNullSafe(F.col("of"))
    for level in range(1, LEVELS + 1):
        inside = rows.join(edge, own_source).where(_prefix(level - 1, _hash(F.col("id"))) == F.col("prefix"))
        histogram = (inside.groupBy("of", "rest", _prefix(level, _hash(F.col("id"))).alias("prefix"))
                     .agg(F.sum("size").alias("size"), F.count("*").alias("documents")))
        before = Window.partitionBy("of").orderBy("prefix").rowsBetween(Window.unboundedPreceding, -1)
        found = stored(histogram.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
                       .where("before <= rest and rest < before + size")
                       .select("of", "prefix", (F.col("rest") - F.col("before")).alias("rest"), "documents"), "mix-edge")
        edge = found.drop("documents")
        if found.where("documents > 1").isEmpty():
            break
    # All documents below the edge are taken once more, and the one document whose size comes
    # closest to what is then left completes the budget.
    ends = edge.select(F.col("of").alias("edge_of"), F.col("prefix").alias("below"), "rest")
    sources = stored(goal.join(ends, F.col("of").eqNullSafe(F.col("edge_of")), "left").drop("edge_of")
                     .fillna({"below": 0, "rest": 0.0}), "mix-plan")
    miss = F.abs(F.col("size") - F.col("rest"))
    last = (rows.join(sources, own_source)
            .where((_prefix(level, _hash(F.col("id"))) >= F.col("below")) & (miss < F.col("rest")))
            .groupBy("of").agg(F.min(F.struct(miss.alias("miss"), "id"))["id"].alias("last")))
    return Mix(sources.drop("rest"), stored(last, "mix-last"), level)
