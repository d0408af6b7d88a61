"""Word statistics over text lines."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import words


def tokens(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """One row per word occurrence (column ``word``); copies of a line count again."""
    return lines.select(F.explode(words(F.col(text_col))).alias("word"))


def tokenize_lines(lines: DataFrame, id_col: str = "line_id", text_col: str = "line") -> DataFrame:
    """line_id, position (0-based within the line) and word, one row per token."""
    return lines.select(F.col(id_col).alias("line_id"),
                        F.posexplode(words(F.col(text_col))).alias("position", "word"))


def word_count(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """word and n, its occurrences.  Counts are combined map-side before the shuffle,
    so a very frequent word costs one partial row per task, not one row per use."""
    return tokens(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """Words whose rank (1 + number of words with a larger n) is at most ``k``.

    Every word tied at the cut is kept.  The cut is the k-th largest count, found
    with a distributed top-k; the ranks come from the at most ``k`` distinct counts
    above the cut, a table bounded by ``k`` rows.
    """
    kth = counts.select("n").orderBy(F.desc("n")).limit(k).agg(F.min("n").alias("cut"))
    head = counts.join(kth, counts["n"] >= kth["cut"], "left_semi")
    levels = head.groupBy("n").agg(F.count(F.lit(1)).alias("words"))
    # ``levels`` has at most k rows (one per distinct count at or above the cut).
    ranks = levels.selectExpr(
        "n", "cast(1 + coalesce(sum(words) over (order by n desc rows between unbounded "
        "preceding and 1 preceding), 0) as int) as rank")
    return head.join(F.broadcast(ranks), "n").select("word", "n", "rank")


def heavy_hitters(counts: DataFrame, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all occurrences, with their counts.

    Counts are exact, which meets any error bound an approximate sketch would give.
    The share is compared as an exact fraction, so a word at exactly the share is in.
    """
    ratio = Fraction(str(share))
    total = counts.agg(F.sum("n").alias("total"))
    big = "decimal(38,0)"
    at_least = (counts["n"].cast(big) * F.lit(ratio.denominator).cast(big)
                >= total["total"].cast(big) * F.lit(ratio.numerator).cast(big))
    return counts.join(total, at_least, "left_semi")


def approx_distinct_words(lines: DataFrame, text_col: str = "line", rsd: float = 0.01) -> DataFrame:
    """One row: distinct_words, a HyperLogLog++ estimate with relative error ``rsd``.

    Sketches are merged map-side, so no word is shuffled."""
    return tokens(lines, text_col).agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"))


def sliding_word_count(lines: DataFrame, time_col: str = "received_at", text_col: str = "line",
                       size: str = "15 minutes", slide: str = "5 minutes") -> DataFrame:
    """window_start, window_end, word, n over sliding event-time windows.

    Works on a batch or a watermarked stream.  Each line is split into words once; each
    word counts in every window holding its time, combined map-side first.
    """
    exploded = lines.select(F.col(time_col), F.explode(words(F.col(text_col))).alias("word"))
    return (exploded.groupBy(F.window(F.col(time_col), size, slide).alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "n"))
