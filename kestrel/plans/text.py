"""Jobs over text lines: word counts, tokens, top words, sketches, windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import text as ops
from kestrel.session import fresh_dir, prepare
from kestrel.sinks.tables import write_table
from kestrel.sources.tables import read_table, table_path

LINES = "text_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, LINES)


def word_count_to(spark: SparkSession, lines_path: str, out: str, text_col: str = "line") -> DataFrame:
    """Count words of the lines table at ``lines_path`` and write them to ``out``."""
    prepare(spark)
    return write_table(ops.word_count(spark.read.parquet(lines_path), text_col), out)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """word, n over all text lines, written as a table."""
    return word_count_to(spark, table_path(data_dir, LINES), fresh_dir(spark, "word_count"))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, position, word for every token of every line."""
    return ops.tokenize_lines(_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent words with rank, ties at the cut kept."""
    return ops.top_words(ops.word_count(_lines(spark, data_dir)), k)


def heavy_hitter_words(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all occurrences."""
    return ops.heavy_hitters(ops.word_count(_lines(spark, data_dir)), share)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, 1 % relative error)."""
    return ops.approx_distinct_words(_lines(spark, data_dir))


def mail_body_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """word, n over the bodies of all mails, bots included."""
    prepare(spark)
    return ops.word_count(read_table(spark, data_dir, "mail_messages"), text_col="body")
