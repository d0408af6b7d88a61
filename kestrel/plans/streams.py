"""Streaming jobs over text lines and mails: running totals and sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import mail as mail_ops
from kestrel.operators import text as text_ops
from kestrel.schemas import MAIL, TEXT_LINE
from kestrel.session import fresh_dir, prepare
from kestrel.sources.files import as_stream, stream_parquet
from kestrel.sources.tables import read_table, table_path
from kestrel.streaming.changelog import changes_writer, current_totals
from kestrel.streaming.runner import finish, start
from kestrel.streaming.windows import run_windowed

LINE_WATERMARK = "15 seconds"


def running_word_totals(spark: SparkSession, source: str | DataFrame, out: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep running word totals over Parquet line files, or any stream of lines such as
    ``kestrel.sources.files.stream_lines`` gives.

    Each micro-batch upserts the changed words' new totals (``out/totals``); the
    counts per word live in the checkpointed state store (``out/_checkpoint``), so a
    restart continues without loss or double counting."""
    prepare(spark)
    lines = as_stream(spark, source, TEXT_LINE, max_files_per_trigger)
    totals = text_ops.word_count(lines)
    finish(start(totals, f"{out}/_checkpoint", output_mode="update",
                 foreach_batch=changes_writer(f"{out}/totals"), trigger=trigger))
    return current_totals(spark, f"{out}/totals", ["word"], ["n"])


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """word, n: running totals over the text-line stream."""
    return running_word_totals(spark, table_path(data_dir, "text_lines"), fresh_dir(spark, "streaming_word_count"))


def running_monthly_mail_counts(spark: SparkSession, source: str, out: str,
                                trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep mail counts per month and raw sender over the mail files at ``source``;
    an invalid send time stops the query."""
    prepare(spark)
    mails = stream_parquet(spark, source, MAIL, max_files_per_trigger)
    counts = mail_ops.monthly_mail_counts(mails)
    finish(start(counts, f"{out}/_checkpoint", output_mode="update",
                 foreach_batch=changes_writer(f"{out}/counts"), trigger=trigger))
    return current_totals(spark, f"{out}/counts", ["month", "sender"], ["n"])


def streaming_monthly_mail_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """month, sender, n maintained by a stream over the mail table."""
    return running_monthly_mail_counts(spark, table_path(data_dir, "mail_messages"),
                                       fresh_dir(spark, "streaming_monthly_mail_counts"))


def sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """window_start, window_end, word, n over 15-minute windows sliding by 5."""
    prepare(spark)
    path = table_path(data_dir, "text_lines")

    def transform(lines: DataFrame, watermark: str | None) -> DataFrame:
        if watermark:
            lines = lines.withWatermark("received_at", watermark)
        counts = text_ops.sliding_word_count(lines)
        return counts.withColumn("_end_ms", F.unix_millis("window_end"))

    def since(lines: DataFrame, mark_ms: int) -> DataFrame:
        return lines.filter(F.col("received_at") > F.timestamp_millis(F.lit(mark_ms - 15 * 60 * 1000)))

    result = run_windowed(spark, stream_parquet(spark, path, TEXT_LINE), read_table(spark, data_dir, "text_lines"),
                          transform, fresh_dir(spark, "sliding_word_count"), "_end_ms", LINE_WATERMARK,
                          since=since)
    return result.drop("_end_ms")
