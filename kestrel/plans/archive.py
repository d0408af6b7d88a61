"""Jobs over raw archive files: ingest with quarantine, then the classic reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import mail as ops
from kestrel.session import fresh_dir, prepare
from kestrel.sinks.tables import write_table
from kestrel.sources import archive
from kestrel.sources.tables import read_table

ARCHIVE = "mail_archive"


def ingest(records: DataFrame, out: str) -> DataFrame:
    """Parse (file_name, record) rows; write valid mails to ``out/mails`` and invalid
    records with a reason to ``out/quarantine``; return the valid mails table."""
    parsed = archive.parse_records(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        archive.quarantined(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
        mails = write_table(archive.valid_mails(parsed), f"{out}/mails")
    finally:
        parsed.unpersist()
    return mails


def ingest_archive_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Ingest raw archive text files at ``path`` (the job's parameter)."""
    prepare(spark)
    return ingest(archive.archive_file_records(spark, path), out)


def ingest_mail_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archive-file table: valid mails out, bad records quarantined."""
    prepare(spark)
    records = archive.archive_table_records(read_table(spark, data_dir, ARCHIVE))
    return ingest(records, fresh_dir(spark, "ingest_mail_archive"))


def _ingested(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, str]:
    out = fresh_dir(spark, name)
    prepare(spark)
    records = archive.archive_table_records(read_table(spark, data_dir, ARCHIVE))
    return ingest(records, f"{out}/ingest").drop("file_name"), out


def archive_monthly_mail_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """month, raw sender, n straight from the archive files - written as a table."""
    mails, out = _ingested(spark, data_dir, "archive_monthly_mail_counts")
    return write_table(ops.monthly_mail_counts(mails), f"{out}/counts")


def archive_reply_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """replier, author, n straight from the archive files - written as a table."""
    mails, out = _ingested(spark, data_dir, "archive_reply_graph")
    return write_table(ops.reply_graph(mails), f"{out}/edges")


def archive_top_sender_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top non-bot sender address of each month, ties kept, in month order."""
    mails, _ = _ingested(spark, data_dir, "archive_top_sender_per_month")
    return ops.top_sender_per_month(mails)
