"""Raw mailing-list archives.

An archive is plain text: each record ends with ``##//##`` and its fields are
separated by ``#|#``::

    message_id#|#sent_at#|#sender#|#subject#|#body#|#reply_to##//##

There is no header, quoting or escaping, bodies span lines, and text after the last
terminator is a record as well.  Records are taken verbatim; blank ones are skipped.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.mail import is_valid_sent_at
from kestrel.schemas import MAIL_COLUMNS

RECORD_END = "##//##"
FIELD_SEPARATOR = "#|#"
# A record with only white space (any Unicode white space) is no record.
_BLANK = r"(?U)^\s*\z"


def archive_file_records(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, record) from raw archive files at ``path``, plain or compressed.

    The text reader splits at the record terminator itself, so a large
    uncompressed archive is read in parallel splits, never as one string.
    """
    lines = spark.read.option("lineSep", RECORD_END).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file_name"),
                        F.col("value").alias("record"))


def archive_table_records(files: DataFrame) -> DataFrame:
    """(file_name, record) from a table of whole archive files (file_name, content)."""
    pieces = F.split(F.col("content"), re.escape(RECORD_END), -1)
    return files.select("file_name", F.explode(pieces).alias("record"))


def parse_records(records: DataFrame) -> DataFrame:
    """Split non-blank records into fields and judge them.

    Returns file_name, record, the six mail columns (fields 0-5 by position; later
    fields are ignored), ``valid`` and ``reason`` (``too_few_fields``, ``bad_time``
    or null).  A valid record has at least six fields and a strict send time.
    """
    fields = F.split(F.col("record"), re.escape(FIELD_SEPARATOR), -1)
    parsed = (records.filter(~F.col("record").rlike(_BLANK))
              .withColumn("_f", fields))
    enough = F.size("_f") >= 6
    good_time = is_valid_sent_at(F.get(F.col("_f"), 1))
    reason = (F.when(~enough, F.lit("too_few_fields"))
              .when(~good_time, F.lit("bad_time")))
    cols = [F.when(enough, F.get(F.col("_f"), i)).alias(name) for i, name in enumerate(MAIL_COLUMNS)]
    return parsed.select("file_name", "record", *cols, reason.alias("reason")).withColumn(
        "valid", F.col("reason").isNull())


def valid_mails(parsed: DataFrame) -> DataFrame:
    """file_name and the six mail columns of the valid records."""
    return parsed.filter("valid").select("file_name", *MAIL_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """file_name, record and reason of the invalid records."""
    return parsed.filter(~F.col("valid")).select("file_name", "record", "reason")
