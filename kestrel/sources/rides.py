"""Ride events as text: raw ride files, and lines in the layout of the ride topic.

A line of the topic is ``ride_id,is_start,start_ms,end_ms,start_lon,start_lat,end_lon,end_lat``
(see ``kestrel.functions.codec``).  Lines that do not decode are dropped by
``read_ride_lines`` and kept apart by ``parse_ride_lines``.  A line of a raw ride file ends
with three more fields, ``passenger_cnt,taxi_id,driver_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import codec
from kestrel.schemas import RIDE_COLUMNS, RIDE_MESSAGE_COLUMNS


def parse_ride_lines(lines: DataFrame, text_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns, the eight ride columns and ``valid`` for every line.

    A line is valid when it has exactly the eight fields of the layout and every
    number fits its type; a null line is invalid.  One match checks the layout, and the
    fields are split at the commas: matching the line again for each of them is slow.
    """
    text = F.col(text_col)
    fields = codec.ride_fields(text)
    shaped = F.coalesce(text.rlike(codec.RIDE_LINE_PATTERN), F.lit(False))
    no_end = F.get(F.split(text, ",", -1), 3) == ""
    fits = (fields["ride_id"].isNotNull() & fields["start_time"].isNotNull()
            & fields["start_lon"].isNotNull() & fields["start_lat"].isNotNull()
            & (fields["end_time"].isNotNull() | no_end))
    return lines.select(*(keep or []), *[F.when(shaped, fields[c]).alias(c) for c in RIDE_MESSAGE_COLUMNS],
                        F.coalesce(shaped & fits, F.lit(False)).alias("valid"))


def read_ride_lines(spark: SparkSession, path: str, streaming: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Ride events from CSV ride files (plain or compressed), as a batch or a stream."""
    if streaming:
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        lines = reader.text(path)
    else:
        lines = spark.read.text(path)
    return parse_ride_lines(lines).filter("valid").select(*RIDE_MESSAGE_COLUMNS)


def write_ride_lines(rides: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write ride events as CSV ride files."""
    rides.select(codec.ride_line().alias("value")).write.mode("overwrite").option(
        "compression", compression).text(path)


# Lines with nothing but white space (any Unicode white space) are no events.
_BLANK = r"(?U)^\s*\z"
_MAY_BE_EMPTY = ("end_time", "end_lon", "end_lat")


def ride_file_lines(spark: SparkSession, path: str, streaming: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """``file_name, line`` of the raw ride files at ``path``, plain or compressed.

    Large plain files are read in parallel splits."""
    reader = (spark.readStream if streaming else spark.read).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path).select(F.col("_metadata.file_path").alias("file_name"), F.regexp_replace("value", r"\r\z", "").alias("line"))


def ride_table_lines(files: DataFrame) -> DataFrame:
    """``file_name, line`` of a table of whole ride files (``file_name, content``)."""
    return files.select("file_name", F.explode(F.split("content", r"\r?\n", -1)).alias("line"))


def parse_ride_files(lines: DataFrame) -> DataFrame:
    """file_name, line, the eleven ride columns and ``valid`` for every line that is not blank.

    A valid line has exactly eleven fields of the right form, each fitting its column; only
    the end time and the end point may be empty.  Nothing is trimmed or unquoted."""
    fields = codec.ride_file_fields(F.col("line"))
    shaped = F.col("line").rlike(codec.RIDE_FILE_PATTERN)
    text = F.split("line", ",", -1)
    parsed = lines.where(~F.col("line").rlike(_BLANK)).select(
        "file_name", "line", *[F.when(shaped, fields[c]).alias(c) for c in RIDE_COLUMNS], text.alias("_text"))
    fits = F.lit(True)
    for i, c in enumerate(RIDE_COLUMNS):
        fits &= F.col(c).isNotNull() | ((F.get("_text", i) == "") if c in _MAY_BE_EMPTY else F.lit(False))
    return parsed.withColumn("valid", F.coalesce(fits, F.lit(False))).drop("_text")
