"""Ingest of raw ride files, the start of every ride job."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from kestrel.schemas import RIDE_COLUMNS
from kestrel.session import fresh_dir, prepare
from kestrel.sources import rides as source
from kestrel.sources.tables import read_table
from kestrel.streaming.runner import finish, start


def _write(lines: DataFrame, out: str, part: str = "") -> None:
    parsed = source.parse_ride_files(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.where("valid").select("file_name", *RIDE_COLUMNS).write.mode("overwrite").parquet(f"{out}/rides{part}")
        parsed.where("not valid").select("file_name", "line").write.mode("overwrite").parquet(f"{out}/quarantine{part}")
    finally:
        parsed.unpersist()


def ingest_ride_files_to(spark: SparkSession, path: str, out: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw ride files at ``path`` into the table ``out/rides`` and the lines that
    don't parse, with their file name, into ``out/quarantine``.

    Started again on the same ``out``, it reads the new files only; a batch that is retried
    overwrites its own part.  The ride jobs take ``out/rides`` as their input."""
    prepare(spark)
    lines = source.ride_file_lines(spark, path, streaming=True, max_files_per_trigger=max_files_per_trigger)
    finish(start(lines, f"{out}/_checkpoint", foreach_batch=lambda batch, n: _write(batch, out, f"/batch={n}"), trigger=trigger))
    return spark.read.parquet(f"{out}/rides").drop("batch")


def ingest_ride_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """file_name and the eleven ride columns of every valid line in the table of ride files;
    the other lines are quarantined."""
    prepare(spark)
    out = fresh_dir(spark, "ingest_ride_files")
    _write(source.ride_table_lines(read_table(spark, data_dir, "ride_files")), out)
    return spark.read.parquet(f"{out}/rides")
