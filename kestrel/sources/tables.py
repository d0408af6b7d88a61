"""Stored tables of a data folder, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a stored table; columns are pruned and filters pushed to the scan."""
    return spark.read.parquet(table_path(data_dir, name))
