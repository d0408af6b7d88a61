"""Upserting running totals from a stream without a transactional table format.

Each micro-batch of an ``update``-mode aggregation holds the new totals of the
groups that changed.  ``changes_writer`` stores them as ``<path>/batch=<id>``,
overwriting that folder when a failed batch is retried, so every batch lands
exactly once.  ``current_totals`` reads the table as of now: for each key, the
values of its latest batch.  On a long-running stream, ``compact`` writes those
values once as a snapshot; reads that name the snapshot then only scan the batches
after it (the ``batch`` partition filter prunes the older folders).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def changes_writer(path: str):
    """A ``foreachBatch`` function storing each batch's changed rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def current_totals(spark: SparkSession, path: str, keys: list[str], values: list[str],
                   snapshot: str | None = None, before: int | None = None) -> DataFrame:
    """The latest values of every key across all stored batches (and ``snapshot``), or
    across those ``before`` a batch."""
    changes = spark.read.parquet(path)
    if before is not None:
        changes = changes.filter(F.col("batch") < before)
    if snapshot:
        base = spark.read.parquet(snapshot)
        upto = base.agg(F.max("batch")).first()[0]
        if upto is not None:
            changes = changes.filter(F.col("batch") > F.lit(upto))
        changes = changes.select(*keys, *values, "batch").unionByName(base.select(*keys, *values, "batch"))
    latest = F.max_by(F.struct(*values), F.col("batch")).alias("_v")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col("_v." + v).alias(v) for v in values])


def compact(spark: SparkSession, path: str, snapshot: str, keys: list[str], values: list[str],
            previous: str | None = None) -> DataFrame:
    """Write the current values of every key, as of the newest stored batch, to the new
    folder ``snapshot`` (building on an earlier ``previous`` snapshot if given)."""
    upto = spark.read.parquet(path).agg(F.max("batch")).first()[0]
    totals = current_totals(spark, path, keys, values, previous).withColumn("batch", F.lit(upto))
    totals.write.parquet(snapshot)
    return spark.read.parquet(snapshot)
