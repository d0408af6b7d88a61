"""Late-data side output of a windowed ride stream.

Spark drops an event from every sliding window that has already closed when the
event arrives; this job writes those events out instead of losing them silently.
As in Spark's own watermark, the watermark in force for a micro-batch is the
largest event time of all earlier micro-batches minus the allowed delay.  Each
micro-batch records its largest event time in ``out/_marks/batch=<id>`` and its
late events in ``out/late/batch=<id>``; both are overwritten when a batch is
retried, and the marks let a restarted query continue with the same watermark.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType, TimestampType

from kestrel.operators.lateness import windows_closed
from kestrel.operators.rides import with_event_time
from kestrel.schemas import RIDE_COLUMNS, RIDE_EVENT
from kestrel.sources.files import stream_parquet
from kestrel.streaming.runner import finish, start


def _watermark_before(spark: SparkSession, marks: str, batch_id: int, delay_ms: int):
    try:
        earlier = spark.read.parquet(marks).filter(F.col("batch") < batch_id)
    except AnalysisException:
        return None
    seen = earlier.agg(F.max("max_t")).first()[0]
    return None if seen is None else seen - delay_ms


def late_side_output(spark: SparkSession, source: str, out: str, delay_ms: int = 15_000,
                     size_ms: int = 900_000, slide_ms: int = 300_000, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the ride files at ``source`` and write the events that arrive after the
    watermark closed at least one of their windows; returns all late events so far
    with event_time, watermark, windows_closed and dropped (all windows closed)."""
    per_event = size_ms // slide_ms
    events = with_event_time(stream_parquet(spark, source, RIDE_EVENT, max_files_per_trigger))
    marks = f"{out}/_marks"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("t", F.unix_millis("event_time")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            mark = _watermark_before(spark, marks, batch_id, delay_ms)
            if mark is not None:
                closed = windows_closed(F.col("t"), F.lit(mark), slide_ms, per_event)
                late = batch.filter(F.col("t").isNotNull()).select(
                    *RIDE_COLUMNS, "event_time", F.timestamp_millis(F.lit(mark)).alias("watermark"),
                    closed.alias("windows_closed")).filter(F.col("windows_closed") > 0)
                late.withColumn("dropped", F.col("windows_closed") == F.lit(per_event)).write.mode(
                    "overwrite").parquet(f"{out}/late/batch={batch_id}")
            batch.agg(F.max("t").alias("max_t")).write.mode("overwrite").parquet(f"{marks}/batch={batch_id}")
        finally:
            batch.unpersist()

    finish(start(events, f"{out}/_checkpoint", foreach_batch=handle, trigger=trigger))
    try:
        return spark.read.parquet(f"{out}/late").drop("batch")
    except AnalysisException:  # no micro-batch has had late events yet
        schema = StructType(list(events.schema.fields) + [
            StructField("watermark", TimestampType()), StructField("windows_closed", IntegerType()),
            StructField("dropped", BooleanType())])
        return spark.createDataFrame([], schema)
